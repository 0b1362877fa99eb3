"""Case history rebuilt from the change feed, which retains the versions that upserts overwrite."""
