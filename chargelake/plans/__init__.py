"""Jobs that write tables: individual layers, the full medallion pipeline, syncs and corrections."""
