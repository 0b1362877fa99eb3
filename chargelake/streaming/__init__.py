"""Structured Streaming jobs over files in a landing directory.

Changes can arrive weeks late and none may be dropped, so no job sets a watermark. Each job takes a
streaming DataFrame and returns a writer. Use ``feed.run_available_now`` to process the available
files and stop, or another trigger to keep it running. Table updates are idempotent, so replaying a
batch has no effect.
"""
