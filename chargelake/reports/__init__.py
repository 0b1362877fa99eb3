"""Dashboard reports.

Each report is a function of business tables, which may be freshly built or read from gold, and has
an entry point that takes ``(spark, source_dir)`` and builds only the columns it needs.
"""
