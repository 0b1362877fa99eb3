"""Readers for extracts and API responses, and table storage."""
