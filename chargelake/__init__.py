"""Spark jobs that turn CRM extracts about charging stations into analysis-ready tables."""

__version__ = "0.1.0"
