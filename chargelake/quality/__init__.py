"""Data quality checks and audits. They return findings as rows instead of failing fast."""
