"""Data quality checks, quality gates and ingestion monitoring."""
