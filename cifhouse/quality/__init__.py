"""Read-only data quality checks and profiling for the archive, documents and stored tables."""
