"""Read-only data quality checks on the feed and the stored tables."""
