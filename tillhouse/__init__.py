"""A retail sales warehouse on PySpark: feed ingestion, data quality checks, reports, streaming jobs and models."""
