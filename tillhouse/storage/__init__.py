"""Table storage: Parquet directories that are modified only through staged writes."""
