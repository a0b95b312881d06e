"""Feed ingestion: fetch over HTTPS, land the responses, parse them into records and cast to the feed schema."""
