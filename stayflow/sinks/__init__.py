"""Writers: Parquet and JSON files, the message topic, and the search index."""
