"""Data ingestion: table definitions, fetching, and readers for the raw source formats."""
