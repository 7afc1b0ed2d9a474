"""DuckDB reference SQL defining the expected results of selected corpus queries."""

from importlib.resources import files

DOCUMENT_QUALITY_SQL = (files(__package__) / "sql" / "document_quality.sql").read_text()
DOCUMENT_DUPLICATES_SQL = (
    files(__package__) / "sql" / "document_duplicates.sql"
).read_text()
