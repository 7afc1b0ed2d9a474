"""Storage backends. Every job takes a `Store`, so files and databases are interchangeable."""

from gleanery.stores.base import Store
from gleanery.stores.csv_tables import CsvTables
from gleanery.stores.database import DatabaseTable
from gleanery.stores.files import (
    CsvStore,
    FileStore,
    KeyedStore,
    ParquetStore,
    PartitionedStore,
)
from gleanery.stores.run_log import RunLog

__all__ = [
    "CsvStore",
    "CsvTables",
    "DatabaseTable",
    "FileStore",
    "KeyedStore",
    "ParquetStore",
    "PartitionedStore",
    "RunLog",
    "Store",
]
