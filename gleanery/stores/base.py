"""Abstract base class for all stores."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.functions.columns import quoted
from gleanery.operators.incremental import find_new_rows
from gleanery.operators.rows import align_types
from gleanery.workspace import materialize


class Store(ABC):
    """A table with a declared schema and one writer at a time.

    Writes match columns by name and are atomic, so a failed job can safely be rerun. They return
    the number of rows written.
    """

    def __init__(self, spark: SparkSession, schema: str | StructType):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table with its declared schema."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append rows, creating the table if it does not exist."""

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Replace all rows with `df`. Empty input is a no-op, so a failed scrape erases nothing."""

    @abstractmethod
    def recreate(self) -> None:
        """Drop the table and recreate it empty with the declared schema."""

    def gather(self, source_df: DataFrame) -> DataFrame:
        """Partition source rows for writing, before each expands into many. A no-op by default."""
        return source_df

    def overwrite(self, df: DataFrame) -> int:
        """Like `replace`, but empty input clears the table. Intended for derived tables."""
        if not (row_count := self.replace(df)):
            self.recreate()
        return row_count

    def append_new(self, df: DataFrame, scope: Sequence[str] = ()) -> int:
        """Append only the rows that are not already stored; see `incremental.find_new_rows`."""
        return self.append(
            find_new_rows(df, self.read(), scope) if self.exists() else df
        )

    def append_and_read(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Append rows and return a snapshot of them, unaffected by later appends, and the count."""
        appended_df = materialize(self._conform(df))
        return appended_df, self.append(appended_df)

    def write(self, df: DataFrame, mode: str = "append", new_only: bool = False) -> int:
        """Dispatch to `append`, `append_new` or `replace`, for callers with a configurable mode."""
        if mode == "append":
            return self.append_new(df) if new_only else self.append(df)
        if mode != "replace":
            raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
        if new_only:
            raise ValueError(
                "replacing a table with only its new rows would erase its history"
            )
        return self.replace(df)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate."""
        return self.read() if self.exists() else self._no_rows()

    def read_where(self, column_name: str, value: object) -> DataFrame:
        """Read any rows where the column equals `value`. Partitioned stores prune file listing."""
        df = self.read_or_empty()
        return df.filter(df[column_name] == value)

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first populating it with `build` if no committed copy exists."""
        if not self.exists():
            self.replace(build())
        return self.read_or_empty()

    def _conform(self, df: DataFrame) -> DataFrame:
        return align_types(df, self.schema).selectExpr(*map(quoted, self.schema.names))

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in self.schema
        ]
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")
