"""Write many CSV tables, each with its own columns, in a single job."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.folder import Folder
from gleanery.operators import grids
from gleanery.operators.joins import join_on
from gleanery.operators.rows import compute_once
from gleanery.stores.files import PART, CsvStore, FileStore
from gleanery.workspace import materialize

# Match Spark's naming rules for partition directories.
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def _partition_dir_name(key: str, value: str | None) -> str:
    name, value = (
        PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in (key, value or DEFAULT_PARTITION_NAME)
    )
    return f"{name}={value}"


def _write_lines(
    root: str, keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Write (key values, part, line) rows, already grouped by file, and yield the file count.

    Each file is written under a temporary name and renamed once complete, so task retries and
    concurrent attempts are safe.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_pylist() for col in batch.columns))
    )
    file_count = 0
    for (*key_values, part), file_rows in groupby(rows, lambda row: row[:-1]):
        partition_dir = Path(root, *map(_partition_dir_name, keys, key_values))
        partition_dir.mkdir(parents=True, exist_ok=True)
        temp_path = partition_dir / f"_{uuid.uuid4().hex}"
        with temp_path.open("x", encoding="utf-8", newline="") as file:
            file.writelines(f"{row[-1]}\n" for row in file_rows)
        temp_path.replace(partition_dir / f"{PART}-{part}.csv")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _format_csv_line(fields: Column) -> Column:
    def quote(field: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )

    return F.array_join(F.transform(fields, quote), ",", "")


def _compute_table_layouts(reports_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each table's `columns`, ordered by average position, and its number of `files`."""
    headers_df = reports_df.select(
        *keys, F.size("rows").alias("n"), F.posexplode("header")
    )
    column_stats_df = headers_df.groupBy(*keys, "col").agg(
        F.avg("pos").alias("place"), F.sum("n").alias("n")
    )
    return column_stats_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("place", "col")))["col"].alias("columns"),
        (F.floor(F.max("n") / CsvStore.ROWS_PER_FILE) + 1).alias("files"),
    )


class CsvTables(FileStore):
    """CSV files with headers, partitioned into one table per value of the `key_schema` columns.

    Spark's CSV writer uses the same columns for all partitions, and writing tables separately would
    take one job each. Lines are therefore built with expressions and written as partitioned text.

    On a mounted file system, tasks write their files directly. Hadoop may otherwise spawn a process
    to set permissions on every file and directory, which dominates the run time for small tables.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        super().__init__(
            spark, path, f"{key_schema}, {PART} int, is_record boolean, line string"
        )
        self.keys = StructType.fromDDL(key_schema).names

    def combine(self, reports_df: DataFrame) -> None:
        """Overwrite all tables with the reports' `rows`, aligned by their unique `header` names."""
        layouts_df = materialize(_compute_table_layouts(reports_df, self.keys))
        positions = F.transform("columns", grids.column_number)
        joined_df = compute_once(
            join_on(reports_df, layouts_df, self.keys), positions=positions
        )
        line = _format_csv_line(
            F.transform("positions", lambda position: F.get("cells", position))
        )
        part = F.pmod(F.xxhash64("cells"), "files")
        records_df = grids.explode_rows(joined_df).select(
            *self.keys, part, F.lit(True), line
        )
        parts = F.explode(F.sequence(F.lit(0), F.col("files") - 1))
        headers_df = layouts_df.select(
            *self.keys, parts, F.lit(False), _format_csv_line(F.col("columns"))
        )
        self.overwrite(records_df.union(headers_df).toDF(*self.schema.names))

    def table(self, *key: object) -> DataFrame:
        """Read the table for the given key values, with all columns as strings."""
        partition_dirs = map(_partition_dir_name, self.keys, map(str, key))
        reader = self.spark.read.options(**CsvStore.OPTIONS, recursiveFileLookup=True)
        return reader.csv("/".join([*self._paths(), *partition_dirs]), multiLine=True)

    def _open(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.schema("line string").text(paths, recursiveFileLookup=True)

    def _save(self, df: DataFrame, path: str) -> None:
        partition_cols = [*self.keys, PART]
        sorted_df = df.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "is_record"
        )
        parsed_uri = urlsplit(Folder(self.spark, path).uri())
        if parsed_uri.scheme != "file":
            sorted_df.drop("is_record").write.partitionBy(*partition_cols).text(path)
            return
        string_cols = [
            F.make_valid_utf8(F.col(c).cast("string")).alias(c)
            for c in [*partition_cols, "line"]
        ]
        write_partition = partial(_write_lines, unquote(parsed_uri.path), self.keys)
        sorted_df.select(*string_cols).mapInArrow(
            write_partition, "files long"
        ).collect()
        Folder(self.spark, path).create_file("_SUCCESS")
