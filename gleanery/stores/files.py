"""Table stores backed by Parquet or CSV files.

Spark's built-in append is not atomic, and its overwrite deletes the old rows before the new ones
exist. Each write therefore goes to its own directory, called a *load*, and is committed by
creating an empty marker file of the same name in `_commits`. This requires no rename, so it also
works on object stores. Superseded loads stay on disk for in-flight readers; `unused_loads` lists
them so that a retention policy can clean them up.
"""

import re
import uuid
from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.folder import Folder, ManagedDirectory
from gleanery.session import settings
from gleanery.stores.base import Store
from gleanery.workspace import RowCounter, repartition_wide_rows, scanned_once

COMMITS_DIR = "_commits"
PART = "part"
APPEND = "append"
REPLACE = "replace"
COMPACT = "compact"
REWRITE = "rewrite"
# Loads of these kinds contain a full snapshot of the table.
SNAPSHOT_KINDS = (REPLACE, COMPACT)
TAG_PATTERN = r"[\w-]+"
LOAD_NAME_PATTERN = re.compile(
    rf"(?P<number>\d{{8}})-(?P<kind>[a-z]+)-[0-9a-f]{{32}}(?:-(?P<tag>{TAG_PATTERN}))?"
)
FIRST_LOAD_GLOB = "00000001-[a-z]*-" + "[0-9a-f]" * 32 + "*"
# Concurrent writers let a task with few output partitions skip buffering and sorting its rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}


class _Load(NamedTuple):
    name: str
    number: int
    kind: str
    tag: str | None

    @classmethod
    def named(cls, name: str) -> "_Load | None":
        match = LOAD_NAME_PATTERN.fullmatch(name)
        return match and cls(name, int(match["number"]), match["kind"], match["tag"])


def is_store_path(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a store rather than plain files, even if its first write failed."""
    return Folder(spark, path).has_entry(f"{{{COMMITS_DIR},{FIRST_LOAD_GLOB}}}")


def _write_partitioned(
    df: DataFrame, partition: str, path: str, is_rebalanced: bool = False
) -> None:
    """Write partitioned Parquet with few files per partition; Spark splits skewed partitions."""
    partitioned_df = df.withColumn(PART, F.expr(partition).cast("int"))
    if not is_rebalanced:
        partitioned_df = partitioned_df.hint("rebalance", PART)
    with settings(df.sparkSession, CONCURRENT_WRITER_CONF):
        partitioned_df.write.partitionBy(PART).parquet(path)


class FileStore(Store):
    """A directory-backed store. A store that does not exist reads as an empty table.

    With `origin`, the store is a writable, zero-copy clone of that DataFrame: its rows are read
    in place, and only new rows are written under `path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        origin: DataFrame | None = None,
    ):
        super().__init__(spark, schema)
        self.folder = Folder(spark, path)
        self.origin = origin

    def exists(self) -> bool:
        return self.origin is not None or bool(self._loads())

    def read(self) -> DataFrame:
        return self._with_origin(self.read_written())

    def read_written(self) -> DataFrame:
        """Return the rows written to this store, without adding those of `origin`."""
        return self._scan(self._paths())

    def append(self, df: DataFrame, tag: str = "") -> int:
        """Append rows. A non-empty `tag` is an idempotency key: later writes with it are skipped."""
        return 0 if self._has_tag(tag) else self._commit(df, APPEND, tag)

    def append_new(self, df: DataFrame, scope: Sequence[str] = ()) -> int:
        if not (scope and self.exists()):
            return super().append_new(df, scope)
        extra_columns = [name for name in df.columns if name not in self.schema.names]
        # The input is used twice: to prune the stored rows, then to deduplicate against them.
        with scanned_once(df.drop(*extra_columns)) as incoming_df:
            return super().append_new(incoming_df, scope)

    def append_and_read(self, df: DataFrame) -> tuple[DataFrame, int]:
        existing_paths = set(self._paths())
        row_count = self._commit(df, APPEND)
        return (
            self._scan([path for path in self._paths() if path not in existing_paths]),
            row_count,
        )

    def replace(self, df: DataFrame) -> int:
        return self._commit(df, REPLACE)

    def recreate(self) -> None:
        self._commit(self._no_rows(), REPLACE, keep_empty=True)

    def compact(self) -> int:
        """Compact the table into a single load, rebalancing to avoid small files."""
        return self._commit(self.read().hint("rebalance"), COMPACT)

    def first_live_number(self) -> int:
        """Return the 1-based sequence number of the oldest load that a reader needs."""
        return min((load.number for load in self._live_loads()), default=1)

    def arrivals(self, first_number: int) -> list[str]:
        """Return the names of load `first_number` and all later committed append or replace loads."""
        return [
            load.name
            for load in self._loads()
            if load.number == first_number
            or load.number > first_number
            and load.kind in (APPEND, REPLACE)
        ]

    def unused_loads(self) -> list[str]:
        """Return the paths of superseded and uncommitted loads, which no new reader will open.

        A stream reading from the store still needs any that it has not yet processed.
        """
        used = {
            path.removeprefix(f"{self.folder.path}/").split("/")[0]
            for path in self._paths()
        }
        unused = [
            name
            for name in self.folder.names()
            if _Load.named(name) and name not in used
        ]
        return [f"{self.folder.path}/{name}" for name in unused]

    def _with_origin(self, written_df: DataFrame) -> DataFrame:
        if self.origin is None or any(
            load.kind in SNAPSHOT_KINDS for load in self._loads()
        ):
            return written_df
        return self._conform(self.origin).union(written_df)

    def _loads(self) -> list[_Load]:
        loads = [
            load
            for name in (self.folder / COMMITS_DIR).names()
            if (load := _Load.named(name))
        ]
        if not loads:
            visible_names = (
                name for name in self.folder.names() if not name.startswith(("_", "."))
            )
            if not all(map(_Load.named, visible_names)):
                raise OSError(
                    f"{self.folder.path} holds files that no store has written"
                )
        return loads

    def _live_loads(self) -> list[_Load]:
        loads = self._loads()
        return loads[
            max(
                (i for i, load in enumerate(loads) if load.kind in SNAPSHOT_KINDS),
                default=0,
            ) :
        ]

    def _has_tag(self, tag: str) -> bool:
        return bool(tag) and any(load.tag == tag for load in self._loads())

    def _paths(self) -> list[str]:
        return [f"{self.folder.path}/{load.name}" for load in self._live_loads()]

    def _scan(self, paths: list[str]) -> DataFrame:
        # Silently skipping files would hide stored rows, which would then be appended as duplicates.
        strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
        reader = self.spark.read.schema(self.schema).options(**strict_options)
        return self._open(reader, paths) if paths else self._no_rows()

    def _commit(
        self, df: DataFrame, kind: str, tag: str = "", keep_empty: bool = False
    ) -> int:
        if tag and not re.fullmatch(TAG_PATTERN, tag):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        load_number = max((load.number for load in self._loads()), default=0) + 1
        load_dir = ManagedDirectory(self.folder, f"{load_number:08d}-{kind}", tag)
        counter = RowCounter(self._conform(df))
        self._save(counter.rows, load_dir.path)
        row_count = counter.total(lambda: self._scan([load_dir.path]).count())
        if row_count or keep_empty:
            (self.folder / COMMITS_DIR).create_file(load_dir.name)
        else:
            load_dir.remove()
        return row_count

    @abstractmethod
    def _open(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Read directories written by `_save`."""

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory."""


class ParquetStore(FileStore):
    """A store backed by Parquet files."""

    def _open(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class PartitionedStore(FileStore):
    """A Parquet store partitioned by an integer column, such as a year.

    Writes shuffle on that column to limit the number of files per partition. `gather_early` skips
    this shuffle; the caller rebalances the upstream data with `gather` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: str,
        origin: DataFrame | None = None,
        gather_early: bool = False,
    ):
        super().__init__(spark, path, schema, origin)
        self.partition = partition
        self.gather_early = gather_early

    def gather(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.hint("rebalance", self.partition)
            if self.gather_early
            else source_df
        )

    def read_where(self, column: str, value: object) -> DataFrame:
        if column != self.partition:
            return super().read_where(column, value)
        partition_dirs = (
            self.folder / load.name / f"{PART}={value}" for load in self._live_loads()
        )
        written_df = self._scan(
            [folder.path for folder in partition_dirs if folder.exists()]
        )
        return self._with_origin(written_df).filter(F.col(column) == value)

    def _open(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _save(self, df: DataFrame, path: str) -> None:
        _write_partitioned(df, self.partition, path, self.gather_early)


class CsvStore(FileStore):
    """A store backed by CSV files with headers. All values round-trip losslessly.

    CSV stores repeated values in full, so files are gzipped by default. `compression` can be any
    other Spark codec, or "none" for plain text. A store can contain files with different codecs.
    """

    OPTIONS = {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    # Fields may contain line breaks, so files are not splittable and must stay small.
    ROWS_PER_FILE = 100_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        origin: DataFrame | None = None,
        compression: str = "gzip",
    ):
        super().__init__(spark, path, schema, origin)
        self.compression = compression

    def _open(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        # Null is written as an empty field and an empty string as "". The reader distinguishes
        # them only if `nullValue` is non-empty, so use a random sentinel that matches no field.
        reader = reader.options(**self.OPTIONS, nullValue=uuid.uuid4().hex)
        return reader.csv(paths, multiLine=True, mode="FAILFAST", enforceSchema=False)

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.options(**self.OPTIONS, maxRecordsPerFile=self.ROWS_PER_FILE)
        writer.option("zlib.compress.level", "THREE").csv(
            path, compression=self.compression
        )


class KeyedStore(ParquetStore):
    """A merge-on-read store with one row per key. Upsert cost scales with the size of the change.

    `resolve` reduces rows to one per key and must be independent of any earlier partial reduction.
    `partition` is a low-cardinality integer SQL expression over the key, such as a year.

    A merge writes only the changed keys, adding a new fragment to each affected partition. Reads
    apply `resolve` to partitions with multiple fragments, and a partition with more than
    `most_pieces` fragments is compacted into one. Unaffected partitions are never shuffled.
    `together` lists high-cardinality key columns to repartition by, bounding task size in `resolve`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        resolve: Callable[[DataFrame], DataFrame],
        partition: str,
        most_pieces: int = 8,
        together: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.resolve = resolve
        self.partition = partition
        self.most_pieces = most_pieces
        self.together = together

    def merge(self, updates_df: DataFrame, tag: str = "") -> int:
        """Upsert `updates_df` and return the number of keys it contains.

        A non-empty `tag` is an idempotency key: later merges with it are skipped.
        """
        merged_count = super().append(self.resolve(self._conform(updates_df)), tag)
        if paths_to_compact := self._paths(
            lambda n_fragments: n_fragments > self.most_pieces
        ):
            self._commit(self._resolved(paths_to_compact), REWRITE)
        return merged_count

    append = merge
    append_and_read = Store.append_and_read

    def read_written(self) -> DataFrame:
        resolved_df = self._scan(self._paths(lambda n_fragments: n_fragments == 1))
        if unresolved_paths := self._paths(lambda n_fragments: n_fragments > 1):
            return resolved_df.unionByName(self._resolved(unresolved_paths))
        return resolved_df

    def _resolved(self, paths: list[str]) -> DataFrame:
        df = self._scan(paths)
        return self.resolve(
            repartition_wide_rows(df, self.together) if self.together else df
        )

    def _paths(self, predicate: Callable[[int], bool] = bool) -> list[str]:
        """Return the live fragment paths of partitions whose fragment count satisfies `predicate`."""
        partitions: dict[str, list[str]] = {}
        for load in self._live_loads():
            load_dir = self.folder / load.name
            for name in load_dir.names():
                if name.startswith(f"{PART}="):
                    previous_paths = (
                        [] if load.kind == REWRITE else partitions.get(name, [])
                    )
                    partitions[name] = [*previous_paths, f"{load_dir.path}/{name}"]
        return [
            path
            for paths in partitions.values()
            if predicate(len(paths))
            for path in paths
        ]

    def _save(self, df: DataFrame, path: str) -> None:
        _write_partitioned(df, self.partition, path)
