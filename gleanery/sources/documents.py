"""Read and write folders with one document per file, and extract text from documents.

Spark's `binaryFile` source skips empty files and names that start with a dot or an underscore,
and cannot report which files it failed to read. An archive must account for every file, so tasks
list and read the files directly.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.folder import Folder
from gleanery.functions.columns import ColumnOrName
from gleanery.functions.strings import decode_text
from gleanery.sources.per_document import map_documents

Extractor = Callable[[bytes], str]
Batches = Iterator[pa.RecordBatch]

FILES_SCHEMA = "path string, content binary, error string"
BATCH_BYTES = 32 * 1024 * 1024
PATHS_PER_BATCH = 10_000


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each `content` to its relative `path` under `folder` and return the file count.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    uri = Folder(files_df.sparkSession, folder).uri()

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = _open(uri)
        for batch in batches:
            for file in batch.to_pylist():
                if ".." in file["path"].split("/"):
                    raise ValueError(f"{file['path']!r} lies outside the folder")
                target_path = f"{root}/{file['path']}"
                filesystem.create_dir(target_path.rpartition("/")[0])
                with filesystem.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(file["content"])
            yield pa.record_batch({"files": [len(batch)]})

    counts_df = files_df.select("path", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return counts_df.agg(F.zeroifnull(F.sum("files"))).first()[0]


def _batch_paths(paths: Iterable[str]) -> Batches:
    path_iter = iter(paths)
    while chunk := list(islice(path_iter, PATHS_PER_BATCH)):
        yield pa.record_batch({"entry": chunk})


def _list_files(filesystem: fs.FileSystem, entry: str) -> list[str]:
    if filesystem.get_file_info(entry).type != fs.FileType.Directory:
        return [entry]
    file_infos = filesystem.get_file_info(fs.FileSelector(entry, recursive=True))
    return [info.path for info in file_infos if info.type != fs.FileType.Directory]


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder`, returning its relative `path` and its `content` or `error`.

    Each folder in the top two levels is listed by one task, then the paths are repartitioned
    evenly. A single listing cannot be parallelized, so a very large archive should spread its files
    across subfolders.
    """
    uri = Folder(spark, folder).uri()
    schema = pa.schema(
        {"path": pa.string(), "content": pa.binary(), "error": pa.string()}
    )

    def list_top_level(_: Batches) -> Batches:
        filesystem, root = _open(uri)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(root, allow_not_found=True)
        )
        yield from _batch_paths([info.path for info in file_infos])

    def list_files(batches: Batches) -> Batches:
        filesystem, _ = _open(uri)
        for batch in batches:
            listings = (
                _list_files(filesystem, entry) for entry in batch["entry"].to_pylist()
            )
            yield from _batch_paths(path for paths in listings for path in paths)

    def read_partition(batches: Batches) -> Batches:
        filesystem, root = _open(uri)
        files, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["entry"].to_pylist()):
            files.append({"path": path.removeprefix(f"{root}/")})
            try:
                with filesystem.open_input_stream(path, compression=None) as stream:
                    files[-1]["content"] = stream.read()
                buffered_bytes += len(files[-1]["content"])
            except OSError as exc:
                files[-1]["error"] = _format_error(exc)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files, schema)
                files, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(files, schema)

    paths_df = spark.range(1, numPartitions=1)
    num_partitions = spark.sparkContext.defaultParallelism
    for step in (list_top_level, list_files):
        paths_df = paths_df.mapInArrow(step, "entry string").repartition(num_partitions)
    return paths_df.mapInArrow(read_partition, FILES_SCHEMA)


def strict_utf8(content: bytes) -> str:
    """Extract plain text by decoding `content` as UTF-8, raising on invalid byte sequences."""
    return content.decode()


def extract_text(content: ColumnOrName, extractor: Extractor | None = None) -> Column:
    """Extract a document's text as `struct<text, error>`, decoding it as UTF-8 by default.

    If `extractor` raises, only that document fails and the exception is recorded in its `error`.
    """
    if extractor is None:
        return F.struct(
            decode_text(content).alias("text"), F.expr("string(NULL) AS error")
        )

    def try_extract(document: bytes | None) -> tuple[str | None, str | None]:
        try:
            return None if document is None else extractor(document), None
        except Exception as exc:
            return None, _format_error(exc)

    return map_documents(try_extract, content, "struct<text: string, error: string>")
