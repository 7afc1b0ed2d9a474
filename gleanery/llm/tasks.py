"""Helpers for applying vectorized functions to a text column in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.functions.columns import quoted
from gleanery.llm.arrays import text_bytes
from gleanery.workspace import repartition_small_input

T = TypeVar("T")
SLICE_BYTES = 1 << 20
SMALL_CORPUS_BYTES_PER_CORE = 8 << 20
SUM_FAN_IN = 64
SUM_BLOCK = 1 << 16


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ID and sanitized text columns, aliased to `id` and `text`."""
    return docs.select(
        quoted_col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small for its file splits to use all cores."""
    return repartition_small_input(docs, SMALL_CORPUS_BYTES_PER_CORE)


def broadcast_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for each worker process's copy."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        cache = broadcast.value
        if "pickled" in cache:
            cache["copy"] = pickle.loads(cache.pop("pickled"))
        return cache["copy"]

    return get_worker_copy


def slices(arrays: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split text arrays into slices of at most `max_bytes`. An oversized text gets its own slice."""
    for texts in arrays:
        offsets, start = text_bytes(texts)[1], 0
        while start < len(texts):
            max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            stop = max(start + 1, int(max_stop))
            yield texts[start:stop]
            start = stop


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def add_text_metrics(
    rows: DataFrame,
    texts: Column,
    measure: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `measure` to slices of `texts`, which must be non-null.

    Only the text column is sent to Python workers, and no shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_slice in slices(batches, slice_bytes):
            yield record_batch(measure(text_slice), arrow_schema).to_struct_array()

    # Marked nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    metrics_udf = F.arrow_udf(compute_metrics, result_type).asNondeterministic()
    temp_col = max([*rows.columns, *result_type.names], key=len) + "_"
    metrics_df = rows.withColumn(temp_col, metrics_udf(texts))
    fields = {name: quoted_col(temp_col)[name] for name in result_type.names}
    return metrics_df.withColumns(fields).drop(temp_col)


def map_text_partitions(
    docs: DataFrame,
    text_col: str,
    map_fn: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `map_fn` to each partition's text slices. It must yield batches as lists of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches):
        for columns in map_fn(slices((batch[0] for batch in batches), slice_bytes)):
            yield record_batch(columns, arrow_schema)

    return docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        map_partition, schema
    )


def tree_sum_vectors(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype,
    splits_per_task: int = 4,
) -> np.ndarray:
    """Sum the vectors of length `size` that `aggregate_fn` returns for each partition.

    Executors run a block-wise tree aggregation, so each holds at most a few megabytes regardless
    of the task count, and only the total is collected to the driver.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, rows.rdd.getNumPartitions() // splits_per_task)

    def aggregate_partition(batches):
        vector = aggregate_fn(batches).astype(dtype, copy=False)
        starts = range(0, size, SUM_BLOCK)
        blocks = [vector[start : start + SUM_BLOCK].tobytes() for start in starts]
        yield pa.record_batch({"start": list(starts), "block": blocks})

    def sum_blocks(group):
        blocks = group.sort_by("lane")["block"]
        total = sum(
            np.frombuffer(block.as_buffer(), dtype) for block in blocks
        ).tobytes()
        parent_id = group["lane"][0].as_py() // SUM_FAN_IN
        return pa.table(
            {"start": group["start"][:1], "block": [total], "lane": [parent_id]}
        )

    sums = rows.coalesce(num_tasks).mapInArrow(
        aggregate_partition, "start long, block binary"
    )
    sums = sums.withColumn("lane", F.spark_partition_id())
    while num_tasks > 1:
        num_tasks = -(-num_tasks // SUM_FAN_IN)
        groups = sums.withColumn("team", F.expr(f"lane DIV {SUM_FAN_IN}")).groupBy(
            "start", "team"
        )
        sums = groups.applyInArrow(sum_blocks, "start long, block binary, lane long")
    blocks = [row.block for row in sorted(sums.collect())]
    return np.frombuffer(b"".join(blocks), dtype) if blocks else np.zeros(size, dtype)
