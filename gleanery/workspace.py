"""Utilities for materializing and caching intermediate results and for sizing partitions.

Materialized results are written under `spark.checkpoint.dir`, which all executors share, so they
survive executor loss.
"""

import tempfile
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.folder import Folder, ManagedDirectory
from gleanery.session import is_local, settings

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_CONF_KEY = "spark.gleanery.maxGroupRows"
MAX_STEP_TASKS_CONF_KEY = "spark.gleanery.maxStepTasks"
DEFAULT_MAX_GROUP_ROWS = 200_000
SMALL_INPUT_BYTES_PER_CORE = 128 * 1024 * 1024
ROWS_PER_TASK = 500_000
# When sizing partitions, a row with long text, such as an address, counts as this many rows.
WIDE_ROW_WEIGHT = 4
COUNT_PATIENCE_SECONDS = 10
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Tables materialized so far by the innermost running `stepwise` operator.
_materialized_steps: ContextVar[list[tuple[DataFrame, ManagedDirectory]]] = ContextVar(
    "steps"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    scratch_dir = ManagedDirectory(Folder(spark, get_checkpoint_dir(spark)), label)
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table in the checkpoint directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics, so that only small
    results are broadcast. The table is cleaned up by the enclosing `stepwise` operator, if any, or
    on application exit. If `MAX_STEP_TASKS_CONF_KEY` is set, it caps the number of write tasks
    regardless of the partition count.
    """
    spark = rows.sparkSession
    step_dir = ManagedDirectory(Folder(spark, get_checkpoint_dir(spark)), "step")
    max_tasks = spark.conf.get(MAX_STEP_TASKS_CONF_KEY, None)
    (rows.coalesce(int(max_tasks)) if max_tasks else rows).write.parquet(step_dir.path)
    step_dir.remove_at_exit()
    table = spark.read.schema(rows.schema).parquet(step_dir.path)
    _materialized_steps.get([]).append((table, step_dir))
    return table


def stepwise(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate files."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        steps, result = [], None
        context = copy_context()
        context.run(_materialized_steps.set, steps)
        try:
            with settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
                result = context.run(operator, rows, *args, **kwargs)
                return (
                    result
                    if any(result is table for table, _ in steps)
                    else materialize(result)
                )
        finally:
            for table, step_dir in steps:
                if table is result:
                    _materialized_steps.get([]).append((table, step_dir))
                else:
                    step_dir.remove()

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a `with` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scanned_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block so that the input files are scanned only once.

    Uses `DISK_ONLY` to leave executor memory free for tasks regardless of input size. DataFrames
    without input files, such as cached ones, are yielded unchanged.
    """
    if not rows.inputFiles():
        yield rows
        return
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_observed_metrics(observation: Observation) -> tuple | None:
    """Return the metrics observed during an action, or None if they are empty or time out.

    Spark reports them through a listener event that a busy cluster may drop, and collects none if
    the optimizer prunes the observed part of the plan.
    """
    deadline = time.monotonic() + COUNT_PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return (
                tuple(observation.get.values())
                if observation._jo.getRow().length()
                else None
            )
        time.sleep(0.005)
    return None


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize `rows` and return the table with global aggregates computed during the write."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(f"figure_{i}") for i, aggregate in enumerate(aggregates)
    ]
    table = materialize(rows.observe(observation, *metric_exprs))
    return table, _get_observed_metrics(observation) or tuple(
        table.agg(*metric_exprs).first()
    )


class RowCounter:
    """Counts `rows` during another action to avoid recomputing them for a separate count."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("rows"))

    def total(self, fallback: Callable[[], int]) -> int:
        """Return the observed row count, or call `fallback` if Spark does not report it."""
        metrics = _get_observed_metrics(self._observation)
        return metrics[0] if metrics else fallback()


def repartition_small_input(
    rows: DataFrame, bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as parsing.

    Spark sizes tasks by bytes and cannot split a row group, so it may assign all documents to a
    few tasks. Inputs with at least `bytes_per_core` per core are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )
    return rows.repartition(n_cores) if input_bytes < n_cores * bytes_per_core else rows


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by `keys` before an aggregation, targeting `ROWS_PER_TASK` rows per partition.

    A high-cardinality aggregation holds all of a task's rows in memory, while Spark sizes tasks by
    compressed bytes. Aggregations whose grouping columns include `keys` need no further shuffle.
    The input is counted unless `n_rows` provides its effective row count.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = -(-(rows.count() if n_rows is None else n_rows) // ROWS_PER_TASK)
    return rows.repartition(max(n_cores, n_partitions), *keys)


def repartition_wide_rows(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Apply `repartition_by_key` with smaller partitions, for rows that contain long text.

    Up to the bypass merge threshold, Spark streams shuffle output to disk; above it, map tasks
    buffer rows in memory. Row width alone never pushes the partition count past that threshold.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    conf = rows.sparkSession.sparkContext.getConf()
    bypass_limit = (
        int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")) * ROWS_PER_TASK
    )
    n_weighted = n_rows * WIDE_ROW_WEIGHT
    return repartition_by_key(
        rows,
        keys,
        n_weighted if n_rows > bypass_limit else min(n_weighted, bypass_limit),
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF_KEY, str(DEFAULT_MAX_GROUP_ROWS)))
