"""Helpers for streaming from a landing directory and processing each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanery.folder import Folder
from gleanery.session import settings
from gleanery.sources.tables import SCHEMAS, table_path
from gleanery.stores.files import ParquetStore, is_store_path

# Set by Spark for each micro-batch; the ID is stable across restarts from the same checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


def _committed_loads_glob(store: ParquetStore, marker_dir: Folder) -> str:
    """Build a glob of committed loads, excluding later compactions to avoid duplicate rows.

    The stream starts at the oldest load that is live on its first run, as recorded in `marker_dir`.
    """
    if not marker_dir.names():
        marker_dir.create_file(str(store.first_live_number()))
    load_names = store.arrivals(int(marker_dir.names()[0]))
    return f"{store.folder.path}/{{{','.join(load_names) or 'none'}}}"


def read_landing_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    checkpoint: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Read a table in `data_dir` as a file stream for the job that uses `checkpoint`.

    For a store, only committed writes are read. For a plain directory, every Parquet file is
    read, so those files must never be rewritten.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    if is_store_path(spark, path := table_path(data_dir, table)):
        marker_dir = Folder(spark, checkpoint) / "first_loads" / table
        return reader.parquet(
            _committed_loads_glob(ParquetStore(spark, path, SCHEMAS[table]), marker_dir)
        )
    # Use a glob so that the table can also be a single file or not exist yet.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def process_available(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Resume from `checkpoint`, call `handler(df, tag)` for each available micro-batch, then stop.

    After a crash, Spark replays the unfinished micro-batch with the same tag. Stores skip writes
    whose tag is already committed, so each micro-batch takes effect exactly once.

    Each state store partition writes files in every micro-batch, so use a low `state_partitions`
    for streams whose state is known to be small.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        handler(df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with settings(stream.sparkSession, conf_overrides):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(checkpoint)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
