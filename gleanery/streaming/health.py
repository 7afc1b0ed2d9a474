"""Scraper success rates over a seven-day sliding window."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.rows import union_sources
from gleanery.plans.runs import JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.tables import FETCH_LOG_SCHEMAS
from gleanery.stores import Store
from gleanery.streaming.runner import process_available, read_landing_stream

STATE_PARTITIONS = 4
HEALTH_SCHEMA = (
    "source string, window_start date, attempts bigint, successes bigint, no_answers bigint, "
    "success_rate double"
)


def compute_weekly_health(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count attempts and successes per source over seven-day windows starting at each midnight."""
    columns = ["fetched_at", "http_status", fetch_log.is_good().alias("is_good")]
    fetches = union_sources({name: log.select(*columns) for name, log in logs.items()})
    window_counts = fetches.groupBy(
        "source", F.window("fetched_at", "7 days", "1 day")
    ).agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(is_good) AS successes"),
        F.expr("count_if(http_status IS NULL) AS no_answers"),
    )
    return window_counts.selectExpr(
        "source",
        "date(window.start) AS window_start",
        "attempts",
        "successes",
        "no_answers",
        "successes / attempts AS success_rate",
    )


def update_health_table(
    logs: Mapping[str, DataFrame], store: Store, checkpoint: str
) -> None:
    """Update the health metrics in `store` from streams of fetch logs.

    State is one row per source and calendar day regardless of volume, so no watermark is needed
    and late fetches are always counted.
    """
    process_available(
        compute_weekly_health(logs),
        checkpoint,
        lambda health_df, _: store.replace(health_df),
        output_mode="complete",
        state_partitions=STATE_PARTITIONS,
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each scraper's sliding-window metrics with new fetches, and return all windows."""
    outputs = JobOutputs(spark, out_dir)
    store = outputs.parquet("fetch_health", HEALTH_SCHEMA)
    checkpoint = outputs.checkpoint("fetch_health")
    logs = {
        name: read_landing_stream(spark, data_dir, name, checkpoint)
        for name in FETCH_LOG_SCHEMAS
    }
    update_health_table(logs, store, checkpoint)
    return store.read()
