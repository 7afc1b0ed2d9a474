"""Streaming updates to fuel price tables from scraped batches and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.incremental import keep_earliest_arrivals, find_new_rows
from gleanery.plans.fuel.batches import typed
from gleanery.plans.fuel.prices import PRICE_COLUMNS, REPORT_SCOPE
from gleanery.plans.fuel.reports import extract_price_rows, read_reports
from gleanery.plans.runs import JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.tables import FUEL_PRICES_SCHEMA, read_table
from gleanery.stores import KeyedStore, ParquetStore, RunLog
from gleanery.streaming.runner import process_available, read_landing_stream
from gleanery.workspace import cached, repartition_wide_rows

BATCH_PRICES_SCHEMA = f"batch_id bigint, {FUEL_PRICES_SCHEMA}"
OBSERVED_PRICES_SCHEMA = f"{FUEL_PRICES_SCHEMA}, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, n_fetches bigint"
REJECTS_SCHEMA = "fetch_id bigint, site_id bigint, url string, reason string"


def open_batch_price_store(
    spark: SparkSession, path: str, history: DataFrame
) -> ParquetStore:
    """Open a writable clone of the price history that tracks the `batch_id` of each added row."""
    return ParquetStore(
        spark, path, BATCH_PRICES_SCHEMA, history.withColumn("batch_id", F.lit(None))
    )


def ingest_price_batches(
    batches: DataFrame, store: ParquetStore, checkpoint: str, log: RunLog
) -> None:
    """Append scraped rows, deduplicated against the store and earlier batches.

    Micro-batches must arrive in `batch_id` order and must not split a scraped batch.
    """

    def append_new_rows(micro_batch: DataFrame, tag: str) -> None:
        existing_df = store.read().select(*PRICE_COLUMNS)
        incoming_df = typed(micro_batch).select("batch_id", *PRICE_COLUMNS)
        with cached(find_new_rows(incoming_df, existing_df, REPORT_SCOPE)) as new_df:
            rows_added = store.append(
                keep_earliest_arrivals(new_df, PRICE_COLUMNS, ["batch_id"]), tag
            )
        log.record("delivery", delivery=tag, rows_added=rows_added)

    process_available(batches, checkpoint, append_new_rows)


def _merge_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*PRICE_COLUMNS).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("n_fetches").alias("n_fetches"),
    )


def open_observed_price_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open the store of distinct price rows, with first/last seen timestamps and fetch counts."""
    return KeyedStore(
        spark,
        path,
        OBSERVED_PRICES_SCHEMA,
        _merge_observations,
        partition="report_year",
        together=REPORT_SCOPE,
    )


def ingest_fuel_reports(
    fetches: DataFrame, store: KeyedStore, rejects: ParquetStore, checkpoint: str
) -> None:
    """Parse reports as they land, in any order, keeping every price row ever published."""

    def merge_reports(micro_batch: DataFrame, tag: str) -> None:
        with cached(read_reports(fetch_log.filter_successful(micro_batch))) as reports:
            rejects.append(fetch_log.rejects(reports), tag)
            n_cells = (
                reports.agg(F.sum(F.array_size(F.flatten("grid")))).first()[0] or 0
            )
            # Grids are much smaller than their exploded rows, and duplicates share a report, so
            # repartitioning the grids avoids a shuffle in both `distinct` and the merge aggregation.
            prices = extract_price_rows(
                repartition_wide_rows(reports, REPORT_SCOPE, n_cells)
            ).distinct()
            audit_exprs = [
                "fetched_at AS first_seen_at",
                "fetched_at AS last_seen_at",
                "1 AS n_fetches",
            ]
            store.merge(prices.selectExpr("*", *audit_exprs), tag)

    process_available(fetches, checkpoint, merge_reports)


def stream_new_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Append new rows from landed batches to a clone of the history; return all rows added so far."""
    outputs = JobOutputs(spark, out_dir)
    history = read_table(spark, history_dir or data_dir, "fuel_history")
    store = open_batch_price_store(spark, outputs.path("streamed_fuel_prices"), history)
    checkpoint = outputs.checkpoint("streamed_fuel_prices")
    batches = read_landing_stream(spark, data_dir, "fuel_batches", checkpoint)
    ingest_price_batches(batches, store, checkpoint, outputs.log)
    return store.read_written()


def stream_fuel_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse newly landed fuel reports, and return all price rows with first/last seen timestamps."""
    outputs = JobOutputs(spark, out_dir)
    store = open_observed_price_store(spark, outputs.path("seen_fuel_prices"))
    rejects = outputs.parquet("unreadable_fuel_reports", REJECTS_SCHEMA)
    checkpoint = outputs.checkpoint("seen_fuel_prices")
    fetches = read_landing_stream(spark, data_dir, "fuel_reports", checkpoint)
    ingest_fuel_reports(fetches, store, rejects, checkpoint)
    return store.read()
