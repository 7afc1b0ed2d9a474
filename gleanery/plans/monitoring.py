"""Scraper monitoring: requests to retry, source freshness and schema drift."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators import grids
from gleanery.operators.rows import union_sources
from gleanery.plans import futures, refineries
from gleanery.plans.runs import RUN_DATE
from gleanery.sources import fetch_log
from gleanery.sources.fetch_log import FETCH_ORDER_COLUMNS
from gleanery.sources.tables import FETCH_LOG_SCHEMAS, read_table

# Headers expected by each load job. A column missing from a futures page loads as nulls.
EXPECTED_HEADERS = {
    "futures_pages": ("Month", *futures.FIGURES.values()),
    "refinery_books": refineries.HEADERS,
}


def read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all fetch logs without response bodies; `failure` is null for successful fetches.

    A request parameter is null in rows from logs that do not have that column.
    """
    failure = fetch_log.request_failure_reason()
    logs = {name: read_table(spark, data_dir, name) for name in FETCH_LOG_SCHEMAS}
    attempts_by_source = {
        name: log.withColumn("failure", failure).drop("body")
        for name, log in logs.items()
    }
    landed_at = F.when(F.col("failure").isNull(), F.col("fetched_at"))
    return union_sources(attempts_by_source).withColumn("landed_at", landed_at)


def find_failing_requests(attempts: DataFrame) -> DataFrame:
    """Return requests whose latest attempt failed, with the time of their last success, if any."""
    key_columns = fetch_log.get_request_key_columns(
        attempts.drop("failure", "landed_at").columns
    )
    latest_attempt = F.max_by(
        F.struct("fetched_at", "http_status", "failure"), F.struct(*FETCH_ORDER_COLUMNS)
    )
    requests = attempts.groupBy(*key_columns).agg(
        F.count("failure").alias("n_failures"),
        latest_attempt.alias("last"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return requests.filter("last.failure IS NOT NULL").selectExpr(
        *key_columns,
        "n_failures",
        "last.fetched_at AS last_tried_at",
        "last.http_status AS last_http_status",
        "last.failure",
        "last_landed_at",
    )


def compute_freshness(attempts: DataFrame, run_date: date) -> DataFrame:
    """Compute success rate and days since the last success (null if none) per source and site."""
    return attempts.groupBy("source", "site_id").agg(
        F.count("*").alias("attempts"),
        (F.count("landed_at") / F.count("*")).alias("success_rate"),
        F.max("landed_at").alias("last_landed_at"),
        F.datediff(F.lit(run_date), F.max("landed_at")).alias("days_silent"),
    )


def summarise_layouts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each site's distinct `header` rows, when they were seen, and missing or extra columns."""

    def summarise_source(source: str) -> DataFrame:
        expected = F.lit(list(EXPECTED_HEADERS[source]))
        by_layout = tables[source].groupBy("site_id", "header")
        return by_layout.agg(
            F.array_except(expected, "header").alias("missing_headers"),
            F.array_except(F.array_compact("header"), expected).alias("extra_headers"),
            F.count("*").alias("n_fetches"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )

    return union_sources({source: summarise_source(source) for source in tables})


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retry list for each fetch log from the requests whose latest attempt failed.

    Some of them succeeded earlier; pass a `since` date to the retry to refetch those as well.
    """
    return find_failing_requests(read_attempts(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the success rate of each site's scrapers and the days since their last success."""
    attempts = fetch_log.filter_fetched_before(read_attempts(spark, data_dir), run_date)
    return compute_freshness(attempts, run_date)


def report_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts that publishers have used, to detect moved and dropped columns."""
    pages = futures.read_settlement_pages(read_table(spark, data_dir, "futures_pages"))
    workbooks = refineries.read_sheets(
        fetch_log.filter_successful(read_table(spark, data_dir, "refinery_books"))
    )
    parsed = {"futures_pages": pages, "refinery_books": workbooks}
    return summarise_layouts(
        {
            name: grids.split_header(fetch_log.filter_accepted(parsed[name]))
            for name in parsed
        }
    )
