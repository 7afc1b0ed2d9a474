"""Filter and deduplicate fetch logs, which record every request, even failed or repeated ones."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import urls
from gleanery.operators.rows import latest_per_key
from gleanery.workspace import materialize_with_metrics

FETCH_ORDER_COLUMNS = ("fetched_at", "fetch_id")
URL_KEY_COLUMNS = ("site_id", "url")
RESPONSE_COLUMNS = (*FETCH_ORDER_COLUMNS, "http_status", "body", "error")


def get_request_key_columns(columns: Sequence[str]) -> list[str]:
    """Return the log columns that identify a request: the URL key and the request parameters."""
    return [name for name in columns if name not in RESPONSE_COLUMNS]


def is_good() -> Column:
    """Return whether a request succeeded (status 200 with a body). The result is never null."""
    return F.expr("http_status <=> 200 AND body IS NOT NULL")


def request_failure_reason() -> Column:
    """Return the failure reason (`no_answer`, `http_error` or `no_body`), or null on success."""
    return F.expr("""CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status != 200 THEN 'http_error'
            WHEN body IS NULL THEN 'no_body'
        END""")


def filter_successful(log_df: DataFrame) -> DataFrame:
    return log_df.filter(is_good())


def filter_by_kind(log_df: DataFrame, kind: str) -> DataFrame:
    return log_df.filter(F.col("kind") == kind)


def _is_fetched_before(cutoff_date: date) -> Column:
    return F.col("fetched_at") < F.lit(cutoff_date).cast("timestamp_ntz")


def filter_fetched_before(log_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the fetches made before the start of `cutoff_date`."""
    return log_df.filter(_is_fetched_before(cutoff_date))


def filter_fetched_since(log_df: DataFrame, cutoff_date: date) -> DataFrame:
    return log_df.filter(~_is_fetched_before(cutoff_date))


def arrivals(log_df: DataFrame, run_dates: Sequence[date]) -> Iterator[DataFrame]:
    """Yield the incremental batch of fetches for each run date, then all remaining fetches."""
    for run_date in sorted(run_dates):
        yield filter_fetched_before(log_df, run_date)
        log_df = filter_fetched_since(log_df, run_date)
    yield log_df


def latest(log_df: DataFrame, per: Sequence[str] = URL_KEY_COLUMNS) -> DataFrame:
    """Return the latest fetch for each `per` key (site and URL by default), successful or not."""
    return latest_per_key(log_df, per, FETCH_ORDER_COLUMNS)


def current(log_df: DataFrame, per: Sequence[str] = URL_KEY_COLUMNS) -> DataFrame:
    """Return the latest successful fetch per key, with no fallback if it later fails to parse."""
    return latest(filter_successful(log_df), per)


def get_latest_success_or_failure(
    log_df: DataFrame, per: Sequence[str] = URL_KEY_COLUMNS
) -> DataFrame:
    """Like `current`, but a key that never succeeded gets its latest failure, with a null body."""
    flagged_df = log_df.withColumns(
        {"_good": is_good(), "body": F.when(is_good(), F.col("body"))}
    )
    return latest_per_key(flagged_df, per, ["_good", *FETCH_ORDER_COLUMNS]).drop(
        "_good"
    )


def get_latest_base_urls(log_df: DataFrame) -> DataFrame:
    """Return the scheme and host of each site's latest fetch as `base_url`."""
    latest_df = latest(
        log_df.select(*URL_KEY_COLUMNS, *FETCH_ORDER_COLUMNS), per=["site_id"]
    )
    return latest_df.select("site_id", urls.origin("url").alias("base_url"))


def select_fetches_by_id(log_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join the full log rows to `selected_df` on `fetch_id`, keeping the columns of both.

    Select fetches on a narrow projection first, then call this. IDs increase with arrival time, so
    a range filter lets the scan skip older bodies. They are also unique, so the join has no skew.
    """
    selected_df, (min_id, max_id) = materialize_with_metrics(
        selected_df, F.min("fetch_id"), F.max("fetch_id")
    )
    return log_df.filter(F.col("fetch_id").between(min_id, max_id)).join(
        selected_df, "fetch_id"
    )


def get_failed_requests(log_df: DataFrame) -> DataFrame:
    """Return the failed requests with the same schema as `rejects`."""
    return rejects(log_df.withColumn("reason", request_failure_reason()))


def rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the fetches with a rejection `reason`, in the rejects schema shared by all jobs."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "fetch_id", *URL_KEY_COLUMNS, "reason"
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the fetches with no rejection `reason`."""
    return parsed_df.filter("reason IS NULL").drop("reason")
