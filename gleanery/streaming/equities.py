"""Weekly OHLCV bars from a stream of daily quotes with duplicates and late corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.dates import week_start
from gleanery.functions.numbers import finite_or_null
from gleanery.plans.equities import PRECEDENCE, PRICES, SHARE
from gleanery.plans.runs import JobOutputs
from gleanery.stores import KeyedStore
from gleanery.streaming.runner import process_available, read_landing_stream

DAYS_PER_WEEK = 7
QUOTE_TYPE = (
    "struct<received_at: timestamp_ntz, close_price: double, adj_close: double, "
    "open_price: double, high_price: double, low_price: double, volume: bigint>"
)
# `days` stores the latest quote for each day of the week so that the bar can be recomputed.
BARS_SCHEMA = (
    "site_id bigint, ticker string, week_start date, n_days int, open_price double, "
    f"high_price double, low_price double, close_price double, volume bigint, days array<{QUOTE_TYPE}>"
)


def open_bar_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open the weekly bar store, where merges keep the latest quote for each day."""
    return KeyedStore(
        spark, path, BARS_SCHEMA, _merge_bars, partition="year(week_start)"
    )


def read_bars(store: KeyedStore) -> DataFrame:
    """Return the bars for weeks in which at least one day's latest quote has a closing price."""
    return store.read().filter("n_days > 0").drop("days")


def _compute_weekly_bars(weekly_quotes: DataFrame) -> DataFrame:
    quotes_with_close = F.filter("days", lambda quote: quote["close_price"].isNotNull())
    return weekly_quotes.withColumn("closed", quotes_with_close).selectExpr(
        *SHARE,
        "week_start",
        "size(closed) AS n_days",
        "try_element_at(closed, 1).open_price AS open_price",
        "array_max(closed.high_price) AS high_price",
        "array_min(closed.low_price) AS low_price",
        "try_element_at(closed, -1).close_price AS close_price",
        "aggregate(closed.volume, bigint(NULL), (a, b) -> coalesce(a + b, a, b)) AS volume",
        "days",
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    latest_quotes = F.array(
        *[F.max(F.get("days", day)) for day in range(DAYS_PER_WEEK)]
    )
    return _compute_weekly_bars(
        bars.groupBy(*SHARE, "week_start").agg(latest_quotes.alias("days"))
    )


def weekly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate `quotes` into one bar per share and week, retaining each day's latest quote."""
    quote = F.struct(
        *[
            finite_or_null(name).alias(name) if name in PRICES else name
            for name in PRECEDENCE
        ]
    )
    weekday = F.weekday("quote_date")
    latest_quotes = [
        F.max(F.when(weekday == day, quote)) for day in range(DAYS_PER_WEEK)
    ]
    quotes_by_week = quotes.groupBy(
        *SHARE, week_start("quote_date").alias("week_start")
    )
    return _compute_weekly_bars(
        quotes_by_week.agg(F.array(*latest_quotes).alias("days"))
    )


def ingest_quotes(quotes: DataFrame, store: KeyedStore, checkpoint: str) -> None:
    """Upsert the bars affected by each micro-batch. Late corrections are always applied."""
    process_available(
        quotes, checkpoint, lambda df, tag: store.merge(weekly_bars(df), tag)
    )


def stream_weekly_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each share's weekly price bars with newly landed quotes."""
    outputs = JobOutputs(spark, out_dir)
    store = open_bar_store(spark, outputs.path("weekly_bars"))
    checkpoint = outputs.checkpoint("weekly_bars")
    ingest_quotes(
        read_landing_stream(spark, data_dir, "equity_quotes", checkpoint),
        store,
        checkpoint,
    )
    return read_bars(store)
