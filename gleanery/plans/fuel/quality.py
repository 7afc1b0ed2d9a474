"""Data quality checks for the price history: profiling, reconciliation, gaps and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on
from gleanery.operators.ordered import compute_exact_medians
from gleanery.operators.series import find_weekday_gaps
from gleanery.plans.fuel.prices import (
    DAILY,
    MARKET_KEY,
    MONTHLY,
    PRICE_COLUMNS,
    SERIES_DAY_KEY,
    WEEKLY,
    deduplicate_prices,
    read_history,
    filter_valid_prices,
)
from gleanery.workspace import materialize

MIN_PEERS = 5
OUTLIER_FACTOR = 2
SKETCH_BITS = 14  # 2^14 registers, for a standard error of 0.8 percent.
SKETCH_MERGE_BUCKETS = 256


def reconcile_months(prices: DataFrame) -> DataFrame:
    """Compare each monthly price with the means of that month's daily and weekly prices."""

    def price_for_frequency(frequency: str) -> Column:
        return F.when(F.col("frequency") == frequency, F.col("price"))

    # There is at most one monthly observation per date, which bounds the size of the collected list.
    monthly_record = F.struct("price_date", F.col("price").alias("monthly_price"))
    frequency_aggs = {
        "n_daily": F.count(price_for_frequency(DAILY)),
        "daily_mean": F.avg(price_for_frequency(DAILY)),
        "n_weekly": F.count(price_for_frequency(WEEKLY)),
        "weekly_mean": F.avg(price_for_frequency(WEEKLY)),
    }
    monthly_stats = prices.groupBy(
        *MARKET_KEY, "report", F.trunc("price_date", "month")
    ).agg(
        F.collect_list(F.when(F.col("frequency") == MONTHLY, monthly_record)).alias(
            "published"
        ),
        *(expr.alias(name) for name, expr in frequency_aggs.items()),
    )
    comparison = monthly_stats.select(
        *MARKET_KEY, "report", F.inline("published"), *frequency_aggs
    )
    reference_mean = F.coalesce("daily_mean", "weekly_mean")
    return comparison.withColumn("ratio", F.try_divide("monthly_price", reference_mean))


def find_outliers(history: DataFrame) -> DataFrame:
    """Find prices far from the cross-site median for their region, product, report and month.

    The median lies between the minimum and maximum, so only groups with a wide price range can
    contain an outlier. Filtering to these few groups first avoids sorting the rest.
    """
    peer_group_key = ["region", "product", "report", "month"]
    month = F.trunc("price_date", "month")
    valid_prices = filter_valid_prices(history).withColumn("month", month)
    has_wide_range = F.max("price") > F.min("price") * OUTLIER_FACTOR
    candidate_groups = materialize(
        valid_prices.groupBy(*peer_group_key)
        .agg(has_wide_range.alias("is_wide"))
        .filter("is_wide")
    )
    candidates = deduplicate_prices(
        join_on(valid_prices, candidate_groups, peer_group_key, "left_semi")
    )
    candidates = materialize(candidates.withColumn("month", month))
    medians = compute_exact_medians(candidates, peer_group_key, "price").filter(
        F.col("n_rows") >= MIN_PEERS
    )
    return (
        join_on(candidates, medians, peer_group_key)
        .filter(
            f"price > median * {OUTLIER_FACTOR} OR price < median / {OUTLIER_FACTOR}"
        )
        .selectExpr(
            *SERIES_DAY_KEY, "price", "median AS median_price", "n_rows AS n_peers"
        )
    )


def build_report_inventory(history: DataFrame) -> DataFrame:
    """Compute each report's row counts and date range, aggregating in stages to reduce the data."""
    distinct_rows = history.groupBy(*PRICE_COLUMNS).agg(F.count("*").alias("copies"))
    return distinct_rows.groupBy("site_id", "url").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count_distinct("region").alias("n_regions"),
        F.expr("sum(if(price IS NULL, copies, 0))").alias("n_missing_prices"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )


def estimate_distinct_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct reports, regions and price points per year and overall (null year).

    The input is scanned once. HyperLogLog sketches are merged by bucket, by year and then overall,
    so that no single task receives a sketch from every other task.
    """
    columns_by_metric = {
        "n_urls": ["url"],
        "n_regions": ["region"],
        "n_points": SERIES_DAY_KEY,
    }

    def build_sketch(columns: list[str]) -> Column:
        all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), SKETCH_BITS)

    bucket = F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_BUCKETS))
    bucket_sketches = (
        history.withColumn("lane", bucket)
        .groupBy("report_year", "lane")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                build_sketch(columns).alias(name)
                for name, columns in columns_by_metric.items()
            ],
        )
    )
    merge_aggs = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *[F.hll_union_agg(name).alias(name) for name in columns_by_metric],
    ]
    yearly = bucket_sketches.groupBy("report_year").agg(*merge_aggs)
    overall = yearly.agg(*merge_aggs)
    return yearly.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns_by_metric}
    )


def fuel_monthly_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published monthly price against that month's daily and weekly prices."""
    return reconcile_months(deduplicate_prices(read_history(spark, data_dir)))


def fuel_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing weekdays in each daily price series, to plan refetches."""
    daily = deduplicate_prices(
        read_history(spark, data_dir).filter(F.col("frequency") == DAILY)
    )
    return find_weekday_gaps(daily, [*MARKET_KEY, "report"], "price_date", "price")


def fuel_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data errors: prices over twice or under half their region's monthly median."""
    return find_outliers(read_history(spark, data_dir))


def stored_report_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored reports with row counts, to skip redundant requests and detect duplicate loads."""
    return build_report_inventory(read_history(spark, data_dir))


def store_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reports, regions and price points in the price history."""
    return estimate_distinct_counts(read_history(spark, data_dir))
