"""Fuel price analysis: taxes, margins, rankings, crude spreads and geocoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import calendars
from gleanery.functions.strings import trim
from gleanery.operators.joins import join_on
from gleanery.operators.ordered import compute_exact_medians, compute_value_ranks
from gleanery.operators.rows import latest_per_key
from gleanery.plans import bulletins, places
from gleanery.plans.fuel import prices
from gleanery.plans.fuel.prices import (
    MARKET_KEY,
    SERIES_KEY,
    deduplicate_prices,
    read_history,
)
from gleanery.plans.runs import JobOutputs
from gleanery.workspace import materialize

PEER_GROUP_KEY = ("region", "product", "report")
LITRES_PER_BARREL = 158.987
BENCHMARK_LABEL = "Benchmark Crude"
BENCHMARK_DAYS_VALID = 7
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1000  # The relative rank error is at most 1 / QUANTILE_ACCURACY.


def pivot_price_types(history: DataFrame) -> DataFrame:
    """Pivot the three price types per market, frequency and date, and add `tax` and `margin`."""
    report_by_column = dict(
        zip(("retail", "retail_ex_tax", "wholesale"), prices.REPORTS)
    )
    max_price_aggs = [
        F.max(F.when(F.col("report") == report, F.col("price"))).alias(name)
        for name, report in report_by_column.items()
    ]
    return (
        prices.filter_valid_prices(history)
        .filter(F.col("report").isin(*prices.REPORTS))
        .groupBy(*MARKET_KEY, "frequency", "price_date")
        .agg(*max_price_aggs)
        .selectExpr(
            "*", "retail - retail_ex_tax AS tax", "retail_ex_tax - wholesale AS margin"
        )
    )


def rank_latest_prices(history: DataFrame) -> DataFrame:
    """Rank each series' latest price by the number of lower historical prices in its peer group."""
    deduplicated = deduplicate_prices(history)
    latest = latest_per_key(deduplicated, SERIES_KEY, ["price_date", "price"])
    ranks = compute_value_ranks(deduplicated, PEER_GROUP_KEY, ["price"])
    return join_on(latest, ranks, [*PEER_GROUP_KEY, "price"]).selectExpr(
        *latest.columns,
        "n_rows AS n_peers",
        "n_lower AS n_cheaper",
        "n_lower / n_rows AS share_cheaper",
    )


def compute_crude_spread(history: DataFrame, bulletin_rows: DataFrame) -> DataFrame:
    """Subtract the latest crude benchmark, at most a week old, from each daily wholesale price."""
    quotes = bulletin_rows.filter(F.col("label") == BENCHMARK_LABEL).dropna(
        subset="bulletin_date"
    )
    valid_dates = calendars.days(
        "bulletin_date", F.date_add("bulletin_date", BENCHMARK_DAYS_VALID)
    )
    benchmarks = compute_exact_medians(quotes, ["bulletin_date"], "price").select(
        F.explode(valid_dates).alias("price_date"),
        F.col("bulletin_date").alias("benchmark_date"),
        (F.col("median") * 100 / LITRES_PER_BARREL).alias("crude_per_litre"),
    )
    # One row per day is small enough to broadcast at any scale and makes the as-of join an equi-join.
    daily_benchmarks = F.broadcast(
        latest_per_key(benchmarks, ["price_date"], ["benchmark_date"])
    )
    is_daily_wholesale = (history.report == prices.WHOLESALE) & (
        history.frequency == prices.DAILY
    )
    wholesale = deduplicate_prices(history.filter(is_daily_wholesale)).selectExpr(
        *MARKET_KEY, "price_date", "price AS wholesale"
    )
    joined = join_on(wholesale, daily_benchmarks, ["price_date"], "left")
    return joined.selectExpr("*", "wholesale - crude_per_litre AS spread")


def geocode_regions(history: DataFrame, place_rows: DataFrame) -> DataFrame:
    """Return each site's regions with `priority`, `latitude` and `longitude`, null if unmatched.

    Regions are matched to places by name, preferring the same site and then the best priority.
    """
    candidates = place_rows.dropna(subset=["name", "latitude", "longitude"]).select(
        "site_id",
        F.lower(trim("name")).alias("name"),
        F.struct("priority", "site_id", "latitude", "longitude").alias("place"),
    )
    site_lookup = candidates.groupBy("site_id", "name").agg(F.min("place").alias("own"))
    global_lookup = site_lookup.groupBy("name").agg(F.min("own").alias("anywhere"))
    regions = (
        history.select("site_id", "region").filter("region IS NOT NULL").distinct()
    )
    return (
        regions.withColumn("name", F.lower(trim("region")))
        .transform(join_on, site_lookup, ["site_id", "name"], "left")
        .transform(join_on, global_lookup, ["name"], "left")
        .withColumn("place", F.coalesce("own", "anywhere"))
        .select(
            "site_id", "region", "place.priority", "place.latitude", "place.longitude"
        )
    )


def fuel_tax_and_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail, pre-tax and wholesale prices as columns, with tax and margin per litre."""
    return pivot_price_types(read_history(spark, data_dir))


def fuel_latest_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' latest price against all prices for its region, product and report."""
    return rank_latest_prices(read_history(spark, data_dir))


def fuel_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per region, product and report using bounded-size sketches."""
    percentiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_history(spark, data_dir)
        .filter("region IS NOT NULL AND price IS NOT NULL")
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            F.count("*").alias("n"),
            *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def fuel_crude_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily wholesale price's spread over the bulletins' latest crude benchmark."""
    bulletin_rows = bulletins.daily_bulletin_load(spark, data_dir)
    return compute_crude_spread(read_history(spark, data_dir), bulletin_rows)


def fuel_prices_geocoded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every stored price with the coordinates of its region, and log unmatched regions."""
    outputs = JobOutputs(spark, out_dir)
    history = read_history(spark, data_dir)
    regions = materialize(geocode_regions(history, places.read_places(spark, data_dir)))
    unmatched_regions = regions.filter("priority IS NULL").select("site_id", "region")
    outputs.log.write_list("unmatched_regions", unmatched_regions)
    geocoded_prices = join_on(history, regions, ["site_id", "region"], "left")
    return outputs.publish("geocoded_fuel_prices", geocoded_prices)
