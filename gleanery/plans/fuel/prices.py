"""Read, filter and deduplicate the long-format price table, which has no primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import finite_or_null
from gleanery.sources.tables import read_table
from gleanery.workspace import repartition_by_key

# The fuel products, price types and frequencies for which reports are published.
PRODUCTS = ("Unleaded", "Midgrade", "Premium", "Diesel")
REPORTS = RETAIL, RETAIL_EX_TAX, WHOLESALE = ("Retail", "Retail excl tax", "Wholesale")
FREQUENCIES = DAILY, WEEKLY, MONTHLY = ("Daily", "Weekly", "Monthly")

REPORT_METADATA_COLUMNS = ("report_year", "product", "report", "frequency", "url")
PRICE_COLUMNS = ("site_id", "region", "price_date", "price", *REPORT_METADATA_COLUMNS)
# A scraped row can only duplicate stored rows from the same report.
REPORT_SCOPE = ("report_year", "site_id", "url")
MARKET_KEY = ("site_id", "region", "product")
SERIES_KEY = (*MARKET_KEY, "report", "frequency")
SERIES_DAY_KEY = (*SERIES_KEY, "price_date")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history, replacing NaN and infinite prices with null."""
    return read_table(spark, data_dir, "fuel_history").withColumn(
        "price", finite_or_null("price")
    )


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return the rows with a non-null region, date and price."""
    return prices.filter(
        "region IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL"
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the maximum price per series and date, since revisions are stored alongside old values.

    The result is partitioned by market and report, so regrouping on those keys needs no shuffle.
    The date range limits the number of rows per series, which keeps partition sizes bounded.
    """
    partitioned = repartition_by_key(
        filter_valid_prices(prices).select(*SERIES_DAY_KEY, "price"),
        [*MARKET_KEY, "report"],
    )
    return partitioned.groupBy(*SERIES_DAY_KEY).agg(F.max("price").alias("price"))
