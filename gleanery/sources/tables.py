"""Schemas and a reader for the tables in a data directory, each stored as `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.stores.files import ParquetStore, is_store_path

FETCH_SCHEMA = "fetch_id bigint, site_id bigint, url string, fetched_at timestamp_ntz, http_status int"
FUEL_REPORT_SCHEMA = "report_year int, product string, report string, frequency string"
FUEL_PRICES_SCHEMA = f"site_id bigint, region string, price_date date, price double, {FUEL_REPORT_SCHEMA}, url string"

# One row per request: the site, URL and fetch time, the request parameters, and the response.
FETCH_LOG_SCHEMAS = {
    "fuel_reports": f"{FETCH_SCHEMA}, {FUEL_REPORT_SCHEMA}, body binary",
    "futures_pages": f"{FETCH_SCHEMA}, contract string, trade_label string, body string",
    "bulletin_pages": f"{FETCH_SCHEMA}, body string",
    "export_pages": (
        f"{FETCH_SCHEMA}, report string, product string, from_value string, to_value string, body string"
    ),
    "csv_files": f"{FETCH_SCHEMA}, kind string, file_name string, body string",
    "refinery_books": f"{FETCH_SCHEMA}, body binary",
    "api_responses": f"{FETCH_SCHEMA}, kind string, body string",
    "listing_pages": f"{FETCH_SCHEMA}, kind string, body string",
    "filings": f"{FETCH_SCHEMA}, kind string, body binary",
}
# Logs in which a URL identifies one document. In the other two, form parameters select it.
URL_KEYED_LOGS = tuple(
    name for name in FETCH_LOG_SCHEMAS if name not in ("futures_pages", "export_pages")
)

SCHEMAS = {
    **FETCH_LOG_SCHEMAS,
    # Fetch log for the files linked from directory listings.
    "report_files": f"{FETCH_SCHEMA}, body string",
    "fuel_history": FUEL_PRICES_SCHEMA,
    "fuel_batches": (
        "batch_id bigint, site_id bigint, scraped_at timestamp_ntz, region string, "
        f"date_text string, price_text string, {FUEL_REPORT_SCHEMA}, url string"
    ),
    "equity_quotes": (
        "site_id bigint, ticker string, quote_date date, open_price double, high_price double, "
        "low_price double, close_price double, adj_close double, volume bigint, "
        "received_at timestamp_ntz"
    ),
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table (plain Parquet or a `ParquetStore`) from `data_dir` with its declared schema."""
    path = table_path(data_dir, name)
    if is_store_path(spark, path):
        return ParquetStore(spark, path, SCHEMAS[name]).read()
    return spark.read.schema(SCHEMAS[name]).parquet(path)
