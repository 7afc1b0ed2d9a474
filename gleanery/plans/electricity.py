"""Ingest hourly electricity reports, published as one folder per report with one CSV file per day.

The schema drifts over time, and a file may restate hourly values from earlier days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.functions.dates import ISO_DATE, to_date
from gleanery.functions.numbers import to_number
from gleanery.functions.strings import trim
from gleanery.operators import grids
from gleanery.operators.joins import join_on
from gleanery.operators.rows import compute_once, explode_numbered
from gleanery.plans.listings import ROOT_PATH, extract_download_links
from gleanery.plans.runs import JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.csv_text import csv_failure_reason, csv_grid
from gleanery.sources.fetch import DEFAULT_PAUSE, ReplaySource, Source, land
from gleanery.sources.fetch_log import URL_KEY_COLUMNS
from gleanery.sources.tables import read_table
from gleanery.stores import CsvTables
from gleanery.workspace import materialize, repartition_small_input

# The prefix of preamble lines, and the header names of the date and hour columns.
PREAMBLE_MARKER = "\\"
DATE, HOUR = "Date", "Hour"
HOURS = range(1, 25)

FOLDER_KEY = ("site_id", "folder")
SERIES_KEY = (*FOLDER_KEY, "measure")


def get_linked_files(listing_pages: DataFrame) -> DataFrame:
    """Return the distinct report file URLs linked from each site's listing pages."""
    return (
        extract_download_links(listing_pages)
        .selectExpr("site_id", "download_url AS url")
        .distinct()
    )


def read_report_files(fetches: DataFrame) -> DataFrame:
    """Parse `body` into `header` and `rows`, skipping the preamble. Set `reason` on failure."""

    def is_not_preamble(record: Column) -> Column:
        return ~F.get(record, 0).startswith(PREAMBLE_MARKER).eqNullSafe(True)

    files = compute_once(repartition_small_input(fetches), records=csv_grid("body"))
    header_pos = F.array_position(
        F.array_append(F.transform("records", is_not_preamble), True), True
    )
    files = compute_once(
        files, grid=F.slice("records", header_pos.cast("int"), F.array_size("records"))
    )
    read_error = F.coalesce(
        fetch_log.request_failure_reason(), csv_failure_reason("grid")
    )
    tables = grids.split_header(files.withColumn("reason", read_error))
    schema_error = F.when(~grids.has_columns([DATE, HOUR]), "missing_column")
    return tables.select(
        "fetch_id",
        *URL_KEY_COLUMNS,
        F.regexp_extract("url", f"{ROOT_PATH}([^/]*)", 1).alias("folder"),
        "header",
        "rows",
        F.coalesce("reason", schema_error).alias("reason"),
    )


def unpivot_report_files(files: DataFrame) -> DataFrame:
    """Unpivot accepted files to one row per field other than date and hour, keeping empty ones."""
    records = grids.select_by_header(
        fetch_log.filter_accepted(files), day=DATE, hour=HOUR
    )
    hour = to_number("hour")
    parsed_records = compute_once(
        records,
        report_date=to_date(trim("day"), ISO_DATE),
        report_hour=F.when(hour.isin(*HOURS), hour.cast("int")),
    )
    fields = explode_numbered(parsed_records, "header", "col_no", "measure")
    measures = fields.filter(
        ~F.col("col_no").isin(*map(grids.column_number, (DATE, HOUR)))
    )
    return measures.withColumn("field_text", F.get("cells", "col_no")).select(
        *FOLDER_KEY,
        "url",
        (F.col("row_no") + 1).alias("record_no"),
        "report_date",
        "report_hour",
        "measure",
        "field_text",
        to_number("field_text").alias("amount"),
    )


def get_folder_tables(outputs: JobOutputs) -> CsvTables:
    """Return the CSV store that holds one wide table per site and report folder."""
    return CsvTables(
        outputs.spark, outputs.path("reports"), "site_id bigint, folder string"
    )


def _with_lineage(files: DataFrame) -> DataFrame:
    """Prepend the source URL and record number to each record, and make column names unique."""

    def prepend_lineage(record: Column, index: Column) -> Column:
        return F.concat(F.array("url", (index + 1).cast("string")), record)

    header = grids.disambiguate_headers(F.concat(F.lit(["url", "record_no"]), "header"))
    return files.withColumns(
        {"header": header, "rows": F.transform("rows", prepend_lineage)}
    )


def download_reports(
    listing_pages: DataFrame,
    source: Source,
    outputs: JobOutputs,
    pause: float = DEFAULT_PAUSE,
) -> DataFrame:
    """Fetch linked files not yet landed, rebuild the folder tables and return unpivoted rows."""
    linked_files = materialize(get_linked_files(listing_pages))
    landing = outputs.landing("report_files")
    outputs.log.record("fetch", requests=land(linked_files, source, landing, pause))
    responses = join_on(landing.read(), linked_files, URL_KEY_COLUMNS, "left_semi")
    files = materialize(
        read_report_files(fetch_log.get_latest_success_or_failure(responses))
    )
    outputs.log.write_list("rejects", fetch_log.rejects(files))
    get_folder_tables(outputs).combine(_with_lineage(fetch_log.filter_accepted(files)))
    return unpivot_report_files(files)


def compute_daily_peaks(fields: DataFrame) -> DataFrame:
    """Compute daily statistics per measure, keeping the last file's reading for duplicate hours.

    A series has one row per day, so the window that looks up the previous day's last hour has
    bounded partitions.
    """
    valid_fields = fields.dropna(
        subset=["measure", "report_date", "report_hour", "amount"]
    )
    reading = F.struct("url", "record_no", "amount")
    hourly_amounts = [
        F.max(F.when(F.col("report_hour") == hour, reading))["amount"] for hour in HOURS
    ]
    daily = valid_fields.groupBy(*SERIES_KEY, "report_date").agg(
        F.array(*hourly_amounts).alias("hours")
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    is_consecutive = (
        F.datediff("report_date", F.lag("report_date").over(series_window)) == 1
    )
    daily = daily.withColumn(
        "midnight",
        F.when(is_consecutive, F.lag("hours").over(series_window)[len(HOURS) - 1]),
    )
    lagged_readings = F.concat(F.array("midnight"), "hours")
    ramps = F.zip_with(
        "hours", lagged_readings, lambda current, previous: F.abs(current - previous)
    )
    readings = F.array_compact("hours")
    total = F.aggregate(readings, F.lit(0.0), lambda acc, amount: acc + amount)
    missing_hours = F.filter(
        F.lit(list(HOURS)), lambda hour: F.get("hours", hour - 1).isNull()
    )
    return daily.select(
        *SERIES_KEY,
        "report_date",
        missing_hours.alias("missing_hours"),
        F.array_min("hours").alias("low"),
        (total / F.size(readings)).alias("mean"),
        F.array_max("hours").alias("peak"),
        F.array_position("hours", F.array_max("hours")).cast("int").alias("peak_hour"),
        F.array_max(ramps).alias("max_ramp"),
    )


def report_download(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch the listed report files by replaying logged responses, and combine them by folder."""
    pages = read_table(spark, data_dir, "listing_pages")
    source = ReplaySource(read_table(spark, data_dir, "report_files"))
    return download_reports(pages, source, JobOutputs(spark, out_dir), pause=0)


def report_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly reports into daily minimum, mean, peak, maximum ramp and missing hours."""
    linked_files = get_linked_files(read_table(spark, data_dir, "listing_pages"))
    fetches = join_on(
        read_table(spark, data_dir, "report_files"),
        linked_files,
        URL_KEY_COLUMNS,
        "left_semi",
    )
    return compute_daily_peaks(
        unpivot_report_files(read_report_files(fetch_log.latest(fetches)))
    )
