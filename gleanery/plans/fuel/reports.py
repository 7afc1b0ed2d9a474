"""Load yearly fuel price reports into a long-format price table.

A report covers one product, price type, frequency and year. Regions are rows and `M/D` dates are
columns, except in daily wholesale reports, which have full dates as rows and regions as columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import calendars, dates
from gleanery.functions.columns import lookup
from gleanery.functions.numbers import to_number, remove_commas
from gleanery.functions.strings import render_template
from gleanery.operators import grids
from gleanery.operators.incremental import prune_to_incoming_scope, find_new_rows
from gleanery.operators.joins import flag_matched, join_on
from gleanery.operators.rows import compute_once, expand_parameter_grid
from gleanery.plans.fuel import prices
from gleanery.plans.fuel.prices import (
    DAILY,
    MONTHLY,
    PRICE_COLUMNS,
    REPORT_SCOPE,
    WHOLESALE,
)
from gleanery.plans.runs import RUN_DATE, JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.fetch_log import URL_KEY_COLUMNS
from gleanery.sources.html_tables import extract_html_table
from gleanery.sources.tables import FUEL_PRICES_SCHEMA, read_table
from gleanery.sources.workbooks import sheet_grid
from gleanery.stores import PartitionedStore, RunLog, Store
from gleanery.workspace import (
    RowCounter,
    cached,
    materialize_with_metrics,
    repartition_small_input,
)

# Report formats, coverage and layouts vary by publication year.
FIRST_YEAR = 2000
LEGACY_YEAR = (
    2015  # The only binary XLS year; earlier reports are HTML and later ones XLSX.
)
FULL_COVERAGE_YEAR = 2016  # First year with daily retail and wholesale midgrade prices.
UNTITLED_YEARS = (2015, 2016)  # All other years have two title rows above the header.
SHEET_NAME = "Prices"
SUMMARY_COLUMNS = ("Average",)
FOOTNOTE_PREFIX = "S-Simple"
PATH_TEMPLATE = "{product}/{kind}/{frequency}/{year}/{product}_{kind}_{frequency}_{year}.{file_format}"
PATH_SEGMENTS = {
    prices.RETAIL: "Retail%20(Incl.%20Tax)",
    prices.RETAIL_EX_TAX: "Retail%20(Excl.%20Tax)",
    WHOLESALE: "Wholesale",
}


def file_format() -> Column:
    """Return the report file extension for `report_year`."""
    year = F.col("report_year")
    return (
        F.when(year < LEGACY_YEAR, "htm")
        .when(year == LEGACY_YEAR, "xls")
        .otherwise("xlsx")
    )


def header_row() -> Column:
    """Return the zero-based header row index for `report_year`."""
    return F.when(F.col("report_year").isin(*UNTITLED_YEARS), 0).otherwise(2)


def is_published() -> Column:
    """Return whether a report is published for the row's product, type, frequency and year."""
    is_late_series = F.when(
        F.col("report") == WHOLESALE, F.col("product") == "Midgrade"
    ).otherwise(F.col("frequency") == DAILY)
    return (F.col("report_year") >= FULL_COVERAGE_YEAR) | ~is_late_series


def read_reports(fetches: DataFrame) -> DataFrame:
    """Replace each report `body` with its parsed `grid` or a rejection `reason`."""
    extension, body = file_format(), F.col("body")
    parsed = compute_once(
        repartition_small_input(fetches),
        page=extract_html_table(F.when(extension == "htm", body), 0),
        book=sheet_grid(F.when(extension == "xlsx", body), SHEET_NAME),
    )
    parse_error = (
        F.when(extension == "xls", "legacy_format")
        .when(extension == "xlsx", F.col("book.reason"))
        .when(F.col("page").isNull(), "no_table")
    )
    result_columns = {
        "grid": F.coalesce("page", "book.grid"),
        "reason": F.coalesce(fetch_log.request_failure_reason(), parse_error),
    }
    return parsed.withColumns(result_columns).drop("body", "page", "book")


def _has_dates_in_rows() -> Column:
    return (F.col("report") == WHOLESALE) & (F.col("frequency") == DAILY)


def _axis_dates() -> Column:
    """Parse a report's dates from its row labels or column headers, depending on the layout."""
    row_dates = F.transform("rows", lambda row: dates.to_date(F.get(row, 0)))
    header_months = F.transform(
        "header", lambda name: dates.month_from_header(name, "report_year")
    )
    header_dates = F.transform(
        "header", lambda name: dates.date_from_header(name, "report_year")
    )
    is_monthly = F.col("frequency") == MONTHLY
    return (
        F.when(_has_dates_in_rows(), row_dates)
        .when(is_monthly, header_months)
        .otherwise(header_dates)
    )


def extract_price_rows(reports: DataFrame) -> DataFrame:
    """Unpivot the accepted `reports` into one typed row per price cell, with fetch metadata."""
    has_dates_in_rows = _has_dates_in_rows()
    # Daily and weekly retail reports contain blank placeholders for future prices.
    has_placeholders = (F.col("report") != WHOLESALE) & (F.col("frequency") != MONTHLY)
    cells = (
        fetch_log.filter_accepted(reports)
        .transform(grids.split_header, at=header_row())
        .transform(grids.drop_repeated_headers)
        .transform(
            grids.drop_marker_rows, lambda label: label.startswith(FOOTNOTE_PREFIX)
        )
        .transform(grids.drop_columns, SUMMARY_COLUMNS)
        .transform(grids.drop_blank_rows, where=has_placeholders)
        .transform(grids.drop_empty_columns, where=has_placeholders)
        .transform(compute_once, dates=_axis_dates())
        .transform(grids.unpivot, complete_only=has_dates_in_rows)
    )
    price_text = F.when(file_format() == "htm", remove_commas("cell_text")).otherwise(
        cells.cell_text
    )
    derived_columns = {
        "region": F.when(has_dates_in_rows, cells.header).otherwise(cells.row_key),
        "price_date": F.get(
            "dates", F.when(has_dates_in_rows, cells.row_no).otherwise(cells.col_no)
        ),
        "price": to_number(price_text),
    }
    return cells.withColumns(derived_columns).select(
        *PRICE_COLUMNS, *fetch_log.FETCH_ORDER_COLUMNS
    )


def get_load_scope(
    sites: DataFrame, stored_sites: DataFrame, run_date: date
) -> DataFrame:
    """Return the years to load per site: all years for a new site, otherwise only the run year."""
    flagged_sites = flag_matched(
        sites.select("site_id").distinct(), stored_sites, ["site_id"], "is_stored"
    )
    start_year = F.when(F.col("is_stored"), run_date.year).otherwise(FIRST_YEAR)
    years = calendars.year_range(start_year, F.lit(run_date.year))
    return flagged_sites.select("site_id", F.explode(years).alias("report_year"))


def build_work_list(scope: DataFrame, fetches: DataFrame) -> DataFrame:
    """List the published reports for the sites and years in `scope`, with a `landed` flag."""
    candidates = expand_parameter_grid(
        scope,
        product=prices.PRODUCTS,
        report=prices.REPORTS,
        frequency=prices.FREQUENCIES,
    )
    key_columns = ["site_id", "product", "report", "frequency", "report_year"]
    path = render_template(
        PATH_TEMPLATE,
        kind=lookup("report", PATH_SEGMENTS),
        year="report_year",
        file_format=file_format(),
    )
    work_items = candidates.filter(is_published()).select(
        *key_columns,
        file_format().alias("file_format"),
        header_row().alias("header_row"),
        path.alias("path"),
    )
    return flag_matched(
        work_items, fetch_log.filter_successful(fetches), key_columns, "landed"
    )


def backfill_prices(fetches: DataFrame, target: Store, log: RunLog) -> None:
    """Rebuild the price table from the current version of every report."""
    with cached(
        read_reports(fetch_log.get_latest_success_or_failure(fetches))
    ) as reports:
        log.write_list("rejects", fetch_log.rejects(reports))
        target.recreate()
        # Shuffle for the write before unpivoting: grids are far smaller than the rows they produce.
        log.record(
            "backfill",
            rows_added=target.append(extract_price_rows(target.gather(reports))),
        )
    row_counts = (
        target.read().groupBy(*URL_KEY_COLUMNS).agg(F.count("*").alias("n_rows"))
    )
    log.write_list("rows_per_report", row_counts)


def get_pending_fetches(
    fetches: DataFrame, stored_sites: DataFrame, year: int
) -> DataFrame:
    """Return the fetch to load for each report of `year` and for every report of a new site.

    `stored_sites` must have one row per stored site. A fetch for another year may supersede a
    pending one, so deduplication considers all fetches of the same URLs.
    """
    is_pending = (F.col("report_year") == year) | F.col("is_stored").isNull()
    flagged_sites = stored_sites.select("site_id", F.lit(True).alias("is_stored"))
    fetch_keys = fetches.select("fetch_id", *URL_KEY_COLUMNS, "report_year").join(
        flagged_sites, "site_id", "left"
    )
    candidates = join_on(
        fetch_keys,
        fetch_keys.filter(is_pending).select(*URL_KEY_COLUMNS),
        URL_KEY_COLUMNS,
        "left_semi",
    )
    candidate_ids = candidates.select("fetch_id", "is_stored")
    return fetch_log.get_latest_success_or_failure(
        fetch_log.select_fetches_by_id(fetches, candidate_ids)
    ).filter(is_pending)


def update_prices(
    fetches: DataFrame, store: Store, run_date: date, log: RunLog
) -> DataFrame:
    """Append and return new price rows: the run year for existing sites, all years for new sites.

    Reports for other years are neither shuffled nor parsed. Incoming rows are compared only
    with the stored rows of the reports that were read.
    """
    site_counts = store.read_or_empty().groupBy("site_id").count()
    stored_sites, (n_stored,) = materialize_with_metrics(site_counts, F.sum("count"))
    with cached(
        read_reports(get_pending_fetches(fetches, stored_sites, run_date.year))
    ) as reports:
        log.write_list("rejects", fetch_log.rejects(reports))
        stored_rows = prune_to_incoming_scope(
            store.read_where("report_year", run_date.year), reports, REPORT_SCOPE
        )
        incoming_rows = extract_price_rows(reports).select(*PRICE_COLUMNS)
        counter = RowCounter(incoming_rows)
        added_rows, n_added = store.append_and_read(
            find_new_rows(counter.rows, stored_rows)
        )
        log.record(
            "update",
            rows_scraped=counter.total(incoming_rows.count),
            rows_stored=n_stored or 0,
            rows_added=n_added,
        )
    return added_rows


def _init_price_store(
    outputs: JobOutputs,
    name: str,
    history: DataFrame | None = None,
    gather_early: bool = False,
) -> Store:
    """Return the price store, seeded from `history` and partitioned by year unless in a database."""
    if not outputs.database:
        path = outputs.path(name)
        return PartitionedStore(
            outputs.spark,
            path,
            FUEL_PRICES_SCHEMA,
            "report_year",
            history,
            gather_early,
        )
    table = outputs.table("fuel_prices", FUEL_PRICES_SCHEMA, split_by="price_date")
    if history and not table.exists():
        table.append(history)
    return table


def fuel_prices_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load every landed fuel report into a typed, long-format price table and return it."""
    outputs = JobOutputs(spark, out_dir, database)
    table = _init_price_store(outputs, "fuel_prices", gather_early=True)
    backfill_prices(read_table(spark, data_dir, "fuel_reports"), table, outputs.log)
    return table.read()


def fuel_prices_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    database: str | None = None,
) -> DataFrame:
    """Run the daily incremental load on a copy of the price history and return the added rows."""
    outputs = JobOutputs(spark, out_dir, database)
    store = _init_price_store(
        outputs, "added_fuel_prices", read_table(spark, data_dir, "fuel_history")
    )
    return update_prices(
        read_table(spark, data_dir, "fuel_reports"), store, run_date, outputs.log
    )


def fuel_report_work_list(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the fuel reports that each site's next load needs, with path, format and fetch status."""
    fetches = read_table(spark, data_dir, "fuel_reports")
    stored_sites = (
        read_table(spark, data_dir, "fuel_history").select("site_id").distinct()
    )
    sites = fetches.select("site_id").union(stored_sites)
    return build_work_list(get_load_scope(sites, stored_sites, run_date), fetches)
