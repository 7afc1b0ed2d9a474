"""Incremental load of oil and gas prices from a bulletin published on business days.

Each run checks the store for missing days, so failed or late-arriving bulletins are backfilled by
the first run in which they are available.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import calendars
from gleanery.functions.dates import to_date
from gleanery.functions.markup import page_date
from gleanery.functions.numbers import parse_formatted_number
from gleanery.functions.strings import strip_symbols
from gleanery.operators import grids
from gleanery.operators.joins import flag_matched, join_on, find_unmatched
from gleanery.operators.rows import compute_once, explode_numbered
from gleanery.plans.runs import RUN_DATE, RUN_DATES, JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.fetch import DEFAULT_PAUSE, Source, request_all
from gleanery.sources.fetch_log import URL_KEY_COLUMNS
from gleanery.sources.html_tables import extract_html_table
from gleanery.sources.tables import read_table
from gleanery.stores import RunLog, Store
from gleanery.workspace import cached, materialize, repartition_small_input

BULLETIN_PRICES_SCHEMA = (
    "site_id bigint, label string, price double, units string, implied_value double, "
    "bulletin_date date, url string"
)
# Date segment of the URL path; month and day are not zero-padded.
PATH_FORMAT = "'/report/'yyyy/M/d/"
PRICE_PAGE = "prices/"
PATH_DATE_PATTERN = "/report/([0-9]{4}/[1-9][0-9]?/[1-9][0-9]?)(?=/)"
# Labels that identify section header rows in the price table.
SECTION_LABEL = "Expressed as a basis to WTI"
SECTION_LABEL_END = "Today @ 10:00 AM MST"
TRIAL_DAYS = 5
SITE_DAY_KEY = ("site_id", "day")


@dataclass(frozen=True)
class Schedule:
    """Bulletin publication schedule: weekdays from `first_day` onwards, excluding `holidays`."""

    first_day: date = date(2019, 1, 1)
    holidays: Sequence[date] = (
        date(2019, 1, 1),
        date(2019, 2, 18),
        date(2019, 4, 19),
        date(2019, 5, 20),
    )

    def days(self, run_date: date) -> Column:
        """Return the scheduled days before `run_date` as an array column."""
        return calendars.business_days(self.first_day, run_date, self.holidays)

    def expects(self, day: Column, run_date: date) -> Column:
        """Check whether `day` is in `days(run_date)`."""
        is_in_range = (day >= self.first_day) & (day < run_date)
        return is_in_range & calendars.is_business_day(day, self.holidays)


def explode_url_dates(pages: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct date in its URL, added as `day`."""
    url_dates = F.array_distinct(
        F.regexp_extract_all("url", F.lit(PATH_DATE_PATTERN), 1)
    )
    return pages.withColumn("day", F.explode(url_dates)).withColumn(
        "day", to_date("day", "yyyy/M/d")
    )


def _explode_scheduled_dates(
    pages: DataFrame, schedule: Schedule, run_date: date
) -> DataFrame:
    """Return one row per fetch and scheduled `day` found in its URL."""
    return explode_url_dates(pages).filter(schedule.expects(F.col("day"), run_date))


def _read_stored_pages(store: Store) -> DataFrame:
    """Return the URL key and `day` of each stored bulletin, scanning the store only once."""
    page_keys = store.read_or_empty().select(
        *URL_KEY_COLUMNS, F.col("bulletin_date").alias("day")
    )
    return materialize(page_keys.distinct())


def get_pending_pages(
    pages: DataFrame, store: Store, run_date: date, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return one fetch per URL where neither the day nor the URL is already in the store.

    Uses the latest successful fetch, falling back to the latest failure.
    """
    fetched = fetch_log.filter_fetched_before(pages, run_date)
    pending = _explode_scheduled_dates(fetched, schedule, run_date)
    if store.exists():
        stored = _read_stored_pages(store)
        candidates = pending.select("fetch_id", *URL_KEY_COLUMNS, "day")
        missing = find_unmatched(
            find_unmatched(candidates, stored, SITE_DAY_KEY), stored, URL_KEY_COLUMNS
        )
        pending = fetch_log.select_fetches_by_id(fetched, missing.select("fetch_id"))
    return fetch_log.get_latest_success_or_failure(pending.drop("day"))


def read_bulletins(pages: DataFrame) -> DataFrame:
    """Replace `body` with its parsed price `grid` and `bulletin_date`, or a reject `reason`."""
    parsed = compute_once(
        repartition_small_input(pages), grid=extract_html_table("body", 0)
    )
    reason = F.coalesce(
        fetch_log.request_failure_reason(), F.when(F.col("grid").isNull(), "no_table")
    )
    return parsed.withColumns(
        {"bulletin_date": page_date("body"), "reason": reason}
    ).drop("body")


def extract_price_rows(bulletins: DataFrame) -> DataFrame:
    """Extract typed price rows from valid `bulletins`.

    Columns are selected by position because two of the headers are blank.
    """

    def is_section_header(first_cell: Column) -> Column:
        label = strip_symbols(first_cell)
        return (label == SECTION_LABEL) | label.endswith(SECTION_LABEL_END)

    rows = (
        fetch_log.filter_accepted(bulletins)
        .transform(grids.split_header)
        .transform(grids.drop_blank_rows)
        .transform(grids.drop_marker_rows, is_section_header)
        .transform(grids.explode_rows)
    )
    label, price, units, implied_value = (
        strip_symbols(F.get("cells", i)) for i in range(4)
    )
    return rows.select(
        "site_id",
        label.alias("label"),
        parse_formatted_number(price).alias("price"),
        units.alias("units"),
        parse_formatted_number(implied_value).alias("implied_value"),
        "bulletin_date",
        "url",
    )


def load_bulletins(
    pages: DataFrame,
    store: Store,
    run_date: date,
    log: RunLog,
    schedule: Schedule = Schedule(),
) -> None:
    """Append the days missing from the store. Failed pages are logged and remain pending."""
    pending = get_pending_pages(pages, store, run_date, schedule)
    with cached(read_bulletins(pending)) as bulletins:
        rejects = fetch_log.rejects(bulletins).withColumn("run_date", F.lit(run_date))
        log.write_list("rejects", rejects)
        log.record(
            "bulletins",
            run_date=run_date,
            rows_added=store.append(extract_price_rows(bulletins)),
        )


def backfill_bulletins(
    sites: DataFrame,
    holidays: DataFrame,
    source: Source,
    landing: Store,
    store: Store,
    run_date: date,
    log: RunLog,
    first_day: date = Schedule.first_day,
    pause: float = DEFAULT_PAUSE,
) -> DataFrame:
    """Fetch and append the weekdays missing from the store, and return each weekday's outcome.

    `sites` holds the `base_url` of each `site_id`, and `holidays` lists each `day` a site is
    closed. Days that fail or yield no rows are retried on the next run.
    """
    stored = _read_stored_pages(store)
    weekdays = sites.withColumn(
        "day", F.explode(calendars.business_days(first_day, run_date))
    )
    days = flag_matched(weekdays, holidays, SITE_DAY_KEY, "is_holiday")
    days = materialize(
        flag_matched(
            days, stored.union(explode_url_dates(stored)), SITE_DAY_KEY, "is_held"
        )
    )
    url = F.concat("base_url", F.date_format("day", PATH_FORMAT), F.lit(PRICE_PAGE))
    pending = days.filter("NOT is_holiday AND NOT is_held").withColumn("url", url)
    responses = request_all(pending, source, landing, pause).withColumn(
        "is_good", fetch_log.is_good()
    )
    bulletins = materialize(read_bulletins(responses))
    log.write_list("failed_requests", fetch_log.rejects(bulletins))
    prices = extract_price_rows(bulletins)
    log.record("bulletins", run_date=run_date, rows_added=store.append(prices))

    added_counts = prices.groupBy(*URL_KEY_COLUMNS).agg(F.count("*").alias("n_added"))
    results = join_on(
        bulletins.select(*URL_KEY_COLUMNS, "is_good"),
        added_counts,
        URL_KEY_COLUMNS,
        "left",
    )
    outcome = (
        F.when(F.col("is_holiday"), "holiday")
        .when(F.col("is_held"), "stored")
        .when(F.col("n_added") > 0, "loaded")
        .when(F.col("is_good"), "empty")
        .otherwise("failed")
    )
    return join_on(days, explode_url_dates(results), SITE_DAY_KEY, "left").select(
        "site_id",
        F.col("day").alias("business_day"),
        outcome.alias("outcome"),
        F.zeroifnull("n_added").alias("n_added"),
    )


def find_missing_days(
    pages: DataFrame, run_date: date, schedule: Schedule = Schedule()
) -> DataFrame:
    """Find each site's scheduled days that have no successful fetch.

    The `TRIAL_DAYS` most recent missing days per site are flagged as `in_trial`.
    """
    attempts = _explode_scheduled_dates(pages, schedule, run_date).select(
        "site_id", "day", fetch_log.is_good().alias("landed")
    )
    daily_stats = (
        attempts.unionByName(pages.select("site_id"), allowMissingColumns=True)
        .groupBy("site_id", "day")
        .agg(F.count("*").alias("attempts"), F.max("landed").alias("landed"))
    )
    # Each site has at most one entry per scheduled day, so both collected lists are bounded.
    entry = F.when(F.col("day").isNotNull(), F.struct("day", "attempts"))
    site_stats = daily_stats.groupBy("site_id").agg(
        F.collect_list(F.when(F.col("landed"), F.col("day"))).alias("landed"),
        F.map_from_entries(F.collect_list(entry)).alias("attempts"),
    )
    missing_days_desc = F.reverse(F.array_except(schedule.days(run_date), "landed"))
    return explode_numbered(
        site_stats, missing_days_desc, "age", "missing_date"
    ).select(
        "site_id",
        "missing_date",
        F.date_format("missing_date", PATH_FORMAT).alias("path"),
        F.zeroifnull(F.try_element_at("attempts", "missing_date")).alias("attempts"),
        (F.col("age") < TRIAL_DAYS).alias("in_trial"),
    )


def daily_bulletin_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
    holidays: Sequence[date] = Schedule.holidays,
    first_day: date = Schedule.first_day,
) -> DataFrame:
    """Load the missing business days for each run date and return the bulletin store's contents."""
    outputs = JobOutputs(spark, out_dir)
    store = outputs.csv("bulletin_prices", BULLETIN_PRICES_SCHEMA)
    pages = read_table(spark, data_dir, "bulletin_pages")
    for run_date in run_dates:
        load_bulletins(
            pages, store, run_date, outputs.log, Schedule(first_day, holidays)
        )
    return store.read()


def bulletin_missing_days(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    holidays: Sequence[date] = Schedule.holidays,
    first_day: date = Schedule.first_day,
) -> DataFrame:
    """List the business days without a landed bulletin, with the URL path to request."""
    pages = read_table(spark, data_dir, "bulletin_pages")
    return find_missing_days(pages, run_date, Schedule(first_day, holidays))
