"""Load cities and towns from a place-name API that serves one province and type per request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import urls
from gleanery.functions.columns import lookup
from gleanery.functions.numbers import finite_or_null
from gleanery.functions.strings import render_template
from gleanery.operators.joins import flag_matched, join_on
from gleanery.operators.rows import compute_once, explode_numbered
from gleanery.plans.runs import JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.fetch import DEFAULT_PAUSE, Source, request_all
from gleanery.sources.json_text import extract_json_array, parse_json_records
from gleanery.sources.tables import read_table
from gleanery.stores import RunLog, Store
from gleanery.workspace import cached, repartition_small_input

# The API truncates responses at this many items and does not support pagination.
MAX_PAGE_SIZE = 1000
# The place types to request, and the one province that is requested without a type filter.
PLACE_TYPES = ("CITY", "TOWN", "UTM", "LTM", "MUN1")
UNTYPED_PROVINCE = "12"
SEARCH_PATH = "/places.json"
TYPED_QUERY_TEMPLATE = (
    f"province={{code}}&num={MAX_PAGE_SIZE}&concise={{type}}&theme=985"
)
UNTYPED_QUERY_TEMPLATE = f"province={{code}}&num={MAX_PAGE_SIZE}&theme=985"
# Places to search by name because no request by type returns them.
NAME_SEARCHES = ("quenmarth", "dorvelay", "tarnwick", "ulsmere", "vrelton")
# Place type priority for resolving ambiguous names; 1 is the most likely match.
PRIORITIES = {"MUN1": 1, "CITY": 2, "UTM": 3, "LTM": 4, "TOWN": 5}
LOWEST_PRIORITY = 6

PROVINCE_SCHEMA = "code string, term string, description string"
PLACE_SCHEMA = (
    "name string, status struct<code: string>, concise struct<code: string>, location string, "
    "province struct<code: string>, latitude double, longitude double"
)
PLACE_NAMES_SCHEMA = (
    "site_id bigint, name string, status string, concise string, location string, "
    "province_code string, latitude double, longitude double, code string, abbrev string, "
    "description string, priority int"
)


def read_province_lists(responses: DataFrame) -> DataFrame:
    """Parse each site's latest province list into `records`."""
    current_responses = fetch_log.current(
        fetch_log.filter_by_kind(responses, "provinces"), per=["site_id"]
    )
    return parse_json_records(current_responses, "definitions", PROVINCE_SCHEMA)


def read_place_lists(responses: DataFrame) -> DataFrame:
    """Parse the current response to each place request into `records`."""
    return parse_json_records(
        fetch_log.current(fetch_log.filter_by_kind(responses, "places")),
        "items",
        PLACE_SCHEMA,
    )


def extract_place_rows(
    place_lists: DataFrame, province_lists: DataFrame, *extra_columns: str
) -> DataFrame:
    """Flatten places into rows with province, `priority` and `extra_columns`, keeping duplicates."""
    provinces = explode_numbered(
        province_lists, "records", "number", "province"
    ).selectExpr(
        "site_id",
        "province.code AS province_code",
        "province.code",
        "province.term AS abbrev",
        "province.description",
    )
    places = explode_numbered(place_lists, "records", "number", "place").select(
        "site_id",
        "place.name",
        F.col("place.status.code").alias("status"),
        F.col("place.concise.code").alias("concise"),
        "place.location",
        F.col("place.province.code").alias("province_code"),
        finite_or_null("place.latitude").alias("latitude"),
        finite_or_null("place.longitude").alias("longitude"),
        *extra_columns,
    )
    enriched_places = join_on(places, provinces, ["site_id", "province_code"], "left")
    return enriched_places.withColumn(
        "priority", lookup("concise", PRIORITIES, LOWEST_PRIORITY)
    )


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `extract_place_rows` on the responses in `data_dir` without storing the result."""
    responses = read_table(spark, data_dir, "api_responses")
    return extract_place_rows(
        read_place_lists(responses), read_province_lists(responses)
    )


def load_places(
    responses: DataFrame, table: Store, archive: Store, log: RunLog
) -> None:
    """Overwrite `table` with the current places and append new rows to `archive`."""
    with (
        cached(read_place_lists(responses)) as place_lists,
        cached(read_province_lists(responses)) as province_lists,
    ):
        malformed = fetch_log.rejects(place_lists).union(
            fetch_log.rejects(province_lists)
        )
        log.write_list("rejects", malformed)
        possibly_truncated = place_lists.filter(
            F.array_size("records") >= MAX_PAGE_SIZE
        )
        log.write_list(
            "possibly_cut",
            possibly_truncated.select("fetch_id", *fetch_log.URL_KEY_COLUMNS),
        )
        n_written = table.replace(extract_place_rows(place_lists, province_lists))
    n_added = archive.append_new(table.read()) if n_written else 0
    log.record("places", rows_written=n_written, rows_added=n_added)


def build_request_list(
    responses: DataFrame, names: Sequence[str] = NAME_SEARCHES
) -> DataFrame:
    """Build each site's ordered requests from its provinces and `names`, with a `landed` flag."""

    def build_province_queries(code: Column) -> Column:
        typed_queries = [
            render_template(TYPED_QUERY_TEMPLATE, code=code, type=F.lit(t))
            for t in PLACE_TYPES
        ]
        untyped_query = render_template(UNTYPED_QUERY_TEMPLATE, code=code)
        return F.when(code == UNTYPED_PROVINCE, F.array(untyped_query)).otherwise(
            F.array(*typed_queries)
        )

    province_queries = F.flatten(
        F.transform(F.array_compact("records.code"), build_province_queries)
    )
    queries = F.concat(
        F.array_distinct(province_queries), F.lit([f"q={name}" for name in names])
    )
    province_lists = read_province_lists(responses)
    requests = explode_numbered(province_lists, queries, "position", "request", start=1)
    successful_fetches = fetch_log.filter_successful(
        fetch_log.filter_by_kind(responses, "places")
    )
    return flag_matched(
        requests.select("site_id", "position", "request"),
        successful_fetches.withColumn("request", urls.query_string("url")),
        ["site_id", "request"],
        "landed",
    )


def build_pending_requests(responses: DataFrame, path: str = SEARCH_PATH) -> DataFrame:
    """Build URLs for pending requests, using the host that served each site's province list."""
    base_urls = fetch_log.get_latest_base_urls(
        fetch_log.filter_successful(fetch_log.filter_by_kind(responses, "provinces"))
    )
    pending_requests = join_on(
        build_request_list(responses).filter("NOT landed"), base_urls, ["site_id"]
    )
    url = render_template("{base_url}" + path + "?{request}")
    return pending_requests.select(
        "site_id", "request", F.lit("places").alias("kind"), url.alias("url")
    )


def update_places(
    source: Source,
    landing: Store,
    table: Store,
    archive: Store,
    log: RunLog,
    pause: float = DEFAULT_PAUSE,
) -> None:
    """Send the requests with no successful response in the `landing` log, then run `load_places`."""
    responses = request_all(
        build_pending_requests(landing.read_or_empty()), source, landing, pause
    )
    log.write_list("failed_requests", fetch_log.get_failed_requests(responses))
    load_places(landing.read_or_empty(), table, archive, log)


def place_names_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Flatten the place-name responses into a table of places with province and priority."""
    outputs = JobOutputs(spark, out_dir, database)
    table = outputs.table("places", PLACE_NAMES_SCHEMA)
    archive = outputs.csv("places_csv", PLACE_NAMES_SCHEMA)
    load_places(
        read_table(spark, data_dir, "api_responses"), table, archive, outputs.log
    )
    return table.read_or_empty()


def place_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the place-name requests for each site and flag those already fetched successfully."""
    return build_request_list(read_table(spark, data_dir, "api_responses"))


def place_page_cap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items in each place response and flag responses that may be truncated."""
    responses = read_table(spark, data_dir, "api_responses")
    successful_fetches = fetch_log.filter_successful(
        fetch_log.filter_by_kind(responses, "places")
    )
    item_counts = compute_once(
        repartition_small_input(successful_fetches),
        n_items=F.array_size(extract_json_array("body", "items")),
    )
    possibly_truncated = (F.col("n_items") >= MAX_PAGE_SIZE).alias("possibly_cut")
    return item_counts.select(
        "fetch_id", *fetch_log.URL_KEY_COLUMNS, "n_items", possibly_truncated
    )
