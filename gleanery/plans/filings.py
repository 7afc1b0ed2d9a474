"""Download and archive companies' quarterly reports and letters sent to a regulator."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import calendars, urls
from gleanery.functions.strings import render_template
from gleanery.operators.joins import flag_matched, join_on, find_unmatched
from gleanery.operators.rows import compute_once
from gleanery.plans.listings import anchors
from gleanery.plans.runs import PREVIOUS_RUN_DATE, RUN_DATE, JobOutputs
from gleanery.sources import documents, fetch_log
from gleanery.sources.documents import Extractor
from gleanery.sources.fetch import (
    DEFAULT_PAUSE,
    ReplaySource,
    Source,
    fetch,
    request_all,
)
from gleanery.sources.pdf import simple_pdf_text
from gleanery.sources.tables import read_table
from gleanery.stores import RunLog, Store
from gleanery.workspace import materialize, repartition_small_input

# The first published quarter, and the file name and path templates for quarterly reports.
FIRST_QUARTER = date(2010, 1, 1)
QUARTERLY_NAME_TEMPLATE = "{report_year}_MDA_q{report_quarter}.pdf"
QUARTERLY_PATH_TEMPLATE = "/quarterly-result/{report_year}/{file_name}"
# The URL substring that distinguishes letters from other exhibits.
LETTER_MARKER = "LetterofComment"

FILE_KEY = ("site_id", "file_name")
# Store the size and checksum so that reporting on an archive never has to read file contents.
ARCHIVE_SCHEMA = "site_id bigint, file_name string, url string, n_bytes bigint, sha256 string, content binary"
PDF_SIGNATURE = b"%PDF-"
# File systems limit names to about 255 bytes, so longer names are split across subfolders.
MAX_FILE_NAME_LENGTH = 200


def named(filings: DataFrame, kind: str) -> DataFrame:
    """Filter fetches by `kind` and add a `file_name` column derived from the URL."""
    return fetch_log.filter_by_kind(filings, kind).withColumn(
        "file_name", urls.file_name("url")
    )


def _to_archive_rows(fetches: DataFrame) -> DataFrame:
    metadata_cols = {
        "n_bytes": F.length("body").cast("bigint"),
        "sha256": F.sha2("body", 256),
    }
    return fetches.withColumns(metadata_cols).withColumnRenamed("body", "content")


def archive_fetches(fetches: DataFrame, archive: Store) -> int:
    """Append the latest successful fetch of each file not yet archived, excluding error pages."""
    new_fetches = find_unmatched(
        fetch_log.filter_successful(fetches), archive.read_or_empty(), FILE_KEY
    )
    return archive.append(_to_archive_rows(fetch_log.latest(new_fetches, per=FILE_KEY)))


def list_expected_quarters(sites: DataFrame, run_date: date) -> DataFrame:
    """Return the expected `file_name` per site and quarter, up to the quarter of `run_date`."""
    quarters = F.explode(calendars.quarter_start_dates(FIRST_QUARTER, run_date))
    return (
        sites.select("site_id")
        .distinct()
        .withColumn("start", quarters)
        .selectExpr(
            "site_id", "year(start) AS report_year", "quarter(start) AS report_quarter"
        )
        .withColumn("file_name", render_template(QUARTERLY_NAME_TEMPLATE))
    )


def archive_quarterlies(
    filings: DataFrame, archive: Store, run_date: date, log: RunLog
) -> DataFrame:
    """Archive the quarterly reports up to `run_date` and return the status of every quarter."""
    fetches = named(filings, "quarterly")
    expected = list_expected_quarters(fetches, run_date)
    matched_fetches = join_on(
        fetches, expected.select(*FILE_KEY), FILE_KEY, "left_semi"
    )
    log.record("quarterlies", files_added=archive_fetches(matched_fetches, archive))
    archived = archive.read_or_empty().select(*FILE_KEY, "url", "n_bytes", "sha256")
    outcome = F.when(archived.url.isNotNull(), "archived").when(
        F.col("was_tried"), "failed"
    )
    return join_on(
        flag_matched(expected, fetches, FILE_KEY, "was_tried"),
        archived,
        FILE_KEY,
        "left",
    ).select(
        *expected.columns,
        outcome.otherwise("missing").alias("outcome"),
        "url",
        "n_bytes",
        "sha256",
    )


def build_quarterly_requests(
    sites: DataFrame,
    filings: DataFrame,
    run_date: date,
    path_template: str = QUARTERLY_PATH_TEMPLATE,
) -> DataFrame:
    """Build requests for reports not yet fetched successfully, using `base_url` from `sites`."""
    successful_fetches = fetch_log.filter_successful(named(filings, "quarterly"))
    missing_reports = find_unmatched(
        list_expected_quarters(sites, run_date), successful_fetches, FILE_KEY
    )
    request_cols = {
        "url": render_template("{base_url}" + path_template),
        "kind": F.lit("quarterly"),
    }
    return (
        join_on(missing_reports, sites, ["site_id"])
        .withColumns(request_cols)
        .drop("base_url")
    )


def update_quarterlies(
    sites: DataFrame,
    source: Source,
    landing: Store,
    archive: Store,
    run_date: date,
    log: RunLog,
    pause: float = DEFAULT_PAUSE,
) -> DataFrame:
    """Fetch the reports missing from the `landing` fetch log, then run `archive_quarterlies`."""
    requests = build_quarterly_requests(sites, landing.read_or_empty(), run_date)
    responses = request_all(requests, source, landing, pause)
    log.write_list("failed_requests", fetch_log.get_failed_requests(responses))
    return archive_quarterlies(landing.read_or_empty(), archive, run_date, log)


def get_linked_letters(listing_pages: DataFrame) -> DataFrame:
    """Return one row per letter linked from current proceeding pages, with `url` and `n_links`."""
    pages = fetch_log.current(fetch_log.filter_by_kind(listing_pages, "proceeding"))
    links = anchors(pages).filter(F.col("href").contains(LETTER_MARKER))
    return links.groupBy("site_id", urls.file_name("href").alias("file_name")).agg(
        F.min(urls.to_absolute_url("href", "url")).alias("url"),
        F.count("*").alias("n_links"),
    )


def download_letters(
    listing_pages: DataFrame,
    archive: Store,
    source: Source,
    log: RunLog,
    pause: float = DEFAULT_PAUSE,
) -> DataFrame:
    """Download linked letters missing from the archive and return each linked letter's status."""
    linked_letters = get_linked_letters(listing_pages)
    letters = materialize(
        flag_matched(linked_letters, archive.read_or_empty(), FILE_KEY, "was_present")
    )
    responses = materialize(fetch(letters.filter("NOT was_present"), source, pause))
    reason = fetch_log.request_failure_reason().alias("reason")
    failed = responses.filter(~fetch_log.is_good()).select(
        *FILE_KEY, "url", reason, "error"
    )
    log.write_list("failed_downloads", failed)
    downloaded = _to_archive_rows(fetch_log.filter_successful(responses))
    log.record("letters", files_added=archive.append(downloaded))
    archived = archive.read_or_empty().select(*FILE_KEY, "n_bytes")
    outcome = F.when(F.col("was_present"), "present").when(
        archived.n_bytes.isNotNull(), "downloaded"
    )
    return join_on(letters, archived, FILE_KEY, "left").select(
        *linked_letters.columns, outcome.otherwise("failed").alias("outcome"), "n_bytes"
    )


def export_letters(filings: DataFrame, folder: str, shards: int = 1024) -> int:
    """Write the latest successful fetch of each letter to `folder/SHARD/SITE/NAME`.

    Sharding balances folder sizes when the data is skewed by site; use at least one shard per core.
    File names are percent-encoded to prevent path traversal.
    """
    letters = fetch_log.current(
        named(filings, "letter").filter("file_name != ''"), per=FILE_KEY
    )
    name_parts = F.regexp_extract_all(
        F.url_encode("file_name"), F.lit(f".{{1,{MAX_FILE_NAME_LENGTH}}}"), 0
    )
    path = render_template(
        "{shard}/{site_id}/{name}",
        shard=F.pmod(F.xxhash64(*FILE_KEY), F.lit(shards)),
        name=F.regexp_replace(F.array_join(name_parts, "=/"), r"(?<![^/])\.", "%2E"),
    )
    files = repartition_small_input(letters).select(
        path.alias("path"), F.col("body").alias("content")
    )
    return documents.write_files(files, folder)


def scan_letters(
    spark: SparkSession, folder: str, log: RunLog, extractor: Extractor | None = None
) -> DataFrame:
    """Extract text from each file in a folder written by `export_letters`, logging failures."""
    files = documents.read_files(spark, folder)
    extracted = compute_once(
        files, extracted=documents.extract_text("content", extractor)
    )
    path_parts = F.split("path", "/", 3)
    site_id = F.get(path_parts, 1).try_cast("bigint")
    file_name = F.try_url_decode(F.replace(F.get(path_parts, 2), F.lit("=/")))
    path_error = F.when(site_id.isNull() | file_name.isNull(), "not at SHARD/SITE/NAME")
    texts = extracted.select(
        "path",
        site_id.alias("site_id"),
        file_name.alias("file_name"),
        F.length("content").cast("bigint").alias("n_bytes"),
        F.col("extracted.text").alias("letter_text"),
        F.coalesce("error", "extracted.error", path_error).alias("error"),
    )
    texts = materialize(texts)
    log.write_list(
        "unreadable_files", texts.filter("error IS NOT NULL").select("path", "error")
    )
    return texts.filter("error IS NULL").drop("path", "error")


def document_texts(
    files: DataFrame, extractor: Extractor = simple_pdf_text
) -> DataFrame:
    """Return each archived file with its extracted `document_text` or the extraction `error`."""
    extracted = compute_once(
        repartition_small_input(files),
        extracted=documents.extract_text("content", extractor),
    )
    return extracted.selectExpr(
        *FILE_KEY,
        "url",
        "bigint(length(content)) AS n_bytes",
        "if(extracted.error IS NULL, 'extracted', 'failed') AS outcome",
        "extracted.text AS document_text",
        "extracted.error",
    )


def quarterly_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Archive one management report per quarter, and show which quarters failed or are missing."""
    outputs = JobOutputs(spark, out_dir)
    archive = outputs.parquet("quarterly_reports", ARCHIVE_SCHEMA)
    filings = read_table(spark, data_dir, "filings")
    return archive_quarterlies(filings, archive, run_date, outputs.log)


def quarterly_work_list(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    path: str = QUARTERLY_PATH_TEMPLATE,
) -> DataFrame:
    """List the URLs of the quarterly reports still to fetch, using each site's latest base URL."""
    filings = read_table(spark, data_dir, "filings")
    sites = fetch_log.get_latest_base_urls(
        fetch_log.filter_by_kind(filings, "quarterly")
    )
    return build_quarterly_requests(sites, filings, run_date, path)


def init_letter_archive(
    outputs: JobOutputs, filings: DataFrame, previous_run: date
) -> Store:
    """Return the job's letter archive, backfilled with letters fetched before `previous_run`."""
    archive = outputs.parquet("letters", ARCHIVE_SCHEMA)
    archive_fetches(
        fetch_log.filter_fetched_before(named(filings, "letter"), previous_run), archive
    )
    return archive


def letter_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Incrementally update the previous run's letter archive by replaying logged responses."""
    outputs = JobOutputs(spark, out_dir)
    filings = read_table(spark, data_dir, "filings")
    archive = init_letter_archive(outputs, filings, previous_run)
    pages = read_table(spark, data_dir, "listing_pages")
    return download_letters(pages, archive, ReplaySource(filings), outputs.log, pause=0)


def pdf_text_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extractor: Extractor = simple_pdf_text,
) -> DataFrame:
    """Extract the text of every PDF with `extractor`, logging the files that fail.

    Quarterly reports are always treated as PDFs. Other PDFs are detected by their file signature.
    """
    outputs = JobOutputs(spark, out_dir)
    fetches = read_table(spark, data_dir, "filings").withColumn(
        "file_name", urls.file_name("url")
    )
    is_pdf = (F.col("kind") == "quarterly") | F.startswith("body", F.lit(PDF_SIGNATURE))
    files = _to_archive_rows(
        fetch_log.current(fetches, per=["kind", *FILE_KEY]).filter(is_pdf)
    )
    texts = outputs.publish("document_texts", document_texts(files, extractor))
    outputs.log.write_list(
        "failed_files", texts.filter("error IS NOT NULL").select(*FILE_KEY, "error")
    )
    return texts
