"""Tests for load job side effects: reruns, failure handling and run logs."""

from collections import Counter
from datetime import date
from statistics import median

import pytest

from gleanery.plans import (
    assays,
    comments,
    electricity,
    filings,
    places,
    refineries,
)
from gleanery.plans.fuel import models, reports
from gleanery.plans.runs import RUN_DATE, JobOutputs
from gleanery.sources.pdf import simple_pdf_text
from gleanery.sources.tables import FUEL_PRICES_SCHEMA
from gleanery.stores import CsvStore, DatabaseTable
from gleanery.stores.database import get_jdbc_url
from tests.brute_force import documents as slow_documents
from tests.brute_force import electricity as slow_electricity
from tests.brute_force import reports as slow_reports
from tests.builders import write_data_dir, make_dataframe, pdf, workbook
from tests.helpers import assert_same_rows, collect_rows

REQUEST_FAILURE_REASONS = {"no_answer", "http_error", "no_body"}
REPORT_REJECT_REASONS = {
    "no_table",
    "legacy_format",
    "no_sheet",
    "bad_workbook",
    *REQUEST_FAILURE_REASONS,
}
WORKBOOK_REJECT_REASONS = {
    "missing_column",
    "no_sheet",
    "bad_workbook",
    *REQUEST_FAILURE_REASONS,
}
FILE_REJECT_REASONS = {"missing_file", "empty_file", "long_record"}


def get_param_id(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    "query",
    [refineries.refinery_capacity_load, places.place_names_load],
)
def test_empty_refresh_preserves_existing_table(spark, data_set, tmp_path, query):
    before = collect_rows(query(spark, data_set("awkward"), tmp_path))
    assert_same_rows(query(spark, data_set("empty"), tmp_path), before)


def test_incremental_fuel_rerun_adds_and_returns_no_rows(spark, data_set, tmp_path):
    first, second = (
        collect_rows(
            reports.fuel_prices_incremental(spark, data_set("awkward"), tmp_path)
        )
        for _ in "12"
    )
    (load_dir,) = tmp_path.glob("added_fuel_prices/0*")
    assert first and second == []
    assert_same_rows(
        spark.read.parquet(str(load_dir)), [(*row, row[4]) for row in first]
    )


def test_backfill_logs_row_count_per_report(spark, data_set, tmp_path):
    rows = collect_rows(
        reports.fuel_prices_backfill(spark, data_set("awkward"), tmp_path)
    )
    expected = [
        (*report, n) for report, n in Counter((row[0], row[8]) for row in rows).items()
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/log/rows_per_report").drop("run"), expected
    )


def test_places_csv_archive_is_idempotent(spark, data_set, tmp_path):
    for _ in range(2):
        places_df = places.place_names_load(spark, data_set("awkward"), tmp_path)
    assert_same_rows(
        CsvStore(spark, tmp_path / "places_csv", places.PLACE_NAMES_SCHEMA).read(),
        places_df,
    )


def test_grade_clustering_writes_centroids(spark, data_set, tmp_path):
    grades = assays.assay_grade_clusters(
        spark, data_set("sf0.001"), tmp_path
    ).toPandas()
    aggregations = {"density": "mean", "sulphur": "mean", "site_id": "size"}
    centroids = grades.groupby("family").agg(aggregations)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/grade_families/0*"), centroids.itertuples()
    )


def test_nowcast_logs_median_absolute_errors(spark, data_set, tmp_path):
    rows = models.fuel_price_nowcast(spark, data_set("sf0.01"), tmp_path).collect()
    event = spark.read.json(f"{tmp_path}/log/events").first()
    errors = [
        median(abs(row[col] - row.actual) for row in rows)
        for col in ("predicted", "previous")
    ]
    logged_errors = [event.model_median_error, event.previous_price_median_error]
    assert logged_errors == pytest.approx(errors, rel=0.1)


@pytest.mark.parametrize("rows_per_file", [2, CsvStore.ROWS_PER_FILE])
def test_report_download_creates_one_table_per_folder(
    spark, data_set, tmp_path, monkeypatch, rows_per_file
):
    monkeypatch.setattr(CsvStore, "ROWS_PER_FILE", rows_per_file)
    electricity.report_download(spark, data_set("awkward"), tmp_path)
    tables = electricity.get_folder_tables(JobOutputs(spark, tmp_path))
    assert tables.table(1, "a").columns == ["url", "record_no", "Hour", "Date", "Price"]
    table = tables.table(1, "Load 1%")
    expected = [
        sorted(filter(None, [url, str(record_no), *row]))
        for _, folder, url, _, rows in slow_electricity.parse_valid_files(
            data_set("awkward")
        )
        for record_no, row in enumerate(rows, start=1)
        if folder == "Load 1%"
    ]
    assert_same_rows(
        [sorted(filter(None, row)) for row in collect_rows(table)], expected
    )
    assert_same_rows(table.where("Hour LIKE '24%'").select("Load"), [("-7",), ("9",)])
    reasons = {
        row.reason for row in spark.read.parquet(f"{tmp_path}/log/rejects").collect()
    }
    assert reasons == {
        "long_record",
        "missing_column",
        "empty_file",
        "http_error",
        "no_answer",
    }


def test_pdf_letter_is_extracted_and_included_in_top_terms(spark, tmp_path):
    bodies = pdf(b"BT (Comment:) Tj T* (levy) Tj T* ( ) Tj T* (x) Tj ET"), b"plain"
    data_dir = write_data_dir(
        tmp_path, filings=[{"kind": "letter", "body": body} for body in bodies]
    )
    assert_same_rows(
        filings.pdf_text_extract(spark, data_dir).select("outcome"), [("extracted",)]
    )
    top_terms_df = comments.comment_top_terms(
        spark, data_dir, extractor=simple_pdf_text
    )
    assert_same_rows(top_terms_df.select("term"), [("levy",)])


def test_fuel_prices_load_into_database_and_log_row_counts(
    spark, data_set, awkward_table, log
):
    table = DatabaseTable(spark, get_jdbc_url(spark), "fuel_prices", FUEL_PRICES_SCHEMA)
    expected = slow_reports.fuel_prices_backfill(data_set("awkward"))
    for _ in range(2):
        reports.update_prices(awkward_table("fuel_reports"), table, RUN_DATE, log)
    assert_same_rows(table.read(), expected)
    counts = [
        (e["rows_scraped"], e["rows_stored"], e["rows_added"]) for e in log.events
    ]
    current_year_count = sum(row[4] == 2019 for row in expected)
    assert counts == [
        (len(expected), 0, len(expected)),
        (current_year_count, len(expected), 0),
    ]


def test_wide_assay_tables_preserve_values_and_column_names(spark, data_set, tmp_path):
    for _ in range(2):
        fields_df = assays.crude_assays_combine(spark, data_set("awkward"), tmp_path)
    for grade_class in assays.GRADE_CLASSES:
        latest_load = max((tmp_path / f"{grade_class}s").glob("0*"))
        wide_df = spark.read.options(**CsvStore.OPTIONS).csv(
            str(latest_load), multiLine=True
        )
        cells = [
            (row[1], value)
            for row in collect_rows(wide_df)
            for value in row[3:]
            if value is not None
        ]
        class_fields_df = fields_df.where(fields_df.grade_class == grade_class)
        assert_same_rows(cells, class_fields_df.select("acronym", "field_text"))
    assert [(row["Batch"], row["Density (kg/m³)"]) for row in wide_df.collect()] == [
        ("b", "700")
    ] * 2


def test_wide_assay_table_handles_header_collisions_and_enforces_column_limit(
    spark, monkeypatch
):
    file = {"body": "a,a,a #1,A,cells,SITE_ID\n1,2,3,4,5,6"}
    files_df = assays.read_assay_files(
        make_dataframe(spark, "csv_files", file).selectExpr("*", "'X' acronym")
    )
    wide_row = assays.build_wide_table(files_df).first()
    assert (wide_row["a"], wide_row["cells"], wide_row["site_id"]) == ("1", "5", 1)
    assert wide_row[3:] == tuple("123456")
    monkeypatch.setattr(assays, "MOST_WIDE_COLUMNS", 2)
    with pytest.raises(ValueError, match="different headers"):
        assays.build_wide_table(files_df)


def test_wide_assay_table_supports_thousands_of_columns(spark):
    headers = [f"h{n}" for n in range(2001)]
    file = {"body": f"{','.join(headers)}\n" * 2}
    files_df = assays.read_assay_files(
        make_dataframe(spark, "csv_files", file).selectExpr("*", "'X' acronym")
    )
    wide_df = assays.build_wide_table(files_df)
    assert wide_df.columns[3:] == list(wide_df.first()[3:]) == headers


def test_reruns_use_cached_grades_page(spark, data_set, tmp_path):
    first_run_df = assays.assay_work_list(spark, data_set("awkward"), tmp_path).drop(
        "to_fetch"
    )
    rerun_df = assays.assay_work_list(spark, data_set("empty"), tmp_path).drop(
        "to_fetch"
    )
    assert_same_rows(rerun_df, first_run_df)


def test_downloaded_letters_are_not_requested_again(spark, data_set, tmp_path):
    def run_download():
        letters_df = filings.letter_download(spark, data_set("awkward"), tmp_path)
        return {outcome for (outcome,) in collect_rows(letters_df.select("outcome"))}

    assert run_download() == {"present", "downloaded", "failed"}
    assert run_download() == {"present", "failed"}


def test_letter_export_round_trips_arbitrary_file_names(
    spark, data_set, awkward_table, tmp_path, log
):
    export_dir = tmp_path / "the letters"
    filings.export_letters(awkward_table("filings"), export_dir, shards=3)
    (export_dir / "0" / "1" / "unreadable").symlink_to(tmp_path / "nowhere")
    (export_dir / "notes.txt").write_text("no letter")
    expected = slow_documents.letter_files(data_set("awkward"))
    assert_same_rows(filings.scan_letters(spark, export_dir, log), expected)
    assert ("notes.txt",) in collect_rows(
        log.read_list("unreadable_files").select("path")
    )


def test_extractor_error_skips_only_the_affected_file(
    spark, awkward_table, tmp_path, log
):
    n_exported = filings.export_letters(awkward_table("filings"), tmp_path / "letters")
    texts_df = filings.scan_letters(
        spark, tmp_path / "letters", log, lambda content: content.decode()
    )
    (failure,) = log.read_list("unreadable_files").collect()
    assert (
        failure.path.endswith("3_LetterofComment.pdf")
        and "UnicodeDecodeError" in failure.error
    )
    assert texts_df.count() == n_exported - 1


def test_top_terms_accepts_custom_stop_words(spark, data_set):
    top_terms_df = comments.comment_top_terms(
        spark, data_set("awkward"), stop_words=["fuel"], n_terms=1
    )
    assert_same_rows(top_terms_df, [(1, "tax", 40, 1, 1.0)])
