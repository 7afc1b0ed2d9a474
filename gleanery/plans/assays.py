"""Laboratory assays of crude and condensate grades: one CSV per grade, with varying headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.dates import ISO_DATE, to_date
from gleanery.functions.numbers import to_number
from gleanery.functions.strings import (
    add_suffix,
    render_template,
    split_measure_unit,
    trim,
)
from gleanery.operators import grids
from gleanery.operators.clustering import k_means
from gleanery.operators.joins import flag_matched, join_on, find_unmatched
from gleanery.operators.rows import compute_once, explode_numbered
from gleanery.plans.runs import JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.csv_text import csv_failure_reason, csv_grid
from gleanery.sources.fetch import DEFAULT_PAUSE, Source, request_all
from gleanery.sources.grid_type import GRID_TYPE
from gleanery.sources.html_tables import html_tables
from gleanery.sources.tables import read_table
from gleanery.stores import CsvStore, RunLog, Store
from gleanery.workspace import materialize, repartition_small_input

# The condensate grades, which are always loaded; every other grade is a crude.
CONDENSATES = ("CHN", "CRW", "CFT", "CPR", "CPM", "CRL", "SLD")
GRADE_CLASSES = ("crude", "condensate")
PATH_TEMPLATE = "/{grade_class}s/index.php?acr={acronym}"
ACRONYM, SAMPLE_DATE = "Acronym", "Sample Date"
# The (measure, unit) pairs used as features to cluster grades into families.
CLUSTER_FEATURES = {"density": ("Density", "kg/m³"), "sulphur": ("Sulphur", "wt%")}
NUM_CLUSTERS = 4

FILE_KEY = ("site_id", "file_name")
GRADE_KEY = ("site_id", "acronym")
GRADE_TABLES_SCHEMA = f"site_id bigint, tables array<{GRID_TYPE}>"
RECORD_KEY = ("site_id", "acronym", "record_no")
FIELD_COLUMNS = ("column_name", "field_text")
# Spark cannot read back a CSV table that is much wider than this.
MOST_WIDE_COLUMNS = 20_000


def grade_tables(listing_pages: DataFrame) -> DataFrame:
    """Extract the first two HTML `tables` from each site's current grade listing page."""
    pages = fetch_log.current(
        fetch_log.filter_by_kind(listing_pages, "grades"), per=["site_id"]
    )
    return pages.select("site_id", F.slice(html_tables("body"), 1, 2).alias("tables"))


def list_grades(listing_tables: DataFrame) -> DataFrame:
    """List each site's distinct grades in page order, then all condensates, even if repeated."""
    tables = grids.split_header(
        listing_tables.select("site_id", F.get("tables", 0).alias("grid"))
    )
    cells = F.transform("rows", lambda row: F.get(row, grids.column_number(ACRONYM)))
    acronyms = F.concat(
        F.array_distinct(F.array_compact(cells)), F.lit(list(CONDENSATES))
    )
    valid_tables = tables.filter(grids.has_columns([ACRONYM]))
    grade_class = F.when(F.col("acronym").isin(*CONDENSATES), "condensate").otherwise(
        "crude"
    )
    return explode_numbered(
        valid_tables, acronyms, "position", "acronym", start=1
    ).select(
        "site_id",
        "position",
        "acronym",
        grade_class.alias("grade_class"),
        add_suffix("acronym", ".CSV").alias("file_name"),
    )


def filter_landed_assays(csv_files: DataFrame) -> DataFrame:
    """Return the successful fetches of assay files."""
    return fetch_log.filter_successful(fetch_log.filter_by_kind(csv_files, "assay"))


def read_assay_files(files: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `header` and `rows`, setting a reject `reason` if invalid."""
    parsed = compute_once(repartition_small_input(files), grid=csv_grid("body"))
    reason = F.when(F.col("body").isNull(), "missing_file").otherwise(
        csv_failure_reason("grid")
    )
    return grids.split_header(parsed.withColumn("reason", reason).drop("body"))


def join_grade_files(grades: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Left-join each grade to its latest successfully fetched file and parse the file."""
    latest_files = fetch_log.latest(
        filter_landed_assays(csv_files), per=FILE_KEY
    ).select(*FILE_KEY, "body")
    return read_assay_files(join_on(grades, latest_files, FILE_KEY, "left"))


def unpivot_assay_files(files: DataFrame) -> DataFrame:
    """Unpivot valid files to one row per non-empty field, keeping the file-level columns."""
    cells = grids.explode_cells(fetch_log.filter_accepted(files)).filter(
        "cell_text IS NOT NULL"
    )
    renamed = cells.selectExpr(
        "*",
        "row_no + 1 AS record_no",
        "header AS column_name",
        "cell_text AS field_text",
    )
    return renamed.drop("row_no", "col_no", "header", "row_key", "cell_text")


def _disambiguate_column_names(labels: list[str]) -> list[str]:
    """Add a numeric suffix to duplicate labels, comparing case-insensitively as Spark does."""
    names: dict[str, str] = {}
    for name in labels:
        while name.lower() in names:
            name = f"{name} #{len(names)}"
        names[name.lower()] = name
    return list(names.values())


def build_wide_table(files: DataFrame) -> DataFrame:
    """Combine valid `files` into one wide table with the union of their columns, matched by name.

    Raises a `ValueError` if there are more than `MOST_WIDE_COLUMNS` distinct headers.
    """
    valid_files = fetch_log.filter_accepted(files).withColumn(
        "header", grids.disambiguate_headers(F.col("header"))
    )
    header_positions = valid_files.select(
        F.posexplode("header").alias("place", "label")
    )
    avg_positions = header_positions.groupBy("label").agg(F.avg("place").alias("place"))
    labels = [
        row.label
        for row in avg_positions.orderBy("place", "label").take(MOST_WIDE_COLUMNS + 1)
    ]
    if len(labels) > MOST_WIDE_COLUMNS:
        raise ValueError(
            f"the assay files have over {MOST_WIDE_COLUMNS} different headers"
        )
    fields = {f"field_{i}": label for i, label in enumerate(labels)}
    records = grids.select_by_header(valid_files, **fields).withColumn(
        "record_no", F.col("row_no") + 1
    )
    return records.select(*RECORD_KEY, *fields).toDF(
        *_disambiguate_column_names([*RECORD_KEY, *labels])
    )


def combine_assays(
    listing_pages: DataFrame, csv_files: DataFrame, folder: str, log: RunLog
) -> DataFrame:
    """Overwrite the `crudes` and `condensates` CSVs in `folder` and return both in long format."""
    files = materialize(
        join_grade_files(list_grades(grade_tables(listing_pages)), csv_files)
    )
    log.write_list(
        "rejects", files.filter("reason IS NOT NULL").select(*FILE_KEY, "reason")
    )
    for grade_class in GRADE_CLASSES:
        table = build_wide_table(files.filter(F.col("grade_class") == grade_class))
        store = CsvStore(files.sparkSession, f"{folder}/{grade_class}s", table.schema)
        log.record(
            "assays", grade_class=grade_class, rows_written=store.overwrite(table)
        )
    fields = unpivot_assay_files(files)
    return fields.select(
        "site_id", "grade_class", "acronym", "record_no", *FIELD_COLUMNS
    )


def build_assay_requests(listing_pages: DataFrame) -> DataFrame:
    """Build a request for each grade's file, using the base URL of its site's listing page."""
    pages = fetch_log.filter_successful(
        fetch_log.filter_by_kind(listing_pages, "grades")
    )
    grades = list_grades(grade_tables(listing_pages)).drop("position").distinct()
    with_base_url = join_on(grades, fetch_log.get_latest_base_urls(pages), ["site_id"])
    url = render_template("{base_url}" + PATH_TEMPLATE)
    return with_base_url.select(
        *FILE_KEY, F.lit("assay").alias("kind"), url.alias("url")
    )


def update_assays(
    listing_pages: DataFrame,
    source: Source,
    landing: Store,
    folder: str,
    log: RunLog,
    pause: float = DEFAULT_PAUSE,
) -> DataFrame:
    """Fetch the assay files missing from the `landing` fetch log, then run `combine_assays`."""
    missing = find_unmatched(
        build_assay_requests(listing_pages),
        filter_landed_assays(landing.read_or_empty()),
        FILE_KEY,
    )
    responses = request_all(missing, source, landing, pause)
    log.write_list("failed_requests", fetch_log.get_failed_requests(responses))
    return combine_assays(listing_pages, landing.read_or_empty(), folder, log)


def profile_grades(files: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and latest value per grade and measure.

    Expects one file per grade.
    """
    records = grids.select_by_header(
        fetch_log.filter_accepted(files), sampled=SAMPLE_DATE
    ).select(
        *GRADE_KEY,
        "grade_class",
        "row_no",
        to_date(trim("sampled"), ISO_DATE).alias("sampled"),
        F.array_distinct(F.arrays_zip("header", "cells")).alias("fields"),
    )
    measure, unit = split_measure_unit("header")
    fields = records.select("*", F.inline_outer("fields")).filter("cells IS NOT NULL")
    values = compute_once(fields, measure=measure, unit=unit, value=to_number("cells"))
    has_date_and_value = F.col("sampled").isNotNull() & F.col("value").isNotNull()
    recency_key = F.shiftleft(F.unix_date("sampled").cast("bigint"), 32) + F.col(
        "row_no"
    )
    return (
        values.filter("measure IS NOT NULL")
        .groupBy(*GRADE_KEY, "measure", "unit", "grade_class")
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_unreadable"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", F.when(has_date_and_value, recency_key)).alias(
                "latest_value"
            ),
        )
    )


def grade_families(profile: DataFrame, families: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster grades with k-means on density and sulphur content; `family` 1 is the lightest.

    Grades missing either measure are dropped.
    """
    features = [
        F.max(
            F.when(
                (profile.measure == measure) & (profile.unit == unit),
                profile.mean_value,
            )
        ).alias(name)
        for name, (measure, unit) in CLUSTER_FEATURES.items()
    ]
    return k_means(
        profile.groupBy(*GRADE_KEY).agg(*features).dropna(),
        list(CLUSTER_FEATURES),
        families,
        "family",
    )


def assay_work_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each site's assay files in order, using a snapshot of its grade listing tables."""
    pages = read_table(spark, data_dir, "listing_pages")
    snapshot = JobOutputs(spark, out_dir).parquet("grade_tables", GRADE_TABLES_SCHEMA)
    grades = list_grades(snapshot.read_or_build(lambda: grade_tables(pages)))
    landed = filter_landed_assays(read_table(spark, data_dir, "csv_files"))
    return flag_matched(grades, landed, FILE_KEY, "landed").select(
        "site_id",
        "position",
        "acronym",
        "file_name",
        render_template(PATH_TEMPLATE).alias("path"),
        (~F.col("landed")).alias("to_fetch"),
    )


def crude_assays_combine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the assay files of all grades into a crudes table and a condensates table."""
    outputs = JobOutputs(spark, out_dir)
    pages, files = (
        read_table(spark, data_dir, name) for name in ("listing_pages", "csv_files")
    )
    return combine_assays(pages, files, outputs.folder, outputs.log)


def assay_grade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each grade's measured properties, with units parsed from the file headers."""
    grades = list_grades(grade_tables(read_table(spark, data_dir, "listing_pages")))
    files = read_table(spark, data_dir, "csv_files")
    return profile_grades(join_grade_files(grades.drop("position").distinct(), files))


def assay_grade_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    families: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster grades into families by density and sulphur, and write each family's centroid."""
    grades = grade_families(assay_grade_profile(spark, data_dir), families)
    feature_means = [F.avg(name).alias(name) for name in CLUSTER_FEATURES]
    centroids = grades.groupBy("family").agg(
        *feature_means, F.count("*").alias("n_grades")
    )
    JobOutputs(spark, out_dir).publish("grade_families", centroids)
    return grades
