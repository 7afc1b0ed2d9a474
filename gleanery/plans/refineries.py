"""Load refining capacity from workbooks with a row per facility and a column per process and unit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import to_number
from gleanery.operators import grids
from gleanery.operators.joins import join_on
from gleanery.operators.nearest import join_nearest, filter_valid_coordinates
from gleanery.operators.rows import compute_once, where_equal
from gleanery.plans import places
from gleanery.plans.runs import JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.tables import read_table
from gleanery.sources.workbooks import sheet_grid
from gleanery.stores import RunLog, Store
from gleanery.workspace import cached, repartition_small_input

SHEET_NAME = "Refineries"
# Maps the output columns that identify a facility to their sheet headers.
IDENTITY_COLUMNS = {
    "country": "Country",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "facility_name": "Facility Name",
    "owner_name": "Owner Name (Company)",
    "province": "State / Province / Territory",
    "facility_type": "Type",
}
# The sheet has a capacity column named `process (unit)` for each of these processes and units.
PROCESSES = (
    "Atmospheric Distillation",
    "Vacuum Distillation",
    "Catalytic Disintegration",
    "Viscosity Reduction",
    "Catalytic Reformation",
    "Alkylation and Isomerization",
    "Hydrodesulphurization",
    "Coking",
    "Asphalt Production",
)
UNITS = ("Mb/d", "km³/d")
MEASURES = {
    f"{process} ({unit})": (process, unit) for process in PROCESSES for unit in UNITS
}
HEADERS = (*IDENTITY_COLUMNS.values(), *MEASURES)
# Selects the subset that is published for use in maps.
CANADIAN_DISTILLATION_FILTER = {
    "country": "Canada",
    "facility_type": "Refinery",
    "refining_type": "Atmospheric Distillation",
}

CAPACITIES_SCHEMA = (
    "site_id bigint, country string, latitude double, longitude double, facility_name string, "
    "owner_name string, province string, facility_type string, refining_type string, "
    "capacity double, unit string"
)


def read_sheets(fetches: DataFrame) -> DataFrame:
    """Replace each workbook `body` with its parsed sheet `grid` or a rejection `reason`."""
    sheets = compute_once(
        repartition_small_input(fetches), sheet=sheet_grid("body", SHEET_NAME)
    )
    reason = F.coalesce(fetch_log.request_failure_reason(), "sheet.reason")
    return sheets.withColumns({"grid": F.col("sheet.grid"), "reason": reason}).drop(
        "body", "sheet"
    )


def read_workbooks(fetches: DataFrame) -> DataFrame:
    """Parse each current workbook into `header` and `rows`, with a rejection `reason` if invalid."""
    tables = grids.split_header(
        read_sheets(fetch_log.get_latest_success_or_failure(fetches))
    )
    schema_error = F.when(~grids.has_columns(HEADERS), "missing_column")
    return tables.withColumn("reason", F.coalesce("reason", schema_error))


def extract_facilities(workbooks: DataFrame) -> DataFrame:
    """Return one row per facility in accepted workbooks; capacities are strings, named by header."""
    tables = grids.drop_blank_rows(fetch_log.filter_accepted(workbooks))
    facilities = grids.select_by_header(
        tables, **IDENTITY_COLUMNS, **{header: header for header in MEASURES}
    )
    return facilities.withColumns(
        {name: to_number(name) for name in ("latitude", "longitude")}
    )


def extract_capacities(workbooks: DataFrame) -> DataFrame:
    """Unpivot to one row per facility, process and unit, keeping null capacities."""
    stack_args = ", ".join(
        f"'{process}', `{h}`, '{unit}'" for h, (process, unit) in MEASURES.items()
    )
    stack_expr = (
        f"stack({len(MEASURES)}, {stack_args}) AS (refining_type, capacity, unit)"
    )
    unpivoted = extract_facilities(workbooks).selectExpr(
        "site_id", *IDENTITY_COLUMNS, stack_expr
    )
    return unpivoted.withColumn("capacity", to_number("capacity"))


def load_capacities(fetches: DataFrame, target: Store, log: RunLog) -> None:
    """Overwrite the capacity table, leaving it unchanged if the workbooks yield no rows."""
    with cached(read_workbooks(fetches)) as workbooks:
        log.write_list("rejects", fetch_log.rejects(workbooks))
        log.record(
            "capacities", rows_written=target.replace(extract_capacities(workbooks))
        )


def export_capacities(
    fetches: DataFrame,
    store: Store,
    log: RunLog,
    filters: Mapping[str, str] | None = None,
) -> None:
    """Append capacity rows not already in `store`, optionally restricted by equality `filters`."""
    with cached(read_workbooks(fetches)) as workbooks:
        log.write_list("rejects", fetch_log.rejects(workbooks))
        capacities = where_equal(extract_capacities(workbooks), filters or {})
        log.record("export", rows_added=store.append_new(capacities))


def roll_up_capacities(capacities: DataFrame) -> DataFrame:
    """Sum capacity per process and unit by province, by country and overall, with share of total."""
    measure_keys = ["refining_type", "unit"]
    grouping_sets = [
        [*measure_keys, "country", "province"],
        [*measure_keys, "country"],
        measure_keys,
    ]
    area_level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("province") == 1, "country")
        .otherwise("province")
    )
    totals = (
        capacities.filter("capacity IS NOT NULL")
        .distinct()
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            area_level.alias("area_level"),
            F.count("*").alias("n_facilities"),
            F.sum("capacity").alias("capacity"),
        )
    )
    # Small enough to broadcast: one row for each of the 18 measures.
    grand_totals = totals.filter("area_level = 'all'").selectExpr(
        *measure_keys, "capacity AS overall"
    )
    return join_on(totals, F.broadcast(grand_totals), measure_keys).selectExpr(
        *measure_keys,
        "area_level",
        "country",
        "province",
        "n_facilities",
        "capacity",
        "try_divide(capacity, overall) AS share",
    )


def refinery_capacity_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the refinery workbooks into a table with a row per facility, process and unit."""
    outputs = JobOutputs(spark, out_dir)
    table = outputs.parquet("refinery_capacity", CAPACITIES_SCHEMA)
    load_capacities(read_table(spark, data_dir, "refinery_books"), table, outputs.log)
    return table.read()


def refinery_distillation_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Export Canadian refineries' distillation capacity as CSV; repeated `runs` are idempotent."""
    outputs = JobOutputs(spark, out_dir)
    store = outputs.csv("distillation_capacity", CAPACITIES_SCHEMA)
    fetches = read_table(spark, data_dir, "refinery_books")
    for _ in range(runs):
        export_capacities(
            fetches,
            store,
            RunLog(spark, outputs.path("log")),
            CANADIAN_DISTILLATION_FILTER,
        )
    return store.read()


def refinery_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the refining capacity of each process by province, by country and overall."""
    return roll_up_capacities(
        extract_capacities(
            read_workbooks(read_table(spark, data_dir, "refinery_books"))
        )
    )


def nearest_refinery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest refinery to every city and town, and the distance to it."""
    coordinate_columns = ["latitude", "longitude"]
    towns = places.read_places(spark, data_dir).select(
        "site_id", "name", *coordinate_columns
    )
    facilities = extract_facilities(
        read_workbooks(read_table(spark, data_dir, "refinery_books"))
    )
    refineries = facilities.filter("facility_type = 'Refinery'").selectExpr(
        "site_id AS refinery_site_id", "facility_name", *coordinate_columns
    )
    label_columns = ["refinery_site_id", "facility_name"]
    return join_nearest(
        filter_valid_coordinates(towns.dropna()),
        filter_valid_coordinates(refineries.dropna()),
        label_columns,
    )
