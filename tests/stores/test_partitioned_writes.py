"""Tasks must not buffer rows when writing to a partitioned store."""

from datetime import date

import pytest

from gleanery.plans.fuel import reports
from gleanery.session import settings
from gleanery.stores import PartitionedStore
from tests.builders import write_data_dir, html
from tests.helpers import assert_same_rows, capture_plans


def test_backfill_does_not_shuffle_or_sort_price_rows(spark, tmp_path):
    # Synthetic report data.
    grid = [
        ["Prices"],
        ["in cents"],
        ["City", "1/2"],
        ["Town", "1.5"],
        ["Town", "1.5"],
        ["", "?"],
    ]
    report_params = {"product": "Diesel", "report": "Retail", "frequency": "Weekly"}
    years = [2010, 2011] * 4
    fetches = [
        {
            **report_params,
            "report_year": year,
            "url": f"https://{n}.example",
            "body": html(grid).encode(),
        }
        for n, year in enumerate(years)
    ]
    data_dir = write_data_dir(tmp_path, fuel_reports=fetches)
    results = []
    plans = capture_plans(
        spark, lambda: results.append(reports.fuel_prices_backfill(spark, data_dir))
    )
    (write_plan,) = (plan for plan in plans if "posexplode" in plan)
    post_explode_plan = write_plan.split("Generate", 1)[0]
    assert "Exchange" not in post_explode_plan and "Sort" not in post_explode_plan
    cells = [("Town", 1.5), ("Town", 1.5), (None, None)]
    expected = [(*cell, date(year, 1, 2)) for year in years for cell in cells]
    assert_same_rows(results[0].select("region", "price", "price_date"), expected)
    assert len(results[0].inputFiles()) == 2


@pytest.mark.parametrize("gather_early", [False, True])
@pytest.mark.parametrize("n_years", [3, 40])
def test_writes_one_file_per_partition_with_nulls_and_duplicates(
    spark, tmp_path, gather_early, n_years
):
    store = PartitionedStore(
        spark, tmp_path, "year int, name string", "year", None, gather_early
    )
    rows = [
        (year, name) for name in ("a", None, "a") for year in (None, *range(n_years))
    ]
    input_df = spark.createDataFrame(rows, store.schema)
    assert store.append(store.gather(input_df.filter("false"))) == 0
    assert store.append(store.gather(input_df)) == len(rows)
    assert_same_rows(store.read(), rows)
    assert_same_rows(store.read_where("year", 2), [(2, "a"), (2, "a"), (2, None)])
    assert len(store.read().inputFiles()) == n_years + 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    store = PartitionedStore(
        spark, tmp_path, "year int, id bigint", "year", gather_early=True
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr("2019 AS year", "id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}):
        store.append(store.gather(df))
    assert len(store.read().inputFiles()) > 1
