"""Price rows are wide because they include the report URL, so each task must aggregate fewer rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gleanery import workspace
from gleanery.stores import KeyedStore
from gleanery.streaming import fuel
from tests.builders import write_data_dir, html
from tests.helpers import assert_same_rows

REPORT_PARAMS = {
    "report_year": 2010,
    "product": "Diesel",
    "report": "Retail",
    "frequency": "Weekly",
}


def fetch(name, rows, **overrides):
    """Build a fetch log record for a synthetic report."""
    body = html([["Prices"], ["in cents"], ["City", "1/2"], *rows]).encode()
    return {
        **REPORT_PARAMS,
        "url": f"https://one.example/{name}",
        "body": body,
        **overrides,
    }


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_prices_are_merged_and_read_in_smaller_tasks_than_default(
    spark, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_save = KeyedStore._save

    def save_and_record_size(store, df, path):
        original_save(store, df, path)
        max_partition_sizes.append(max_partition_rows(df))

    monkeypatch.setattr(KeyedStore, "_save", save_and_record_size)
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)
    n_reports = 100 * spark.sparkContext.defaultParallelism
    fetches = [fetch(n, [["Town", "1.5"]]) for n in range(n_reports)]
    data_dir = write_data_dir(tmp_path / "data", fuel_reports=fetches)
    prices_df = fuel.stream_fuel_reports(spark, data_dir, tmp_path / "out")
    # Each report has six cells and one price.
    assert max_partition_sizes[0] < 100 / 6
    store = fuel.open_observed_price_store(spark, f"{tmp_path}/out/seen_fuel_prices")
    store.merge(prices_df)
    assert_same_rows(store.read().select("price", "n_fetches"), [(1.5, 2)] * n_reports)
    assert max_partition_rows(store.read()) < 100 / 2


@pytest.mark.parametrize(
    ("ordinary", "wide"), [(40, 160), (100, 200), (200, 200), (300, 1200)]
)
def test_row_width_alone_does_not_push_partitions_past_shuffle_bypass_threshold(
    spark, ordinary, wide
):
    repartitioned_df = workspace.repartition_wide_rows(
        spark.range(9), ["id"], ordinary * workspace.ROWS_PER_TASK
    )
    assert repartitioned_df.rdd.getNumPartitions() == wide


def test_null_and_duplicate_prices_are_counted_once_per_fetch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 8)
    rows = [
        ["Town", "1.5"],
        ["Town", "1.5"],
        [None, "2"],
        ["Port", "n/a"],
        ["Port", None],
    ]
    early = datetime(2019, 1, 1)
    late = datetime(2019, 2, 1)
    price_date = date(2010, 1, 2)
    fetches = [
        fetch("a", rows, fetched_at=late),
        fetch("a", rows[2:], fetched_at=early),
    ]
    data_dir = write_data_dir(
        tmp_path / "data", fuel_reports=[*fetches, fetch("empty", [])]
    )
    prices_df = fuel.stream_fuel_reports(spark, data_dir).drop(
        "site_id", "url", *REPORT_PARAMS
    )
    expected = [
        ("Town", price_date, 1.5, late, late, 1),
        (None, price_date, 2.0, early, late, 2),
        ("Port", price_date, None, early, late, 2),
    ]
    assert_same_rows(prices_df, expected)
