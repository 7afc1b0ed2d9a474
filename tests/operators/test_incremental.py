import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.operators import incremental
from gleanery.operators.incremental import find_new_rows
from gleanery.operators.joins import distinct_values, join_on
from gleanery.operators.rows import align_types, latest_per_key
from gleanery.session import settings
from tests.brute_force.formats import simulate_incremental_append, group_by
from tests.helpers import assert_same_rows, get_executed_plan

NAME_VALUE_SCHEMA = "name string, value double"


@pytest.mark.parametrize("scope", [(), ["name"]])
def test_find_new_rows_keeps_duplicates_and_matches_nulls(spark, scope):
    incoming_rows = [
        ("a", None),
        ("b", 1.0),
        ("b", 1.0),
        ("c", 2.0),
        ("c", 2.0),
        ("B", 1.0),
        ("z", 0.0),
    ]
    stored_df = spark.createDataFrame(
        [("a", math.nan), ("b", 1.0), ("z", -0.0)], NAME_VALUE_SCHEMA
    )
    assert_same_rows(
        find_new_rows(
            spark.createDataFrame(incoming_rows, NAME_VALUE_SCHEMA), stored_df, scope
        ),
        incoming_rows[3:6],
    )


def test_find_new_rows_aligns_types_and_preserves_extra_columns(spark):
    rows = [(7, "1.0", "b"), (8, "2", "b")]
    incoming_df = spark.createDataFrame(rows, "n int, value string, name string")
    assert_same_rows(
        find_new_rows(
            incoming_df, spark.createDataFrame([("b", 1.0)], NAME_VALUE_SCHEMA)
        ),
        [(8, 2.0, "b")],
    )


def test_missing_source_column_raises(spark):
    stored_df = spark.createDataFrame([], NAME_VALUE_SCHEMA)
    with pytest.raises(ValueError, match="value"):
        find_new_rows(stored_df.drop("value"), stored_df)
    with pytest.raises(ValueError, match="link"):
        distinct_values(stored_df, ["link"])


@pytest.mark.parametrize("most_scopes", [1, 100])
def test_scope_filter_is_pushed_down_without_changing_results(
    spark, tmp_path, monkeypatch, most_scopes
):
    monkeypatch.setattr(incremental, "MOST_BROADCAST_SCOPES", most_scopes)
    existing_rows = [(2019, "a"), (2019, None), (None, "a")]
    new_rows = [(2019, "b"), (2020, "a")]
    stored_df = spark.createDataFrame(
        [(2001, "a"), (2019, "c"), *existing_rows], "year int, url string"
    )
    stored_df.write.parquet(f"{tmp_path}/stored")
    incoming_df = spark.createDataFrame(existing_rows + new_rows, stored_df.schema)
    result_df = find_new_rows(
        incoming_df, spark.read.parquet(f"{tmp_path}/stored"), scope=["year", "url"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(result_df)
    assert "GreaterThanOrEqual(year,2019)" in plan
    assert ("Broadcast" in plan) == (most_scopes == 100)
    assert_same_rows(result_df, new_rows)


def test_pruning_matches_scope_columns_of_different_types(spark):
    stored_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "a")], "site bigint, url string"
    )
    incoming_df = spark.createDataFrame([(1, "a")], "site int, url string")
    assert_same_rows(
        incremental.prune_to_incoming_scope(stored_df, incoming_df, ["site", "url"]),
        [(1, "a")],
    )


@pytest.mark.parametrize(("most_scopes", "rows_left"), [(3, 3), (2, 20), (1, 30)])
def test_pruning_granularity_depends_on_broadcast_limit(
    spark, monkeypatch, most_scopes, rows_left
):
    monkeypatch.setattr(incremental, "MOST_BROADCAST_SCOPES", most_scopes)
    stored_df = spark.range(100).selectExpr("id DIV 10 AS year", "id")
    pruned_df = incremental.prune_to_incoming_scope(
        stored_df, stored_df.filter("id IN (20, 21, 40)"), ["year"], ["id"]
    )
    assert pruned_df.count() == rows_left


NAMES = st.sampled_from(["a", "", None])
VALUES = st.sampled_from([1.0, None])


@given(st.lists(st.tuples(st.integers(1, 4), NAMES, VALUES), min_size=10))
def test_keep_earliest_arrivals_matches_sequential_batch_loads(spark, rows):
    batches = group_by(
        sorted(rows, key=lambda row: row[0]), lambda row: row[0]
    ).values()
    df = spark.createDataFrame(rows, f"batch int, {NAME_VALUE_SCHEMA}")
    earliest_df = incremental.keep_earliest_arrivals(
        df, ["name", "value"], ["batch"]
    ).drop("batch")
    assert_same_rows(
        earliest_df,
        simulate_incremental_append([row[1:] for row in batch] for batch in batches),
    )


def test_filter_after_watermark_keeps_later_rows_and_new_keys(spark):
    incoming_df = spark.createDataFrame(
        [(s, m) for s in "ab" for m in (1, 2, 3)], "site string, m int"
    )
    watermarks_df = incremental.get_high_watermarks(
        incoming_df.filter("site = 'a' AND m < 3"), ["site"], "m"
    )
    result_df = incremental.filter_after_watermark(
        incoming_df, watermarks_df, ["site"], "m"
    )
    assert_same_rows(
        result_df, [("a", 3, 2), ("b", 1, None), ("b", 2, None), ("b", 3, None)]
    )


def test_latest_per_key_does_not_merge_values_across_rows(spark):
    rows = [(None, 1, "old"), (None, 2, None), ("k", None, "null"), ("k", 0, "zero")]
    df = spark.createDataFrame(rows, "key string, at int, text string")
    assert_same_rows(latest_per_key(df, ["key"], ["at"]), [rows[1], rows[3]])


def test_invalid_cast_raises_unless_lenient(spark):
    invalid_df = spark.createDataFrame([("x",)], "n string")
    schema = StructType.fromDDL("n int")
    assert_same_rows(align_types(invalid_df, schema, lenient=True), [(None,)])
    with pytest.raises(PySparkException):
        align_types(invalid_df, schema).collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_when_right_side_is_aggregated_by_join_key(spark, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 50,
    }
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    key_counts_df = (
        skewed_df.groupBy("key").agg(F.count("*").alias("size")).filter("key < 900")
    )
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            join_on(skewed_df, key_counts_df, ["key"], how)
        )
