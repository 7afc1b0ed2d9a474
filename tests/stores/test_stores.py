import uuid
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery.stores import CsvStore, DatabaseTable, KeyedStore, ParquetStore, RunLog
from gleanery.stores.database import get_jdbc_url
from tests.awkward import EDGE_CASE_TEXTS
from tests.helpers import assert_same_rows, get_executed_plan, text_strategy

SCHEMA = "name string, value double, day date, seen timestamp_ntz"
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture(params=["parquet", "csv", "database"])
def store(request, spark, tmp_path):
    if request.param == "database":
        table_name = f"t{uuid.uuid4().hex}"
        return DatabaseTable(
            spark, get_jdbc_url(spark), table_name, SCHEMA, split_by="day"
        )
    return {"parquet": ParquetStore, "csv": CsvStore}[request.param](
        spark, tmp_path, SCHEMA
    )


def named(spark, *names):
    return spark.createDataFrame([(name, None, None, None) for name in names], SCHEMA)


def make_failing_df(spark):
    name_col = F.when(F.col("name") == "bad", F.raise_error("stopped")).otherwise(
        F.col("name")
    )
    return named(spark, *"abcdefg", "bad").withColumn("name", name_col)


def test_values_round_trip_and_columns_resolve_by_name(spark, store):
    seen_at = datetime(2019, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, 0.1 + n / 5, date(2019, 1, n + 1), seen_at)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_df = spark.createDataFrame([*rows, (None,) * 4], SCHEMA)
    assert store.append(input_df.select(*reversed(input_df.columns))) == len(rows) + 1
    assert_same_rows(store.read(), input_df)
    assert store.append_new(input_df) == 0


def test_new_only_skips_existing_rows_by_exact_string_match(spark, store):
    assert store.write(named(spark, "a", "a"), new_only=True) == 2
    assert store.write(named(spark, "a", "A", "a ", "a "), new_only=True) == 3
    assert store.write(named(spark, "a")) == 1


def test_empty_write_is_noop(spark, store):
    assert store.append(named(spark)) == 0
    assert not store.exists() and store.read_or_empty().isEmpty()
    store.replace(named(spark, "old"))
    store.replace(named(spark, "new"))
    assert store.replace(named(spark)) == 0
    assert_same_rows(store.read(), named(spark, "new"))


def test_empty_overwrite_clears_table_and_preserves_schema(spark, store):
    store.append(named(spark, "old"))
    store.overwrite(named(spark))
    assert store.exists() and store.read().isEmpty()
    assert store.read().dtypes == named(spark).dtypes


def test_replace_mode_rejects_new_only(spark, store):
    with pytest.raises(ValueError, match="erase its history"):
        store.write(named(spark, "a"), mode="replace", new_only=True)


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_failed_write_preserves_existing_rows(spark, store, mode):
    store.append(named(spark, "old"))
    with pytest.raises(SPARK_ERRORS):
        store.write(make_failing_df(spark), mode)
    assert_same_rows(store.read(), named(spark, "old"))


TEXTS = st.none() | text_strategy(
    '"', ",", "\\", "\n", "\r", " ", "#", "\t", "é", "\N{BOM}", "\0"
)
NUMBERS = st.floats(allow_nan=False, allow_infinity=False)


@given(st.lists(st.tuples(TEXTS, NUMBERS, TEXTS), min_size=40))
def test_csv_store_round_trips_strings_and_numbers(spark, tmp_path_factory, rows):
    store = CsvStore(
        spark, tmp_path_factory.mktemp("csv"), "a string, n double, b string"
    )
    store.append(spark.createDataFrame(rows, store.schema))
    assert_same_rows(store.read(), rows)


def test_read_or_build_rebuilds_after_uncommitted_write(spark, tmp_path):
    store = ParquetStore(spark, tmp_path, SCHEMA)
    store.append(named(spark, "never committed"))
    (commit,) = (tmp_path / "_commits").glob("0*")
    commit.unlink()
    assert_same_rows(store.read_or_build(lambda: named(spark, "a")), named(spark, "a"))
    assert_same_rows(store.read_or_build(lambda: named(spark, "b")), named(spark, "a"))
    assert store.unused_loads() == [f"{tmp_path}/{commit.name}"]


def test_row_count_falls_back_to_file_scan_on_metrics_timeout(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gleanery.workspace.COUNT_PATIENCE_SECONDS", 0)
    store = CsvStore(spark, tmp_path, SCHEMA)
    assert [store.append(named(spark, *names)) for names in ("", "ab")] == [0, 2]


def test_unreadable_store_raises(spark, tmp_path):
    store = ParquetStore(spark, tmp_path / "store", SCHEMA)
    store.append(named(spark, "a").coalesce(1))
    next(tmp_path.glob("store/*/*.parquet")).write_bytes(b"damaged on purpose")
    with pytest.raises(SPARK_ERRORS):
        store.append_new(named(spark, "a"))
    with pytest.raises(OSError, match="no store has written"):
        ParquetStore(spark, tmp_path, SCHEMA).read()


def test_tagged_write_is_idempotent_after_compaction(spark, tmp_path):
    store = ParquetStore(spark, tmp_path, SCHEMA)
    assert store.append(named(spark, "a"), tag="x-1") == 1
    store.compact()
    assert [store.append(named(spark, "a"), tag) for tag in ("x-1", "x-11")] == [0, 1]
    with pytest.raises(ValueError, match="tag"):
        store.append(named(spark, "a"), tag="../x")


def test_store_with_origin_writes_only_new_rows(spark, tmp_path):
    store = ParquetStore(spark, tmp_path, SCHEMA, origin=named(spark, "a"))
    store.append_new(named(spark, "a", "b"))
    assert_same_rows(store.read(), named(spark, "a", "b"))
    assert_same_rows(store.read_written(), named(spark, "b"))
    store.compact()
    assert_same_rows(store.read(), named(spark, "a", "b"))


@pytest.mark.parametrize("most_pieces", [1, 2, 8])
def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path, most_pieces):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    store = KeyedStore(
        spark, tmp_path, "key int, n bigint", sum_by_key, "key div 10", most_pieces
    )
    store.merge(
        spark.createDataFrame([(1, 1), (11, 1), (12, 1), (None, 1)], store.schema)
    )
    unaffected_files = {path for path in store.read().inputFiles() if "part=0" in path}
    updates_df = spark.createDataFrame(
        [(11, 1), (11, 1), (13, 1), (None, 1)], store.schema
    )
    for tag in ("a", "b", "b", "c"):
        store.merge(updates_df, tag)
    assert_same_rows(store.read(), [(1, 1), (11, 7), (12, 1), (13, 3), (None, 4)])
    files = store.read().inputFiles()
    assert unaffected_files and unaffected_files <= set(files)
    assert (
        len({path.rpartition("/")[0] for path in files if "part=1" in path})
        <= most_pieces
    )


def test_reading_missing_database_table_raises(spark):
    with pytest.raises(SPARK_ERRORS):
        DatabaseTable(spark, get_jdbc_url(spark), "absent", SCHEMA).read()


def test_database_read_pushes_down_date_but_not_string_predicates(spark):
    table = DatabaseTable(spark, get_jdbc_url(spark), "filtered", SCHEMA)
    table.append(named(spark, "a", "a ").withColumn("day", F.lit(date(2019, 1, 2))))
    filtered_df = (
        table.read().filter("name = 'a' AND day > DATE '2019-01-01'").select("name")
    )
    pushed_filters = (
        get_executed_plan(filtered_df)
        .partition("PushedFilters: [")[2]
        .partition("]")[0]
    )
    assert "GreaterThan(day" in pushed_filters and "EqualTo" not in pushed_filters
    assert_same_rows(filtered_df, [("a",)])


def test_rows_staged_twice_by_a_retried_task_are_published_once(spark):
    class DuplicateStagingTable(DatabaseTable):
        is_first_attempt = True

        def _create(self, table, df):
            super()._create(table, df.union(df) if self.is_first_attempt else df)
            self.is_first_attempt = False

    table = DuplicateStagingTable(spark, get_jdbc_url(spark), "retried", SCHEMA)
    table.append(named(spark, "a", "b"))
    assert_same_rows(table.read(), named(spark, "a", "b"))


def test_logs_can_be_queried_across_runs(spark, tmp_path):
    for count in (1, 2):
        log = RunLog(spark, tmp_path)
        log.record("load", rows_added=count)
        log.write_list("rejects", spark.range(count))
        assert log.read_list("rejects").count() == count
    assert_same_rows(
        spark.read.json(f"{tmp_path}/events").select("rows_added"), [(1,), (2,)]
    )
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 3
