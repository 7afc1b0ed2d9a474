"""Test helpers for comparing results and inspecting query plans."""

import math
from collections import Counter
from itertools import takewhile
from pathlib import Path

import duckdb
from hypothesis import strategies as st
from pyspark.sql import DataFrame


def collect_rows(result):
    """Collect a DataFrame or any iterable of rows into a list of hashable tuples."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in result
    ]


def _row_sort_key(row):
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return (
        repr([value for value in row if not isinstance(value, float)]),
        rounded_floats,
    )


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that rows and duplicate counts match, ignoring order and float rounding error."""
    actual = Counter(collect_rows(actual))
    expected = Counter(collect_rows(expected))
    extra = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    counts = len(extra), len(missing)
    assert counts[0] == counts[1], f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, wanted {expected_row}"


def assert_column_mapping(spark, column_func, cases, data_type="string"):
    """Assert that `column_func` maps each key of `cases` to its value."""
    df = spark.createDataFrame(list(enumerate(cases)), f"n int, value {data_type}")
    results = dict(df.select("n", column_func(df.value)).collect())
    assert {value: results[n] for n, value in enumerate(cases)} == cases


def text_strategy(*fragments):
    """Return a Hypothesis strategy for short strings built from the given edge-case fragments."""
    return st.lists(st.sampled_from(fragments), max_size=12).map("".join)


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def capture_plans(spark, action):
    """Call `action` and return the physical plan of every query it ran, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(n) for n in reversed(range(executions.size())))

    last_execution_id = next((run.executionId() for run in iter_executions()), -1)
    action()
    new_executions = takewhile(
        lambda run: run.executionId() > last_execution_id, iter_executions()
    )
    return [run.physicalPlanDescription() for run in new_executions]


def run_sql(statement, folder):
    """Run DuckDB SQL against the Parquet tables in `folder` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()
