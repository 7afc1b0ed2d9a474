import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from gleanery.operators.clustering import k_means
from gleanery.operators.correlation import Correlations
from gleanery.operators.nearest import join_nearest
from gleanery.operators.regression import fit_lines, fit_least_squares
from gleanery.operators.series import densify
from tests.brute_force.formats import group_by
from tests.brute_force.records import find_nearest_targets
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows

POINTS_SCHEMA = "n int, latitude double, longitude double"
TARGETS_SCHEMA = "site int, name string, latitude double, longitude double"


def test_join_nearest_matches_brute_force(spark):
    uniform = random.Random(4).uniform
    global_coords = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(400)]
    clustered_coords = [(uniform(50, 50.01), uniform(179.99, 180)) for _ in range(700)]
    edge_case_coords = [(90.0, 0.0), (-90.0, 180.0), (50.0, -180.0), (-50.0, 0.0)]
    target_coords = global_coords[:100] + clustered_coords[:600] + clustered_coords[:50]
    targets = [(n % 3, f"t{n}", *coord) for n, coord in enumerate(target_coords)]
    points = [
        (n, *coord)
        for n, coord in enumerate(global_coords + clustered_coords + edge_case_coords)
    ]
    input_dfs = spark.createDataFrame(points * 2, POINTS_SCHEMA), spark.createDataFrame(
        targets, TARGETS_SCHEMA
    )
    result_df = join_nearest(*input_dfs, ["site", "name"])
    plan = get_executed_plan(result_df)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert_same_rows(result_df, find_nearest_targets(points, targets))


@pytest.mark.parametrize("targets", [[], [(2, "a", 0.0, 10.0), (1, "b", 0.0, -10.0)]])
def test_join_nearest_handles_empty_targets_and_ties(spark, targets):
    points = [(1, 0.0, 0.0)]
    input_dfs = spark.createDataFrame(points, POINTS_SCHEMA), spark.createDataFrame(
        targets, TARGETS_SCHEMA
    )
    assert_same_rows(
        join_nearest(*input_dfs, ["site", "name"]),
        find_nearest_targets(points, targets),
    )


@pytest.mark.parametrize("block_size", [1, 3, 100])
def test_correlations_are_independent_of_block_size(spark, block_size):
    rng = random.Random(5)
    days = [date(2019, 1, 1) + timedelta(n) for n in range(30)]
    series = {n: {d: rng.random() for d in rng.sample(days, 18)} for n in "rstuvwxyz"}
    series["flat"] = {**dict.fromkeys(days, 0.1), date(2020, 1, 1): 1e6}
    series["faint"] = {**{d: rng.random() / 1e6 for d in days}, date(2021, 1, 1): 1e6}
    expected = []
    for a, b in combinations(sorted(series), 2):
        paired_values = [
            (value, series[b][day])
            for day, value in series[a].items()
            if day in series[b]
        ]
        if len(paired_values) >= 10:
            corr = (
                None
                if "flat" in (a, b)
                else float(np.corrcoef(*zip(*paired_values))[0, 1])
            )
            expected.append((1, a, b, len(paired_values), corr))
    rows = [
        (1, name, *point) for name, points in series.items() for point in points.items()
    ]
    df = spark.createDataFrame(rows, "site int, name string, day date, value double")
    correlations = Correlations(df, ["site"], "name", "day", "value", 10, block_size)
    assert_same_rows(correlations.pairs(), expected)
    non_null_pairs = [(corr, a, b) for _, a, b, _, corr in expected if corr is not None]
    pairs_by_source = group_by(
        non_null_pairs + [(corr, b, a) for corr, a, b in non_null_pairs],
        lambda row: row[1],
    )
    strongest_pairs = [
        (a, b) for pairs in pairs_by_source.values() for _, a, b in sorted(pairs)[-2:]
    ]
    assert_same_rows(
        correlations.strongest(2).select("source", "target"), strongest_pairs
    )
    expected_degrees = {
        name: sum(row[0] >= 0.2 for row in pairs)
        for name, pairs in pairs_by_source.items()
    }
    degrees_df = correlations.forest(0.2).groupBy("source").sum("n_links")
    assert_same_rows(
        degrees_df, [entry for entry in expected_degrees.items() if entry[1]]
    )


def test_series_are_paired_only_with_sufficient_date_overlap(spark, tiny_groups):
    # Each series spans 20 days. Consecutive series overlap by exactly 10 days; no other pairs overlap.
    random_value = random.Random(7).random
    start_date = date(2019, 1, 1)
    rows = [
        (1, n, start_date + timedelta(10 * n + d), random_value())
        for n in range(40)
        for d in range(20)
    ]
    df = spark.createDataFrame(rows, "site int, name int, day date, value double")
    correlations = Correlations(df, ["site"], "name", "day", "value", 10, block_size=2)
    expected_pairs = [(n, n + 1, 10) for n in range(39)]
    assert_same_rows(
        correlations.pairs().select("source", "target", "n_days"), expected_pairs
    )
    assert correlations._tiled_series().count() == 40 + 2 * 19


def test_k_means_finds_imbalanced_clusters(spark):
    noise = random.Random(6).random
    sizes = {1: 3000, 2: 40, 3: 400, 4: 40}
    rows = [
        (k, 100 * k + noise(), k % 2 + noise() / 100)
        for k in sizes
        for _ in range(sizes[k])
    ]
    df = spark.createDataFrame(rows, "truth int, x double, y double")
    assert k_means(df, ["x", "y"], 4, "found").filter("truth != found").isEmpty()


def test_k_means_finds_two_five_point_clusters_among_200_000_points(spark):
    label_expr = (
        "CASE WHEN id < 5 THEN 1 WHEN id < 10 THEN 4 ELSE 2 + id % 2 END AS truth"
    )
    x_expr = "element_at(array(-300, 0, 10, 300), int(truth)) + sin(id) AS x"
    df = spark.range(200_010).selectExpr(label_expr, x_expr, "x + cos(7 * id) AS y")
    assert k_means(df, ["x", "y"], 4, "found").filter("truth != found").isEmpty()


def test_k_means_separates_points_in_same_grid_cell(spark):
    df = spark.createDataFrame([(1.0,), (1.000001,), (1.000002,), (50.0,)], "x double")
    clustered_rows = sorted(k_means(df, ["x"], 4, "cluster").collect())
    assert [row.cluster for row in clustered_rows] == [1, 2, 3, 4]


def test_k_means_handles_few_distinct_points_and_constant_feature(spark):
    df = spark.createDataFrame(
        [(9.0, 0.1), (1.0, 0.1), (9.0, 0.1)], "x double, y double"
    )
    expected = [(9.0, 0.1, 2), (1.0, 0.1, 1), (9.0, 0.1, 2)]
    assert_same_rows(k_means(df, ["x", "y"], 4, "cluster"), expected)


def test_linear_regression_recovers_exact_coefficients(spark):
    points_df = spark.range(50).selectExpr(
        "1D AS one", "90 + id / 7 AS x", "5.3 + 1.1 * x AS y"
    )
    assert fit_least_squares(points_df, ["one", "x"], "y") == pytest.approx([5.3, 1.1])
    assert fit_least_squares(points_df.limit(0), ["one", "x"], "y") == [0, 0]
    assert_same_rows(
        fit_lines(points_df, ["one"], "x", "y"), [(1.0, 50, 1.1, 5.3, 0.0)]
    )


def test_densify_returns_one_row_per_key_and_day(spark):
    days = [date(2019, 1, n) for n in range(1, 8)]
    rows = [("a", days[0], 0), ("a", days[2], 2), ("a", days[3], 3), ("b", days[5], 5)]
    df = spark.createDataFrame(
        [*rows, ("c", days[6], 6)], "key string, day date, value int"
    )
    observed_values = {row[:2]: row[2] for row in rows}
    expected = [
        (key, day, observed_values.get((key, day))) for key in "ab" for day in days[1:6]
    ]
    assert (
        sorted(collect_rows(densify(df, ["key"], "day", days[1], days[5]))) == expected
    )
