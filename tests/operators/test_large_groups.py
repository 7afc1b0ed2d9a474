"""Test both code paths of operators that handle small and oversized groups differently."""

import random
from statistics import median

import numpy as np
import pytest

from gleanery.operators.graphs import connected_components, shortest_depths
from gleanery.operators.ordered import BLOCK_COL, OrderedGroups, compute_exact_medians
from gleanery.operators.ratings import compute_adjusted_strengths
from tests.brute_force.formats import group_by
from tests.helpers import assert_same_rows, collect_rows

EDGES_SCHEMA = "site int, source string, target string"


@pytest.fixture(params=["in one task", "split"], autouse=True)
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("tiny_groups")


def make_skewed_rows(size=300):
    choice = random.Random(size).choice
    keys = ["hot"] * 6 + ["a", "b", "z", None]
    return [(choice(keys), n, choice([1, 1, 1, 2, 5, None])) for n in range(size)]


def test_ordered_groups_match_sequential_scan(spark):
    rows, expected = make_skewed_rows(), []
    for group in group_by(rows, lambda row: row[0]).values():
        version = 0
        for i, row in enumerate(group):
            version += i == 0 or group[i - 1][2] != row[2]
            previous_n = group[i - 1][1] if i else None
            next_n = group[i + 1][1] if i + 1 < len(group) else None
            expected.append(
                (row[1], previous_n, next_n, sum(r[2] or 0 for r in group[:i]), version)
            )
    df = spark.createDataFrame(rows, "key string, n int, value int")
    ordered_groups = OrderedGroups.of(df, ["key"], ["n"]).with_next("next", "n")
    versioned_df = (
        ordered_groups.with_total_before("total", "value")
        .with_versions("value", "n")
        .rows()
    )
    result_df = versioned_df.selectExpr(
        "n", "previous.n AS a", "next.n AS b", "total", "version_no"
    )
    assert_same_rows(result_df, expected)


def test_oversized_group_is_split_into_small_blocks(spark, tiny_groups):
    df = spark.createDataFrame(make_skewed_rows(), "key string, n int, value int")
    block_sizes_df = (
        OrderedGroups.of(df, ["key"], ["n"]).table.groupBy(BLOCK_COL).count()
    )
    assert max(size for _, size in collect_rows(block_sizes_df)) < 300 / 4


def test_exact_medians(spark):
    randint = random.Random(1).randint
    rows = [
        (size, float(randint(-5, 20)))
        for size in (1, 2, 3, 4, 50, 51)
        for _ in range(size)
    ]
    df = spark.createDataFrame([*rows, (1, None)], "key int, value double")
    groups = group_by(rows, lambda row: row[0])
    expected = [
        (size, median(value for _, value in group), size)
        for size, group in groups.items()
    ]
    assert_same_rows(compute_exact_medians(df, ["key"], "value"), expected)


def test_shortest_depths_handles_long_chains_shortcuts_and_cycles(spark):
    chain = [(1, str(n), str(n + 1)) for n in range(20)]
    extra_edges = [
        (1, "0", "3"),
        (1, "20", "0"),
        (1, "5", "5"),
        (1, "x", "1"),
        (2, "x", "y"),
    ]
    depths_df = shortest_depths(
        spark.createDataFrame(chain * 2 + extra_edges, EDGES_SCHEMA), ["site"], "0"
    )
    expected = [(1, str(n), n if n < 3 else n - 2) for n in range(21)]
    assert_same_rows(depths_df, [*expected, (2, "0", 0)])


def test_connected_components_converges_on_long_chains(spark):
    nodes = [f"{n:03d}" for n in range(200)]
    random.Random(2).shuffle(nodes)
    chains = [nodes[:150], sorted(nodes[150:198]), nodes[198:]]
    edges = [(1, a, b) for chain in chains for a, b in zip(chain, chain[1:])]
    edges += [(2, "199", "000"), (2, "alone", "alone")]
    expected = [(1, node, min(chain)) for chain in chains for node in chain]
    components_df = connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA), ["site"]
    )
    assert_same_rows(components_df, [*expected, (2, "000", "000"), (2, "199", "000")])


def test_adjusted_strengths_satisfy_rating_equations(spark):
    randint = random.Random(3).randint
    games = [
        (1, team, randint(0, 8), randint(-3, 5)) for team in range(8) for _ in range(80)
    ]
    games += [(2, 0, 1, 4)]
    df = spark.createDataFrame(games, "site int, team int, opponent int, margin int")
    ratings = {
        row[:2]: row[2:]
        for row in collect_rows(compute_adjusted_strengths(df, ["site"]))
    }
    games_by_team = group_by(games, lambda row: row[:2])
    assert ratings.keys() == games_by_team.keys()
    for team, rows in games_by_team.items():
        adjusted_margin_sum = sum(
            ratings.get((site, opponent), (0, 0))[1] + margin
            for site, _, opponent, margin in rows
        )
        np.testing.assert_allclose(
            ratings[team], (len(rows), adjusted_margin_sum / (len(rows) + 1)), atol=1e-9
        )
