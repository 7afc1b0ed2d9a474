import math

import numpy as np
import pytest

from gleanery.llm import lattice, queries
from gleanery.llm.embedding_dedup import embedding_groups
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    collect_sorted_by_id,
    reference_component_ids,
    read_table_rows,
)

SCHEMA = "vec_id long, embedding array<double>"


def make_pairs_with_cosine(cosine, count, seed=1):
    planes = np.linalg.qr(np.random.default_rng(seed).normal(size=(count, 64, 2))).Q
    return planes[:, :, 0], planes @ [cosine, math.sqrt(1 - cosine**2)]


def brute_force_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_component_ids(
        len(unit_vectors), np.argwhere(adjacency).tolist()
    )
    return list(zip(adjacency.sum(axis=1).tolist(), component_ids))


def collect_embedding_groups(spark, vectors, **options):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return collect_sorted_by_id(
        embedding_groups(df, **options), "n_links", "component_id"
    )


def test_nearest_lattice_point_has_no_closer_neighbour():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = lattice.nearest_point(points)
    assert len(lattice.ROOTS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ lattice.ROOTS.T).max() <= 1


@pytest.mark.parametrize("count", [10**3, 10**5, 10**8])
def test_index_maintains_recall_and_selectivity_across_sizes(count):
    index = lattice.tune_index(count, threshold=0.9, recall=0.97, cell_rows=128)
    cells, paired_cells = map(index.cells, make_pairs_with_cosine(0.9, 600))
    assert lattice.cells_collide(cells, paired_cells).any(axis=1).mean() > 0.93
    assert (cells[1:, :, 0] == cells[:-1, :, 0]).mean() < max(3 * 128 / count, 1e-4)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.9001, 400),
            *make_pairs_with_cosine(0.8999, 100, seed=2),
        ]
    )
    actual = collect_embedding_groups(spark, vectors)
    expected = brute_force_groups(vectors)
    assert all(
        row in (expected_row, (0, n))
        for n, (row, expected_row) in enumerate(zip(actual, expected))
    )
    assert sum(n_links for n_links, _ in actual) >= 0.93 * 800


def test_tiled_dense_clusters_count_each_edge_once(spark):
    rng = np.random.default_rng(3)
    centre = make_pairs_with_cosine(0.9, 1)[0]
    cluster = centre + rng.normal(size=(300, 64)) * rng.uniform(0.005, 0.06, (300, 1))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:40], rng.normal(size=(100, 64))])
    )
    assert collect_embedding_groups(
        spark, vectors, recall=1 - 1e-7, block_rows=40
    ) == brute_force_groups(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (22, [1.0, 1.0, 0.0])]
    rows += [
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [-1.0, -0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS label", "2 AS kept"
    )
    expected = [(n, 0, n, True) for n in [*range(12), 22]] + [(None, 0, None, True)]
    expected += [(20, 1, 20, True), (21, 1, 20, False), (24, 2, 23, False)]
    assert_same_rows(embedding_groups(vectors), expected + [(23, 2, 23, True)] * 2)


def test_full_table_matches_brute_force(spark, corpus_dir):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(corpus_dir, "embeddings")]
    )
    result = queries.embedding_duplicates(spark, corpus_dir)
    assert collect_sorted_by_id(
        result, "n_links", "component_id"
    ) == brute_force_groups(vectors)
