"""Find near-duplicate vectors by hashing them to lattice cells and verifying cosine similarity.

Each cell is compared in tiles using a matrix product. A tile emits each vector's edge count and a
spanning forest, never the pairs. A pair is counted only in the first hash table where it collides.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.arrays import list_array
from gleanery.llm.buckets import BLOCK_ROWS, components, tiles
from gleanery.llm.lattice import LatticeIndex, cells_collide, tune_index
from gleanery.llm.tasks import quoted_col
from gleanery.operators.graphs import min_reachable_nodes
from gleanery.operators.joins import join_on
from gleanery.operators.rows import explode_numbered
from gleanery.workspace import materialize, stepwise

CELL_ROWS = 128
CENTRE_SAMPLE_SIZE = 2048
TABLES_PER_PASS = 4
# Prevents rounding errors from including a vector that lies on the boundary of a ball.
BOUNDARY_MARGIN = 1e-9


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of the vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        values = vectors.take(rows).flatten().to_numpy().astype(np.float64)
        yield rows, values.reshape(-1, dim)


def _find_dense_centres(
    distinct_vectors: DataFrame, count: int, min_cosine: float, block_rows: int
) -> dict[int, np.ndarray]:
    """Return, by dimension, the centres of balls estimated to hold more than one tile of vectors.

    Any two vectors in such a ball match, so their edges are counted without comparing them. Balls
    are found from a sample of at most `CENTRE_SAMPLE_SIZE` vectors; missing one only costs time.
    """
    sampled = distinct_vectors.filter(
        F.pmod(F.xxhash64("node"), F.lit(max(count, 1))) < CENTRE_SAMPLE_SIZE
    )
    sample = (
        sampled.orderBy("node")
        .limit(CENTRE_SAMPLE_SIZE)
        .toArrow()["vector"]
        .combine_chunks()
    )
    min_size = max(3, 2 * block_rows * len(sample) / max(count, 1))
    centres = {}
    for _, matrix in _matrices_by_dimension(sample):
        unit_vectors = _normalize_rows(matrix)
        adjacency = unit_vectors @ unit_vectors.T >= min_cosine
        centroids = []
        while (
            in_cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= min_size:
            centroids.append(unit_vectors[in_cluster].mean(axis=0))
            adjacency[:, in_cluster] = False
        if centroids:
            centres[unit_vectors.shape[1]] = _normalize_rows(np.array(centroids))
    return centres


def _ball_label(centres: dict[int, np.ndarray], min_cosine: float) -> Column:
    """Return the id of the first ball that contains `vector`, or null if there is none."""

    def assign_labels(vectors: pa.Array) -> pa.Array:
        labels = np.full(len(vectors), -1)
        for rows, matrix in _matrices_by_dimension(vectors):
            if (dim := matrix.shape[1]) in centres:
                in_ball = _normalize_rows(matrix) @ centres[dim].T >= min_cosine
                ball_ids = dim * CENTRE_SAMPLE_SIZE + in_ball.argmax(axis=1)
                labels[rows] = np.where(in_ball.any(axis=1), ball_ids, -1)
        return pa.array(labels, mask=labels < 0)

    return (
        F.arrow_udf(assign_labels, "long")("vector")
        if centres
        else F.lit(None).cast("long")
    )


def _build_postings(
    vectors: DataFrame, index: LatticeIndex, tables: range
) -> DataFrame:
    """Emit one row per vector, `table` and probed `bucket`; `is_home` marks its home bucket."""
    cells_per_table = 1 + index.probes
    width = len(tables) * cells_per_table

    def compute_cell_keys(batch: pa.Array) -> pa.Array:
        keys = np.zeros((len(batch), width), np.int64)
        for rows, matrix in _matrices_by_dimension(batch):
            keys[rows] = index.cells(matrix, tables).reshape(-1, width)
        return list_array(keys.ravel(), np.arange(len(batch) + 1) * width)

    postings = explode_numbered(
        vectors, F.arrow_udf(compute_cell_keys, "array<long>")("vector"), "at", "bucket"
    )
    probe_exprs = (
        f"{tables.start} + at DIV {cells_per_table} AS table",
        f"at % {cells_per_table} = 0 AS is_home",
    )
    return postings.selectExpr(*vectors.columns, "bucket", *probe_exprs)


def _count_tile_edges(
    tile: pa.Table, index: LatticeIndex, threshold: float
) -> pa.Table:
    """Return the edge count `n` and component `root` of each `node` with edges in this tile."""
    node, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    label = tile["label"].fill_null(-1).to_numpy()
    home_rows = np.flatnonzero(tile["is_home"])
    values = pc.list_flatten(tile["vector"]).to_numpy()
    matrix = values.astype(np.float64).reshape(len(tile), -1)
    unit_vectors = _normalize_rows(matrix)
    a, b = np.nonzero(unit_vectors @ unit_vectors[home_rows].T >= threshold)
    b = home_rows[b]
    in_tile = (block[a] != block[b]) | (tile["low"][0] == tile["high"][0])
    is_candidate = (a != b) & in_tile & ((label[a] != label[b]) | (label[a] < 0))
    matched_rows, endpoints = np.unique(
        [a[is_candidate], b[is_candidate]], return_inverse=True
    )
    (a, b), node, copies = (
        endpoints.reshape(2, -1),
        node[matched_rows],
        copies[matched_rows],
    )
    if len(matched_rows):
        cells = index.cells(matrix[matched_rows], range(tile["table"][0].as_py() + 1))
        for earlier_table in range(cells.shape[1] - 1):
            is_new = ~cells_collide(cells[a, earlier_table], cells[b, earlier_table])
            a, b = a[is_new], b[is_new]
        # A pair appears twice if each probes the other's home cell; count the smaller node's probe.
        should_count = (node[a] < node[b]) | (cells[b, -1] != cells[a, -1, :1]).all(
            axis=1
        )
        a, b = a[should_count], b[should_count]
    n = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    root = node[min_reachable_nodes(len(node), a, b)]
    return pa.table(
        {"node": node[n > 0], "n": n[n > 0].astype(np.int64), "root": root[n > 0]}
    )


def _compute_edge_summaries(
    vectors: DataFrame, index: LatticeIndex, threshold: float, block_rows: int
) -> DataFrame:
    """Return the edge summaries of all balls and tiles, batching hash tables to bound disk usage."""
    ball_members = vectors.filter("label IS NOT NULL").select("label", "node", "copies")
    balls = ball_members.groupBy("label").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    summaries = join_on(ball_members, balls, ["label"]).selectExpr(
        "node", "n - copies AS n", "root"
    )
    for start in range(0, index.tables, TABLES_PER_PASS):
        tables = range(index.tables)[start : start + TABLES_PER_PASS]
        tiled = tiles(_build_postings(vectors, index, tables), block_rows, prune=False)
        tile_summaries = tiled.groupBy("bucket", "low", "high").applyInArrow(
            lambda tile: _count_tile_edges(tile, index, threshold),
            "node long, n long, root long",
        )
        summaries = summaries.union(materialize(tile_summaries))
    return summaries


@stepwise
def embedding_groups(
    rows: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's integer id with its `n_links`, `component_id` and `kept` flag.

    Two rows are linked if their cosine similarity is at least `threshold` and the index finds the
    pair, which happens with probability `recall` at the threshold and more often above it.
    Identical vectors are always linked. `component_id` is the minimum id in the connected
    component, and the row with that id is kept.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Repeated rows count as duplicates of each
    other. A row with a null id has no links and no component.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    vector = quoted_col(vector_col)
    ids = quoted_col(id_col).cast("long")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = ids.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    vectors = rows.select(ids.alias("id"), F.when(is_valid, vector).alias("vector"))
    by_vector = vectors.filter("vector IS NOT NULL").groupBy("vector")
    distinct_vectors = materialize(
        by_vector.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )

    count = distinct_vectors.count()
    min_cosine = math.cos(math.acos(threshold) / 2) + BOUNDARY_MARGIN
    index = tune_index(count, threshold, recall, CELL_ROWS)
    centres = _find_dense_centres(distinct_vectors, count, min_cosine, block_rows)
    labelled = materialize(
        distinct_vectors.withColumn("label", _ball_label(centres, min_cosine))
    )
    summaries = _compute_edge_summaries(labelled, index, threshold, block_rows)

    groups = components(
        summaries.selectExpr("node AS source", "root AS target").distinct()
    )
    node_stats = (
        summaries.groupBy("node")
        .agg(F.sum("n").alias("n"))
        .join(groups, "node", "left")
    )
    members = join_on(
        vectors, distinct_vectors.join(node_stats, "node", "left"), ["vector"], "left"
    )
    component = F.coalesce("component", "node", "id")
    return members.select(
        F.col("id").alias(id_col),
        F.expr("coalesce(n, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
