"""Compare the texts of large buckets within tiles, without materializing their pairs as rows.

Texts with a common passage can share buckets without being similar, so they must be compared
directly. Each text is sent to a tile once with its postings, and a tile emits at most one edge
per text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm import arrays, buckets
from gleanery.llm.edit_distance import ROUNDING_TOLERANCE, SLICE_PAIRS, distance_bounds
from gleanery.operators.graphs import min_reachable_nodes
from gleanery.operators.joins import join_on
from gleanery.workspace import materialize

# Maps the `about` and `rank` of postings in one bucket to a boolean matrix of pairs to compare.
PairFilter = Callable[[pa.StructArray, np.ndarray], np.ndarray]


def _find_candidate_pairs(
    tile: pa.Table, pair_filter: PairFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass `pair_filter` in some bucket and belong to this tile."""
    posting_lists = tile["postings"].combine_chunks()
    order = np.argsort(posting_lists.flatten().field("bucket").to_numpy())
    rows = pc.list_parent_indices(posting_lists).to_numpy()[order]
    postings = posting_lists.flatten().take(order)
    about = postings.field("about")
    ranks = postings.field("rank").to_numpy()
    offsets = arrays.run_offsets(postings.field("bucket").to_numpy())
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for start, stop in zip(offsets, offsets[1:]):
        a, b = np.nonzero(pair_filter(about[start:stop], ranks[start:stop]))
        is_candidate[rows[start + a], rows[start + b]] = True
    labels = pc.coalesce(tile["label"], tile["node"]).to_numpy()
    blocks = tile["block"].to_numpy()
    in_tile = (blocks[:, None] != blocks) | (tile["low"][0] == tile["high"][0])
    return np.nonzero(np.triu(is_candidate & in_tile & (labels[:, None] != labels)))


def _passes_pivot_bound(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that are not pruned by the distance between their pivots."""
    radii = tile["radius"].to_numpy()
    mask = np.ones(len(a), bool)
    with_radius = np.flatnonzero(radii[a] + radii[b])
    pivot_limits = (limits + radii[a] + radii[b])[with_radius]
    _, first_rows, pivot_idx = np.unique(
        tile["pivot"].to_numpy(), return_index=True, return_inverse=True
    )
    texts = (
        pc.coalesce(tile["pivot_content"], tile["content"]).take(first_rows).to_numpy()
    )
    low, high = np.sort([pivot_idx[a[with_radius]], pivot_idx[b[with_radius]]], axis=0)
    pair_keys, pair_idx = np.unique(low * len(texts) + high, return_inverse=True)
    max_limits = np.zeros(len(pair_keys), np.int64)
    np.maximum.at(max_limits, pair_idx, pivot_limits)
    low, high = np.divmod(pair_keys, len(texts))
    lower_bounds, _ = distance_bounds(texts[low], texts[high], max_limits, tight=True)
    mask[with_radius] = lower_bounds[pair_idx] <= pivot_limits
    return mask


def _find_tile_edges(
    tile: pa.Table, pair_filter: PairFilter, similarity: float
) -> pa.Table:
    """Return edges that span the tile's connected components, skipping already connected pairs."""
    a, b = _find_candidate_pairs(tile, pair_filter)
    texts = tile["content"].to_numpy()
    lengths = pc.utf8_length(tile["content"]).to_numpy()
    limits = (
        np.maximum(lengths[a], lengths[b]) * (1.0 - similarity) + ROUNDING_TOLERANCE
    ).astype(np.int64)
    pairs = np.stack([a, b, limits])[:, abs(lengths[a] - lengths[b]) <= limits]
    pairs = pairs[:, _passes_pivot_bound(tile, *pairs)]
    labels = pc.coalesce(tile["label"], tile["node"]).to_numpy()
    labels, label_idx = np.unique(labels, return_inverse=True)
    roots = np.arange(len(labels))
    while pairs.size:
        (a, b, limits), pairs = pairs[:, :SLICE_PAIRS], pairs[:, SLICE_PAIRS:]
        is_match = distance_bounds(texts[a], texts[b], limits)[1] <= limits
        endpoints = roots[label_idx[a[is_match]]], roots[label_idx[b[is_match]]]
        roots = min_reachable_nodes(len(labels), *endpoints)[roots]
        pairs = pairs[:, roots[label_idx[pairs[0]]] != roots[label_idx[pairs[1]]]]
    return pa.table({"source": labels[roots], "target": labels}).filter(
        labels[roots] != labels
    )


def find_edges_in_tiles(
    members: DataFrame,
    contents: DataFrame,
    pair_filter: PairFilter,
    similarity: float,
    block_rows: int,
) -> DataFrame:
    """Return edges (`source`, `target`) that connect the similar texts in each bucket.

    `members` holds materialized postings with the `label`, `pivot` and `radius` of their nodes. A
    label is a node of the same group, or null. Buckets with the same minimum node (`home`) mostly
    contain the same texts, so they share tiles.
    """
    by_node = members.groupBy("home", "node", "label", "pivot", "radius")
    nodes = by_node.agg(
        F.collect_set(F.struct("bucket", "about", "rank")).alias("postings")
    )
    pivot_contents = contents.selectExpr("node AS pivot", "content AS pivot_content")
    pivots = pivot_contents.join(
        members.filter("pivot != node").select("pivot").distinct(), "pivot"
    )
    tiled = buckets.tiles(
        materialize(nodes.withColumnRenamed("home", "bucket")), block_rows
    )
    tiled = tiled.join(contents.select("node", "content"), "node")

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, pair_filter, similarity)

    by_tile = join_on(tiled, pivots, ["pivot"], "left").groupBy("bucket", "low", "high")
    return by_tile.applyInArrow(find_edges, "source long, target long")
