"""Find similarity edges in families of small buckets without shuffling one row per posting.

Near-duplicates share dozens of buckets. A bucket's *leader* is its minimum node, and its *home* is
the minimum leader of the buckets containing that node. Buckets with the same home form a *family*.
They are sent to a task still packed, with one copy of each text, and texts that are already
connected are not compared.

A *packed* bucket is a row of `bucket`, `leader`, `size` and its `postings`, each with a `node`.
A row may hold only a subset of the postings if `size` is null or exceeds two blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm import arrays, buckets
from gleanery.llm.buckets import broadcast_if_small
from gleanery.llm.edit_distance import ROUNDING_TOLERANCE, distance_bounds
from gleanery.operators.graphs import min_reachable_nodes
from gleanery.operators.joins import join_on
from gleanery.workspace import materialize, materialize_with_metrics

# Takes postings and two arrays of indices into them, and returns a mask of the pairs to compare.
PairPredicate = Callable[[pa.StructArray, np.ndarray, np.ndarray], np.ndarray]

PARTITION_BYTES = 16 << 20
POSTING_BYTES = 32
FAMILY_BLOCKS = 8
# Batch sizes for generating candidate pairs and for comparing them.
CANDIDATE_BATCH_PAIRS = 1 << 18
COMPARISON_BATCH_PAIRS = 1 << 15
# Compute the distance between two pivots only if it could prune at least this many pairs.
PAIRS_BY_PIVOTS = 8


class _PivotGroups:
    """Task-local state: each text's component, its pivot and a bound on its distance to it."""

    def __init__(self, contents: pa.Array, similarity: float):
        self.texts = contents.to_numpy(zero_copy_only=False)
        self.lengths = pc.utf8_length(contents).to_numpy()
        self.budgets = (self.lengths * (1.0 - similarity) + ROUNDING_TOLERANCE).astype(
            np.int64
        )
        self.labels = np.arange(len(contents))
        self.pivots = np.arange(len(contents))
        self.radii = np.zeros(len(contents), np.int64)

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in different components that pass the length filter."""
        is_length_close = abs(self.lengths[a] - self.lengths[b]) <= np.maximum(
            self.budgets[a], self.budgets[b]
        )
        return is_length_close & (self.labels[a] != self.labels[b])

    def _within_reach(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs not pruned by the triangle inequality on their pivots."""
        n_texts = len(self.texts)
        pivot_limits = limits + self.radii[a] + self.radii[b]
        keys = _pair_keys(self.pivots[a], self.pivots[b], n_texts)
        keys, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        lower = np.zeros_like(keys)
        max_limits = np.zeros_like(keys)
        is_frequent = counts >= PAIRS_BY_PIVOTS
        np.maximum.at(max_limits, inverse, pivot_limits)
        left_texts, right_texts = (
            self.texts[side] for side in np.divmod(keys[is_frequent], n_texts)
        )
        lower[is_frequent] = distance_bounds(
            left_texts, right_texts, max_limits[is_frequent], tight=True
        )[0]
        return lower[inverse] <= pivot_limits

    def compare(self, a: np.ndarray, b: np.ndarray) -> int:
        """Merge the components of similar pairs and return the number of such pairs."""
        pairs = np.stack([a, b, np.maximum(self.budgets[a], self.budgets[b])])
        a, b, limits = pairs[:, self._within_reach(*pairs)]
        upper = distance_bounds(self.texts[a], self.texts[b], limits)[1]
        a, b, upper = np.stack([a, b, upper])[:, upper <= limits]
        self.labels = min_reachable_nodes(
            len(self.texts), self.labels[a], self.labels[b]
        )[self.labels]
        pivot_edges = np.unique(b, return_index=True)[1]
        pivot_edges = pivot_edges[self.pivots[b[pivot_edges]] == b[pivot_edges]]
        self.pivots[b[pivot_edges]], self.radii[b[pivot_edges]] = (
            a[pivot_edges],
            upper[pivot_edges],
        )
        return len(a)

    def settle(self, a: np.ndarray, b: np.ndarray) -> None:
        """Compare pairs in batches, skipping those that are already connected.

        While the match rate is high, each batch takes only one pair per component.
        """
        is_match_rate_high = True
        while (is_disconnected := self.labels[a] != self.labels[b]).any():
            a, b = a[is_disconnected], b[is_disconnected]
            batch = np.arange(min(len(a), COMPARISON_BATCH_PAIRS))
            if is_match_rate_high:
                batch = np.unique(
                    np.maximum(self.labels[a], self.labels[b]), return_index=True
                )[1]
            is_match_rate_high = 4 * self.compare(a[batch], b[batch]) > len(batch)
            a, b = np.delete(a, batch), np.delete(b, batch)


def _pair_keys(a: np.ndarray, b: np.ndarray, n_texts: int) -> np.ndarray:
    return np.minimum(a, b) * n_texts + np.maximum(a, b)


def _pairs_across_labels(
    bucket_ids: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for postings in the same bucket with different labels."""
    keys = bucket_ids << 32 | labels
    order = np.argsort(keys, kind="stable")
    runs = arrays.run_offsets(keys[order]), arrays.run_offsets(bucket_ids[order])
    label_ends, bucket_ends = (
        np.repeat(offsets[1:], np.diff(offsets)) for offsets in runs
    )
    counts = bucket_ends - label_ends
    batch_offsets = arrays.run_offsets(counts.cumsum() // CANDIDATE_BATCH_PAIRS)
    for batch in map(slice, batch_offsets, batch_offsets[1:]):
        right_indices = order[arrays.concat_ranges(label_ends[batch], counts[batch])]
        yield np.stack([np.repeat(order[batch], counts[batch]), right_indices])


def _find_partition_edges(
    partition: pa.Table,
    are_close: PairPredicate,
    are_new: PairPredicate,
    similarity: float,
) -> pa.Table:
    """Return edges spanning each component of similar texts in a partition's tiles.

    `partition` holds both text rows and packed bucket rows.
    """

    def build_join_keys(tiles: np.ndarray, nodes: pa.Array) -> pa.Array:
        return pa.array(arrays.combine(tiles.view(np.uint64), nodes.to_numpy()))

    texts, packed = (
        partition.filter(partition[name].is_valid()) for name in ("content", "postings")
    )
    posting_lists = packed["postings"].combine_chunks()
    postings = posting_lists.flatten()
    bucket_ids = pc.list_parent_indices(posting_lists).to_numpy()
    posting_keys = build_join_keys(
        packed["tile"].to_numpy()[bucket_ids], postings.field("node")
    )
    text_rows = pc.index_in(
        posting_keys, build_join_keys(texts["tile"].to_numpy(), texts["node"])
    )
    matched = np.flatnonzero(text_rows.is_valid())
    postings = postings.take(matched)
    bucket_ids = bucket_ids[matched]
    text_rows = text_rows.take(matched).to_numpy()
    nodes, first_rows, text_ids = np.unique(
        texts["node"], return_index=True, return_inverse=True
    )
    text_ids = text_ids[text_rows]
    sides = texts["side"].to_numpy()[text_rows]
    n_texts = len(nodes)
    components = _PivotGroups(
        texts["content"].take(first_rows).combine_chunks(), similarity
    )

    # Compare each text with its minimum leader first, which leaves few cross-component pairs.
    offsets = arrays.run_offsets(bucket_ids)
    leader_indices = (
        np.minimum.reduceat(text_ids << 32 | np.arange(len(text_ids)), offsets[:-1])
        & 0xFFFFFFFF
    )
    leader_indices = np.repeat(leader_indices, np.diff(offsets))
    min_leaders = np.full(n_texts, n_texts)
    candidates = np.flatnonzero(components.may_link(text_ids[leader_indices], text_ids))
    candidates = candidates[are_close(postings, leader_indices[candidates], candidates)]
    np.minimum.at(
        min_leaders, text_ids[candidates], text_ids[leader_indices[candidates]]
    )
    members = np.flatnonzero(min_leaders < n_texts)
    components.compare(min_leaders[members], members)

    compared_keys = _pair_keys(min_leaders[members], members, n_texts)
    pending_keys = []

    def flush_pending() -> None:
        components.settle(
            *np.divmod(
                np.setdiff1d(
                    np.concatenate([compared_keys, *pending_keys]), compared_keys
                ),
                n_texts,
            )
        )
        pending_keys.clear()

    for pairs in _pairs_across_labels(bucket_ids, components.labels[text_ids]):
        pairs = pairs.compress(
            components.may_link(*text_ids[pairs]) & np.not_equal(*sides[pairs]), axis=1
        )
        for predicate in (are_close, are_new):
            pairs = pairs.compress(predicate(postings, *pairs), axis=1)
        pending_keys.append(_pair_keys(*text_ids[pairs], n_texts))
        if sum(map(len, pending_keys)) > 4 * CANDIDATE_BATCH_PAIRS:
            flush_pending()
    flush_pending()
    sources = nodes[components.labels]
    return pa.table({"source": sources, "target": nodes}).filter(sources != nodes)


def pack_buckets(postings: DataFrame, block_rows: int) -> DataFrame:
    """Pack materialized postings by bucket. Buckets over two blocks get one row per node."""
    bucket_sizes = postings.groupBy("bucket").agg(F.count("*").alias("size"))
    split_key = F.when(F.col("size") > 2 * block_rows, F.col("node")).alias("piece")
    posting_list = F.collect_list(F.struct(*postings.drop("bucket").columns)).alias(
        "postings"
    )
    grouped = join_on(postings, bucket_sizes, ["bucket"]).groupBy(
        "bucket", "size", split_key
    )
    return grouped.agg(F.min("node").alias("leader"), posting_list).drop("piece")


def _assign_families(memberships: DataFrame, block_rows: int) -> DataFrame:
    """Assign each `leader` to a family, identified by `home`.

    Leaders in an oversized family become their own home. `home` is null if the leader's buckets
    alone exceed the size limits.
    """
    size_aggs = [F.sum(name).alias(name) for name in ("nodes", "bytes")]
    is_within_limits = (F.col("nodes") <= FAMILY_BLOCKS * block_rows) & (
        F.col("bytes") <= PARTITION_BYTES
    )
    leader_rows = memberships.selectExpr(
        "leader", "leader AS home", "1 AS nodes", "bytes"
    )
    member_rows = memberships.filter("node != leader").selectExpr(
        "node", "leader", "0", "0"
    )
    leaders = (
        leader_rows.union(member_rows)
        .groupBy("leader")
        .agg(F.min("home").alias("home"), *size_aggs)
    )
    leaders = materialize(leaders.filter("nodes > 0"))
    oversized = (
        leaders.groupBy("home")
        .agg(*size_aggs)
        .filter(~is_within_limits)
        .selectExpr("home", "true AS is_split")
    )
    home = F.when(F.col("is_split"), F.col("leader")).otherwise(F.col("home"))
    flagged_leaders = leaders.join(
        broadcast_if_small(materialize(oversized)), "home", "left"
    )
    return flagged_leaders.select(
        "leader", F.when(is_within_limits, home).alias("home")
    )


def find_edges_in_families(
    packed: DataFrame,
    contents: DataFrame,
    are_close: PairPredicate,
    are_new: PairPredicate,
    similarity: float,
    block_rows: int = buckets.BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting similar texts in each bucket, and the buckets too large to process.

    `contents` holds each node's text in `content`. Both it and `packed` are scanned several times.
    Two postings are compared if they satisfy both `are_close` and `are_new`; the latter excludes
    pairs handled by another bucket.
    """
    is_small = F.coalesce(F.col("size") <= 2 * block_rows, F.lit(False))
    small_buckets = packed.filter(is_small)
    lengths = materialize(
        contents.select("node", F.octet_length("content").alias("length"))
    )
    memberships = small_buckets.select(
        "leader", F.explode("postings.node").alias("node")
    )
    memberships = (
        memberships.groupBy("leader", "node")
        .count()
        .join(broadcast_if_small(lengths), "node")
    )
    estimated_bytes = (F.col("length") + F.col("count") * POSTING_BYTES).alias("bytes")
    memberships, (total_bytes,) = materialize_with_metrics(
        memberships.select("leader", "node", estimated_bytes), F.sum("bytes")
    )
    assignments = materialize(_assign_families(memberships, block_rows))
    assigned = assignments.filter("home IS NOT NULL")
    unassigned = assignments.filter("home IS NULL").drop("home")

    family_nodes = memberships.join(broadcast_if_small(assigned), "leader").selectExpr(
        "home AS bucket", "node"
    )
    family_nodes = materialize(family_nodes.distinct()).withColumn(
        "label", F.lit(None).cast("long")
    )
    # In a tile of two different blocks, only cross-block pairs need to be compared.
    tiled = buckets.tiles(family_nodes, block_rows).selectExpr(
        "bucket AS home",
        "node",
        "xxhash64(bucket, low, high) AS tile",
        "if(low = high, node, block) AS side",
    )
    leader_tiles = materialize(
        assigned.join(tiled.select("home", "tile").distinct(), "home").drop("home")
    )
    posting_lists = small_buckets.join(
        broadcast_if_small(leader_tiles), "leader"
    ).select("tile", "postings")
    texts = tiled.drop("home").join(contents.select("node", "content"), "node")

    def find_edges(partition: pa.Table) -> pa.Table:
        return _find_partition_edges(partition, are_close, are_new, similarity)

    n_partitions = max(
        packed.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // PARTITION_BYTES + 1,
    )
    rows = texts.unionByName(posting_lists, allowMissingColumns=True)
    by_partition = rows.withColumn("part", F.pmod("tile", F.lit(n_partitions))).groupBy(
        "part"
    )
    edges = materialize(
        by_partition.applyInArrow(find_edges, "source long, target long")
    )
    large_buckets = packed.filter(~is_small)
    if not unassigned.isEmpty():
        large_buckets = large_buckets.unionByName(
            buckets.filter_by_keys(small_buckets, unassigned)
        )
    return edges, large_buckets
