"""Cluster bucketed candidates into connected components without an all-pairs comparison.

A *posting* is a row that assigns a `node` to a `bucket`. Duplicates fill a bucket with nodes that
all match, so pairs are generated only for nodes not yet known to be in the same component.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm import arrays
from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import join_on
from gleanery.workspace import materialize, stepwise

BLOCK_ROWS = 512
MAX_BROADCAST_KEYS = 1_000_000
KEYS_PER_PARTITION = 1 << 20


def components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the `source`-`target` edges with the smallest node in its `component`.

    Edges are counted first. Graphs that exceed the single-task limit are contracted using joins.
    """
    return connected_components(edges_df.withColumn("graph", F.lit(0)), ["graph"]).drop(
        "graph"
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most `MAX_BROADCAST_KEYS` rows."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_KEYS else table


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` with `keys_df`, a materialized table with one fixed-width column.

    Up to `MAX_BROADCAST_KEYS` keys are broadcast to avoid shuffling `rows`.
    """
    return rows.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def find_duplicate_hashes(
    rows: DataFrame, hashes_col: Column, max_hashes: int
) -> DataFrame:
    """Return each `hash` that occurs more than once across the arrays in `hashes_col`.

    `max_hashes` is an upper bound on the total number of hashes. Hashes are packed by partition
    for the shuffle, and a batch emits each hash at most twice regardless of its frequency.
    """
    num_partitions = max_hashes // KEYS_PER_PARTITION + 1

    def pack_hashes(batches):
        for batch in batches:
            hashes = np.sort(batch[0].flatten().to_numpy().view(np.uint64))
            hashes = np.append(hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]])
            part = ((hashes >> 32) * num_partitions >> 32).view(np.int64)
            offsets = arrays.run_offsets(part)
            packed = arrays.from_bytes(
                hashes, offsets * hashes.itemsize, pa.large_binary()
            )
            yield pa.record_batch(
                {"part": part[offsets[:-1]], "hashes": packed.cast(pa.binary())}
            )

    def find_duplicates(partition: pa.Table) -> pa.Table:
        hashes = np.sort(
            arrays.text_bytes(partition["hashes"].combine_chunks())[0].view(np.int64)
        )
        return pa.table({"hash": np.unique(hashes[1:][hashes[1:] == hashes[:-1]])})

    packed_df = rows.select(hashes_col.alias("hashes")).mapInArrow(
        pack_hashes, "part long, hashes binary"
    )
    return packed_df.groupBy("part").applyInArrow(find_duplicates, "hash long")


def with_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Add the `content` of the `source` and `target` nodes as columns `a` and `b`."""
    source_df = contents.selectExpr("node AS source", "content AS a")
    target_df = contents.selectExpr("node AS target", "content AS b")
    return pairs.join(source_df, "source").join(target_df, "target")


def tiles(
    postings: DataFrame, block_rows: int = BLOCK_ROWS, prune: bool = True
) -> DataFrame:
    """Replicate postings into tiles of at most about two blocks, regardless of bucket skew.

    Postings with the same non-null `label` need no comparison. Any other pair in a bucket shares
    the tile whose `low` and `high` are their two `block` values. The bucket's most frequent label
    gets dedicated blocks that are never paired with each other, so the cost stays linear in the
    number of duplicates.

    `prune` also drops small buckets that need no comparisons. Without it, only oversized buckets
    need a layout, and there are often few enough of those for Spark to broadcast.
    """
    counts_df = postings.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    largest = F.max(F.when(F.col("label").isNotNull(), F.struct("n", "label")))
    sizes_df = counts_df.groupBy("bucket").agg(
        F.sum("n").alias("total"), largest.alias("largest")
    )
    total = F.col("total")
    top_count = F.zeroifnull("largest.n")
    is_resolved = total <= F.greatest(top_count, F.lit(1))
    layouts_df = sizes_df.filter(
        (is_resolved & F.lit(prune)) | (total > 2 * block_rows)
    ).select(
        "bucket",
        F.col("largest.label").alias("label_apart"),
        F.when(is_resolved, 0)
        .otherwise(F.ceil((total - top_count) / block_rows))
        .alias("mixed_blocks"),
        F.ceil(top_count / block_rows).alias("blocks_apart"),
    )
    salt = F.xxhash64("node")
    num_mixed = F.coalesce("mixed_blocks", F.lit(1))
    is_top_label = F.col("label") == F.col("label_apart")
    block = F.when(is_top_label, num_mixed + F.pmod(salt, "blocks_apart")).otherwise(
        F.pmod(salt, num_mixed)
    )
    fanout = F.when(is_top_label, num_mixed).otherwise(
        num_mixed + F.zeroifnull("blocks_apart")
    )
    partner_block = F.explode(
        F.when(fanout > 0, F.sequence(F.lit(0).cast("long"), fanout - 1))
    )
    # A plain join on `bucket` would leave all of a bucket's tiles in a single task.
    replicated_df = join_on(
        postings, materialize(layouts_df), ["bucket"], "left"
    ).select(*postings.columns, block.alias("block"), partner_block.alias("partner"))
    tile_coords = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_coords).drop("partner")


def _pair_with_leaders(postings: DataFrame) -> DataFrame:
    leaders_df = postings.groupBy("bucket").agg(
        F.min(F.struct("about", "node")).alias("leader")
    )
    pairs = join_on(postings, leaders_df, ["bucket"]).filter("node != leader.node")
    return pairs.selectExpr(
        "leader.node AS source", "node AS target", "leader.about a", "about b"
    )


def sparsify_edges(edges_df: DataFrame) -> DataFrame:
    """Reduce the number of edges while preserving connectivity.

    Each node and its other leaders are linked to its smallest leader. A node has at most one
    leader per posting, which bounds the size of the collected set.
    """
    leaders_df = edges_df.groupBy("target").agg(
        F.collect_set("source").alias("leaders")
    )
    target = F.explode(F.array_append("leaders", F.col("target")))
    return leaders_df.select(
        F.array_min("leaders").alias("source"), target.alias("target")
    ).distinct()


def meetings_across_labels(postings: DataFrame, block_rows: int) -> DataFrame:
    """Pair the postings in each bucket, skipping same-label pairs. `a` and `b` are unordered."""
    tiled_df = materialize(tiles(postings, block_rows))
    join_keys = ["bucket", "low", "high"]
    left_df = tiled_df.filter("block = low").selectExpr(
        *join_keys, "node x", "label x_label", "about a"
    )
    right_df = tiled_df.filter("block = high").selectExpr(
        *join_keys, "node y", "label y_label", "about b"
    )
    pairs = left_df.join(right_df, join_keys).filter(
        "(low < high OR x < y) AND (x_label = y_label) IS NOT TRUE"
    )
    return pairs.selectExpr(
        "bucket", "least(x, y) AS source", "greatest(x, y) AS target", "a", "b"
    )


@stepwise
def connected_groups(
    postings: DataFrame,
    contents: DataFrame,
    candidates: Callable[[DataFrame], DataFrame],
    verify: Callable[[DataFrame], DataFrame],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the same connected components as verifying every candidate pair in every bucket.

    `postings` must also have an `about` struct, and `contents` holds the `content` of each `node`.
    `candidates` receives one row per co-occurrence of `source` and `target`, with their structs as
    `a` and `b` in either order, and returns the distinct pairs to verify. `verify` receives those
    pairs with their contents as `a` and `b`, and returns the matching rows, which become edges.

    The first pass compares each posting only with its bucket's leader, the posting with the
    smallest `about`. This merges most duplicates. The second pass compares the postings in each
    bucket that are still in different components.
    """

    def find_edges(pairs: DataFrame) -> DataFrame:
        return verify(with_contents(candidates(pairs), contents)).select(
            "source", "target"
        )

    groups_df = materialize(
        components(sparsify_edges(find_edges(_pair_with_leaders(postings))))
    )
    labelled_df = postings.join(
        groups_df.withColumnRenamed("component", "label"), "node", "left"
    )
    new_edges_df = materialize(
        find_edges(meetings_across_labels(materialize(labelled_df), block_rows))
    )
    return (
        groups_df
        if new_edges_df.isEmpty()
        else components(new_edges_df.union(groups_df))
    )
