"""Cluster bucketed texts into connected components by edit similarity.

Two large groups of near-duplicates can share buckets without being similar. Each of their texts is
assigned a *pivot* (a bucket leader) and a *radius* (an upper bound on its edit distance to that
pivot). By the triangle inequality, the distance between two pivots prunes all pairs of their texts
at once, except those whose radii are large enough to bridge it. This pruning never loses an edge.

The remaining texts, and buckets with many unlinked texts, are handled by `edit_tiles`.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm import buckets
from gleanery.llm.buckets import broadcast_if_small
from gleanery.llm.edit_distance import ROUNDING_TOLERANCE, distance_bounds
from gleanery.llm.edit_tiles import PairFilter, find_edges_in_tiles
from gleanery.operators.joins import join_on
from gleanery.workspace import materialize, stepwise

ClosenessPredicate = Callable[[Column, Column], Column]
AlreadyComparedPredicate = Callable[[Column, Column, Column], Column]

PAIR_COLUMNS = ["source", "target"]
# A bucket gets another leader if more than this many of its postings remain unmatched.
CROWD_POSTINGS = 32
# After the first round, a leader gets a successor only if it matches at least one in this many
# candidates. This caps the total cost at a fixed multiple of the first round, however many large
# clusters share a bucket.
MAX_CANDIDATES_PER_EDGE = 16


def _max_allowed_edits(similarity: float, *lengths: Column | str) -> Column:
    """Return `max_allowed_edits` for the greatest of `lengths`, as a column expression."""
    return F.floor(F.greatest(*lengths) * (1.0 - similarity) + ROUNDING_TOLERANCE)


def _lengths_compatible(a: Column, b: Column, similarity: float) -> Column:
    """Check whether texts from two length ranges (`shortest` to `longest`) could be similar."""
    gap = F.greatest(a.shortest - b.longest, b.shortest - a.longest)
    return gap <= _max_allowed_edits(similarity, a.shortest, b.shortest)


def _with_distance_bounds(
    pairs: DataFrame, contents: DataFrame, limit: Column, tight: bool
) -> DataFrame:
    """Add edit distance bounds `least` and `most` to each pair; see `distance_bounds`."""

    def edit_bounds(a: pa.Array, b: pa.Array, limits: pa.Array) -> pa.Array:
        bounds = distance_bounds(a.to_pylist(), b.to_pylist(), limits.to_numpy(), tight)
        return pa.StructArray.from_arrays(bounds, ["least", "most"])

    bounds_udf = F.arrow_udf(edit_bounds, "least long, most long").asNondeterministic()
    text_pairs = buckets.with_contents(pairs, contents).withColumn("limit", limit)
    with_bounds = text_pairs.withColumn("bounds", bounds_udf("a", "b", "limit"))
    return with_bounds.select(*pairs.columns, "limit", "bounds.*")


def _with_leaders(
    postings: DataFrame, is_close: ClosenessPredicate, size_threshold: int
) -> DataFrame:
    """Pair each node (`target`) with its bucket's leader, the minimum node (`source`).

    Only buckets larger than `size_threshold` are used. Each pair appears once, with the target's
    `postings` and an `is_close` flag that is true if any of them is close to the leader.
    """
    # Aggregate field by field, since Spark would sort the postings to aggregate a struct.
    field_names = postings.schema["about"].dataType.names
    about = F.struct(
        *[F.min_by(F.col("about")[name], "node").alias(name) for name in field_names]
    )
    leaders = postings.groupBy("bucket").agg(
        F.min("node").alias("source"), about.alias("leader"), F.count("*").alias("n")
    )
    leaders = materialize(leaders.filter(F.col("n") > size_threshold).drop("n"))
    candidates = postings.join(broadcast_if_small(leaders), "bucket").filter(
        "node != source"
    )
    return candidates.groupBy("source", F.col("node").alias("target")).agg(
        F.bool_or(is_close(F.col("leader"), F.col("about"))).alias("is_close"),
        F.collect_list(F.struct(*postings.columns)).alias("postings"),
    )


def _find_leader_edges(
    postings: DataFrame,
    is_close: ClosenessPredicate,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find edges to each bucket's first two leaders, continuing while leaders match large clusters."""
    candidates = materialize(_with_leaders(postings, is_close, 1))
    edges = new_edges = verify_pairs(
        candidates.filter("is_close").select(*PAIR_COLUMNS)
    )
    while True:
        unmatched = materialize(
            candidates.join(
                broadcast_if_small(new_edges.select(*PAIR_COLUMNS)),
                PAIR_COLUMNS,
                "left_anti",
            )
        )
        unmatched_postings = unmatched.select(F.inline("postings"))
        candidates = materialize(
            _with_leaders(unmatched_postings, is_close, CROWD_POSTINGS)
        )
        if candidates.isEmpty():
            return edges
        new_edges = verify_pairs(candidates.filter("is_close").select(*PAIR_COLUMNS))
        edges = edges.union(new_edges)
        candidate_counts = candidates.groupBy("source").agg(F.count("*").alias("met"))
        large_clusters = (
            new_edges.groupBy("source").count().filter(F.col("count") > CROWD_POSTINGS)
        )
        large_clusters = large_clusters.join(candidate_counts, "source").filter(
            F.col("count") * MAX_CANDIDATES_PER_EDGE >= F.col("met")
        )
        large_clusters = materialize(large_clusters.select("source"))
        if large_clusters.isEmpty():
            return edges
        candidates = buckets.filter_by_keys(candidates, large_clusters)


def _assign_pivots(
    contents: DataFrame, edges: DataFrame, groups: DataFrame, size_threshold: float
) -> DataFrame:
    """Return each node's `length`, `label`, `pivot`, `radius` and large-cluster flag `in_crowd`.

    Outside a large cluster a node is its own pivot, since its postings prune more than a radius would.
    """
    pivots = edges.groupBy(F.col("target").alias("node")).agg(
        F.min("source").alias("pivot"), F.min_by("most", "source").alias("radius")
    )
    nodes = contents.select("node", F.length("content").alias("length"))
    large_clusters = materialize(
        pivots.groupBy("pivot").count().filter(F.col("count") > size_threshold)
    )
    assignments = nodes.join(pivots, "node", "left").join(groups, "node", "left")
    assignments = assignments.withColumn("pivot", F.coalesce("pivot", "node"))
    return assignments.join(
        broadcast_if_small(large_clusters), "pivot", "left"
    ).selectExpr(
        "node",
        "length",
        "component AS label",
        "count IS NOT NULL AS in_crowd",
        "nvl2(count, pivot, node) AS pivot",
        "nvl2(count, zeroifnull(radius), 0) AS radius",
    )


def _summarize_pivot_cells(members: DataFrame) -> DataFrame:
    """Aggregate the length range and maximum radius per bucket and pivot.

    A posting outside any large cluster keeps its `about` struct in the `alone` field.
    """
    singleton = F.when(~F.col("in_crowd"), F.col("about")).alias("alone")
    cells = members.groupBy(
        "bucket", F.col("pivot").alias("node"), "label", "is_tiled", singleton
    ).agg(
        F.min("rank").alias("rank"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.max("radius").alias("radius"),
    )
    about = F.struct("node", "label", "shortest", "longest", "radius", "alone", "rank")
    # Postings compared later in tiles share a label, so here they pair only with large clusters.
    label = F.when(F.col("is_tiled"), F.lit("tiled")).otherwise(
        F.col("label").cast("string")
    )
    return cells.select("bucket", "node", label.alias("label"), about.alias("about"))


def _find_multi_group_buckets(members: DataFrame, size_threshold: float) -> DataFrame:
    """Return the buckets that contain multiple groups, with their minimum node as `home`.

    `is_tiled` is true if a bucket has more than `size_threshold` members outside large clusters.
    """
    group_id = F.coalesce("label", "node")
    bucket_stats = members.groupBy("bucket").agg(
        (F.min(group_id) < F.max(group_id)).alias("is_mixed"),
        (F.count_if(~F.col("in_crowd")) > size_threshold).alias("is_tiled"),
        F.min("node").alias("home"),
    )
    return bucket_stats.filter("is_mixed").drop("is_mixed")


def _get_unresolved_members(members: DataFrame, mixed_buckets: DataFrame) -> DataFrame:
    """Return all large-cluster members, plus the other members inner-joined to `mixed_buckets`."""
    other_members = materialize(
        members.filter("NOT in_crowd").join(mixed_buckets, "bucket")
    )
    cluster_members = members.filter("in_crowd").withColumn("is_tiled", F.lit(False))
    return other_members.unionByName(cluster_members, allowMissingColumns=True)


def _pivot_meetings(
    members: DataFrame,
    is_close: ClosenessPredicate,
    met_before: AlreadyComparedPredicate,
    similarity: float,
    block_rows: int,
) -> DataFrame:
    """Return pairs of pivots from different groups that share a bucket, with their summaries.

    Two postings outside large clusters (`alone`) are paired only if they are close, have not
    already been compared, and are not deferred to tiles.
    """
    a, b = F.col("a"), F.col("b")
    should_compare = is_close(a.alone, b.alone) & ~met_before(
        a.alone, b.alone, F.greatest(a.rank, b.rank)
    )
    is_candidate = _lengths_compatible(a, b, similarity) & (
        a.alone.isNull() | b.alone.isNull() | should_compare
    )
    pairs = buckets.meetings_across_labels(
        materialize(_summarize_pivot_cells(members)), block_rows
    )
    return pairs.filter(is_candidate).filter("(a.label = b.label) IS NOT TRUE")


def _find_bridge_candidates(
    members: DataFrame, pivot_pairs: DataFrame, similarity: float
) -> DataFrame:
    """Return, once each, the members that could bridge the `least` distance to a paired pivot."""
    both_directions = F.expr(
        "inline(array(struct(a AS own, b AS other), struct(b AS own, a AS other)))"
    )
    directed_pairs = pivot_pairs.select("bucket", "home", "least", both_directions)
    pivot_gaps = directed_pairs.groupBy(
        "bucket", "home", F.col("own.node").alias("pivot")
    ).agg(
        F.min(F.col("least") - F.col("other.radius")).alias("gap"),
        F.max("other.longest").alias("longest"),
    )
    is_within_limit = F.col("gap") - F.col("radius") <= _max_allowed_edits(
        similarity, "length", "longest"
    )
    with_gaps = join_on(members.drop("home"), pivot_gaps, ["bucket", "pivot"])
    return with_gaps.filter(is_within_limit).select(*members.columns)


@stepwise
def similar_groups(
    postings: DataFrame,
    contents: DataFrame,
    is_close: ClosenessPredicate,
    similarity: float,
    block_rows: int = buckets.BLOCK_ROWS,
    met_before: AlreadyComparedPredicate = lambda a, b, rank: F.lit(False),
    screen: PairFilter | None = None,
) -> DataFrame:
    """Return the same connected components as verifying every close pair in every bucket.

    `postings` assigns each `node` to a `bucket` one or more times, and `is_close` compares the
    `about` structs of two postings. `contents` holds each node's text as `content`. Both DataFrames
    are read several times. If postings have a `rank`, `met_before` checks whether two structs
    share a bucket at a lower rank.

    `screen` selects, within a task, the pairs of postings that are close and not yet compared.
    Large clusters need it: without it, every pair unresolved by the leaders becomes a row.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        max_edits = _max_allowed_edits(similarity, F.length("a"), F.length("b"))
        return materialize(
            _with_distance_bounds(pairs, contents, max_edits, tight=False).filter(
                "most <= limit"
            )
        )

    size_threshold = CROWD_POSTINGS if screen else math.inf
    leader_edges = _find_leader_edges(postings, is_close, verify_pairs)
    groups = materialize(buckets.components(buckets.sparsify_edges(leader_edges)))
    ranked = (
        postings
        if "rank" in postings.columns
        else postings.withColumn("rank", F.lit(0))
    )
    assignments = broadcast_if_small(
        materialize(_assign_pivots(contents, leader_edges, groups, size_threshold))
    )
    node_postings = F.collect_list(F.struct(*ranked.drop("node").columns)).alias(
        "postings"
    )
    with_pivots = materialize(
        ranked.groupBy("node").agg(node_postings).join(assignments, "node")
    )
    with_pivots = with_pivots.select(*assignments.columns, F.inline("postings"))
    mixed_buckets = broadcast_if_small(
        materialize(_find_multi_group_buckets(with_pivots, size_threshold))
    )
    members = _get_unresolved_members(with_pivots, mixed_buckets)

    a, b = F.col("a"), F.col("b")
    pivot_pairs = materialize(
        _pivot_meetings(members, is_close, met_before, similarity, block_rows)
    )
    max_distance = (
        _max_allowed_edits(similarity, a.longest, b.longest) + a.radius + b.radius
    )
    has_large_cluster = F.max(a.alone.isNull() | b.alone.isNull()).alias("has_crowd")
    distinct_pairs = pivot_pairs.groupBy(*PAIR_COLUMNS).agg(
        F.max(max_distance).alias("reach"), has_large_cluster
    )
    near_pairs = _with_distance_bounds(
        distinct_pairs, contents, F.col("reach"), tight=True
    )
    near_pairs = materialize(near_pairs.filter("least <= limit"))
    extra_edges = near_pairs.filter("NOT has_crowd AND most <= limit").select(
        *PAIR_COLUMNS
    )

    cluster_pairs = pivot_pairs.join(near_pairs.filter("has_crowd"), PAIR_COLUMNS).join(
        mixed_buckets, "bucket"
    )
    bridge_candidates = _find_bridge_candidates(
        members.filter("NOT is_tiled"), cluster_pairs, similarity
    )
    unresolved = materialize(members.filter("is_tiled").union(bridge_candidates))
    if not unresolved.isEmpty():
        tile_edges = find_edges_in_tiles(
            unresolved, contents, screen, similarity, block_rows
        )
        extra_edges = extra_edges.union(materialize(tile_edges))
    return (
        groups
        if extra_edges.isEmpty()
        else buckets.components(extra_edges.union(groups))
    )
