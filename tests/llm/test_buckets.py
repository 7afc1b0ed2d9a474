from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from gleanery.llm import buckets
from gleanery.session import settings
from tests.helpers import assert_same_rows


def test_each_candidate_pair_is_assigned_to_one_bounded_tile(spark):
    labels = [7] * 300 + [8] * 20 + [None] * 30
    rows = [(1, node, label) for node, label in enumerate(labels)]
    rows += [(2, 0, 7), (2, 1, 7), (3, 0, None)]
    postings = spark.createDataFrame(rows, "bucket long, node long, label long")
    tiles = defaultdict(list)
    for row in buckets.tiles(postings, block_rows=20).orderBy("node").collect():
        tiles[row.bucket, row.low, row.high].append(row)
    pair_counts = Counter(
        (a.node, b.node)
        for (_, low, high), members in tiles.items()
        for a, b in combinations(members, 2)
        if sorted((a.block, b.block)) == [low, high]
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(350), 2) if pair[1] >= 300
    )
    assert max(map(len, tiles.values())) < 70 and {
        bucket for bucket, _, _ in tiles
    } == {1}


def test_tiles_of_one_bucket_are_spread_across_partitions(spark, tiny_groups):
    postings = spark.range(200).selectExpr(
        "id DIV 200 AS bucket", "id AS node", "int(NULL) label"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        tiles = (
            buckets.tiles(postings, block_rows=20)
            .groupBy("bucket", "low", "high")
            .count()
        )
        assert len(set(tiles.select(F.spark_partition_id()).collect())) > 4


def test_finds_edges_between_non_leader_nodes(spark):
    postings = spark.range(60).selectExpr(
        "0L AS bucket", "id AS node", "struct(id) AS about"
    )
    groups = buckets.connected_groups(
        postings,
        spark.range(60).selectExpr("id AS node", "id AS content"),
        lambda candidates: candidates.select("source", "target").distinct(),
        lambda pairs: pairs.filter("abs(a - b) = 3"),
        block_rows=8,
    )
    assert_same_rows(groups, [(node, node % 3) for node in range(60)])


def test_components_fall_back_to_joins_when_edges_exceed_task_limit(spark, tiny_groups):
    edges = spark.range(6).selectExpr("id + 2 AS source", "id AS target")
    assert_same_rows(buckets.components(edges), [(node, node % 2) for node in range(8)])


def test_keys_above_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_BROADCAST_KEYS", 2)
    for count in (2, 3):
        filtered_df = buckets.filter_by_keys(spark.range(9), spark.range(count))
        assert filtered_df.count() == count
        assert (
            "broadcast" in filtered_df._jdf.queryExecution().analyzed().toString()
        ) == (count == 2)
