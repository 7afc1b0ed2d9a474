import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gleanery.llm import buckets, edit_families, edit_groups, line_dedup
from gleanery.llm.edit_distance import edit_distance
from gleanery.workspace import materialize
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    reference_component_ids,
    generate_text,
)


def test_rows_unmatched_by_leaders_grow_linearly_with_line_count(spark, monkeypatch):
    unmatched_counts = []
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def count_unmatched(left, right, on=None, how=None):
        joined = original_join(left, right, on, how)
        if how == "left_anti":
            unmatched_counts.append(joined.count())
            assert sum(unmatched_counts) <= 2 * n_lines
        return joined

    monkeypatch.setattr(dataframe_cls, "join", count_unmatched)
    # Twenty clusters of forty lines each, all sharing the same two buckets.
    n_lines = 20 * 40
    nodes = spark.range(n_lines).selectExpr(
        "id AS node", "explode(array(0L, 1L)) AS bucket"
    )
    postings = nodes.withColumn("about", F.struct("node"))
    edges = edit_groups._find_leader_edges(
        postings,
        lambda a, b: F.lit(True),
        lambda pairs: pairs.filter("source DIV 40 = target DIV 40"),
    )
    actual = set(map(tuple, edges.collect()))
    assert unmatched_counts and actual >= {
        (n // 40 * 40, n) for n in range(80) if n % 40
    }


def test_small_line_families_do_not_materialize_pairs(spark, monkeypatch):
    monkeypatch.delattr(buckets, "with_contents")
    texts = [
        replace_random_words(generate_text(family, 60), n, 1)
        for family in range(20)
        for n in range(10)
    ]
    removed_counts = collect_sorted_by_id(
        line_dedup.dedup_lines(documents(spark, texts)), "n_removed"
    )
    assert removed_counts == ([0] + [1] * 9) * 20


@pytest.mark.parametrize("block_rows", [4, buckets.BLOCK_ROWS])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_rows):
    rng, texts = random.Random(0), []
    for _ in range(4):
        variants = ["".join(rng.choices("abcde語", k=90))]
        for _ in range(59):
            text = rng.choice(variants)
            for _ in range(rng.randrange(1, 25)):
                pos = rng.randrange(len(text))
                text = text[:pos] + rng.choice(["", "x", "yz"]) + text[pos + 1 :]
            variants.append(text)
        texts += rng.sample(variants, len(variants))
    # Small blocks exercise three cases: a leader with too many texts, tiling, and splitting by leader.
    members = [[0, *rng.sample(range(1, 60), 7)] for _ in range(20)]
    members += [[60, *rng.sample(range(61, 90), 7)] for _ in range(20)]
    members += [rng.sample(range(120, 180), 6) for _ in range(60)] + [range(180, 240)]
    edges = [
        (m, n)
        for nodes in members
        for m, n in combinations(nodes, 2)
        if (m % 5 == 4) == (n % 5 == 4)
        and 5 * edit_distance(texts[m], texts[n]) <= max(len(texts[m]), len(texts[n]))
    ]
    rows = [
        (bucket, n, -(n % 5 == 4), 0, 0)
        for bucket, nodes in enumerate(members)
        for n in nodes
    ]
    schema = "bucket long, node long, front long, back long, rank long"
    packed = edit_families.pack_buckets(spark.createDataFrame(rows, schema), block_rows)
    contents = spark.createDataFrame(
        list(enumerate(texts)), "node long, content string"
    )
    materialized_dfs = map(materialize, (packed, contents))
    actual = dict(
        line_dedup._cluster_similar_lines(*materialized_dfs, 0.8, block_rows).collect()
    )
    assert [actual.get(n, n) for n in range(len(texts))] == reference_component_ids(
        len(texts), edges
    )
