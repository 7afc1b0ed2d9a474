import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.llm import buckets, edit_groups, line_dedup, simhash
from gleanery.llm.edit_distance import edit_distance
from gleanery.llm.edit_groups import similar_groups
from gleanery.workspace import materialize
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    reference_component_ids,
    generate_text,
)


def test_clusters_sharing_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_with_contents = buckets.with_contents

    def count_pairs(pairs, contents):
        pair_counts.append(pairs.count())
        return original_with_contents(pairs, contents)

    monkeypatch.setattr(buckets, "with_contents", count_pairs)
    notice = generate_text("notice", 60)
    notices = notice, " ".join(sorted(notice.split()))
    texts = [replace_random_words(text, n, 1) for text in notices for n in range(200)]
    removed_counts = collect_sorted_by_id(
        line_dedup.dedup_lines(documents(spark, texts)), "n_removed"
    )
    assert removed_counts == ([0] + [1] * 199) * 2
    assert sum(pair_counts) < 10 * len(texts)


def test_pivot_pruning_preserves_connected_components(spark):
    rng, texts = random.Random(0), []
    for _ in range(30):
        variants = ["".join(rng.choices("abcdef", k=40))]
        for _ in range(7):
            text = rng.choice(variants)
            for _ in range(rng.randrange(3, 13)):
                pos = rng.randrange(len(text))
                text = text[:pos] + rng.choice(["", "x", "yz"]) + text[pos + 1 :]
            variants.append(text)
        texts += rng.sample(variants, len(variants))
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(texts), 2)
        if m // 8 == n // 8 and 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    contents = spark.createDataFrame(
        list(enumerate(texts)), "node long, content string"
    )
    postings = contents.selectExpr(
        "node DIV 8 AS bucket", "node", "struct(node) AS about"
    )
    actual = dict(
        similar_groups(postings, contents, lambda a, b: F.lit(True), 0.8, 2).collect()
    )
    assert [actual.get(n, n) for n in range(len(texts))] == reference_component_ids(
        len(texts), edges
    )


@pytest.mark.parametrize("max_slot_rows", [1, simhash.MAX_SLOT_ROWS])
def test_candidate_pairs_are_deduplicated_across_buckets(
    spark, monkeypatch, max_slot_rows
):
    candidate_pairs = []
    original_pivot_meetings = edit_groups._pivot_meetings

    def record_candidates(*args):
        candidates_df = original_pivot_meetings(*args)
        candidate_pairs.extend(
            map(tuple, candidates_df.select("source", "target").collect())
        )
        return candidates_df

    monkeypatch.setattr(edit_groups, "_pivot_meetings", record_candidates)
    blocks = (
        np.random.default_rng(0)
        .choice([1, 0x8000], (40, simhash.BLOCKS))
        .astype(np.uint16)
    )
    rows = [
        (n, fingerprint.tobytes(), chr(0x100 + n) * 20)
        for n, fingerprint in enumerate(blocks)
    ]
    lines = spark.createDataFrame(rows, "node long, prints binary, content string")
    postings = materialize(simhash.build_pigeonhole_postings(lines, max_slot_rows))
    similar_groups(
        postings, lines, line_dedup._is_close, 0.8, met_before=simhash.met_before
    )
    pairs = combinations(range(len(blocks)), 2)
    assert sorted(candidate_pairs) == [
        (m, n) for m, n in pairs if (blocks[m] == blocks[n]).sum() >= 2
    ]
