import random
from itertools import combinations

import pytest

from gleanery.llm import buckets, edit_groups, line_dedup, simhash
from gleanery.llm.edit_distance import edit_distance
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    reference_component_ids,
    generate_text,
)
from tests.llm.test_line_dedup import brute_force_deduplicate


def test_intermediate_rows_grow_linearly_for_lines_sharing_a_passage(
    spark, monkeypatch
):
    row_counts = []

    def with_row_count(transform):
        def wrapper(*args):
            df = transform(*args)
            row_counts[-1] += df.count()
            return df

        return wrapper

    for name in ("tiles", "meetings_across_labels"):
        monkeypatch.setattr(buckets, name, with_row_count(getattr(buckets, name)))
    # Synthetic data: near-duplicates of a notice, and lines that append too much text to match it.
    notice = generate_text("notice", 40)
    for size in (50, 200):
        row_counts.append(0)
        texts = [replace_random_words(notice, n, 2) for n in range(size)]
        texts += [f"{notice} {generate_text(n, 15)}" for n in range(size)]
        actual = collect_sorted_by_id(
            line_dedup.dedup_lines(documents(spark, texts)), "text"
        )
        assert actual == brute_force_deduplicate(texts)
    assert row_counts[1] < 6 * row_counts[0], row_counts


@pytest.mark.parametrize("block_rows", [8, buckets.BLOCK_ROWS])
def test_tiled_clustering_matches_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(edit_groups, "CROWD_POSTINGS", 3)
    rng, texts = random.Random(0), []
    for _ in range(8):
        variants = ["".join(rng.choices("abcde語", k=40))]
        for _ in range(39):
            text = rng.choice(variants)
            for _ in range(rng.randrange(1, 11)):
                pos = rng.randrange(len(text))
                text = text[:pos] + rng.choice(["", "x", "yz"]) + text[pos + 1 :]
            variants.append(text)
        texts += rng.sample(variants, len(variants))
    front_halves = [-(n % 5 == 0) for n in range(len(texts))]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(texts), 2)
        if (m // 40, front_halves[m]) == (n // 40, front_halves[n])
        and 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    rows = list(zip(range(len(texts)), texts, front_halves))
    contents = spark.createDataFrame(rows, "node long, content string, front long")
    metadata_expr = "struct(node, front, 0L AS back) AS about"
    postings = contents.selectExpr("node DIV 40 AS bucket", "node", metadata_expr)
    groups = edit_groups.similar_groups(
        postings,
        contents,
        line_dedup._is_close,
        0.8,
        block_rows,
        screen=simhash.close_and_new,
    )
    actual = dict(groups.collect())
    assert [actual.get(n, n) for n in range(len(texts))] == reference_component_ids(
        len(texts), edges
    )
