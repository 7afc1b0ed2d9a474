from fractions import Fraction
from itertools import combinations

import pytest

from gleanery.llm import queries, statements
from gleanery.llm.jaccard_join import adaptive_postings, jaccard_groups
from tests.helpers import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    reference_component_ids,
    lower_words,
    generate_text,
)


def brute_force_jaccard_join(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in map(lower_words, texts)
    ]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, len(a) + len(b) - overlap) >= threshold
    ]
    return list(
        zip(map(len, shingle_sets), reference_component_ids(len(shingle_sets), edges))
    )


def make_near_duplicate_texts():
    """Build near-duplicates above, below and at the thresholds, transitive chains, and texts sharing a passage."""
    passage = generate_text("passage", 90)
    words = [f"w{n}" for n in range(200)]
    texts = [
        replace_random_words(generate_text(n % 4, 40 + 60 * (n % 4)), n, n % 7)
        for n in range(160)
    ]
    texts += [f"{passage} {generate_text(n, n)}" for n in range(40)]
    texts += [" ".join(words[n : n + 60]) for n in range(0, 100, 3)]
    boundary_cases = [
        [f"t{size}-{n}" for n in range(size + extra)]
        for size in (8, 11)
        for extra in (0, 1)
    ]
    return texts + list(map(" ".join, boundary_cases))


@pytest.mark.parametrize(
    "width, threshold, counters", [(3, "0.9", 1 << 16), (5, "0.8", 1)]
)
def test_groups_match_brute_force(spark, width, threshold, counters):
    long_text = generate_text(0, 150_000)
    texts = [
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nwords",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 500),
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "1 AS id", "2 AS size", "3 AS component_id"
    )
    groups = jaccard_groups(
        docs, width, float(threshold), counters=counters, block_rows=8
    )
    expected = brute_force_jaccard_join(texts, width, Fraction(threshold))
    assert collect_sorted_by_id(groups, "n_shingles", "component_id") == expected


def test_prefix_is_extended_only_when_it_reduces_cost(spark):
    # Shingle 0 is in every prefix. Sets 0 and 1 have identical prefixes, as do sets 2 to 21.
    prefixes = [[0, 1, 2, 3, 4]] * 2 + [[0, 11, 12, 13, 14]] * 20
    prefixes += [[0, *range(100 * n, 100 * n + 4)] for n in range(1, 3)]
    rows = [(node, 25, 3, prefix) for node, prefix in enumerate(prefixes)]
    sets_df = spark.createDataFrame(
        rows, "node long, size long, shortest int, prefix array<long>"
    )
    posting_counts = (
        adaptive_postings(sets_df, Fraction("0.83"))
        .groupBy("node", "about.matches")
        .count()
    )
    assert_same_rows(posting_counts.filter("node < 2"), [(0, 2, 4), (1, 2, 4)])
    same_prefix_postings = adaptive_postings(
        sets_df.filter("node BETWEEN 2 AND 21"), Fraction("0.83")
    )
    assert_same_rows(same_prefix_postings.groupBy("about.matches").count(), [(1, 60)])


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        ("b", "same"),
        ("b", "same"),
        ("a", "Same"),
        (None, "same"),
        (None, "alone"),
    ]
    groups = jaccard_groups(spark.createDataFrame(rows, "doc_id string, text string"))
    assert_same_rows(
        groups, [(doc_id, 1, "a") for doc_id, _ in rows[:4]] + [(None, 1, None)]
    )


def test_full_corpus_matches_reference_sql(spark, corpus_dir):
    result = queries.document_duplicates(spark, corpus_dir)
    columns, expected = run_sql(statements.DOCUMENT_DUPLICATES_SQL, corpus_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
