import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import quality, queries, statements
from tests.helpers import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_table_rows,
)

CLEAN_TEXT = generate_text(0, 100, line_words=10)
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(0, 49),
    "repeated_phrases": " ".join([generate_text(0, 30)] * 3),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT.replace("\n", "\nmenu\nhome\n"),
    "odd_word_length": " ".join(
        generate_text(n, 4).replace(" ", "") for n in range(60)
    ),
    "shouting": CLEAN_TEXT.upper(),
}


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("name", quality.RULES)
def test_each_rule_rejects_low_quality_text(name):
    assert quality.RULES[name](
        pa.array([CLEAN_TEXT, LOW_QUALITY_TEXTS[name]])
    ).tolist() == [False, True]


def test_text_at_threshold_passes():
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = pa.array([generate_text(0, 50), half_repeated])
    assert quality.first_rejections(texts, quality.RULES).tolist() == [None, None]


def test_later_rules_skip_rejected_texts():
    seen = []

    def spy_rule(texts):
        seen.extend(texts.to_pylist())
        return np.zeros(len(texts), bool)

    cascade = {"short": quality.too_few_words, "watching": spy_rule}
    rejection_reasons = quality.first_rejections(
        pa.array(["a", CLEAN_TEXT, ""]), cascade
    )
    assert rejection_reasons.tolist() == ["short", None, "short"] and seen == [
        CLEAN_TEXT
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rule_seconds = {"dear": 10.0, "cheap": 1.0, "echo": 2.0, "idle": 3.0}
    outcome_counts = {
        frozenset({"cheap", "echo"}): 30,
        frozenset({"dear"}): 50,
        frozenset(): 20,
    }
    assert quality.order_rules_by_efficiency(rule_seconds, outcome_counts) == [
        "cheap",
        "dear",
        "echo",
        "idle",
    ]


@pytest.mark.parametrize("name", ["shouting", "repeated_phrases"])
def test_cascade_order_adapts_to_corpus(spark, name):
    cascade = quality.plan_cascade(
        documents(spark, [CLEAN_TEXT, LOW_QUALITY_TEXTS[name]] * 100), sample_size=50
    )
    assert next(iter(cascade)) == name and cascade == quality.RULES


def test_cascade_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a b\n \na b\n \na b\r",
        "a a a a",
        generate_text(1, 200_000),
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'old' AS kept", "'old' AS n_words"
    )
    result_df = quality.apply_cascade(
        docs_df, quality.plan_cascade(docs_df), quality.MEASURES
    )
    expected = [
        (*brute_force_quality_metrics(text or ""), text is texts[-1]) for text in texts
    ]
    assert collect_sorted_by_id(result_df, *quality.MEASURES, "kept") == expected


def test_corpus_quality_matches_reference_sql_and_labels(spark, corpus_dir):
    result_df = queries.document_quality(spark, corpus_dir)
    columns, expected = run_sql(statements.DOCUMENT_QUALITY_SQL, corpus_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    predictions = {row[0]: row[-1] for row in expected if row[1] >= quality.MIN_WORDS}
    labels = [
        row
        for row in read_table_rows(corpus_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[row["doc_id"]] == row["quality"] for row in labels]) > 0.95
    )
