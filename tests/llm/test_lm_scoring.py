import math
import random
import zlib
from collections import Counter
from copy import deepcopy

import numpy as np
import pytest

from gleanery.llm import lm_scoring, maxent, queries
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_words,
    generate_text,
    read_table_rows,
)


def unigram_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), ""]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*lower_words(text), ""]]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((n + 1) / total) for n in token_counts
        )


def counting_text(seed, words=200):
    """Generate text that cycles through a 40-word vocabulary with occasional random jumps."""
    rng, pos, tokens = random.Random(seed), seed, []
    for _ in range(words):
        pos = pos + 1 if rng.random() < 0.95 else rng.randrange(40)
        tokens.append(f"w{pos % 40}")
    return " ".join(tokens)


def test_cell_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = maxent.MaxEnt(rng.uniform(1, 50, maxent.CELLS))
    model.learn(rng.integers(20, size=30_000) * 25, np.array([0, 30_000]))
    cells = np.array([[25, 50, last] for last in range(maxent.CELLS)]).ravel()
    probabilities = 10 ** model.log10_chances(cells, np.arange(0, len(cells) + 1, 3))
    assert probabilities[2::3].sum() == pytest.approx(1, abs=1e-4)


def test_untrained_replica_does_not_affect_merged_update():
    model = maxent.MaxEnt(np.ones(maxent.CELLS))
    trained = deepcopy(model)
    untrained = deepcopy(model)
    trained.learn(np.arange(5000) % 7, np.array([0, 5000]))
    model.apply(trained.update_since(model) + untrained.update_since(model))
    for merged_factor, trained_factor in zip(model.factors, trained.factors):
        assert np.allclose(merged_factor.weights, trained_factor.weights, atol=1e-5)


def test_model_learns_word_order(spark):
    model = lm_scoring.train_model(documents(spark, map(counting_text, range(300))))
    ordered_text = counting_text(1000)
    docs = documents(spark, [ordered_text, " ".join(reversed(ordered_text.split()))])
    (base_score, score), (reversed_base_score, reversed_score) = collect_sorted_by_id(
        lm_scoring.score_texts(docs, model), "base_score", "score"
    )
    assert base_score == pytest.approx(reversed_base_score)
    assert reversed_score < base_score < base_score / 3 < score < 0


def test_handles_edge_case_rows_and_non_broadcast_counts(spark):
    train_texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    model = lm_scoring.train_model(
        documents(spark, train_texts), rounds=1, max_common=5
    )
    assert len(model.common) <= 5
    assert model.masses.sum() == model.n_tokens + model.n_distinct + 512 - len(
        model.common
    )
    texts = [*train_texts, "ONE unseen", generate_text(2, 500)]
    docs = documents(spark, texts).selectExpr(
        "nullif(doc_id % 2, 0) doc_id", "text", "1 AS row"
    )
    scored = lm_scoring.score_texts(docs, model)
    assert_same_rows(scored.drop("doc_id", "score"), unigram_scores(train_texts, texts))
    assert all(-math.inf < score < 0 for score in collect_sorted_by_id(scored, "score"))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    train_texts = [
        doc["text"] for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 7 != 2
    ]
    result = queries.document_likelihoods(spark, corpus_dir)
    expected = unigram_scores(train_texts, [doc["text"] for doc in docs])
    n_train_tokens = sum(len(lower_words(text)) + 1 for text in train_texts)
    assert_same_rows(
        result.select("doc_id", "train_tokens", "n_tokens", "n_known", "base_score"),
        [(doc["doc_id"], n_train_tokens, *row) for doc, row in zip(docs, expected)],
    )
    held_out = np.array(
        collect_sorted_by_id(result.filter("held_out"), "base_score", "score")
    )
    assert len(held_out) == len(docs) - len(train_texts)
    assert np.mean(held_out[:, 1] > held_out[:, 0]) > 0.9
