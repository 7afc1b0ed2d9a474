"""Topic modelling for a text corpus, fitted by expectation-maximisation (EM).

With random initialisation, topic models often merge two topics and split a third. This model is
initialised from anchor words instead (Arora et al., "A Practical Algorithm for Topic Modeling with
Provable Guarantees", 2013), so it is reproducible and converges in few passes over the corpus.

Terms are mapped to model rows by feature hashing, which fixes the model size without dropping any.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.prose import STOP_WORDS, is_term, tokens
from gleanery.operators import terms
from gleanery.operators.rows import explode_numbered
from gleanery.workspace import materialize

NUM_HASH_BUCKETS = 1 << 15
# Each word's co-occurrence profile is a distribution over this many word groups.
COOCCURRENCE_GROUPS = 64
# Pseudocount that smooths profiles towards the mean, so rare words do not become anchors by chance.
COOCCURRENCE_PRIOR = 100
INFERENCE_ITERATIONS = 25
# EM has converged when a pass improves the mean per-word log-likelihood by no more than this.
CONVERGENCE_TOLERANCE = 1e-3
TOPIC_PRIOR, WORD_PRIOR = 0.05, 0.001
TEXTS_PER_CHUNK = 500
NUM_TOP_TERMS = 10


def _hash_term(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(NUM_HASH_BUCKETS)).cast("int")


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse document-term matrix as arrays of document index, word index and count."""
    flat_indices = (
        pc.list_parent_indices(texts).to_numpy() * NUM_HASH_BUCKETS
        + texts.flatten().to_numpy()
    )
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    return *np.divmod(unique_indices, NUM_HASH_BUCKETS), counts


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[i : i + TEXTS_PER_CHUNK] for i in range(0, len(texts), TEXTS_PER_CHUNK)
    )


def _sum_over_texts(
    texts: DataFrame, stats_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size output of `stats_fn` over the `words` column into a flat array.

    Sums are computed per partition and then combined with a tree reduction.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _chunks(batch["words"]))
        yield pa.record_batch(
            {"total": [sum(map(stats_fn, chunks), np.zeros(1)).tobytes()]}
        )

    partial_sums = texts.select("words").mapInArrow(sum_partition, "total binary")
    return partial_sums.rdd.map(lambda row: np.frombuffer(row.total)).treeReduce(np.add)


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, column, size) for column in values.T], axis=1)


def _cooccurrence_matrix(texts: pa.Array) -> np.ndarray:
    """Build the word-by-group co-occurrence matrix.

    Each occurrence of a word adds the distribution of the document's other tokens over the groups.
    """
    doc_idx, word_idx, counts = _word_counts(texts)
    group_counts = np.zeros((len(texts), COOCCURRENCE_GROUPS))
    np.add.at(group_counts, (doc_idx, word_idx % COOCCURRENCE_GROUPS), counts)
    context = group_counts[doc_idx]
    context[np.arange(len(word_idx)), word_idx % COOCCURRENCE_GROUPS] -= 1
    context *= (counts / np.maximum(context.sum(axis=1), 1))[:, None]
    return _sum_by_index(word_idx, context, NUM_HASH_BUCKETS)


def _init_topic_weights(texts: DataFrame, n_topics: int) -> np.ndarray:
    """Initialise the word-topic weights from anchor words.

    The anchors are the words with the most dissimilar co-occurrence profiles. Each word's count
    is allocated to topics by projecting its profile onto those of the anchors.
    """
    cooccurrence = _sum_over_texts(texts, _cooccurrence_matrix).reshape(
        NUM_HASH_BUCKETS, COOCCURRENCE_GROUPS
    )
    word_counts = cooccurrence.sum(axis=1, keepdims=True)
    mean_profile = cooccurrence.sum(axis=0) / max(word_counts.sum(), 1)
    profiles = (cooccurrence + COOCCURRENCE_PRIOR * mean_profile) / (
        word_counts + COOCCURRENCE_PRIOR
    )
    anchors, residuals = [], profiles.copy()
    for _ in range(n_topics):
        norms = np.linalg.norm(residuals, axis=1)
        anchors.append(norms.argmax())
        direction = residuals[anchors[-1]] / (norms.max() or 1)
        residuals -= np.outer(residuals @ direction, direction)
    return word_counts * (profiles @ np.linalg.pinv(profiles[anchors])).clip(0.01, 1)


def _infer_topics(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the document-topic distributions, expected word-topic counts and log-likelihood."""
    doc_idx, word_idx, counts = _word_counts(texts)
    word_probs = (weights[word_idx] + WORD_PRIOR) / (weights + WORD_PRIOR).sum(axis=0)
    doc_topics = np.ones((len(texts), weights.shape[1]))
    for _ in range(INFERENCE_ITERATIONS):
        expected_counts = word_probs * doc_topics[doc_idx]
        expected_counts *= (counts / expected_counts.sum(axis=1))[:, None]
        doc_topics = _sum_by_index(doc_idx, expected_counts, len(texts)) + TOPIC_PRIOR
    doc_topics /= doc_topics.sum(axis=1, keepdims=True)
    log_likelihood = counts @ np.log((word_probs * doc_topics[doc_idx]).sum(axis=1))
    return (
        doc_topics,
        _sum_by_index(word_idx, expected_counts, NUM_HASH_BUCKETS),
        log_likelihood,
    )


def _fit_topic_model(texts: DataFrame, n_topics: int) -> np.ndarray:
    """Run EM to convergence and return the expected word-topic counts, largest topic first."""

    def run_e_step(weights: np.ndarray, chunk: pa.Array) -> np.ndarray:
        return np.append(*_infer_topics(weights, chunk)[1:])

    weights, prev_loglik, loglik = _init_topic_weights(texts, n_topics), None, -np.inf
    while prev_loglik is None or loglik - prev_loglik > CONVERGENCE_TOLERANCE:
        totals = _sum_over_texts(texts, partial(run_e_step, weights))
        weights = totals[:-1].reshape(weights.shape)
        prev_loglik = loglik
        loglik = totals[-1] / max(weights.sum(), 1)
    return weights[:, np.argsort(-weights.sum(axis=0))]


def _top_terms(counts: DataFrame, weights: np.ndarray) -> list[list[str]]:
    """Return each topic's top terms, splitting a term's count by its hash bucket's topic shares."""
    shares = (weights + WORD_PRIOR) / (weights + WORD_PRIOR).sum(axis=1, keepdims=True)

    def lookup_topic_shares(buckets: pa.Array) -> pa.Array:
        return pa.array(list(shares[buckets.to_numpy()]), pa.list_(pa.float64()))

    term_shares = F.arrow_udf(lookup_topic_shares, "array<double>")(
        _hash_term(F.col("term"))
    )
    topic_counts = explode_numbered(counts, term_shares, "topic", "share").withColumn(
        "n", F.expr("n * share")
    )
    terms_by_topic = [[] for _ in weights.T]
    for row in (
        terms.top_terms(topic_counts, ["topic"], NUM_TOP_TERMS)
        .orderBy("position")
        .collect()
    ):
        terms_by_topic[row.topic].append(row.term)
    return terms_by_topic


def compute_topic_distributions(
    df: DataFrame, text_col: str, n_topics: int, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return one row per document and `topic`, replacing `text_col` with `share` and `top_terms`.

    Topics are numbered from 1, largest first. A document's shares sum to 1 and are uniform if it
    has no terms. Only rows with null text are dropped.
    """
    df = materialize(df.filter(F.col(text_col).isNotNull()))
    passthrough_cols = [name for name in df.columns if name != text_col]
    if df.isEmpty():
        null_exprs = [
            "int(NULL) topic",
            "double(NULL) share",
            "array(string(NULL)) top_terms",
        ]
        return df.selectExpr(*passthrough_cols, *null_exprs)

    hashed_terms = F.transform(
        F.filter(tokens(text_col), lambda token: is_term(token, stop_words)), _hash_term
    )
    texts = materialize(df.select(*passthrough_cols, hashed_terms.alias("words")))
    weights = _fit_topic_model(texts, n_topics)
    terms_by_topic = _top_terms(
        terms.count_terms(df, text_col, (), stop_words), weights
    )

    def infer_distributions(batch: pa.Array) -> pa.Array:
        distributions = [
            dist
            for chunk in _chunks(batch)
            for dist in _infer_topics(weights, chunk)[0]
        ]
        return pa.array(distributions, pa.list_(pa.float64()))

    shares = F.arrow_udf(infer_distributions, "array<double>")("words")
    top_terms = F.element_at(
        F.lit(terms_by_topic).cast("array<array<string>>"), F.col("topic")
    )
    return explode_numbered(texts, shares, "topic", "share", start=1).select(
        *passthrough_cols, "topic", "share", top_terms.alias("top_terms")
    )
