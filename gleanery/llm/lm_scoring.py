"""Score texts with a language model trained on the corpus.

A token is an ASCII-lowercased word or the end-of-sequence (EOS) marker. The most frequent tokens
each get a dedicated cell in the maximum-entropy model; the rest are hashed into cells by suffix:

    P(token | context) = P(class | context) P(cell | class, context) (count + 1) / mass(cell)

A cell's mass is the sum of count + 1 over its tokens, plus 1 in shared cells for unseen tokens.
This preserves exact token counts while keeping the weight tables at a fixed size.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm import arrays
from gleanery.llm.maxent import CELLS, MaxEnt
from gleanery.llm.tasks import (
    add_text_metrics,
    select_id_and_text,
    repartition_small_corpus,
    broadcast_per_worker,
    map_text_partitions,
    slices,
    tree_sum_vectors,
    sanitize_text,
)
from gleanery.workspace import materialize, stepwise

DEDICATED_CELLS = CELLS // 2
SUFFIX_CELLS = CELLS - DEDICATED_CELLS
SUFFIX_BYTES = 3
MAX_COMMON_BYTES = 48
SLICE_BYTES = 2 << 20


@dataclass
class LanguageModel:
    """Model state. `counts` maps each `token` to its count `n`; `common` is its sorted top rows."""

    counts: DataFrame
    common: pa.Table
    n_tokens: int
    n_distinct: int
    masses: np.ndarray
    network: MaxEnt


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, token indices and per-text offsets. EOS is the empty string."""
    data, offsets = arrays.text_bytes(pc.ascii_lower(texts))
    in_word = ~arrays.is_space(data)
    words = arrays.find_words(in_word, offsets)
    lengths = np.insert(words.lengths, words.offsets[1:], 0)
    encoded = arrays.from_bytes(
        data[in_word], arrays.lengths_to_offsets(lengths)
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words.offsets + np.arange(len(offsets)),
    )


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    data, offsets = arrays.text_bytes(tokens)
    lengths = np.minimum(np.diff(offsets), SUFFIX_BYTES)
    hashes = arrays.hash_words(
        data, arrays.WordSpans(offsets[1:] - lengths, lengths, offsets)
    )
    return (hashes % SUFFIX_CELLS).astype(np.int64)


def _lookup_ranks(tokens: pa.Array, ranked: pa.Array) -> np.ndarray:
    """Return each token's index in `ranked`, or `len(ranked)` if it is missing."""
    return (
        pc.index_in(tokens, ranked.cast(tokens.type)).fill_null(len(ranked)).to_numpy()
    )


def _assign_cells(tokens: pa.Array, dedicated_tokens: pa.Array) -> np.ndarray:
    ranks = _lookup_ranks(tokens, dedicated_tokens)
    return np.where(
        ranks < len(dedicated_tokens), ranks, DEDICATED_CELLS + _hash_suffixes(tokens)
    )


def _dedicated_cell_tokens(common: pa.Table) -> pa.Array:
    return pa.array(common["token"][:DEDICATED_CELLS].to_pylist(), pa.large_string())


@stepwise
def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.Array]):
        for vocab, indices, _ in map(_tokenize, batches):
            yield vocab, _hash_suffixes(vocab), np.bincount(indices)

    partial_counts = map_text_partitions(
        docs,
        "text",
        count_partition,
        "token string, ending int, n long",
        4 * SLICE_BYTES,
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("n"))


def _build_unigram_model(counts: DataFrame, max_common: int) -> LanguageModel:
    """Build the unigram model, taking totals and the cutoff from a suffix/log2-count histogram."""
    bucketed = counts.withColumn("level", F.floor(F.log2("n")))
    histogram = (
        bucketed.groupBy("ending", "level").agg(F.count("*"), F.sum("n")).collect()
    )
    suffix_hash, level, n_distinct, n_tokens = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    min_level = next(n for n in range(65) if n_distinct[level >= n].sum() <= max_common)
    is_common = (F.col("level") >= min_level) & (
        F.octet_length("token") <= MAX_COMMON_BYTES
    )
    common = bucketed.filter(is_common).drop("level").toArrow()
    common = common.sort_by([("n", "descending"), ("token", "ascending")])
    masses = np.ones(CELLS)
    np.add.at(masses, DEDICATED_CELLS + suffix_hash, n_tokens + n_distinct)
    for cell, row in enumerate(common[:DEDICATED_CELLS].to_pylist()):
        masses[cell] = row["n"] + 1
        masses[DEDICATED_CELLS + row["ending"]] -= masses[cell]
    totals = int(n_tokens.sum()), int(n_distinct.sum())
    return LanguageModel(
        counts, common.select(["token", "n"]), *totals, masses, MaxEnt(masses)
    )


def _train_round(texts: DataFrame, network: MaxEnt, dedicated_tokens: pa.Array) -> None:
    """Run SGD on each partition from the same initial weights, then average the updates."""
    get_initial_network = broadcast_per_worker(texts.sparkSession, network)

    def train_partition(batches) -> np.ndarray:
        local_network = deepcopy(get_initial_network())
        for chunk in slices((batch[0] for batch in batches), SLICE_BYTES // 2):
            vocab, indices, offsets = _tokenize(chunk)
            local_network.learn(
                _assign_cells(vocab, dedicated_tokens)[indices], offsets
            )
        return local_network.update_since(get_initial_network())

    network.apply(
        tree_sum_vectors(texts, train_partition, network.update_size, np.float32)
    )


def train_model(
    docs: DataFrame, rounds: int = 3, max_common: int = 1 << 18, text_col: str = "text"
) -> LanguageModel:
    """Count all tokens in the corpus and train for one epoch.

    Documents are split by hash into `rounds` shards. Updates are averaged after each round, so the
    weights vary slightly with the partitioning. At most `max_common` short tokens are broadcast
    with their counts; the rest stay in a DataFrame. An empty corpus yields a uniform model.
    """
    texts = repartition_small_corpus(docs).select(sanitize_text(text_col).alias("text"))
    model = _build_unigram_model(_count_tokens(texts), max_common)
    for round_idx in range(rounds):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx)
        _train_round(shard, model.network, _dedicated_cell_tokens(model.common))
    return model


def _score_common_tokens(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores map-side and list the `rare` tokens with no broadcast count."""
    get_broadcast = broadcast_per_worker(
        docs.sparkSession, (model.network, model.common)
    )
    dedicated_tokens = _dedicated_cell_tokens(model.common)
    log_masses = np.log10(model.masses)

    def score_batch(texts: pa.Array):
        network, common = get_broadcast()
        vocab, indices, offsets = _tokenize(texts)
        cells = _assign_cells(vocab, dedicated_tokens)[indices]
        cell_scores = network.log10_chances(cells, offsets) - log_masses[cells]
        counts = np.append(common["n"].to_numpy(), 0)[
            _lookup_ranks(vocab, common["token"])
        ]
        rare_pos = np.flatnonzero((counts == 0)[indices])
        return (
            np.diff(offsets),
            arrays.row_sums(cell_scores, offsets, np.float64),
            arrays.row_sums(np.log10(counts + 1.0)[indices], offsets, np.float64),
            arrays.list_array(
                vocab.take(indices[rare_pos]), np.searchsorted(rare_pos, offsets)
            ),
        )

    schema = "n_tokens long, cell_score double, log_counts double, rare array<string>"
    return add_text_metrics(docs, F.col("text"), score_batch, schema, SLICE_BYTES).drop(
        "text"
    )


@stepwise
def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text; `base_score` is the same under a unigram
    model with add-one smoothing. `n_known` counts the tokens seen in training. Null or empty text
    is scored as a single EOS token. Rows with null or duplicate ids are scored independently.
    """
    texts = repartition_small_corpus(select_id_and_text(docs, id_col, text_col))
    partial_scores = _score_common_tokens(texts, model)
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = partial_scores.select("row", F.explode("rare").alias("token")).join(
        model.counts, "token"
    )
    rare_stats = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_found"), F.sum(F.log10(F.col("n") + 1)).alias("log_found")
    )
    log_counts = F.col("log_counts") + F.coalesce("log_found", F.lit(0.0))
    log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    doc_stats = partial_scores.withColumn("n_rare", F.size("rare")).drop("rare")
    n_known = F.col("n_tokens") - F.col("n_rare") + F.coalesce("n_found", F.lit(0))
    return doc_stats.join(rare_stats, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("cell_score")).alias("score"),
    )
