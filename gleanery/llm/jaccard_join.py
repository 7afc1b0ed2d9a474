"""Exact Jaccard self-join on word shingles using adaptive prefix filtering.

Shingles are ordered globally, rarest first. Two sets with a required overlap of `o` shingles share
at least `k` among their first `size - o + k`. A document can therefore index a longer prefix and
require more matches, trading extra postings for fewer verifications. Each document uses the `k`
with the lowest estimated cost (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.columns import let
from gleanery.llm import arrays
from gleanery.llm.buckets import BLOCK_ROWS, connected_groups, filter_by_keys
from gleanery.llm.tasks import (
    SLICE_BYTES,
    add_text_metrics,
    select_id_and_text,
    repartition_small_corpus,
    broadcast_per_worker,
    slices,
    tree_sum_vectors,
)
from gleanery.operators.joins import join_on
from gleanery.operators.rows import compute_once
from gleanery.workspace import materialize, stepwise

# Shingles are encoded as integers that sort by frequency level, then shortness, then hash.
HASH_BITS = 54
SHORTNESS_BITS = 6
MAX_LEVEL = 7
MATCH_CHOICES = (1, 2, 3, 4, 6, 8, 16, 32, 64, 256, 1024)
# Per shingle, verifying a pair costs about as much as joining one pair of postings.
VERIFY_COST_PER_SHINGLE = 1
# Posting lists whose lengths are within this factor are considered similar.
SIMILAR_LENGTH_TOLERANCE = 4


def compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of each text, including duplicates, and their row offsets.

    A non-blank text with fewer than `width` words produces a single shingle.
    """
    data, offsets = arrays.text_bytes(pc.ascii_lower(texts))
    words = arrays.find_words(~arrays.is_space(data), offsets)
    word_counts = np.diff(words.offsets)
    pad_positions = np.repeat(words.offsets[1:], width - 1)
    # Zero-pad each text so that windows do not extend into the next one.
    hashes = np.insert(arrays.hash_words(data, words), pad_positions, 0)
    lengths = np.insert(words.lengths, pad_positions, 0)
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    window_lengths = np.zeros(n_windows, np.int64)
    for step in range(width):
        window_hashes = (
            window_hashes * arrays.GOLDEN_GAMMA + hashes[step : step + n_windows]
        )
        window_lengths += lengths[step : step + n_windows]
    shortness = np.maximum((1 << SHORTNESS_BITS) - 1 - window_lengths, 0)
    shingles = shortness << HASH_BITS | (
        arrays.mix64(window_hashes) >> 64 - HASH_BITS
    ).view(np.int64)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    return shingles[
        arrays.concat_ranges(starts, shingle_counts)
    ], arrays.lengths_to_offsets(shingle_counts)


def _deduplicate_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row in place and return its distinct values with updated offsets."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return values[first_indices[:-1]], np.searchsorted(first_indices, offsets)


def _estimate_frequency_levels(
    texts: DataFrame, width: int, counters: int
) -> np.ndarray:
    """Count shingles in hashed counters and bin each counter by its excess over the median."""

    def count_shingles(batches) -> np.ndarray:
        counts = np.zeros(counters, np.float32)
        for chunk in slices((batch[0] for batch in batches), SLICE_BYTES):
            np.add.at(
                counts, compute_shingles(chunk, width)[0] % counters, np.float32(1)
            )
        return counts

    counts = tree_sum_vectors(
        texts.select("text"), count_shingles, counters, np.float32
    )
    median_count = np.median(counts)
    excess = np.maximum(counts - median_count, 1) / (1 + 3 * np.sqrt(median_count))
    return np.ceil(np.log2(excess) / 2).clip(0, MAX_LEVEL).astype(np.uint8)


def _min_prefix_length(size, threshold: Fraction):
    """Return the prefix length that guarantees one match; `size` is a scalar or an array."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _build_prefixes(
    texts: DataFrame, width: int, threshold: Fraction, levels: np.ndarray
) -> DataFrame:
    """Compute the `size`, 128-bit digest and longest useful `prefix` of each shingle set."""
    get_levels = broadcast_per_worker(texts.sparkSession, levels)

    def summarize_sets(chunk: pa.Array):
        shingles, offsets = compute_shingles(chunk, width)
        level = get_levels()[shingles % len(get_levels())].astype(np.int64)
        shingles, offsets = _deduplicate_within_rows(
            shingles | level << HASH_BITS + SHORTNESS_BITS, offsets
        )
        sizes = np.diff(offsets)
        min_lengths = _min_prefix_length(sizes, threshold)
        max_lengths = np.minimum(min_lengths + 2 + min_lengths // 8, sizes)
        prefixes = shingles[arrays.concat_ranges(offsets[:-1], max_lengths)]
        return (
            sizes,
            arrays.row_sums(shingles, offsets),
            arrays.row_sums(
                arrays.mix64(shingles.view(np.uint64)).view(np.int64), offsets
            ),
            min_lengths,
            arrays.list_array(prefixes, arrays.lengths_to_offsets(max_lengths)),
        )

    schema = "size long, sum long, mixed_sum long, shortest int, prefix array<long>"
    return add_text_metrics(texts, F.col("text"), summarize_sets, schema).drop("text")


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap for two sets of these sizes to reach `threshold`."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    return F.call_function(
        "div", (size + other_size) * numerator + denominator - 1, F.lit(denominator)
    )


def _estimate_prefix_cost(required_matches: Column) -> Column:
    """Estimate a prefix's cost as its posting join size plus the expected verification work.

    Documents that share one rare shingle usually share others, so posting lists of similar length
    are assumed to contain the same documents. A list's documents remain candidates if its length
    is similar to that of the `k`-th longest list, where `k` is `required_matches`.
    """
    postings = F.filter("shared", lambda entry: entry.needs <= required_matches)

    def estimate_cost(list_sizes: Column) -> Column:
        join_cost = F.aggregate(list_sizes, F.lit(0.0), lambda acc, n: acc + n)
        similar_sizes = F.filter(
            list_sizes,
            lambda n: n
            <= SIMILAR_LENGTH_TOLERANCE
            * F.try_element_at(list_sizes, required_matches),
        )
        return (
            join_cost
            + F.zeroifnull(F.array_max(similar_sizes))
            * F.col("size")
            * VERIFY_COST_PER_SHINGLE
        )

    return let(F.sort_array(postings.others, asc=False), estimate_cost)


@stepwise
def adaptive_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build postings for each set's lowest-cost prefix, skipping shingles that cannot match.

    The `about` struct holds the shingle's position (`place`), the set's `size` and the required
    number of `matches`.
    """

    def add_min_matches(entry: Column) -> Column:
        """Add `needs`, the minimum `k` that includes this shingle, given its smallest set."""
        slack = F.col("size") - _min_overlap(F.col("size"), entry.smallest, threshold)
        return entry.withField(
            "needs", entry.place + 1 - F.least(slack, F.col("shortest") - 1)
        )

    exploded = sets.select(
        "node", "size", F.posexplode("prefix").alias("place", "bucket")
    )
    aggregations = (F.count("*") - 1).alias("others"), F.min("size").alias("smallest")
    bucket_stats = materialize(
        exploded.groupBy("bucket").agg(*aggregations).filter("others > 0")
    )
    entries = F.collect_list(F.struct("place", *bucket_stats.columns)).alias("entries")
    by_node = exploded.join(bucket_stats, "bucket").groupBy("node").agg(entries)
    max_matches = (F.size("prefix") - F.col("shortest") + 1).alias("most")
    with_sizes = by_node.join(
        sets.select("node", "size", "shortest", max_matches), "node"
    )
    eligible_entries = F.filter(
        F.transform("entries", add_min_matches),
        lambda entry: entry.needs <= F.col("most"),
    )
    candidates = compute_once(with_sizes, shared=eligible_entries).filter(
        "size(shared) >= most"
    )

    k_values = F.filter(F.lit(list(MATCH_CHOICES)), lambda k: k <= F.col("most"))
    best_k = F.array_min(
        F.transform(
            k_values, lambda k: F.struct(_estimate_prefix_cost(k), k.alias("k"))
        )
    ).k
    with_matches = compute_once(candidates, matches=best_k)
    postings = with_matches.select("node", "size", "matches", F.inline("shared"))
    metadata = F.struct("place", "size", "matches").alias("about")
    return postings.filter("needs <= matches").select("bucket", "node", metadata)


def _filter_candidates(posting_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep pairs with enough matches within the prefix lengths required by their set sizes."""
    overlap = _min_overlap(F.col("a.size"), F.col("b.size"), threshold)
    required_matches = F.least("a.matches", "b.matches")
    remaining = F.least(
        F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")
    )
    prefix_matches = posting_pairs.filter(
        (F.least("a.size", "b.size") >= overlap)
        & (remaining + required_matches > overlap)
    )
    has_enough_matches = (F.count("*") >= F.min(required_matches)).alias("enough")
    return (
        prefix_matches.groupBy("source", "target")
        .agg(has_enough_matches)
        .filter("enough")
        .drop("enough")
    )


def _verify_pairs(pairs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in slices([texts], SLICE_BYTES):
            shingles, offsets = _deduplicate_within_rows(
                *compute_shingles(chunk, width)
            )
            yield from np.split(shingles, offsets[1:-1])

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        intersection = len(np.intersect1d(a, b, assume_unique=True))
        union = len(a) + len(b) - intersection
        return 0 < union * threshold.numerator <= intersection * threshold.denominator

    def are_similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            map(is_similar, iter_shingle_sets(a), iter_shingle_sets(b)), pa.bool_()
        )

    return pairs.filter(F.arrow_udf(are_similar, "boolean")("a", "b"))


@stepwise
def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = 1 << 21,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (its connected component's minimum id).

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is greater than or equal to `threshold`; shingles are
    compared by hash. `counters` only affects shingle ordering: a higher value reduces work on a
    large corpus and never changes the result.

    A text with fewer than `shingle_words` words produces one shingle. A null or blank text has no
    shingles and matches nothing. Duplicate rows get the same result, but an id must not map to two
    different texts. A row with a null id is grouped only with its exact duplicates, and has no
    component if there are none.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    corpus = select_id_and_text(docs, id_col, text_col)
    texts = repartition_small_corpus(corpus)
    levels = _estimate_frequency_levels(texts, shingle_words, counters)
    prefixes = materialize(
        _build_prefixes(texts, shingle_words, exact_threshold, levels)
    )

    # Collapse documents with identical sets into one node so duplicates add no join cost.
    digest_cols = ["size", "sum", "mixed_sum"]
    nodes = materialize(
        prefixes.filter("size > 0").groupBy(*digest_cols).agg(F.min("id").alias("node"))
    )
    sets = prefixes.withColumnRenamed("id", "node").join(nodes, "node", "left_semi")
    postings = adaptive_postings(sets, exact_threshold)
    candidate_nodes = materialize(postings.select("node").distinct())
    groups = connected_groups(
        postings,
        materialize(filter_by_keys(corpus.toDF("node", "content"), candidate_nodes)),
        lambda posting_pairs: _filter_candidates(posting_pairs, exact_threshold),
        lambda pairs: _verify_pairs(pairs, shingle_words, exact_threshold),
        block_rows,
    )
    node_components = nodes.join(groups, "node", "left")
    return join_on(
        prefixes.select("id", *digest_cols), node_components, digest_cols, "left"
    ).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )
