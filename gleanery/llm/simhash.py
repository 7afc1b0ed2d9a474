"""128-bit similarity hashes and candidate bucketing for near-duplicate detection.

Each field of a few bits encodes one feature of a row, sampled by MinHash (Li and König, "b-Bit
Minwise Hashing", 2010). An edit therefore changes some fields and leaves the rest intact, whereas
majority voting over all features flips bits everywhere and leaves almost no block unchanged.

A fingerprint has eight 16-bit blocks. By the pigeonhole principle, two fingerprints within Hamming
distance six match on at least two blocks, as do many more distant pairs (Manku, Jain and Das
Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints are shuffled by one block
and sorted by a second within the task, so seven copies of each cover all 28 block pairs.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm import arrays
from gleanery.llm.tasks import tree_sum_vectors

BLOCKS = 8
BLOCK_VALUES = 1 << 16
SLOTS = (BLOCKS - 1) * BLOCK_VALUES
# Unrelated fingerprints that match on two blocks by chance still differ in about 48 bits.
MAX_DIFFERING_BITS = 26
# Each row gets enough fingerprints to reach RECALL for pairs that share KEPT_SHARE of their words.
RECALL = 0.98
KEPT_SHARE = 0.8
# Field bit widths per block. Shingles are rarer and more edit-sensitive than words, so use one field.
WORD_FIELDS = (5, 5, 6)
RUN_FIELDS = (16,)
RUN_WORDS = 3
# Rows with a distinct-word ratio in this range get both word and shingle fingerprints. Changing 20%
# of the words cannot move a row across the range, so near-duplicates share a fingerprint type.
MIN_WORD_VARIETY = 0.4
MAX_RUN_VARIETY = 0.6
MAX_WEIGHT = 10
WEIGHT_BITS = 4
# Rows are sampled in chunks of this many features, with hashing batched to fit the CPU cache.
PART_FEATURES = 32
MAX_DRAWS = 1 << 16
# First-block indices per shuffle pass. Only one pass's copies are on disk at a time.
BLOCKS_BY_PASS = ((0, 1, 2, 3), (4, 5, 6))
MAX_SCREENED_BUCKET = 256
# Larger buckets are emitted even if their pairs are covered elsewhere: the leader can link many nodes.
MAX_COVERED_BUCKET = 32
PARTITION_ROWS = 1 << 16
MAX_SLOT_ROWS = 1 << 20
FINGERPRINT_BYTES = 16
RECORD_BYTES = 8 + FINGERPRINT_BYTES
BUCKETS_SCHEMA = (
    "bucket long, leader long, size long,"
    "postings array<struct<node:long,front:long,back:long,rank:long>>"
)


def _required_fingerprint_count(overlap: float, field_widths: tuple[int, ...]) -> int:
    """Return the fingerprint count needed to reach `RECALL` at a feature `overlap` fraction."""
    jaccard = overlap / (2 - overlap)
    block_pmf = np.ones(1)
    for bits in field_widths:
        field_pmf = np.array(
            [(1 - jaccard) * math.comb(bits, n) / 2**bits for n in range(bits + 1)]
        )
        field_pmf[0] += jaccard
        block_pmf = np.convolve(block_pmf, field_pmf)
    # Each array is a probability mass function over the number of differing bits.
    match_prob, mismatch_pmf = 0.0, np.ones(1)
    for num_equal in range(BLOCKS, 1, -1):
        close_prob = mismatch_pmf[: MAX_DIFFERING_BITS + 1].sum()
        match_prob += (
            math.comb(BLOCKS, num_equal) * block_pmf[0] ** num_equal * close_prob
        )
        mismatch_pmf = np.convolve(mismatch_pmf, np.append(0, block_pmf[1:]))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - match_prob))


def _distinct_features(
    features: np.ndarray, sizes: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Pack (row index, 32-bit feature hash, weight) into integers, then sort and deduplicate."""
    weights = sizes.clip(1, MAX_WEIGHT).astype(np.uint64)
    sorted_keys = np.sort(
        (row_indices.view(np.uint64) << 32 | features >> 32) << WEIGHT_BITS | weights
    )
    return sorted_keys[arrays.run_offsets(sorted_keys)[:-1]]


def _sample_fingerprints(
    features: np.ndarray, field_widths: tuple, count: int
) -> np.ndarray:
    """Build `count` fingerprints per row, sampling distinct features approximately by weight."""
    offsets = arrays.run_offsets(features >> 32 + WEIGHT_BITS)
    weights = features & (1 << WEIGHT_BITS) - 1
    hashes = arrays.mix64(
        (features >> 2 * WEIGHT_BITS << WEIGHT_BITS | weights) & 0xFFFFFFFF
    )
    hashes, inverse_weights = hashes.astype(np.uint32), 127 // weights.astype(np.uint32)
    # Sort chunks longest first so that their n-th features form one dense column.
    chunk_offsets, row_chunk_offsets = arrays.chunk_rows(offsets, PART_FEATURES)
    order = np.argsort(-np.diff(chunk_offsets))
    starts = chunk_offsets[order]
    sizes = np.diff(chunk_offsets)[order]
    inverse_order = np.argsort(order)
    columns = [starts[sizes > n] + n for n in range(sizes[0])]
    columns = [(hashes[indices], inverse_weights[indices]) for indices in columns]

    def compute_min_hashes(multipliers: np.ndarray) -> np.ndarray:
        min_hashes = ~np.zeros((len(multipliers), len(order)), np.uint32)
        for col_hashes, col_inverse_weights in columns:
            scores = multipliers[:, None] * col_hashes
            current_min = min_hashes[:, : len(col_hashes)]
            scores >>= 7
            scores *= col_inverse_weights
            np.minimum(current_min, scores, out=current_min)
        return np.minimum.reduceat(
            min_hashes.take(inverse_order, axis=1), row_chunk_offsets[:-1], axis=1
        )

    seeds = (
        np.arange(1, count * BLOCKS * len(field_widths) + 1, dtype=np.uint64)
        * arrays.GOLDEN_GAMMA
    )
    multipliers = (arrays.mix64(seeds).astype(np.uint32) | 1).reshape(
        -1, len(field_widths)
    )
    blocks = np.zeros((len(multipliers), len(offsets) - 1), np.uint16)
    step = MAX_DRAWS // len(order) + 1
    for batch in (slice(start, start + step) for start in range(0, len(blocks), step)):
        for bits, field_multipliers in zip(field_widths, multipliers[batch].T):
            min_hashes = compute_min_hashes(field_multipliers).astype(np.uint64)
            blocks[batch] = blocks[batch] << bits | (
                arrays.mix64(min_hashes) >> 64 - bits
            ).astype(np.uint16)
    return np.ascontiguousarray(blocks.T).reshape(-1, BLOCKS).view(np.int64)


def compute_fingerprints(
    features: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (front, back) fingerprint halves and per-row offsets for rows of word hashes.

    Rows must be non-empty. Words are deduplicated per row and weighted by size, so that common
    words do not make all rows similar. Repetitive rows would still look alike, so they use shingles.
    """
    lengths = np.diff(offsets)
    row_indices = arrays.offsets_to_row_indices(offsets)
    words = _distinct_features(features, sizes, row_indices)
    word_rows = (words >> 32 + WEIGHT_BITS).view(np.int64)
    distinct_indices = arrays.run_offsets(words >> WEIGHT_BITS)[:-1]
    distinct_ratio = (
        np.bincount(word_rows[distinct_indices], minlength=len(lengths)) / lengths
    )
    use_words = distinct_ratio >= MIN_WORD_VARIETY
    use_shingles = distinct_ratio < MAX_RUN_VARIETY
    schemes = [(use_words, 1, WORD_FIELDS), (use_shingles, RUN_WORDS, RUN_FIELDS)]
    counts = [
        _required_fingerprint_count(KEPT_SHARE**ngram_size, widths)
        for _, ngram_size, widths in schemes
    ]
    fingerprint_offsets = arrays.lengths_to_offsets(
        use_words * counts[0] + use_shingles * counts[1]
    )
    fingerprints = np.zeros((fingerprint_offsets[-1], 2), np.int64)
    write_offsets = fingerprint_offsets[:-1].copy()
    for (row_mask, ngram_size, widths), count in zip(schemes, counts):
        if not row_mask.any():
            continue
        if ngram_size == 1:
            distinct = words[row_mask[word_rows]]
        else:
            indices = arrays.concat_ranges(offsets[:-1][row_mask], lengths[row_mask])
            shingles = features[indices]
            row_starts = offsets[row_indices[indices]]
            for lag in range(1, ngram_size):
                shingles = arrays.combine(
                    shingles, features[np.maximum(indices - lag, row_starts)]
                )
            distinct = _distinct_features(
                shingles, sizes[indices], row_indices[indices]
            )
        sampled = _sample_fingerprints(distinct, widths, count)
        fingerprints[(write_offsets[row_mask, None] + np.arange(count)).ravel()] = (
            sampled
        )
        write_offsets[row_mask] += count
    return fingerprints, fingerprint_offsets


def hamming_distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.front.bitwiseXOR(b.front)) + F.bit_count(
        a.back.bitwiseXOR(b.back)
    )


def met_before(a: Column, b: Column, rank: Column) -> Column:
    """Check if two fingerprints share a lower-ranked bucket, i.e. match on two blocks below `rank`."""
    xor_halves = a.front.bitwiseXOR(b.front), a.back.bitwiseXOR(b.back)
    blocks = [
        F.shiftright(half, bit) for half in xor_halves for bit in range(0, 64, 16)
    ]
    matches = [
        (block.bitwiseAND(BLOCK_VALUES - 1) == 0) & (rank > i)
        for i, block in enumerate(blocks)
    ]
    return sum(is_match.cast("int") for is_match in matches[:-1]) >= 2


def close_and_new(about: pa.StructArray, ranks: np.ndarray) -> np.ndarray:
    """Return a task-local pairwise mask of a bucket's postings that are close and not `met_before`."""
    halves = np.column_stack(
        [about.field(name).to_numpy() for name in ("front", "back")]
    )
    distances = sum(
        np.bitwise_count(half[:, None] ^ half) for half in halves.view(np.uint64).T
    )
    ranks = ranks.astype(np.uint8)
    earlier_matches = np.zeros_like(distances)
    rank = np.maximum(ranks[:, None], ranks)
    for i, block in enumerate(np.ascontiguousarray(_block_values(halves).T[:-1])):
        earlier_matches += (block[:, None] == block) & (rank > i)
    return (distances <= MAX_DIFFERING_BITS) & (earlier_matches < 2)


def _xor_fingerprints(
    postings: pa.StructArray, a: np.ndarray, b: np.ndarray
) -> list[np.ndarray]:
    halves = (
        postings.field(name).to_numpy().view(np.uint64) for name in ("front", "back")
    )
    return [half[a] ^ half[b] for half in halves]


def are_close(postings: pa.StructArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a task-local mask of the posting index pairs (`a`, `b`) within the Hamming threshold."""
    return (
        sum(map(np.bitwise_count, _xor_fingerprints(postings, a, b)))
        <= MAX_DIFFERING_BITS
    )


def are_new(postings: pa.StructArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a task-local mask of the posting index pairs (`a`, `b`) where `met_before` is false."""
    ranks = postings.field("rank").to_numpy()
    earlier_matches = np.zeros(len(a), np.uint8)
    rank = np.maximum(ranks[a], ranks[b]).astype(np.uint8)
    for i, block in enumerate(
        _block_values(np.column_stack(_xor_fingerprints(postings, a, b))).T[:-1]
    ):
        earlier_matches += (block == 0) & (rank > i)
    return earlier_matches < 2


def _to_fingerprint_records(batch: pa.RecordBatch) -> np.ndarray:
    """Return one (node, front, back) record per fingerprint."""
    data, offsets = arrays.text_bytes(batch["prints"])
    nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets) // FINGERPRINT_BYTES)
    return np.column_stack([nodes, data.view(np.int64).reshape(-1, 2)])


def _block_values(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint16)[:, -BLOCKS:]


def _slot_ids(records: np.ndarray) -> np.ndarray:
    """Map each (block, value) to a slot ID, skipping the last block, which never starts a pair."""
    return _block_values(records)[:, :-1] + BLOCK_VALUES * np.arange(BLOCKS - 1)


def _block_pair_keys(records: np.ndarray, first: int, second: int) -> np.ndarray:
    blocks = _block_values(records)
    pair_id = first * BLOCKS + second
    return pair_id << 32 | blocks[:, first].astype(np.int64) << 16 | blocks[:, second]


def _build_postings(
    bucket_ids: np.ndarray, records: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    columns = [bucket_ids, *records.T, (keys >> 32) % BLOCKS]
    return pa.record_batch(columns, ["bucket", "node", "front", "back", "rank"])


def _pack_postings(
    postings: pa.RecordBatch, offsets: np.ndarray, are_whole: bool
) -> pa.RecordBatch:
    """Pack each group of postings delimited by `offsets` into one `BUCKETS_SCHEMA` row."""
    starts = offsets[:-1]
    columns = {
        "bucket": postings["bucket"].take(starts),
        "leader": np.minimum.reduceat(postings["node"].to_numpy(), starts),
        "size": np.diff(offsets) if are_whole else pa.nulls(len(starts), pa.int64()),
        "postings": arrays.list_array(
            postings.drop_columns("bucket").to_struct_array(), offsets
        ),
    }
    return pa.record_batch(columns)


def _candidate_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Find the indices of all duplicate keys by hashing, without a sort. May include false positives."""
    bits = len(keys).bit_length() + 2
    indices = np.arange(len(keys), dtype=np.int32)
    hashes = (keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - bits).view(np.int64)
    hash_table = np.empty(1 << bits, np.int32)
    hash_table[hashes] = indices
    hash_table[hashes[hash_table[hashes] != indices]] = -1
    return np.flatnonzero(hash_table[hashes] < 0)


def _is_covered(records: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flag records in small buckets fully contained in an earlier one. Input must be sorted by key."""
    offsets = arrays.run_offsets(keys)
    blocks = _block_values(records)
    starts, sizes = offsets[:-1], np.diff(offsets)
    differences = np.bitwise_or.reduceat(
        blocks ^ np.repeat(blocks[starts], sizes, axis=0), starts
    )
    (first, second), block_ids = np.divmod(keys[starts, None] >> 32, BLOCKS), np.arange(
        BLOCKS
    )
    has_earlier_match = (
        (differences == 0) & (block_ids < second) & (block_ids != first)
    ).any(axis=1)
    return np.repeat(has_earlier_match & (sizes <= MAX_COVERED_BUCKET), sizes)


def _build_candidate_buckets(records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Build postings for records with a close match on the same key. Large buckets are kept whole.

    The bucket ID is a hash of its members, so rows that match on many blocks are compared only once.
    """
    order = _candidate_duplicate_indices(keys)
    order = order[np.argsort(keys[order])]
    sizes = np.diff(arrays.run_offsets(keys[order]))
    sizes = np.repeat(sizes, sizes)
    order, sizes = order[sizes > 1], sizes[sizes > 1]
    is_new = ~_is_covered(records.take(order, axis=0), keys[order])
    order, sizes = order[is_new], sizes[is_new]
    records = records.take(order, axis=0)
    keys = keys[order]
    is_candidate = sizes > MAX_SCREENED_BUCKET
    num_following = sizes - 1 - arrays.places(arrays.run_offsets(keys))
    front, back = np.ascontiguousarray(records[:, 1:].T).view(np.uint64)
    unmatched = np.flatnonzero(~is_candidate)
    for shift in range(1, sizes[unmatched].max(initial=0)):
        unmatched = unmatched[~is_candidate[unmatched] & (sizes[unmatched] > shift)]
        if not len(unmatched):
            break
        neighbours = (
            unmatched + shift - sizes[unmatched] * (num_following[unmatched] < shift)
        )
        distances = sum(
            np.bitwise_count(half[unmatched] ^ half[neighbours])
            for half in (front, back)
        )
        is_candidate[unmatched[distances <= MAX_DIFFERING_BITS]] = True
    records = records[is_candidate]
    offsets = arrays.run_offsets(keys[is_candidate])
    bucket_ids = arrays.row_sums(
        arrays.mix64(records[:, 0].view(np.uint64)).view(np.int64), offsets
    )
    bucket_sizes = np.diff(offsets)
    # A two-member bucket is already a confirmed match, regardless of which fingerprints matched.
    is_pair = np.repeat(bucket_sizes == 2, bucket_sizes)
    records[is_pair, 1:] = 0
    return _build_postings(
        np.repeat(bucket_ids, bucket_sizes),
        records,
        np.where(is_pair, 0, keys[is_candidate]),
    )


def _screen_partition(part: pa.Table) -> pa.Table:
    data, _ = arrays.text_bytes(part["records"].combine_chunks())
    records = data.view(np.int64).reshape(-1, 3)
    first = part["first"][0].as_py()
    second_blocks = range(first + 1, BLOCKS)
    batches = [
        _build_candidate_buckets(records, _block_pair_keys(records, first, second))
        for second in second_blocks
    ]
    postings = pa.Table.from_batches(batches)
    grouped = postings.group_by(postings.column_names[:-1], use_threads=False)
    distinct = grouped.aggregate([("rank", "min")]).sort_by("bucket")
    batch = pa.record_batch(
        [column.combine_chunks() for column in distinct.columns], postings.column_names
    )
    return pa.table(
        _pack_postings(
            batch, arrays.run_offsets(batch["bucket"].to_numpy()), are_whole=True
        )
    )


def build_pigeonhole_buckets(
    fingerprints: DataFrame,
    max_slot_rows: int = MAX_SLOT_ROWS,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build `BUCKETS_SCHEMA` rows so that close fingerprints matching on two blocks share a bucket.

    Input rows have a `node` and binary `prints`. Most fingerprints have no match and are filtered
    out in packed partitions sized from slot counts. Skewed slots that exceed `max_slot_rows` skip
    this filter and emit one row per posting, with a null `size`.
    `materialize` can write out each pass's result to release its shuffle data before the next pass.
    Postings may be duplicated. A posting's `rank` is the higher index of its block pair.
    """
    fingerprints = fingerprints.select("node", "prints")

    def count_slots(batches) -> np.ndarray:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            np.add.at(counts, _slot_ids(_to_fingerprint_records(batch)).ravel(), 1)
        return counts

    slot_sizes = tree_sum_vectors(fingerprints, count_slots, SLOTS, np.int64)
    is_skewed = slot_sizes > max_slot_rows
    cumulative_sizes = (
        np.where(is_skewed, 0, slot_sizes).reshape(BLOCKS - 1, -1).cumsum(axis=1)
    )
    slot_to_partition = np.where(
        is_skewed, -1, cumulative_sizes.ravel() // PARTITION_ROWS
    )
    # NumPy sorts integers of up to 16 bits in linear time.
    slot_to_partition = slot_to_partition.astype(
        np.min_scalar_type(-2 - slot_to_partition.max())
    )

    def assign_partitions(
        batches, first_blocks
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for records in map(_to_fingerprint_records, batches):
            slots = _slot_ids(records)
            for first in first_blocks:
                yield first, slot_to_partition[slots[:, first]], records

    def pack_partitions(first_blocks, batches):
        for first, partition_ids, records in assign_partitions(batches, first_blocks):
            order = np.argsort(partition_ids, kind="stable")[
                np.count_nonzero(partition_ids < 0) :
            ]
            offsets = arrays.run_offsets(partition_ids[order])
            sorted_records = records.take(order, axis=0)
            packed = arrays.from_bytes(
                sorted_records, offsets * RECORD_BYTES, pa.large_binary()
            )
            distinct_ids = partition_ids[order[offsets[:-1]]].astype(np.int32)
            keys = {"first": np.full(len(packed), first), "part": distinct_ids}
            yield pa.record_batch({**keys, "records": packed.cast(pa.binary())})

    def emit_skewed_postings(batches):
        for first, partition_ids, records in assign_partitions(
            batches, range(BLOCKS - 1)
        ):
            skewed_records = records[partition_ids < 0]
            offsets = np.arange(len(skewed_records) + 1)
            for second in range(first + 1, BLOCKS):
                keys = _block_pair_keys(skewed_records, first, second)
                yield _pack_postings(
                    _build_postings(keys, skewed_records, keys),
                    offsets,
                    are_whole=False,
                )

    def run_screening_pass(first_blocks) -> DataFrame:
        schema = "first long, part int, records binary"
        partitions = fingerprints.mapInArrow(
            partial(pack_partitions, first_blocks), schema
        ).groupBy("first", "part")
        return materialize(partitions.applyInArrow(_screen_partition, BUCKETS_SCHEMA))

    buckets = reduce(DataFrame.union, map(run_screening_pass, BLOCKS_BY_PASS))
    if is_skewed.any():
        buckets = buckets.union(
            materialize(fingerprints.mapInArrow(emit_skewed_postings, BUCKETS_SCHEMA))
        )
    return buckets


def unpack_postings(buckets: DataFrame) -> DataFrame:
    """Explode `BUCKETS_SCHEMA` rows to one row per posting, with the fingerprint in struct `about`."""
    # Putting node first gives a group the same leader in most of its buckets.
    about = F.struct("node", "front", "back").alias("about")
    return buckets.select("bucket", F.inline("postings")).select(
        "bucket", "node", about, "rank"
    )


def build_pigeonhole_postings(
    fingerprints: DataFrame,
    max_slot_rows: int = MAX_SLOT_ROWS,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the result of `build_pigeonhole_buckets` with one row per posting."""
    return unpack_postings(
        build_pigeonhole_buckets(fingerprints, max_slot_rows, materialize)
    )
