"""Remove exact and near-duplicate lines across a corpus.

Each line is normalised to lowercase words without punctuation. Lines with the same normalised form
share one node. Nodes whose fingerprints collide are linked if their edit similarity meets the
threshold, and only the first occurrence in each connected component is kept.

Changing one word flips too many bits of a short line's fingerprint, so short lines also become
candidates when omitting one word, of any length, makes them equal.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.columns import let
from gleanery.llm import arrays, buckets, simhash
from gleanery.llm.buckets import (
    BLOCK_ROWS,
    MAX_BROADCAST_KEYS,
    find_duplicate_hashes,
    filter_by_keys,
)
from gleanery.llm.edit_distance import max_allowed_edits
from gleanery.llm.edit_families import find_edges_in_families, pack_buckets
from gleanery.llm.edit_groups import similar_groups
from gleanery.llm.tasks import (
    add_text_metrics,
    quoted_col,
    repartition_small_corpus,
    sanitize_text,
)
from gleanery.operators.joins import join_on
from gleanery.session import settings
from gleanery.workspace import MAX_STEP_TASKS_CONF_KEY, materialize, stepwise

MAX_DIGIT_SHARE = 0.2
SHORT_LINE_WORDS = 16
MAX_GAP_SHARE = 0.2
# A long-gap bucket with more lines than this is dense: its tiny lines match on deletion variants.
DENSE_BUCKET_LINES = 16
TINY_LINE_CHARS = 19
TINY_LINE_EDITS = 3
FORM_KEY_COLUMNS = ["node", "checksum"]
SKETCH_COLUMNS = ["prints", "gap_keys", "long_gap_keys"]
LINES_SCHEMA = (
    "lines array<struct<line:int,node:long,checksum:long,prints:binary,"
    "gap_keys:array<long>,long_gap_keys:array<long>>>"
)
# Intermediate tables are mostly hashes, for which Parquet would build and discard dictionaries.
PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}
# Each fingerprint batch produces one row per part, so small batches create many tiny rows.
LARGE_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1 << 15}


def _tokenize_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, arrays.WordSpans]:
    """Return the lowercased bytes of the lines, a mask of word bytes, and the word spans.

    Words are delimited by symbols and whitespace from ASCII, Latin-1 (lead byte C2), and the
    general and CJK punctuation blocks (E2 80 and E3 80).
    """
    data, offsets = arrays.text_bytes(pc.utf8_lower(lines))
    is_letter = (data >= 0x61) & (data <= 0x7A)
    is_digit = (data >= 0x30) & (data <= 0x39)
    in_word = is_letter | is_digit | (data >= 0x80)
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_indices = np.flatnonzero(data | 1 == 0xE3)
    in_word[lead_indices[data[lead_indices + 1] == 0x80, None] + np.arange(3)] = False
    return data, in_word, arrays.find_words(in_word, offsets)


def normalise(lines: pa.Array) -> pa.Array:
    """Return each line's lowercased words joined by single spaces."""
    data, in_word, words = _tokenize_lines(lines)
    tokens = arrays.from_bytes(
        data[in_word], arrays.lengths_to_offsets(words.lengths)
    ).cast(pa.string())
    return pc.binary_join(arrays.list_array(tokens, words.offsets), " ")


def _extract_features(
    data: np.ndarray, words: arrays.WordSpans, hashes: np.ndarray
) -> np.ndarray:
    """Return the word hashes, masking numbers to zero in lines that have few digits.

    This gives identical fingerprints to lines that differ only in a date or a count, while keeping
    rows of numeric data distinct.
    """
    is_number = (data[words.starts] <= 0x39) & (
        data[words.starts + words.lengths - 1] <= 0x39
    )
    digit_counts = arrays.row_sums(words.lengths * is_number, words.offsets)
    has_few_digits = digit_counts <= MAX_DIGIT_SHARE * arrays.row_sums(
        words.lengths, words.offsets
    )
    return np.where(
        is_number & np.repeat(has_few_digits, np.diff(words.offsets)), 0, hashes
    )


def _gap_keys(
    hashes: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> list[pa.Array]:
    """Return each short line's blocking keys: its word hash sum and every leave-one-out sum.

    Lines that share a key in the first list are almost always linked. The second list holds keys
    that omit a large part of the line, so they also match templates filled with unrelated values.
    """
    word_counts = np.diff(offsets)
    is_short = word_counts <= SHORT_LINE_WORDS
    word_mask = np.repeat(is_short, word_counts)
    offsets = arrays.lengths_to_offsets(word_counts * is_short)
    hashes = hashes[word_mask].view(np.int64)
    lengths = lengths[word_mask]
    line_indices = arrays.offsets_to_row_indices(offsets)
    sums = arrays.row_sums(hashes, offsets)
    line_bytes = arrays.row_sums(lengths + 1, offsets) - 1
    is_long = lengths > MAX_GAP_SHARE * line_bytes[line_indices]
    gaps = np.flatnonzero(~is_long)
    long_gaps = np.flatnonzero(is_long)
    partial_sums = sums[line_indices] - hashes
    gap_offsets = np.searchsorted(gaps, offsets)
    keys = np.insert(partial_sums[gaps], gap_offsets[:-1][is_short], sums[is_short])
    return [
        arrays.list_array(keys, gap_offsets + arrays.lengths_to_offsets(is_short)),
        arrays.list_array(partial_sums[long_gaps], np.searchsorted(long_gaps, offsets)),
    ]


def _deletion_variants(line: str, similarity: float) -> list[str]:
    """Return every variant made by deleting characters from one word, within the edit budget.

    Spaces are removed. Similar lines that differ in one word share a variant: their unedited
    characters.
    """
    words = line.split(" ")
    max_edits = max_allowed_edits(len(line), similarity)
    variants = set()
    for index, word in enumerate(words):
        prefix, suffix = "".join(words[:index]), "".join(words[index + 1 :])
        for size in range(max(len(word) - max_edits, 0), len(word) + 1):
            variants.update(
                prefix + "".join(chars) + suffix for chars in combinations(word, size)
            )
    return list(variants)


def _sketch_lines(texts: pa.Array):
    """Compute the line number, two form hashes and `SKETCH_COLUMNS` for each line with a word."""
    split_lines = pc.split_pattern(texts, "\n")
    line_offsets = split_lines.offsets.to_numpy()
    data, _, words = _tokenize_lines(split_lines.flatten())
    nonempty_indices = np.flatnonzero(np.diff(words.offsets))
    hashes = arrays.hash_words(data, words)
    offsets = np.append(0, words.offsets[nonempty_indices + 1])
    positional_hashes = arrays.combine(hashes, arrays.places(offsets))
    form_keys = [
        arrays.row_sums(h.view(np.int64), offsets)
        for h in (positional_hashes, arrays.mix64(positional_hashes))
    ]
    features = _extract_features(data, words, hashes)
    fingerprint_halves, fingerprint_offsets = simhash.compute_fingerprints(
        features, words.lengths * (features != 0), offsets
    )
    fingerprints = arrays.from_bytes(
        fingerprint_halves,
        fingerprint_offsets * simhash.FINGERPRINT_BYTES,
        pa.large_binary(),
    )
    gap_keys = _gap_keys(hashes, words.lengths, offsets)
    fields = [
        arrays.places(line_offsets)[nonempty_indices],
        *form_keys,
        fingerprints,
        *gap_keys,
    ]
    lines = pa.StructArray.from_arrays(
        fields, ["line", *FORM_KEY_COLUMNS, *SKETCH_COLUMNS]
    )
    return [arrays.list_array(lines, np.searchsorted(nonempty_indices, line_offsets))]


def _group_lines_by_document(lines: DataFrame, entry: Column) -> DataFrame:
    """Collect distinct `entries` per document, keyed by `id` and text hash (`version`)."""
    return lines.groupBy("id", "version").agg(F.collect_set(entry).alias("entries"))


def _join_line_entries(
    docs: DataFrame,
    ids: Column,
    text: Column,
    doc_entries: DataFrame,
    name: str,
    how: str,
) -> DataFrame:
    """Join materialized `doc_entries` to their documents as the column `name`.

    Broadcast the entries if there are at most `MAX_BROADCAST_KEYS`, to avoid shuffling documents.
    """
    can_broadcast = (
        doc_entries.agg(F.sum(F.size("entries"))).first()[0] or 0
    ) <= MAX_BROADCAST_KEYS
    right = doc_entries.select(F.struct("*").alias(name))
    struct_col = quoted_col(name)
    join_condition = (struct_col["version"] == F.xxhash64(ids, text)) & struct_col[
        "id"
    ].eqNullSafe(ids)
    joined = docs.join(
        F.broadcast(right) if can_broadcast else right, join_condition, how
    )
    return joined.withColumn(name, struct_col["entries"])


def _split_exact_duplicates(
    lines: DataFrame, n_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct forms (with `SKETCH_COLUMNS` and `first` occurrence) and duplicate lines.

    Most lines have a unique normalised form and skip the aggregation.
    """
    occurrence = F.struct("id", "version", "line")
    duplicate_keys = materialize(
        find_duplicate_hashes(lines, F.array("node"), n_lines).toDF("node")
    )
    can_broadcast = duplicate_keys.count() <= MAX_BROADCAST_KEYS
    duplicate_keys = F.broadcast(duplicate_keys) if can_broadcast else duplicate_keys
    candidates = lines.join(duplicate_keys, "node", "left_semi")
    sketch_aggs = [F.first(name).alias(name) for name in SKETCH_COLUMNS]
    grouped_forms = materialize(
        candidates.groupBy(*FORM_KEY_COLUMNS).agg(
            *sketch_aggs, F.min(occurrence).alias("first")
        )
    )
    unique_lines = lines.join(duplicate_keys, "node", "left_anti")
    forms = unique_lines.select(
        *FORM_KEY_COLUMNS, *SKETCH_COLUMNS, occurrence.alias("first")
    ).union(grouped_forms)
    duplicates = candidates.join(grouped_forms, FORM_KEY_COLUMNS).filter(
        occurrence != F.col("first")
    )
    return forms if can_broadcast else materialize(forms), duplicates


def _find_shared_gap_keys(forms: DataFrame, n_lines: int) -> DataFrame:
    """Return the nodes of each gap key shared by multiple forms; `in_crowd` flags dense buckets."""
    keyed = forms.filter(F.size("gap_keys") > 0)
    all_keys = F.concat("gap_keys", "long_gap_keys")
    max_keys = n_lines * (SHORT_LINE_WORDS + 1)
    duplicate_keys = materialize(
        find_duplicate_hashes(keyed, all_keys, max_keys).toDF("bucket")
    )
    gaps = keyed.select(
        "node", F.size("gap_keys").alias("n_short"), F.posexplode(all_keys)
    )
    gaps = gaps.selectExpr("col AS bucket", "node", "pos >= n_short AS is_long")
    gaps = materialize(filter_by_keys(gaps, duplicate_keys).distinct())
    bucket_stats = gaps.groupBy("bucket").agg(
        F.count("*").alias("n"), F.max("is_long").alias("has_long")
    )
    members = join_on(gaps, bucket_stats.filter("n > 1"), ["bucket"])
    is_dense = F.col("has_long") & (F.col("n") > DENSE_BUCKET_LINES)
    return members.select(*gaps.columns, is_dense.alias("in_crowd"))


def _gap_postings(gaps: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Build postings so that similar lines differing in one word always share a bucket.

    All pairs in these buckets count as close. Omitting a long word leaves little of a tiny line,
    and nothing of a one-word line, so in dense buckets they match on deletion variants instead.
    Those that could be similar to a longer line also remain in the dense bucket.
    """
    lengths = range(TINY_LINE_CHARS + 1)
    max_tiny_length = max(
        n for n in lengths if max_allowed_edits(n, similarity) <= TINY_LINE_EDITS
    )
    length = F.length("content")

    def generate_variants(lines: pa.Array):
        return [(_deletion_variants(line, similarity) for line in lines.to_pylist())]

    dense_tiny_lines = contents.filter(length <= max_tiny_length).join(
        gaps.filter("in_crowd"), "node", "left_semi"
    )
    with_variants = add_text_metrics(
        repartition_small_corpus(dense_tiny_lines),
        F.col("content"),
        generate_variants,
        "remnants array<string>",
        1 << 13,
    )
    keyed = with_variants.select(F.explode("remnants").alias("remnant"), "node")
    keyed = materialize(keyed.select(F.xxhash64("remnant").alias("bucket"), "node"))
    shared_buckets = materialize(
        keyed.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    variant_only_lines = contents.filter(
        length <= max_tiny_length - max_allowed_edits(max_tiny_length + 1, similarity)
    )
    drop_condition = (
        (F.col("node") == F.col("leaver")) & F.col("in_crowd") & F.col("is_long")
    )
    remaining_gaps = gaps.join(
        variant_only_lines.selectExpr("node AS leaver"), drop_condition, "left_anti"
    )
    postings = remaining_gaps.select("bucket", "node").union(
        filter_by_keys(keyed, shared_buckets)
    )
    return postings.selectExpr("*", "0L AS front", "0L AS back", "0L AS rank")


def _is_close(a: Column, b: Column) -> Column:
    return simhash.hamming_distance(a, b) <= simhash.MAX_DIFFERING_BITS


def _cluster_similar_lines(
    packed_buckets: DataFrame, contents: DataFrame, similarity: float, block_rows: int
) -> DataFrame:
    """Return the `component` of each `node` that has a match within a packed bucket.

    A match must pass both the Hamming distance and edit similarity checks.
    """
    edges, large_buckets = find_edges_in_families(
        packed_buckets,
        contents,
        simhash.are_close,
        simhash.are_new,
        similarity,
        block_rows,
    )
    by_posting = simhash.unpack_postings(large_buckets).groupBy(
        "bucket", "node", "about"
    )
    large_postings = materialize(by_posting.agg(F.min("rank").alias("rank")))
    if not large_postings.isEmpty():
        texts = materialize(
            filter_by_keys(
                contents, materialize(large_postings.select("node").distinct())
            )
        )
        pair_filters = {
            "met_before": simhash.met_before,
            "screen": simhash.close_and_new,
        }
        groups = similar_groups(
            large_postings, texts, _is_close, similarity, block_rows, **pair_filters
        )
        edges = edges.union(groups)
    return materialize(buckets.components(edges))


def _get_representative_texts(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the normalised `content` of each form, read from its `first` occurrence."""
    doc_entries = materialize(
        _group_lines_by_document(
            forms.select("first.*", "node"), F.struct("line", "node")
        )
    )
    docs = _join_line_entries(
        texts, F.col("id"), F.col("text"), doc_entries, "entries", "inner"
    )

    def add_raw_text(lines: Column) -> Column:
        return F.transform(
            "entries", lambda entry: entry.withField("raw", lines[entry.line])
        )

    exploded = docs.select(
        "id", "version", F.inline(let(F.split("text", "\n"), add_raw_text))
    )
    raw_lines = exploded.select(
        "node", F.struct("id", "version", "line").alias("first"), "raw"
    )
    return add_text_metrics(
        raw_lines, F.col("raw"), lambda raw: [normalise(raw)], "content string"
    ).drop("raw")


def _find_duplicate_lines(
    lines: DataFrame,
    texts: DataFrame,
    similarity: float,
    block_rows: int,
    max_slot_rows: int,
) -> DataFrame:
    """Return the `id`, `version` and `line` of each sketched line except the first in its group."""
    n_lines = lines.count()
    forms, exact_duplicates = _split_exact_duplicates(lines, n_lines)

    with settings(texts.sparkSession, LARGE_BATCH_SETTINGS):
        simhash_buckets = simhash.build_pigeonhole_buckets(
            forms, max_slot_rows, materialize
        )
    gaps = materialize(_find_shared_gap_keys(forms, n_lines))
    candidate_nodes = gaps.select("node").union(
        simhash_buckets.select(F.explode("postings.node"))
    )
    candidate_nodes = materialize(candidate_nodes.distinct())
    contents = materialize(
        _get_representative_texts(texts, filter_by_keys(forms, candidate_nodes))
    )
    gap_buckets = materialize(
        pack_buckets(materialize(_gap_postings(gaps, contents, similarity)), block_rows)
    )
    groups = _cluster_similar_lines(
        simhash_buckets.unionByName(gap_buckets), contents, similarity, block_rows
    )
    members = groups.join(contents.select("node", "first"), "node")
    representatives = members.groupBy("component").agg(F.min("first").alias("keeper"))
    near_duplicates = (
        join_on(members, representatives, ["component"])
        .filter("first != keeper")
        .select("first.*")
    )
    return exact_duplicates.select(*near_duplicates.columns).union(near_duplicates)


@stepwise
def _duplicate_lines_by_document(
    texts: DataFrame, similarity: float, block_rows: int, max_slot_rows: int
) -> DataFrame:
    """Return the line numbers to remove as `entries`, for each document that has any."""
    spark = texts.sparkSession
    sketches = add_text_metrics(
        repartition_small_corpus(texts), F.col("text"), _sketch_lines, LINES_SCHEMA
    )
    lines = materialize(sketches.select("id", "version", F.inline("lines")))
    # Most downstream tables are far smaller than this one, so more files would only slow them down.
    max_tasks = max(spark.sparkContext.defaultParallelism, len(lines.inputFiles()))
    with settings(spark, {MAX_STEP_TASKS_CONF_KEY: max_tasks}):
        duplicates = _find_duplicate_lines(
            lines, texts, similarity, block_rows, max_slot_rows
        )
        return materialize(_group_lines_by_document(duplicates, F.col("line")))


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = BLOCK_ROWS,
    max_slot_rows: int = simhash.MAX_SLOT_ROWS,
) -> DataFrame:
    """Remove duplicate lines from each text, and add `n_lines` and `n_removed`.

    Text is split on line feeds. In each group, the line with the lowest id and then the lowest line
    number is kept verbatim. Lines with the same normalised form are always grouped. Other lines are
    linked if they are a candidate pair and 1 - edit distance / longer length is at least
    `similarity`. Lines of up to 16 words are always candidates if they meet that threshold and
    differ by one substituted, inserted or deleted word. For lines of any length, candidate recall
    is above 90% if up to a fifth of their words change, and lower beyond that, regardless of
    `similarity`.

    Lines without words are always kept, and a null text stays null and has no lines. Rows with the
    same id and text count as one document and have the same lines removed. Null ids sort first.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be in (0, 1]")
    ids = quoted_col(id_col)
    text = sanitize_text(text_col)
    texts = docs.select(
        ids.alias("id"), F.xxhash64(ids, text).alias("version"), text.alias("text")
    )
    temp_col = max([*docs.columns, "n_removed"], key=len) + "_"
    with settings(docs.sparkSession, PLAIN_ENCODING_OPTIONS):
        duplicates = _duplicate_lines_by_document(
            texts, similarity, block_rows, max_slot_rows
        )
    joined = _join_line_entries(docs, ids, text, duplicates, temp_col, "left")
    duplicate_indices = quoted_col(temp_col)

    def remove_duplicates(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicate_indices
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    original = quoted_col(text_col)
    n_newlines = F.octet_length(original) - F.octet_length(
        F.replace(original, F.lit("\n"))
    )
    deduplicated = let(F.split(text, "\n"), remove_duplicates)
    output_cols = {
        text_col: F.when(duplicate_indices.isNull(), original).otherwise(deduplicated),
        "n_lines": F.coalesce(n_newlines + 1, F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(duplicate_indices), F.lit(0)).cast("long"),
    }
    return joined.withColumns(output_cols).drop(temp_col)
