"""Byte-level BPE encoding and decoding in SQL, run by an embedded DuckDB in each Spark task.

Token IDs are packed as little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
"""

import heapq
from base64 import b64decode
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    places,
    text_bytes,
)
from gleanery.llm.segments import (
    ID_TYPE,
    SLICE_BYTES,
    SegmentCache,
    encode_distinct,
    split_segments,
)
from gleanery.llm.tasks import (
    add_text_metrics,
    quoted_col,
    repartition_small_corpus,
    broadcast_per_worker,
    slices,
    sanitize_text,
)

# GPT-2 style pre-tokenization: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ROWS_PER_QUERY = 250_000
# The recursive CTE scans a word once per merge, so its cost is quadratic in the word length.
MAX_RECURSIVE_BYTES = 1024
NO_TOKEN = -1

# Each row holds a token covering bytes `start` to `stop` of its word, plus the next token.
# Merging a pair drops the left row and extends the right one. A merged token's ID is its rank.
# Rank, start and stop are packed into one integer, so min() picks the leftmost lowest-rank pair.
MERGE_PAIRS_SQL = """
WITH RECURSIVE parts(word, start, stop, token, next_token, is_final) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT
        parts.word,
        CASE WHEN parts.start = best.stop THEN best.start ELSE parts.start END,
        parts.stop,
        CASE WHEN parts.start = best.stop THEN best.rank ELSE parts.token END,
        CASE WHEN parts.stop = best.start THEN best.rank ELSE parts.next_token END,
        best.word IS NULL
    FROM parts
    LEFT JOIN (
        SELECT
            word,
            min(rank::BIGINT << 32 | (start << 16) | stop) AS pair,
            (pair >> 32)::INTEGER AS rank,
            (pair >> 16 & 65535)::INTEGER AS start,
            (pair & 65535)::INTEGER AS stop
        FROM parts JOIN merges USING (token, next_token)
        WHERE NOT is_final
        GROUP BY word
    ) AS best ON parts.word = best.word
    WHERE NOT parts.is_final AND parts.start IS DISTINCT FROM best.start
)
SELECT word, token FROM parts WHERE is_final ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS n_ids
FROM text_ids JOIN vocabulary USING (token)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, where each line has a base64 token and its rank (also its token ID)."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the merge rule of `MERGE_PAIRS_SQL` with a heap, to avoid rescanning long words."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap = []

    def push_candidate(middle):
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if word[start:stop] in ranks:
                heapq.heappush(heap, (ranks[word[start:stop]], start, middle, stop))

    for middle in range(1, len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start.get(middle) == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


class Codec:
    """BPE encoder and decoder backed by a lazily opened in-process DuckDB database."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.cache = SegmentCache()
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = None

    def _query(
        self, statement: str, name: str, columns: Mapping[str, np.ndarray]
    ) -> pa.Table:
        if self._database is None:
            self._database = self._open_database()
        rows = pa.table(
            {key: values.astype(np.int32) for key, values in columns.items()}
        )
        self._database.register(name, rows)
        return self._database.sql(statement).to_arrow_table()

    def _open_database(self):
        ranks = self.ranks
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tables = {
            "merges": dict(
                zip(["token", "next_token", "rank"], np.int32(merges).reshape(-1, 3).T)
            ),
            "vocabulary": {
                "token": np.int32([*ranks.values()]),
                "hex": [*map(bytes.hex, ranks)],
            },
        }
        database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, columns in tables.items():
            database.register("given", pa.table(columns))
            database.execute(f"CREATE TABLE {name} AS FROM given")
        return database

    def _contract(self, words: pa.Array) -> list[bytes]:
        """Apply the BPE merges in SQL and return the packed token IDs of each word."""
        data, offsets = text_bytes(words)
        tokens = self.byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = NO_TOKEN
        rows = {"word": offsets_to_row_indices(offsets), "start": places(offsets)}
        rows |= {"token": tokens, "next_token": next_tokens}
        merged = self._query(MERGE_PAIRS_SQL, "word_bytes", rows)
        packed_ids = merged["token"].to_numpy().astype(ID_TYPE).tobytes()
        byte_offsets = (
            lengths_to_offsets(np.bincount(merged["word"].to_numpy()))
            * ID_TYPE.itemsize
        ).tolist()
        return [
            packed_ids[start:stop]
            for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        segment_words = list(map(self.pattern.findall, segments))
        ids_by_word, short_words = {}, []
        for word in {word for words in segment_words for word in words}:
            raw = word.encode()
            if raw in self.ranks:
                ids_by_word[word] = self.ranks[raw].to_bytes(ID_TYPE.itemsize, "little")
            elif len(raw) > MAX_RECURSIVE_BYTES:
                ids_by_word[word] = np.array(
                    _merge_long_word(raw, self.ranks), ID_TYPE
                ).tobytes()
            else:
                short_words.append(word)
        batches = slices([pa.array(short_words, pa.large_string())], ROWS_PER_QUERY)
        ids_by_word.update(
            zip(
                short_words, (ids for batch in batches for ids in self._contract(batch))
            )
        )
        return [b"".join(map(ids_by_word.get, words)) for words in segment_words]

    def encode(self, texts: pa.Array) -> pa.Array:
        encode_cached = partial(self.cache.look_up, encode=self._encode_segments)
        return encode_distinct(*split_segments(texts), encode_cached)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = text_bytes(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("packed ids take four bytes each")
        tokens = data.view(ID_TYPE)
        text_indices = offsets_to_row_indices(offsets // ID_TYPE.itemsize)
        decoded = [bytearray() for _ in range(len(packed_ids))]
        for start in range(0, len(tokens), ROWS_PER_QUERY):
            positions = np.arange(start, min(start + ROWS_PER_QUERY, len(tokens)))
            rows = {
                "text": text_indices[positions],
                "position": positions,
                "token": tokens[positions],
            }
            result = self._query(DECODE_TOKENS_SQL, "text_ids", rows).to_pydict()
            if sum(result["n_ids"]) != len(positions):
                raise ValueError("some ids are not in the vocabulary")
            for text_index, chunk in zip(result["text"], result["bytes"]):
                decoded[text_index] += chunk
        flat = np.frombuffer(b"".join(decoded), np.uint8)
        return from_bytes(
            flat, lengths_to_offsets([*map(len, decoded)]), pa.large_binary()
        )


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    with_decoded: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, adding the packed `ids` and the token count `n_tokens`.

    Each match of `pattern` is encoded independently, and a match must not extend from a word into
    the following whitespace. There are no special tokens. If `with_decoded` is set, the same task
    also decodes the IDs into the binary column `decoded`. Null or empty texts produce no IDs, and
    duplicate rows are each encoded. Only the driver reads `ranks_path`.
    """
    get_codec = broadcast_per_worker(
        docs.sparkSession, Codec(read_ranks(ranks_path), pattern)
    )

    def encode_batch(texts: pa.Array):
        ids = get_codec().encode(texts)
        counts = pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
        return [ids, counts, get_codec().decode(ids)] if with_decoded else [ids, counts]

    schema = "ids binary, n_tokens long" + ", decoded binary" * with_decoded
    return add_text_metrics(
        repartition_small_corpus(docs),
        sanitize_text(text_col),
        encode_batch,
        schema,
        SLICE_BYTES,
    )


def decode_ids(rows: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode packed IDs into the binary column `decoded` (empty for null). Unknown IDs raise."""
    get_codec = broadcast_per_worker(rows.sparkSession, Codec(read_ranks(ranks_path)))
    packed_ids = F.coalesce(quoted_col(ids_col), F.lit(b""))
    return add_text_metrics(
        rows, packed_ids, lambda ids: [get_codec().decode(ids)], "decoded binary"
    )
