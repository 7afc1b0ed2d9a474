"""Tokenize text with a `tokenizers` definition, encoding each distinct word only once.

Per-call overhead dominates the library's runtime. For a lowercasing BPE with an end-of-word suffix,
plain words therefore take a vectorized fast path, and only the rest fall back to the library.
"""

import json
import os
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gleanery.llm import arrays
from gleanery.llm.segments import ID_TYPE, SegmentCache, encode_distinct, split_segments

SEGMENTS_PER_CALL = 512
# Characters that only need lowercasing: ASCII except the symbols that start contractions and
# special tokens, Latin-1 and Latin Extended-A letters except dotted I, and Cyrillic.
PLAIN_SEGMENT_PATTERN = r"^[\t-\r -&(-;=-~À-ÖØ-öø-įı-ſЀ-џ]*$"
MAX_PLAIN_BYTES = 64
# A tokenizer that uses context across whitespace encodes this text differently once it is segmented.
PROBE_TEXT = "It's a  Test of\n\nsplitting, isn't it?! 1 23\t456x Ünïcödé-слова... "


def _is_plain(segments: pa.Array) -> pa.Array:
    is_short = pc.less_equal(pc.binary_length(segments), MAX_PLAIN_BYTES)
    return pc.and_(is_short, pc.match_substring_regex(segments, PLAIN_SEGMENT_PATTERN))


def _split_words(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase plain segments and split them into letter runs, single digits and symbol runs."""
    data, offsets = arrays.text_bytes(pc.utf8_lower(segments))
    in_word = ~arrays.is_space(data)
    is_digit = (data >= 0x30) & (data <= 0x39)
    is_letter = ((data >= 0x61) & (data <= 0x7A)) | (data >= 0x80)
    boundaries = (
        np.flatnonzero((is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1])
        + 1
    )
    words = arrays.find_words(in_word, np.append(offsets, boundaries))
    packed = arrays.from_bytes(data[in_word], arrays.lengths_to_offsets(words.lengths))
    return packed, words.offsets[: len(offsets)]


def _byte_symbols() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, others to U+0100 onward."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


class WordMerges:
    """Vectorized byte-level BPE encoder for vocabularies with an end-of-word suffix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"])
        symbol_ids = [
            vocab[symbol + suffix]
            for suffix, symbol in product(suffixes, _byte_symbols())
        ]
        self.inner, self.final = np.reshape(symbol_ids, (2, 256))
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self.merged = np.array([vocab[left + right] for left, right in merges])

    def encode(self, words: pa.Array) -> pa.Array:
        """Return packed token IDs per word. Each pass merges every active word's lowest-ranked pair."""
        data, offsets = arrays.text_bytes(words)
        tokens = self.inner[data]
        positions = np.arange(len(data))
        active_offsets = offsets
        tokens[offsets[1:] - 1] = self.final[data[offsets[1:] - 1]]
        result = tokens.copy()
        no_merge_rank = len(self.merged)
        while len(tokens):
            pairs = tokens << 32 | np.roll(tokens, -1)
            pairs[active_offsets[1:] - 1] = -1
            ranks = (
                pc.index_in(pairs, self.pairs)
                .fill_null(no_merge_rank)
                .to_numpy()
                .astype(np.int64)
            )
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), active_offsets[:-1]
            )
            is_active = best_pairs >> 32 < no_merge_rank
            lengths = np.diff(active_offsets)
            rank, left = np.divmod(best_pairs[is_active], 1 << 32)
            result[positions[left]] = tokens[left] = self.merged[rank]
            result[positions[left + 1]] = -1
            keep_mask = np.repeat(is_active, lengths)
            keep_mask[left + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            tokens = tokens[keep_indices]
            positions = positions[keep_indices]
            active_offsets = arrays.lengths_to_offsets(lengths[is_active] - 1)
        token_indices = np.flatnonzero(result >= 0)
        byte_offsets = np.searchsorted(token_indices, offsets) * ID_TYPE.itemsize
        return arrays.from_bytes(
            result[token_indices].astype(ID_TYPE), byte_offsets, pa.large_binary()
        )


class WordTokenizer:
    """Tokenizer that matches `tokenizers` output without added special tokens, truncation or padding.

    Raises ValueError if the definition merges across word boundaries.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._library = None
        self._cache = SegmentCache()
        char_probes = pa.array(
            [f"a{chr(code_point) * 2}b" for code_point in range(0x500)]
        )
        probe_texts = [
            PROBE_TEXT,
            " ".join(char_probes.filter(_is_plain(char_probes)).to_pylist()),
        ]
        config = json.loads(definition)
        probe_texts += [f"a {token['content']}b" for token in config["added_tokens"]]
        supports_fast_path = (
            config["model"].get("end_of_word_suffix") and "ByteLevel" in definition
        )
        self.merges = WordMerges(config["model"]) if supports_fast_path else None
        if not self._agrees_with_library(probe_texts):
            self.merges = None
        if not self._agrees_with_library(probe_texts):
            raise ValueError("the tokenizer does not encode words one by one")
        self._library = None

    def _agrees_with_library(self, texts: list[str]) -> bool:
        return self.encode(pa.array(texts)).to_pylist() == self._by_library(texts)

    def _by_library(self, texts: list[str]) -> list[bytes]:
        if texts and self._library is None:
            # Default to a single thread, since Spark allocates the other cores to other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_str(self.definition)
            self._library.no_truncation()
            self._library.no_padding()
        packed_ids = []
        for start in range(0, len(texts), SEGMENTS_PER_CALL):
            batch = texts[start : start + SEGMENTS_PER_CALL]
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            packed_ids += [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
        return packed_ids

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        if self.merges is None:
            return self._cache.look_up(segments, self._by_library)
        is_plain = _is_plain(segments).to_numpy(zero_copy_only=False)
        plain_ids = encode_distinct(
            *_split_words(segments.filter(is_plain)), self.merges.encode
        )
        fallback_ids = self._cache.look_up(segments.filter(~is_plain), self._by_library)
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text."""
        return encode_distinct(*split_segments(texts), self._encode_segments)
