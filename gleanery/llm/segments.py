"""Encode each distinct word once, for tokenizers that never merge a word with trailing whitespace.

Token ids are *packed*: each text's ids are stored as one byte string of little-endian uint32s.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gleanery.llm.arrays import from_bytes, is_space, text_bytes

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 2 << 20
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 130
# The last two UTF-8 bytes of each non-ASCII whitespace character.
WIDE_SPACE_ENDS = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where ASCII whitespace follows a word; return segments and per-text offsets."""
    data, offsets = text_bytes(texts)
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, WIDE_SPACE_ENDS)] + 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def encode_distinct(
    segments: pa.Array, offsets: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct segment once and return the packed token ids for each text."""
    dict_array = segments.dictionary_encode()
    data, segment_offsets = text_bytes(
        encode(dict_array.dictionary).take(dict_array.indices)
    )
    return from_bytes(data, segment_offsets[offsets], pa.large_binary())


class SegmentCache:
    """Bounded cache of token ids by segment. Never evicts, since frequent segments appear early."""

    def __init__(self):
        self.known: dict[str, bytes] = {}
        self.size = 0

    def look_up(
        self, distinct_segments: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the packed token ids for each segment, using `encode` for cache misses."""
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self.known.get, segments))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(misses, encode([segments[i] for i in misses]), strict=True):
            packed[i] = ids
            if self.size < CACHE_BYTES:
                self.known[segments[i]] = ids
                self.size += CACHE_ENTRY_BYTES + len(segments[i]) + len(ids)
        return pa.array(packed, pa.large_binary())
