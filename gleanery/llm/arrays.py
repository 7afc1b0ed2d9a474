"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in a buffer, with offsets that group the words by text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row. Faster than `row_sums` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_rows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into chunks of at most `size` values.

    Return each chunk's offset into the values and each row's offset into the chunks.
    """
    row_chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // size))
    starts = (
        offsets[offsets_to_row_indices(row_chunk_offsets)]
        + places(row_chunk_offsets) * size
    )
    return np.append(starts, offsets[-1]), row_chunk_offsets


def pad_rows(
    values: np.ndarray, offsets: np.ndarray, width: int, pad_value: int
) -> np.ndarray:
    """Pad rows of at most `width` values into a dense matrix."""
    padded = np.concatenate([values, np.full(width, pad_value, values.dtype)])
    matrix = sliding_window_view(padded, width)[offsets[:-1]]
    matrix[np.arange(width) >= np.diff(offsets)[:, None]] = pad_value
    return matrix


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its offsets."""
    _, offsets, data = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.large_string()
) -> pa.Array:
    """Invert `text_bytes`. `arrow_type` must be `large_string` or `large_binary`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of word bytes that do not cross a text boundary."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    stops = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return WordSpans(starts, stops - starts, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values ^= values >> 27
    values *= MIX_FACTORS[1]
    values ^= values >> 31
    return values


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix `values` into `hashes`. The result is order-dependent."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(starts, remaining):
        return combine(
            mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]), remaining
        )

    hashes = hash_block(words.starts, words.lengths)
    long_idx = np.flatnonzero(words.lengths > 8)
    tail_offsets = lengths_to_offsets((words.lengths[long_idx] - 1) // 8)
    word_idx = long_idx[offsets_to_row_indices(tail_offsets)]
    pos = 8 * (places(tail_offsets) + 1)
    tail_hashes = hash_block(
        words.starts[word_idx] + pos, words.lengths[word_idx] - pos
    )
    hashes[long_idx] += row_sums(tail_hashes, tail_offsets, np.uint64)
    return hashes
