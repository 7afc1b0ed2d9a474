"""Edit distance threshold checks, optimized for near-duplicate texts."""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gleanery.llm import arrays

ANCHOR_CHARS = 12
APPROX_CHARS = 24
MAX_EXACT_CHARS = 1 << 16
ROUNDING_TOLERANCE = 1e-9
WORD_BITS = 64
NARROW_BAND = 16
BIN_BITS = 10
# Bounds already within the limit are tightened only if their gap exceeds this.
LOOSE_EDITS = 12
# Below this many pairs, comparing one at a time is faster than vectorizing.
FEW_PAIRS = 48
# Texts up to SHORT_CHARS go straight to the full DP matrix; those over FULL_MATRIX_CHARS skip it.
SHORT_CHARS = 256
FULL_MATRIX_CHARS = 1 << 12
SLICE_PAIRS = 1 << 12
SLICE_CHARS = 1 << 22
MAX_TABLE_CELLS = 1 << 20
MAX_LANES = 1 << 12


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance column by column with Myers' bit-vector algorithm (1999).

    `vp`/`vn` and `hp`/`hn` mark the positive/negative vertical and horizontal deltas of the dynamic
    programming (DP) matrix, and `d0` marks the zero diagonal deltas.
    """
    match_masks = {}
    for position, char in enumerate(a):
        match_masks[char] = match_masks.get(char, 0) | 1 << position
    vp = all_ones = (1 << len(a)) - 1
    vn = 0
    for char in b:
        matches = match_masks.get(char, 0) | vn
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp = (vn | all_ones ^ (d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | all_ones ^ (d0 | hp)) & all_ones
        vn = hp & d0 & all_ones
    return len(b) + vp.bit_count() - vn.bit_count()


def _common_suffix(a: str, b: str) -> int:
    """Return the common suffix length by XORing the texts as little-endian integers."""
    length = min(len(a), len(b))
    x = int.from_bytes(a[len(a) - length :].encode("utf-32-le"), "little")
    y = int.from_bytes(b[len(b) - length :].encode("utf-32-le"), "little")
    return (32 * length - (x ^ y).bit_length()) // 32


def _edits(
    a: str, b: str, limit: int, size: int, price: Callable[[str, str], int]
) -> int:
    """Return an upper bound on the edit distance, or exit early with a value above `limit`.

    Common prefixes and suffixes are trimmed. Texts longer than `size` are split in half
    recursively, at a shared substring if possible. `price` computes the edit cost of each chunk.
    """
    for _ in range(2):
        common_len = _common_suffix(a, b) if a[-1:] == b[-1:] else 0
        a, b = a[::-1][common_len:], b[::-1][common_len:]
    b, a = sorted((a, b), key=len)
    if len(a) <= size or not b:
        return price(a, b) if b else len(a)
    split_a = len(a) // 2
    radius = len(a) - len(b) + len(a) // 16 + ANCHOR_CHARS
    anchor = a[split_a : split_a + ANCHOR_CHARS]
    middle = len(b) // 2
    left_match = b.rfind(anchor, max(middle - radius, 0), middle + ANCHOR_CHARS)
    matches = [
        pos for pos in (left_match, b.find(anchor, middle, middle + radius)) if pos >= 0
    ]
    split_b = min(matches, key=lambda pos: abs(pos - middle), default=middle)
    left_cost = _edits(a[:split_a], b[:split_b], limit, size, price)
    if left_cost > limit:
        return left_cost
    return left_cost + _edits(a[split_a:], b[split_b:], limit - left_cost, size, price)


def _windows(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one column of `width` symbols per start offset, zero-padded from its end offset."""
    windows = sliding_window_view(symbols, width)[starts]
    windows *= (
        np.arange(width, dtype=np.int32) < (ends - starts).astype(np.int32)[:, None]
    )
    return np.ascontiguousarray(windows.T)


def _advance(
    match_masks: np.ndarray, hp_carries: np.ndarray, hn_carries: np.ndarray
) -> None:
    """Propagate the horizontal deltas in place through one block of `WORD_BITS` rows."""
    vp = ~np.zeros_like(hp_carries[0])
    vn = np.zeros_like(hp_carries[0])
    for matches, hp_carry, hn_carry in zip(
        match_masks | hn_carries, hp_carries, hn_carries
    ):
        d0 = ((matches & vp) + vp ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        hp_shifted = hp << 1 | hp_carry
        hn_shifted = hn << 1 | hn_carry
        np.right_shift(hp, WORD_BITS - 1, out=hp_carry)
        np.right_shift(hn, WORD_BITS - 1, out=hn_carry)
        vp = hn_shifted | ~(d0 | hp_shifted)
        vn = hp_shifted & d0


def _banded_distances(
    symbols: np.ndarray,
    alphabet_size: int,
    spans: np.ndarray,
    limits: np.ndarray,
    band: int,
) -> np.ndarray:
    """Compute vectorized edit distances along `band` diagonals, 64 rows at a time.

    `spans` holds the start and end offsets of each pair's longer text, then of its shorter text.
    A pair exits early once it exceeds its limit. A result within the limit never underestimates,
    and a distance within both the limit and the band is exact. Once fewer than `FEW_PAIRS` pairs
    remain, they are left unfinished and returned as -1.
    """
    long_start, long_end, short_start, short_end = spans
    length_diff = (long_end - long_start) - (short_end - short_start)
    band_offset = (band + length_diff) // 2
    width = WORD_BITS + band
    steps = np.arange(width)[:, None]
    bits = 1 << np.arange(WORD_BITS, dtype=np.uint64)
    # The band starts left of the text, where the values in the top row decrease towards 0.
    hp_carries, hn_carries = (steps >= band_offset).astype(np.uint64), (
        steps < band_offset
    ).astype(np.uint64)
    edge_score = band_offset.copy()
    target_col = WORD_BITS + band_offset - length_diff
    distances, active = np.full(len(long_start), -1), np.arange(len(long_start))
    match_masks = np.zeros(len(long_start) * alphabet_size, np.uint64)
    row = 0
    while len(active) >= FEW_PAIRS:
        mask_indices = (
            _windows(symbols, long_start[active] + row, long_end[active], WORD_BITS)
            + active * alphabet_size
        )
        for bit, indices in zip(bits, mask_indices):
            match_masks[indices] |= bit
        columns = _windows(
            symbols, (short_start - band_offset)[active] + row, short_end[active], width
        )
        _advance(match_masks[columns + active * alphabet_size], hp_carries, hn_carries)
        match_masks[:], row = 0, row + WORD_BITS
        deltas = (hp_carries - hn_carries).view(np.int64)
        edits = (
            edge_score[active]
            + row
            + (deltas * (steps < target_col[active])).sum(axis=0)
        )
        edge_score[active] += deltas[:WORD_BITS].sum(axis=0)
        for carries, fill_value in ((hp_carries, 1), (hn_carries, 0)):
            carries[:band], carries[band:] = carries[WORD_BITS:], fill_value
        if (
            is_done := (row >= (long_end - long_start)[active])
            | (edits > limits[active])
        ).any():
            distances[active[is_done]] = edits[is_done]
            active, hp_carries, hn_carries = (
                arr.compress(~is_done, axis=-1)
                for arr in (active, hp_carries, hn_carries)
            )
    return distances


def _full_matrix_distances(
    symbols: np.ndarray, alphabet_size: int, spans: np.ndarray
) -> np.ndarray:
    """Compute exact edit distances for `spans`, which must be sorted by descending shorter length.

    Each 64-row block of a pair is a lane that runs one column behind the lane above it, so all
    lanes advance in one vectorized step. Shorter pairs start later, so all pairs finish together.
    """
    long_start, long_end, short_start, short_end = spans
    widths = short_end - short_start
    row_offsets, lane_offsets = arrays.chunk_rows(
        arrays.lengths_to_offsets(long_end - long_start), WORD_BITS
    )
    pair_indices = arrays.offsets_to_row_indices(lane_offsets)
    depth = arrays.places(lane_offsets)
    lanes = np.arange(len(pair_indices))
    match_masks = np.zeros(alphabet_size * len(pair_indices), np.uint64)
    rows = _windows(
        symbols,
        long_start[pair_indices] + depth * WORD_BITS,
        long_end[pair_indices],
        WORD_BITS,
    )
    for bit, row in zip(1 << np.arange(WORD_BITS, dtype=np.uint64), rows):
        match_masks[row * len(lanes) + lanes] |= bit
    # Until a lane starts, it reads zero padding, which matches nothing and preserves its state.
    match_masks[: len(lanes)] = 0
    ends = (widths + np.diff(lane_offsets)).cumsum()
    max_width = widths[0]
    columns = np.zeros(ends[-1] + depth.max() + 1, np.int64)
    columns[arrays.concat_ranges(ends - widths, widths)] = symbols[
        arrays.concat_ranges(short_start, widths)
    ]
    columns *= len(lanes)
    positions = ends[pair_indices] - max_width - depth
    is_top = (depth == 0).astype(np.uint64)
    one = np.array(1, np.uint64)
    msb_shift = np.array(WORD_BITS - 1, np.uint64)
    state = np.zeros((4, len(lanes) + 1), np.uint64)
    final_state = np.zeros((2, len(lanes)), np.uint64)
    state[0], is_below_top = ~state[0], is_top ^ one
    started_counts = np.searchsorted(
        max_width - widths, np.arange(max_width + depth.max()), "right"
    )
    for step, n_lanes in enumerate(lane_offsets[started_counts].tolist()):
        vp, vn, hp_carries, hn_carries = state[:, :n_lanes]
        hp_in = hp_carries | is_top[:n_lanes]
        hn_in = hn_carries & is_below_top[:n_lanes]
        matches = (
            match_masks.take(columns[step:].take(positions[:n_lanes]) + lanes[:n_lanes])
            | hn_in
        )
        d0 = ((matches & vp) + vp ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        np.right_shift(hp, msb_shift, out=state[2, 1 : n_lanes + 1])
        np.right_shift(hn, msb_shift, out=state[3, 1 : n_lanes + 1])
        hp_in |= hp << one
        hn_in |= hn << one
        np.bitwise_or(hn_in, ~(d0 | hp_in), out=vp)
        np.bitwise_and(hp_in, d0, out=vn)
        if step + 1 >= max_width:
            np.copyto(final_state, state[:2, :-1], where=depth == step + 1 - max_width)
    unused_bits = (WORD_BITS - np.diff(row_offsets)).astype(np.uint64)
    vp, vn = np.bitwise_count(final_state << unused_bits).astype(np.int64)
    return widths + arrays.row_sums(vp - vn, lane_offsets)


def _count_lower_bounds(symbols: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Compute lower bounds from the characters and bigrams missing from each shorter text.

    One edit can add at most one character or two bigrams.
    """

    def count_ngrams(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        chars = symbols[arrays.concat_ranges(starts, ends - starts)]
        rows = np.repeat(np.arange(len(starts)) << BIN_BITS, ends - starts)
        n_bins = len(starts) << BIN_BITS
        mask = (1 << BIN_BITS) - 1
        bigrams = (rows[1:] | chars[:-1] * 37 + chars[1:] & mask)[rows[1:] == rows[:-1]]
        histograms = [
            np.bincount(bins, minlength=n_bins)
            for bins in (rows | chars & mask, bigrams)
        ]
        return np.array(histograms, np.int32).reshape(2, -1, mask + 1)

    missing_chars, missing_bigrams = (
        (count_ngrams(*spans[:2]) - count_ngrams(*spans[2:])).clip(0).sum(axis=2)
    )
    return np.maximum(missing_chars, (missing_bigrams + 1) // 2)


def _trim_common_affixes(symbols: np.ndarray, spans: np.ndarray) -> None:
    """Trim common prefixes and suffixes from `spans` in place, which preserves edit distances."""
    windows = sliding_window_view(symbols, WORD_BITS)
    for side, step in enumerate((1, -1)):
        active = np.arange(spans.shape[1])
        while len(active) >= FEW_PAIRS:
            longer, shorter = spans[side::2, active] - side * WORD_BITS
            mismatches = (windows[longer] != windows[shorter])[:, ::step]
            common_len = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), WORD_BITS
            )
            common_len = np.minimum(common_len, spans[3, active] - spans[2, active])
            spans[side::2, active] += step * common_len
            active = active[common_len == WORD_BITS]


def _vectorized_bounds(texts: Sequence[str], limits: np.ndarray, tight: bool):
    """Compute vectorized distance bounds, pairing the first half of `texts` with the second."""
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    lengths = np.diff(offsets).reshape(2, -1)
    length_diff, upper = abs(lengths[0] - lengths[1]), lengths.max(axis=0)
    lower = length_diff.copy()
    if not len(limits):
        return lower, upper
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    is_used = np.zeros(code_points.max(initial=0) + 1, bool)
    is_used[code_points] = True
    symbol_ids = is_used.cumsum(dtype=np.int32)
    padding = 2 * (upper.max() + WORD_BITS)
    symbols = np.pad(symbol_ids.take(code_points), padding)
    alphabet_size = int(symbol_ids[-1]) + 1
    spans = (
        np.stack([offsets[:-1], offsets[1:]]).reshape(2, 2, -1).swapaxes(0, 1) + padding
    )
    spans = np.where(lengths[0] >= lengths[1], spans, spans[::-1]).reshape(4, -1)
    _trim_common_affixes(symbols, spans)
    upper = spans[1] - spans[0]

    def refine_banded(pairs: np.ndarray, min_bands: np.ndarray) -> None:
        bands = 2 ** np.ceil(np.log2(min_bands[pairs].clip(2 * NARROW_BAND))).astype(
            int
        )
        for band in np.unique(bands).tolist():
            band_pairs = pairs[bands == band]
            batch_size = max(MAX_TABLE_CELLS // max(alphabet_size, band), 1)
            for batch in np.array_split(band_pairs, -(-len(band_pairs) // batch_size)):
                edits = _banded_distances(
                    symbols, alphabet_size, spans[:, batch], limits[batch], band
                )
                batch = batch[edits >= 0]
                edits = edits[edits >= 0]
                band_lower = np.minimum(edits, np.minimum(limits[batch], band) + 1)
                lower[batch] = np.maximum(lower[batch], band_lower)
                upper[batch] = np.where(edits <= limits[batch], edits, upper[batch])

    def refine_full_matrix(pairs: np.ndarray) -> None:
        pairs = pairs[np.argsort(spans[2, pairs] - spans[3, pairs])]
        lane_counts = (spans[1, pairs] - spans[0, pairs]) // WORD_BITS + 1
        lanes_per_batch = min(MAX_LANES, max(MAX_TABLE_CELLS // alphabet_size, 1))
        for batch in np.split(
            pairs, arrays.run_offsets(lane_counts.cumsum() // lanes_per_batch)[1:-1]
        ):
            if len(batch) > FEW_PAIRS // 4:
                lower[batch] = upper[batch] = _full_matrix_distances(
                    symbols, alphabet_size, spans[:, batch]
                )

    is_short = upper <= SHORT_CHARS
    fits_matrix = upper <= FULL_MATRIX_CHARS
    is_loose = (lower <= limits) & (upper > np.minimum(limits, lower + LOOSE_EDITS))
    if not tight:
        use_narrow_band = ~is_short & (length_diff <= NARROW_BAND) | ~fits_matrix
        refine_banded(
            np.flatnonzero(is_loose & use_narrow_band), length_diff + NARROW_BAND
        )
    pairs = np.flatnonzero(_is_unresolved(lower, upper, limits, tight) & ~is_short)
    lower[pairs] = np.maximum(
        lower[pairs], _count_lower_bounds(symbols, spans[:, pairs])
    )
    refine_full_matrix(
        np.flatnonzero(
            _is_unresolved(lower, upper, limits, tight) & fits_matrix
            | is_loose & is_short
        )
    )
    refine_banded(
        np.flatnonzero(_is_unresolved(lower, upper, limits, tight)),
        np.minimum(limits, upper),
    )
    return lower, upper


def _is_unresolved(
    lower: np.ndarray, upper: np.ndarray, limits: np.ndarray, tight: bool
) -> np.ndarray:
    return (lower <= limits) & (upper > (lower if tight else limits))


def distance_bounds(
    a: Sequence[str], b: Sequence[str], limits: np.ndarray, tight: bool = False
) -> list[np.ndarray]:
    """Return lower and upper bounds on the edit distance of each pair of texts.

    Either the lower bound exceeds the pair's limit or the upper bound is within it. In the latter
    case, `tight` makes the bounds equal. Only texts longer than `MAX_EXACT_CHARS` characters may
    have looser bounds.
    """
    sizes = np.fromiter((len(x) + len(y) for x, y in zip(a, b)), np.int64)
    lower = np.empty_like(sizes)
    upper = np.empty_like(sizes)
    order = np.argsort(sizes)
    batch_ids = sizes[order].clip(SLICE_CHARS // SLICE_PAIRS).cumsum() // SLICE_CHARS
    for batch in np.split(order, arrays.run_offsets(batch_ids)[1:-1]):
        texts = [side[i] for side in (a, b) for i in batch.tolist()]
        lower[batch], upper[batch] = _vectorized_bounds(texts, limits[batch], tight)
    for i in np.flatnonzero(_is_unresolved(lower, upper, limits, tight)).tolist():
        limit = int(limits[i])
        is_exact = max(len(a[i]), len(b[i])) <= MAX_EXACT_CHARS
        if not (tight and is_exact):
            estimate = _edits(
                a[i], b[i], limit, APPROX_CHARS, lambda longer, _: len(longer)
            )
            if estimate <= limit:
                upper[i] = estimate
                continue
        edits = _edits(a[i], b[i], limit, MAX_EXACT_CHARS, edit_distance)
        lower[i], upper[i] = edits if is_exact else lower[i], (
            edits if edits <= limit else upper[i]
        )
    return [lower, upper]


def max_allowed_edits(length: int, similarity: float) -> int:
    """Return the maximum edit distance that meets `similarity`, given the longer text's length."""
    return int((1 - similarity) * length + ROUNDING_TOLERANCE)


def is_similar(a: str, b: str, similarity: float) -> bool:
    """Return whether 1 - distance / longer length is at least `similarity`.

    There are no false positives. False negatives are possible only if the differing region spans
    more than `MAX_EXACT_CHARS` characters. Such texts are aligned in chunks, since the exact
    distance takes quadratic time.
    """
    limit = max_allowed_edits(max(len(a), len(b)), similarity)
    return bool(distance_bounds([a], [b], np.array([limit]))[1][0] <= limit)
