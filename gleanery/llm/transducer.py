"""Compile a BPE vocabulary into a deterministic transducer that counts tokens.

This relies on two properties (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A piece sequence is the BPE encoding of its text if and only if the same holds for every adjacent
pair. As a result, each prefix of a text has exactly one valid final piece.

A state holds that final piece and the partial matches of longer pieces that may still complete.
A transition emits the token count common to all of these candidates. The full automaton would
be very large, so transitions are compiled lazily on first use.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping

import numpy as np

from gleanery.llm.arrays import lengths_to_offsets, concat_ranges

NO_MERGE_RANK = np.iinfo(np.int32).max
NO_PIECE = -1
# State 0 is a sentinel for transitions that have not been compiled yet.
START = 1
# Symbol 0 is padding. Symbols 1 to 4 are characters that never merge and emit that many tokens.
FIRST_MERGING_SYMBOL = 5
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
NUM_CODE_POINTS = 0x110000


def _merge_history(
    piece: str, ranks: Mapping[str, int]
) -> Iterator[tuple[str, str, int, int]]:
    """Yield each stage of BPE-encoding a piece's text.

    A stage is a tuple of (first part, last part, highest rank merged so far, next merge rank).
    """
    parts, max_rank = list(piece), -1
    while True:
        pair_ranks = [
            ranks.get(left + right, NO_MERGE_RANK)
            for left, right in zip(parts, parts[1:])
        ]
        next_rank = min(pair_ranks, default=NO_MERGE_RANK)
        yield parts[0], parts[-1], max_rank, next_rank
        if next_rank == NO_MERGE_RANK:
            return
        index = pair_ranks.index(next_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
        max_rank = max(max_rank, next_rank)


class PieceAdjacency:
    """Index of valid adjacent pieces, i.e. pairs with no merge across their boundary."""

    def __init__(self, ranks: Mapping[str, int]):
        histories = {piece: list(_merge_history(piece, ranks)) for piece in ranks}
        self.pieces = sorted(
            piece for piece, stages in histories.items() if stages[-1][0] == piece
        )
        piece_to_id = {piece: i for i, piece in enumerate(self.pieces)}
        self.stage_offsets = lengths_to_offsets(
            [len(histories[piece]) for piece in self.pieces]
        )
        stages = [
            (
                piece_to_id[piece],
                piece_to_id[first],
                piece_to_id[last],
                max_rank,
                next_rank,
            )
            for piece in self.pieces
            for first, last, max_rank, next_rank in histories[piece]
        ]
        self.stages = np.array(stages, np.int32)
        self.by_first, self.first_offsets = self._indexed(self.stages, by=1)
        merges = [
            (piece_to_id[piece[:split]], piece_to_id[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        ]
        self.merges, self.merge_offsets = self._indexed(
            np.int32(merges).reshape(-1, 3), by=0
        )

    def _indexed(self, rows: np.ndarray, by: int) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(rows[:, by], minlength=len(self.pieces))
        return rows[np.argsort(rows[:, by])], lengths_to_offsets(counts)

    def followers(self, piece_id: int) -> int:
        """Return a bitmask of the pieces that may follow `piece_id`."""
        allowed = np.ones(len(self.pieces), bool)
        if piece_id != NO_PIECE:
            piece_stages = self.stages[
                self.stage_offsets[piece_id] : self.stage_offsets[piece_id + 1]
            ]
            for _, _, last_part, max_rank, next_rank in piece_stages.tolist():
                allowed[self._joined_at(last_part, max_rank, next_rank)] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def _joined_at(self, last_part: int, max_rank: int, next_rank: int) -> np.ndarray:
        """Return the pieces whose first part merges with `last_part` at this stage of the left piece.

        Both pieces apply their internal merges lowest rank first, with ties going to the left piece.
        """
        merges = self.merges[
            self.merge_offsets[last_part] : self.merge_offsets[last_part + 1]
        ]
        _, first_parts, boundary_ranks = merges[merges[:, 2] < next_rank].T
        starts = self.first_offsets[first_parts]
        counts = self.first_offsets[first_parts + 1] - starts
        right_ids, _, _, right_max_rank, right_next_rank = self.by_first.take(
            concat_ranges(starts, counts), 0
        ).T
        left_reachable = max_rank <= np.maximum(right_max_rank, right_next_rank)
        right_reachable = right_max_rank < max(max_rank, next_rank)
        return right_ids[
            left_reachable
            & right_reachable
            & (np.repeat(boundary_ranks, counts) <= right_next_rank)
        ]


class Transducer:
    """Token counter for a BPE vocabulary in which the lowest-ranked piece is merged first.

    Out-of-vocabulary characters fall back to one token per UTF-8 byte.
    """

    def __init__(self, ranks: Mapping[str, int]):
        self.letters = sorted(
            {char for piece in ranks if len(piece) > 1 for char in piece}
        )
        if not ranks.keys() >= set(self.letters):
            raise ValueError("every character of a piece must be a piece itself")
        self.neighbours = PieceAdjacency(ranks)
        self.symbols = (
            np.searchsorted(UTF8_LENGTH_BOUNDARIES, np.arange(NUM_CODE_POINTS), "right")
            + 1
        )
        self.symbols = self.symbols.astype(np.uint16)
        self.symbols[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        for symbol, char in enumerate(self.letters, FIRST_MERGING_SYMBOL):
            self.symbols[ord(char)] = symbol
        self.width = FIRST_MERGING_SYMBOL + len(self.letters)
        self.forget()

    def forget(self) -> None:
        """Clear the compiled transitions to free memory. This invalidates all state IDs."""
        self.states, self._numbers, self._followers, self._spans = [None], {}, {}, {}
        self._targets, self._emitted = np.zeros(0, np.int32), np.zeros(0, np.uint8)
        self._number((NO_PIECE, 0, ()))

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their `states`. Return final states and token counts."""
        totals = np.zeros(len(states), np.int32)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = np.multiply(states, self.width, dtype=np.intp) + symbols
            states = self._targets.take(transitions)
            if not states.all():
                for transition in np.unique(transitions[states == 0]).tolist():
                    state, emitted = self._step(*divmod(transition, self.width))
                    self._targets[transition], self._emitted[transition] = (
                        state,
                        emitted,
                    )
                states = self._targets.take(transitions)
            totals += self._emitted.take(transitions)
        return states, totals

    def pending(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens that each state would emit at end of input."""
        return np.array([self.states[state][1] for state in states.tolist()], np.int64)

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
            if len(self._targets) < len(self.states) * self.width:
                padding = (0, len(self.states) * self.width)
                self._targets = np.pad(self._targets, padding)
                self._emitted = np.pad(self._emitted, padding)
        return state_id

    def _span(self, prefix: str) -> tuple[int, int]:
        """Return the start index and count of the sorted pieces that begin with `prefix`."""
        if prefix not in self._spans:
            pieces = self.neighbours.pieces
            start = bisect_left(pieces, prefix)
            self._spans[prefix] = (
                start,
                bisect_left(pieces, prefix + chr(NUM_CODE_POINTS - 1)) - start,
            )
        return self._spans[prefix]

    def _step(self, state: int, symbol: int) -> tuple[int, int]:
        """Compile one transition.

        A partial match holds the prefix read so far, a bitmask of the pieces it may still complete
        (relative to the first piece with that prefix), and the pending token count before it.
        """
        last_piece, pending_count, matches = self.states[state]
        if symbol < FIRST_MERGING_SYMBOL:
            return (START, pending_count + symbol) if symbol else (state, 0)
        if last_piece not in self._followers:
            self._followers[last_piece] = self.neighbours.followers(last_piece)
        char = self.letters[symbol - FIRST_MERGING_SYMBOL]
        next_matches = []
        for prefix, allowed, prior_count in (
            *matches,
            ("", self._followers[last_piece], pending_count),
        ):
            start, size = self._span(prefix + char)
            allowed = (allowed >> (start - self._span(prefix)[0])) & ((1 << size) - 1)
            if allowed & 1 and self.neighbours.pieces[start] == prefix + char:
                last_piece, pending_count, allowed = start, prior_count + 1, allowed - 1
            if allowed:
                next_matches.append((prefix + char, allowed, prior_count))
        emitted = min(
            [pending_count, *(prior_count for _, _, prior_count in next_matches)]
        )
        matches = tuple(
            (text, allowed, prior_count - emitted)
            for text, allowed, prior_count in next_matches
        )
        return self._number((last_piece, pending_count - emitted, matches)), emitted
