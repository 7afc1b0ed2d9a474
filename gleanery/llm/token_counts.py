"""Exact SentencePiece token counts without materializing the tokens.

Texts are split into chunks, which a transducer processes in lockstep. This gives each chunk a map
from entry state to exit state and emitted token count. A prefix scan composes each text's maps.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gleanery.llm.arrays import (
    chunk_rows,
    lengths_to_offsets,
    pad_rows,
    places,
    text_bytes,
)
from gleanery.llm.tasks import (
    add_text_metrics,
    repartition_small_corpus,
    broadcast_per_worker,
    sanitize_text,
)
from gleanery.llm.transducer import START, Transducer

SPACE_MARKER = "▁"
CHUNK_LENGTH = 128
# After this many characters, the state is almost always independent of earlier input.
LOOKBACK = 24
MAX_STATES = 1 << 15
# Fails to round-trip if the model normalizes case, width or whitespace, or lacks byte fallback.
PROBE_TEXT = " Ａ  ﬁne\tCafé \U0010fffd "


def compile_model(model_path: str) -> Transducer:
    """Compile a byte-fallback BPE model that only escapes spaces and adds a leading space.

    Raises ValueError for any other kind of model.
    """
    model = SentencePieceProcessor(model_file=model_path)
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    score_to_rank = {
        score: rank
        for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
    }
    transducer = Transducer(
        {piece: score_to_rank[score] for piece, score in scores.items()}
    )
    transducer.symbols[ord(" ")] = transducer.symbols[ord(SPACE_MARKER)]
    ids = model.encode(PROBE_TEXT)
    is_bpe = all(score.is_integer() for score in score_to_rank)
    if (
        not is_bpe
        or model.decode(ids) != PROBE_TEXT
        or count(transducer, pa.array([PROBE_TEXT])) != len(ids)
    ):
        raise ValueError(f"{model_path} is not a lossless BPE model with byte fallback")
    return transducer


def _build_state_maps(
    transducer: Transducer,
    chunks: np.ndarray,
    positions: np.ndarray,
    initial_state: int,
):
    """Build each chunk's state map as matrices of entry states, exit states and token counts.

    A map starts with one entry state, predicted from the end of the previous chunk. Entries are
    added until all of that chunk's exit states are covered, which only long repeating patterns need.
    """
    chunk_indices = np.arange(len(chunks))
    predicted_states, _ = transducer.run(
        np.full(len(chunk_indices), START), np.roll(chunks[:, -LOOKBACK:], 1, axis=0)
    )
    missing_states = np.where(positions == 0, initial_state, predicted_states)
    state_maps = np.zeros((3, len(chunk_indices), 0), np.int64)
    while missing_states.any():
        pending = np.flatnonzero(missing_states)
        state_maps = np.pad(state_maps, [(0, 0), (0, 0), (0, 1)])
        state_maps[:, pending, -1] = missing_states[pending], *transducer.run(
            missing_states[pending], chunks[pending]
        )
        incoming_states = np.roll(state_maps[1], 1, axis=0) * (positions > 0)[:, None]
        is_covered = (incoming_states[:, :, None] == state_maps[0][:, None, :]).any(
            axis=2
        )
        missing_states = np.where(is_covered, 0, incoming_states).max(axis=1)
        if state_maps.shape[2] > 1:
            # The state is propagating through a repeating pattern, so forward-fill it to later chunks.
            fill_indices = np.maximum.accumulate(
                np.where((missing_states > 0) | (positions == 0), chunk_indices, 0)
            )
            missing_states = missing_states[fill_indices]
    return state_maps


def _prefix_scan(
    state_maps: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's exit state and cumulative token count from the start of its text.

    Uses a Hillis-Steele scan: each iteration doubles the number of chunks that a map spans.
    """
    entries, exits, emitted = state_maps
    stride = 1
    while len(current := np.flatnonzero(positions >= stride)):
        previous = current - stride
        entry_indices = (
            exits[previous][:, :, None] == entries[current][:, None, :]
        ).argmax(axis=2)
        entries[current] = entries[previous]
        emitted[current] = emitted[previous] + emitted[current[:, None], entry_indices]
        exits[current] = exits[current[:, None], entry_indices]
        stride *= 2
    return exits[:, 0], emitted[:, 0]


def count(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """Return the token count of each text."""
    if len(transducer.states) > MAX_STATES:
        transducer.forget()
    code_points = str(text_bytes(texts)[0], "utf-8").encode("utf-32-le")
    symbols = transducer.symbols.take(np.frombuffer(code_points, "<u4"))
    lengths = pc.utf8_length(texts).to_numpy()
    counts = np.zeros(len(texts), np.int64)
    if len(symbols):
        chunk_offsets, text_chunk_offsets = chunk_rows(
            lengths_to_offsets(lengths), CHUNK_LENGTH
        )
        chunks = pad_rows(symbols, chunk_offsets, CHUNK_LENGTH, 0)
        positions = places(text_chunk_offsets)
        (initial_state,), prefix_count = transducer.run(
            np.array([START]), transducer.symbols[[[ord(" ")]]]
        )
        states, emitted = _prefix_scan(
            _build_state_maps(transducer, chunks, positions, initial_state), positions
        )
        last_chunks = text_chunk_offsets[1:][lengths > 0] - 1
        counts[lengths > 0] = (
            prefix_count
            + emitted[last_chunks]
            + transducer.pending(states[last_chunks])
        )
    return counts


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add `n_bytes` and `n_tokens`, the SentencePiece token count excluding BOS and EOS tokens.

    Only the driver reads `model_path`. Null or empty texts have zero bytes and zero tokens.
    Texts are never truncated, and duplicate rows are counted individually.
    """
    get_transducer = broadcast_per_worker(docs.sparkSession, compile_model(model_path))
    text = sanitize_text(text_col)
    sized_df = repartition_small_corpus(docs).withColumn(
        "n_bytes", F.octet_length(text).cast("long")
    )
    return add_text_metrics(
        sized_df, text, lambda texts: [count(get_transducer(), texts)], "n_tokens long"
    )
