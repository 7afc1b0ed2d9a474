import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gleanery.llm import packing, queries
from gleanery.llm.word_tokenizer import WordTokenizer
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


def checked_sequence_lengths(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, then return their lengths."""
    end_offsets = defaultdict(int)
    placements = packed.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def reference_token_chunks(path, texts, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def make_lengths_df(spark, lengths):
    return spark.createDataFrame([(length,) for length in lengths], "length int")


def test_vectorised_word_tokenizer_matches_reference_ids():
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    rng = random.Random(0)
    tokenizer = WordTokenizer(Path(path).read_text())
    reference = Tokenizer.from_file(path)
    subwords = [
        token.removesuffix("</w>") for token in sorted(reference.get_vocab())[::40]
    ]
    fragments = [
        *map(chr, range(0x500)),
        *subwords,
        *" \n'.-1aa" * 150,
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert tokenizer.merges is not None
    for batch in (texts, [""], ["'"], ["a"]):
        ids = [
            np.frombuffer(encoded, "<u4").tolist()
            for encoded in tokenizer.encode(pa.array(batch)).to_pylist()
        ]
        assert ids == [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_best_fit_assigns_item_to_tightest_bin():
    placements = packing.best_fit(np.arange(4), np.array([12, 9, 9, 2]), capacity=20)
    assert placements["bin"].tolist() == [0, 1, 1, 1]
    assert placements["offset"].tolist() == [0, 0, 9, 18]
    assert placements["fill"].tolist() == [12, 20, 20, 20]


def test_underfilled_bins_are_merged_hierarchically(spark):
    lengths = (
        np.random.default_rng(0).lognormal(3, 1, 3000).clip(1, 500).astype(int).tolist()
    )
    packed = packing.pack_pieces(
        make_lengths_df(spark, lengths), capacity=500, group_items=25
    )
    sequence_lengths = checked_sequence_lengths(packed, 500)
    assert sum(sequence_lengths) == sum(lengths)
    assert len(sequence_lengths) <= 1.06 * sum(lengths) / 500


def test_packing_terminates_when_items_cannot_share_a_bin(spark):
    packed = packing.pack_pieces(
        make_lengths_df(spark, [6] * 40), capacity=10, group_items=5
    )
    assert checked_sequence_lengths(packed, 10) == [6] * 40


def test_invalid_lengths_get_null_offsets(spark):
    df = make_lengths_df(spark, [None, 0, 11, 10]).selectExpr(
        "*", "'old' AS offset", "1 AS item"
    )
    packed = packing.pack_pieces(df, capacity=10)
    assert_same_rows(
        packed.select("length", "item", "offset"),
        [(None, 1, None), (0, 1, None), (11, 1, None), (10, 1, 0)],
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_chunks_match_reference_tokenizer(spark, name):
    path = queries.tokenizer_file(name)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(0, 50_000)]
    docs = documents(spark, texts).selectExpr("*", "1 AS piece", "2 AS id")
    assert_same_rows(
        packing.split_into_pieces(docs, path, 64),
        reference_token_chunks(path, texts, 64),
    )


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark):
    docs = documents(spark, [generate_text(n, n) for n in range(30)])
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    packed = packing.pack_pieces(
        packing.split_into_pieces(docs.union(docs), path, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.offsets
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids


def test_full_corpus_matches_reference_and_packs_near_optimally(spark, corpus_dir):
    texts = [row["text"] for row in read_table_rows(corpus_dir, "documents")]
    chunks = reference_token_chunks(
        queries.tokenizer_file(queries.WORD_TOKENIZER), texts, 2048
    )
    result = queries.document_packing(spark, corpus_dir)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert_same_rows(result.drop("sequence_id", "offset"), expected)
    sequence_lengths = checked_sequence_lengths(result, 2048)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)
