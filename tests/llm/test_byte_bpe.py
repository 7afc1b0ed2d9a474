import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from gleanery.llm import byte_bpe, queries, segments
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_table_rows,
)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks_path():
    return queries.tokenizer_file(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def library_ids(ranks_path):
    return make_reference_encoder(byte_bpe.read_ranks(ranks_path))


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_random_texts_match_tiktoken_and_round_trip(name):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file(name))
    rng = random.Random(0)
    fragments = [
        *"  \n\t\r\x0b\x1c\x85\xa0  　'sé©à9²-.日🙂",
        "the",
        "'ll",
        "aa",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    codec = byte_bpe.Codec(ranks)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("max_recursive", [1, 1024])
def test_equal_rank_pairs_merge_left_to_right(monkeypatch, max_recursive):
    monkeypatch.setattr(byte_bpe, "MAX_RECURSIVE_BYTES", max_recursive)
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aab",
        b"aa",
        b"ba",
        b"aaaa",
        b"bbb",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rng = random.Random(1)
    texts = [
        "bbb",
        *("".join(rng.choices("aab", k=rng.randrange(30))) for _ in range(200)),
    ]
    ids = byte_bpe.Codec(ranks).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))


def test_small_query_batches_and_full_cache_preserve_results(
    ranks_path, library_ids, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "ROWS_PER_QUERY", 300)
    monkeypatch.setattr(segments, "CACHE_BYTES", 2000)
    codec = byte_bpe.Codec(byte_bpe.read_ranks(ranks_path))
    text = generate_text(0, 200)
    for _ in range(2):
        ids = codec.encode(pa.array([text]))
        assert ids.to_pylist() == [library_ids(text)]
        assert codec.decode(ids).to_pylist() == [text.encode()]
    assert len(codec.cache.known) < 20
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([np.uint32([5, 999_999]).tobytes()]))


def test_handles_edge_case_rows(spark, ranks_path, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 100_000),
        generate_text(4, 3000).replace(" ", ""),
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS ids", "2 AS decoded")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_path), ranks_path)
    expected = [(library_ids(text), (text or "").encode()) for text in texts]
    assert collect_sorted_by_id(decoded, "ids", "decoded") == expected


def test_full_corpus_matches_tiktoken_and_round_trips(spark, corpus_dir, library_ids):
    texts = [row["text"] for row in read_table_rows(corpus_dir, "documents")]
    result = queries.document_round_trips(spark, corpus_dir)
    assert collect_sorted_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids) // 4, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for text, ids in zip(texts, map(library_ids, texts))
    ]
