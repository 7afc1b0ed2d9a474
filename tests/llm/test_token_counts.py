import random
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gleanery.llm import queries, token_counts
from gleanery.llm.transducer import Transducer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model_path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library_counts(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    return lambda texts: [len(model.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def machine(model_path):
    return token_counts.compile_model(model_path)


def test_counts_match_sentencepiece_on_random_strings(machine, library_counts):
    rng = random.Random(0)
    pieces = [*machine.neighbours.pieces, *" \n\U0001f9ff" * 500]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(80))) for _ in range(60)]
    texts += [
        "".join(rng.choices("aeinst .-=", k=rng.randrange(400))) for _ in range(200)
    ]
    assert token_counts.count(machine, pa.array(texts)).tolist() == library_counts(
        texts
    )


def test_counts_match_sentencepiece_on_repeats_with_long_range_state(
    machine, library_counts
):
    cases = product(
        ["", "x", "the ="], [" ", "a", "-", "ab", "abc", "* ", "ha"], [127, 128, 9001]
    )
    texts = [f"{prefix}{pattern * n}s{pattern * 500}" for prefix, pattern, n in cases]
    texts.append("".join(texts))
    assert token_counts.count(machine, pa.array(texts)).tolist() == library_counts(
        texts
    )


def test_counts_are_correct_after_state_cache_reset(
    machine, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_STATES", 10)
    for text in (generate_text(1, 200), generate_text(2, 200, "east")):
        assert token_counts.count(machine, pa.array([text])).tolist() == library_counts(
            [text]
        )


@pytest.mark.parametrize("seed", range(10))
def test_vocabularies_with_tied_and_unordered_ranks(seed):
    rng = random.Random(seed)
    merged_pieces = ["".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)]
    ranks = {piece: rng.randrange(6) for piece in [" ", "a", "b", *merged_pieces]}

    def count_with_naive_bpe(text):
        tokens = list(text)
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
            if a + b in ranks
        ]:
            _, i = min(pairs)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return len(tokens)

    texts = ["".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(20)]
    counts = token_counts.count(Transducer(ranks), pa.array(texts))
    assert counts.tolist() == [count_with_naive_bpe(f" {text}") for text in texts]


def test_count_tokens_handles_edge_cases(spark, model_path, library_counts):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 200_000)]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'old' AS n_tokens", "1 AS n_tokens_"
    )
    result_df = token_counts.count_tokens(docs_df, model_path)
    byte_counts = [len((text or "").encode()) for text in texts]
    assert collect_sorted_by_id(result_df, "n_bytes", "n_tokens") == list(
        zip(byte_counts, library_counts(texts))
    )
    assert sorted(result_df.columns) == [
        "doc_id",
        "n_bytes",
        "n_tokens",
        "n_tokens_",
        "text",
    ]


def test_counts_match_sentencepiece_on_full_corpus(spark, corpus_dir, library_counts):
    expected_counts = library_counts(
        row["text"] for row in read_table_rows(corpus_dir, "documents")
    )
    result_df = queries.document_token_counts(spark, corpus_dir)
    assert collect_sorted_by_id(result_df, "n_tokens", "over_limit") == [
        (n, n > 4096) for n in expected_counts
    ]
