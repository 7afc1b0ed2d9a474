from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gleanery.cli import get_module_queries
from gleanery.llm import queries
from gleanery.workspace import materialize
from tests.llm.samples import generate_text

QUERIES = get_module_queries(queries).values()


@pytest.fixture(scope="module")
def empty_dir(corpus_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "pages.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}").empty_table(), directory / name
        )
    return str(directory)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_stages_filter_deduplicate_and_pack_documents(spark):
    languages = ["north", "south"]
    clean_texts = {
        n: generate_text(n, 120, languages[n % 2], line_words=20) for n in range(20)
    }
    # Synthetic defects: no letters, low quality, an exact duplicate, a duplicate line,
    # and a duplicate with different line breaks.
    dirty_texts = {
        20: None,
        21: "12 34 " * 60,
        22: "too short",
        24: clean_texts[0].upper(),
        26: clean_texts[2],
        28: f"{generate_text(28, 80)}\n{clean_texts[4].splitlines()[0]}",
        30: generate_text(6, 120, line_words=7),
    }
    texts = {**clean_texts, **dirty_texts}
    rows = [
        (n, text, languages[n % 2], len(text or ""), "own") for n, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, n_chars long, score string"
    docs_df = input_df = spark.createDataFrame(rows + rows[:1], schema)
    remaining_dirty_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        remaining_dirty_ids.append(
            {row.doc_id for row in docs_df.collect()} - clean_texts.keys()
        )
    assert not remaining_dirty_ids[0] & {20, 21}
    assert remaining_dirty_ids[1:] == [{26, 28, 30}, {28, 30}, {28}]
    expected_texts = {**clean_texts, 28: generate_text(28, 80)}
    expected = [(n, text, len(text), "own") for n, text in expected_texts.items()]
    assert sorted(map(tuple, docs_df.drop("lang").collect())) == expected
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    assert sorted(piece.doc_id for piece in pieces) == list(expected_texts)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return documents that cover edge cases.

    Includes nulls in each standard column, an empty and a very long text, a duplicate row,
    and extra columns with conflicting names.
    """
    texts = {
        1: None,
        2: "",
        3: generate_text(3, 60_000),
        4: generate_text(4, 60),
        None: generate_text(5, 60),
    }
    rows = [
        (n, text, "north", "web", len(text) if text else None)
        for n, text in texts.items()
    ]
    rows += [rows[3], (6, generate_text(6, 60), None, None, len(generate_text(6, 60)))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    conflicting_names = (
        "row id kept score lang_pred n_lines component_id length ids offset a.b".split()
    )
    extra_columns = [f"'own' AS `{name}`" for name in conflicting_names]
    return materialize(
        spark.createDataFrame(rows, schema).selectExpr("*", *extra_columns)
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 4, 4, None, 6]),
        ("quality_rules", [3, 4, 4, None, 6]),
        ("line_dedup", [3, 4, 4, None, 6]),
        ("jaccard_join", [1, 2, 3, 4, 6]),
    ],
)
def test_filtering_stages_handle_edge_cases(spark, odd_docs, name, kept):
    rows_by_id = {row.doc_id: row for row in odd_docs.collect()}
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    assert Counter(result_df.collect()) == Counter(
        rows_by_id[doc_id] for doc_id in kept
    )


def test_packing_stage_handles_edge_cases(spark, odd_docs):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, "").collect()
    first_pieces = [piece for piece in pieces if piece.piece == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        [1, 2, 3, 4, 4, None, 6]
    )
    assert [piece.length for piece in pieces if piece.doc_id in (1, 2)] == [1, 1]
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert (
        max(piece.offset + piece.length for piece in pieces) == queries.SEQUENCE_TOKENS
    )
