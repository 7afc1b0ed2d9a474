"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage but the last preserves its input columns, regardless of their names and including nulls. Texts
are never truncated, and empty input produces empty output.

Texts are sent to Python workers in Arrow batches of `BATCH_BYTES`, unless the session already sets
`BATCH_SETTING`. The first two stages filter lazily, so calling them outside `run` leaves that
config set on the session.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.jaccard_join import jaccard_groups
from gleanery.llm.language_id import LETTER, identify_languages, train_network
from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.packing import pack_pieces
from gleanery.llm.quality import apply_cascade, plan_cascade
from gleanery.llm.queries import SEQUENCE_TOKENS, document_pieces, read_corpus
from gleanery.session import settings
from gleanery.workspace import materialize, stepwise

MIN_LANGUAGE_SCORE = 0.5
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Executors hold several off-heap copies of each batch and retain much of that memory in later
# stages. A batch includes the row that exceeds this limit, so leave headroom to fit 2 MB buffers.
BATCH_BYTES = "1920k"


def _get_max_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(BATCH_SETTING, BATCH_BYTES)


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    return settings(spark, {BATCH_SETTING: _get_max_batch_bytes(spark)})


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a `row` struct so that operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one labelled language.

    The classifier is trained on the input's `lang` column. If no document is labelled, only the
    letter check applies. Null and empty texts are dropped. Duplicate rows are evaluated
    independently, and the score threshold is inclusive.
    """
    spark.conf.set(BATCH_SETTING, _get_max_batch_bytes(spark))
    network = train_network(docs)
    if not network.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    scored_df = identify_languages(_wrap_rows(docs), network)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicate rows are evaluated independently, and thresholds are inclusive.
    """
    spark.conf.set(BATCH_SETTING, _get_max_batch_bytes(spark))
    return (
        apply_cascade(_wrap_rows(docs), plan_cascade(docs))
        .filter("kept")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents left with only whitespace.

    Null and empty texts are also dropped. Each line is kept in the document with the lowest ID,
    nulls first. Duplicate rows count as one document, so they are kept or dropped together.
    """
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    with _limit_arrow_batch_size(spark):
        deduped_df = dedup_lines(_wrap_rows(docs)).filter(F.col("text").rlike(r"\S"))
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, and drop rows with a null ID.

    Null and empty texts never match and are kept. Duplicate rows are reduced to one.
    """
    with _limit_arrow_batch_size(spark):
        groups_df = jaccard_groups(docs, shingle_words=5, threshold=0.8)
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    canonical_df = (
        _wrap_rows(docs).drop("text").join(canonical_ids_df, "doc_id", "left_semi")
    )
    return canonical_df.dropDuplicates(["doc_id"]).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in the packed sequences.

    A null or empty text yields only the end token. Rows with a null or duplicate ID are packed
    independently.
    """
    with _limit_arrow_batch_size(spark):
        return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


@stepwise
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` in `sf_dir`, materializing each stage to Parquet."""
    with _limit_arrow_batch_size(spark):
        return _apply_stages(read_corpus(spark, sf_dir), sf_dir)
