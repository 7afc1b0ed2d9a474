"""Queries that run the corpus operators on a data directory's tables with production settings.

Tokenizer files are loaded from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm import quality
from gleanery.llm.byte_bpe import encode_texts
from gleanery.llm.embedding_dedup import embedding_groups
from gleanery.llm.html_extraction import extract_main_text, train_classifier
from gleanery.llm.jaccard_join import jaccard_groups
from gleanery.llm.language_id import identify_languages, train_network
from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.lm_scoring import score_texts, train_model
from gleanery.llm.packing import split_into_pieces, pack_pieces
from gleanery.llm.token_counts import count_tokens
from gleanery.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(n_folds: int) -> Column:
    """Return a predicate that selects one of `n_folds` folds to hold out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    counts = count_tokens(read_corpus(spark, data_dir), model_path)
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on 3/4 of the corpus."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out(4))
    predictions = identify_languages(docs, train_network(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = is_held_out(7)
    model = train_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and their decoded bytes."""
    ranks_path = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    return encode_texts(
        read_corpus(spark, data_dir), ranks_path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's filter result, metrics, and whether it is too short or repetitive."""
    docs = read_corpus(spark, data_dir)
    results = quality.apply_cascade(docs, quality.plan_cascade(docs), quality.MEASURES)
    is_repetitive = F.col("n_repeat_words") > quality.MAX_REPEATED_WORD_SHARE * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < quality.MIN_WORDS) | is_repetitive
    return results.select(
        "doc_id", *quality.MEASURES, base_failed.alias("base_failed"), "kept"
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces for packing, with token ids and their CRC32 checksum."""
    pieces = split_into_pieces(
        docs, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and offset."""
    pieces = document_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_classifier(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings using a cosine similarity threshold of 0.9."""
    return embedding_groups(read_corpus(spark, data_dir, "embeddings"), threshold=0.9)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    return jaccard_groups(read_corpus(spark, data_dir), shingle_words=3, threshold=0.9)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")
