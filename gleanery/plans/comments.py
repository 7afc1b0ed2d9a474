"""Extract and analyze the free-text comments in public form letters sent to a regulator."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import prose, urls
from gleanery.functions.prose import STOP_WORDS
from gleanery.operators import terms
from gleanery.operators.rows import compute_once, explode_numbered
from gleanery.operators.topics import compute_topic_distributions
from gleanery.plans.filings import FILE_KEY, download_letters, init_letter_archive
from gleanery.plans.runs import PREVIOUS_RUN_DATE, JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.documents import Extractor, extract_text, strict_utf8
from gleanery.sources.fetch import DEFAULT_PAUSE, ReplaySource, Source
from gleanery.sources.tables import read_table
from gleanery.stores import RunLog, Store
from gleanery.workspace import materialize, repartition_small_input

# The line that marks the start of a free-text section in the form.
COMMENT_MARKER = "Comment:"
NUM_WORD_CLOUD_TERMS = 100
MIN_PHRASE_SCORE = 30.0  # Log-likelihood ratio.
MIN_DOMINANT_SHARE = 0.0015  # Fraction of all term occurrences.
NUM_TOPICS = 6


def extract_sections(
    files: DataFrame,
    content_col: str,
    extractor: Extractor | None = None,
    marker: str = COMMENT_MARKER,
) -> DataFrame:
    """Replace `content_col` with the `sections` after each marker and any extraction `error`."""
    extracted = compute_once(
        repartition_small_input(files), extracted=extract_text(content_col, extractor)
    )
    with_sections = compute_once(
        extracted, sections=prose.extract_sections("extracted.text", marker)
    )
    return with_sections.withColumn("error", F.col("extracted.error")).drop(
        content_col, "extracted"
    )


def read_letters(
    filings: DataFrame, marker: str = COMMENT_MARKER, extractor: Extractor | None = None
) -> DataFrame:
    """Return each current letter with its `sections`, which is null if extraction fails."""
    letters = fetch_log.current(fetch_log.filter_by_kind(filings, "letter"))
    with_sections = extract_sections(letters, "body", extractor, marker)
    return with_sections.select(
        "fetch_id", "site_id", urls.file_name("url").alias("file_name"), "sections"
    )


def explode_sections(letters: DataFrame) -> DataFrame:
    """Return one row per section, numbered from 1 within each letter."""
    sections = explode_numbered(
        letters, "sections", "section_no", "section_text", start=1
    )
    return sections.select("fetch_id", "section_no", "site_id", "section_text")


def update_letter_terms(
    listing_pages: DataFrame,
    archive: Store,
    source: Source,
    extractor: Extractor,
    log: RunLog,
    pause: float = DEFAULT_PAUSE,
    stop_words: Sequence[str] = STOP_WORDS,
    n_terms: int = NUM_WORD_CLOUD_TERMS,
) -> DataFrame:
    """Download linked letters missing from `archive`, then rank terms per site over all letters.

    Files that fail extraction are logged and counted without affecting the other files.
    """
    download_letters(listing_pages, archive, source, log, pause)
    files = archive.read_or_empty().select(*FILE_KEY, "content")
    letters = materialize(extract_sections(files, "content", extractor))
    log.write_list(
        "failed_files", letters.filter("error IS NOT NULL").select(*FILE_KEY, "error")
    )
    texts = letters.select("site_id", F.array_join("sections", " ").alias("text"))
    term_counts = terms.compute_document_frequencies(
        texts, "text", ["site_id"], stop_words
    )
    top_terms = terms.top_terms(term_counts, ["site_id"], n_terms)
    file_counts = letters.groupBy("site_id").agg(
        F.count("*").alias("n_files"), F.count("error").alias("n_failed")
    )
    return top_terms.withColumnRenamed("n_documents", "n_letters").join(
        file_counts, "site_id"
    )


def letter_archive_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: date = PREVIOUS_RUN_DATE,
    extractor: Extractor = strict_utf8,
) -> DataFrame:
    """Update the letter archive by replaying logged responses, and write each site's top terms."""
    outputs = JobOutputs(spark, out_dir)
    filings = read_table(spark, data_dir, "filings")
    archive = init_letter_archive(outputs, filings, previous_run)
    pages = read_table(spark, data_dir, "listing_pages")
    top_terms = update_letter_terms(
        pages, archive, ReplaySource(filings), extractor, outputs.log, 0
    )
    return outputs.publish("letter_terms", top_terms)


def comment_sections(
    spark: SparkSession, data_dir: str, extractor: Extractor | None = None
) -> DataFrame:
    """Extract comments from form letters: the lines between each marker and the next empty line."""
    return explode_sections(
        read_letters(read_table(spark, data_dir, "filings"), extractor=extractor)
    )


def comment_text_by_letter(
    spark: SparkSession, data_dir: str, extractor: Extractor | None = None
) -> DataFrame:
    """Concatenate each letter's comments into one lowercase string, or null if none were found."""
    return read_letters(
        read_table(spark, data_dir, "filings"), extractor=extractor
    ).select(
        "fetch_id",
        "site_id",
        "file_name",
        F.array_size("sections").alias("n_sections"),
        prose.join_sections("sections").alias("comment_text"),
    )


def comment_top_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
    n_terms: int = NUM_WORD_CLOUD_TERMS,
    extractor: Extractor | None = None,
) -> DataFrame:
    """Write the most frequent terms in each site's comments, weighted for a word cloud."""
    sections = comment_sections(spark, data_dir, extractor)
    term_counts = terms.count_terms(sections, "section_text", ["site_id"], stop_words)
    top_terms = terms.top_terms(term_counts, ["site_id"], n_terms)
    return JobOutputs(spark, out_dir).publish("comment_terms", top_terms)


def frequent_comment_terms(
    spark: SparkSession, data_dir: str, extractor: Extractor | None = None
) -> DataFrame:
    """Find the dominant terms across all sites' comments, with their counts and the total count."""
    term_counts = terms.count_terms(
        comment_sections(spark, data_dir, extractor), "section_text"
    )
    return terms.find_dominant_terms(term_counts, MIN_DOMINANT_SHARE).withColumnRenamed(
        "n", "estimate"
    )


def comment_phrases(
    spark: SparkSession, data_dir: str, extractor: Extractor | None = None
) -> DataFrame:
    """Find collocations in comments: bigrams that occur far more often than expected by chance."""
    sections = comment_sections(spark, data_dir, extractor)
    return terms.find_collocations(sections, "section_text", MIN_PHRASE_SCORE)


def comment_topics(
    spark: SparkSession,
    data_dir: str,
    n_topics: int = NUM_TOPICS,
    extractor: Extractor | None = None,
) -> DataFrame:
    """Fit a topic model to the comments and return each topic's top terms and share per letter."""
    letters = comment_text_by_letter(spark, data_dir, extractor).drop(
        "file_name", "n_sections"
    )
    return compute_topic_distributions(letters, "comment_text", n_topics)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term and document frequencies per language for the `documents` table."""
    documents = repartition_small_input(read_table(spark, data_dir, "documents"))
    return terms.compute_document_frequencies(documents, "text", ["lang"])
