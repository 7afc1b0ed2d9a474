"""Term and bigram counts. Map-side partial aggregation prevents skew from common words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.prose import STOP_WORDS, is_term, tokens
from gleanery.operators.joins import join_on
from gleanery.operators.rows import compute_once, explode_numbered
from gleanery.workspace import materialize


def count_terms(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Count the occurrences (`n`) of each `term` per key."""
    words = df.select(*keys, F.explode(tokens(text_col)).alias("term"))
    return (
        words.filter(is_term("term", stop_words))
        .groupBy(*keys, "term")
        .agg(F.expr("count(*) n"))
    )


def compute_document_frequencies(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Count terms as in `count_terms`, adding `n_documents`, the number of rows with each term.

    Each document emits its tokens followed by its distinct tokens, so both counts share one small
    shuffle.
    """
    tokenized = compute_once(df, words=tokens(text_col)).select(*keys, "words")
    combined_tokens = F.concat("words", F.array_distinct("words"))
    is_original_token = F.col("number") < F.size("words")
    return (
        explode_numbered(tokenized, combined_tokens, "number", "term")
        .filter(is_term("term", stop_words))
        .groupBy(*keys, "term")
        .agg(
            F.count_if(is_original_token).alias("n"),
            F.count_if(~is_original_token).alias("n_documents"),
        )
    )


def top_terms(counts: DataFrame, keys: Sequence[str], top_n: int) -> DataFrame:
    """Return each key's most frequent terms, with `position` and `weight` relative to the top term.

    Spark applies the limit within each task before the shuffle, so no task sorts a full vocabulary.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc("n"), "term")
    ranked = counts.withColumn("position", F.row_number().over(window))
    top = ranked.filter(F.col("position") <= top_n)
    return top.withColumn("weight", F.col("n") / F.first("n").over(window))


def find_dominant_terms(counts: DataFrame, min_share: float) -> DataFrame:
    """Return the terms with at least `min_share` of all occurrences, adding the overall `total`."""
    counts = materialize(counts)
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("total", total).filter(
        F.col("n") >= min_share * F.col("total")
    )


def _log_likelihood_ratio(
    n_both: Column, n_first: Column, n_second: Column, total: Column
) -> Column:
    """Compute Dunning's G-squared statistic from the joint and marginal counts of two words."""
    contingency_cells = [
        (n_both, n_first, n_second),
        (n_first - n_both, n_first, total - n_second),
        (n_second - n_both, total - n_first, n_second),
        (total - n_first - n_second + n_both, total - n_first, total - n_second),
    ]
    return 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / row_total * (total / col_total))
        ).otherwise(0.0)
        for observed, row_total, col_total in contingency_cells
    )


def find_collocations(
    df: DataFrame,
    text_col: str,
    min_score: float,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Find bigrams that occur more often than expected by chance, with count `n` and `score`."""
    tokenized = compute_once(df, words=tokens(text_col))
    words = explode_numbered(tokenized, "words", "number", "first_term")
    bigrams = materialize(
        words.withColumn("second_term", F.get("words", F.col("number") + 1))
        .filter(is_term("first_term", stop_words) & is_term("second_term", stop_words))
        .groupBy("first_term", "second_term")
        .agg(F.count("*").alias("n"))
    )
    bigram_stats = bigrams.withColumn("total", bigrams.agg(F.sum("n")).scalar())
    for side in ("first", "second"):
        marginal_counts = bigrams.groupBy(f"{side}_term").agg(F.sum("n").alias(side))
        bigram_stats = join_on(bigram_stats, marginal_counts, [f"{side}_term"])
    score = _log_likelihood_ratio(*map(F.col, ("n", "first", "second", "total")))
    return (
        bigram_stats.filter(
            "CAST(n AS DECIMAL(19)) * total > CAST(first AS DECIMAL(19)) * second"
        )
        .select("first_term", "second_term", "n", score.alias("score"))
        .filter(F.col("score") > min_score)
    )
