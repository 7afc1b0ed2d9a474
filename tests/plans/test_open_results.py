"""Check invariants of queries that return estimates, model output or orderings with ties."""

import math
import random
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleanery.operators.topics import compute_topic_distributions
from gleanery.plans import assays, comments, filings, games
from gleanery.plans.fuel import analysis, models, quality
from tests.brute_force import documents, records, reports
from tests.brute_force.formats import read_successful_fetches, group_by
from tests.helpers import assert_same_rows, collect_rows


def test_game_log_is_numbered_in_date_order(spark, sample_dir):
    rows = sorted(collect_rows(games.game_log(spark, sample_dir)))
    assert_same_rows(
        [(row[0], *row[2:]) for row in rows], records.game_records(sample_dir)
    )
    for league_rows in group_by(rows, lambda row: row[0]).values():
        assert [row[1:3] for row in league_rows] == list(
            enumerate(sorted(r[2] for r in league_rows), 1)
        )


def test_price_quantiles_are_within_rank_tolerance(spark, sample_dir):
    price_rows = [
        row
        for row in reports.read_price_history(sample_dir)
        if None not in (row[1], row[3])
    ]
    groups = group_by(price_rows, lambda row: (row[1], row[5], row[6]))
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(analysis.fuel_price_quantiles(spark, sample_dir))
    }
    assert actual.keys() == groups.keys()
    for key, (n, *estimates) in actual.items():
        ranked_prices = list(enumerate(sorted(row[3] for row in groups[key]), start=1))
        assert n == len(ranked_prices) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            acceptable_prices = [
                price
                for rank, price in ranked_prices
                if abs(rank - quantile * n) <= n / 100 + 1
            ]
            assert estimate in acceptable_prices


def test_distinct_counts_are_within_five_percent(spark, sample_dir):
    history = reports.read_price_history(sample_dir)
    rows_by_year = {None: history, **group_by(history, lambda row: row[4])}
    actual = {
        row[0]: row[1:]
        for row in collect_rows(quality.store_distinct_counts(spark, sample_dir))
    }
    assert actual.keys() == rows_by_year.keys()
    for year, rows in rows_by_year.items():
        price_keys = {(*row[:3], *row[5:8]) for row in rows if None not in row[:3]}
        exact_counts = (
            len({row[8] for row in rows}),
            len({row[1] for row in rows} - {None}),
            len(price_keys),
        )
        assert actual[year][0] == len(rows)
        assert actual[year][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_terms_match_exact_counts(spark, sample_dir):
    counts = documents.count_terms(
        row[3] for row in documents.comment_sections(sample_dir)
    )
    total = counts.total()
    expected = [(term, n, total) for term, n in counts.items() if n >= 0.0015 * total]
    assert_same_rows(comments.frequent_comment_terms(spark, sample_dir), expected)


def test_nowcast_covers_every_week_with_prior_week_price(spark, sample_dir):
    weekly_rows = [
        row
        for row in reports.read_price_history(sample_dir)
        if row[7] == "Weekly" and None not in row
    ]
    prices = {
        (r[6], r[0], r[1], r[5], r[2]): r[3]
        for r in sorted(weekly_rows, key=lambda r: r[3])
    }
    retail_prices = {
        key[1:]: price
        for key, price in prices.items()
        if key[0] == "Retail excl tax" and ("Wholesale", *key[1:]) in prices
    }
    expected = [
        (*key, price, retail_prices[prior_week_key])
        for key, price in retail_prices.items()
        if key[3] >= date(2019, 3, 1)
        and (prior_week_key := (*key[:3], key[3] - timedelta(7))) in retail_prices
    ]
    rows = collect_rows(models.fuel_price_nowcast(spark, sample_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(math.isfinite(row[-1]) for row in rows)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1"])
def test_nowcast_beats_naive_baseline_on_holdout_weeks(spark, data_set, name):
    rows = models.fuel_price_nowcast(spark, data_set(name)).collect()
    baseline_error = median(abs(row.previous - row.actual) for row in rows)
    assert (
        median(abs(row.predicted - row.actual) for row in rows) <= 0.6 * baseline_error
    )


def test_nowcast_features_have_no_target_leakage(awkward_table):
    prices_df = models.get_weekly_price_pairs(awkward_table("fuel_history"))
    cutoff_date = date(2019, 3, 12)
    perturbations = {
        "retail_ex_tax": F.expr(
            f"retail_ex_tax + if(price_date >= '{cutoff_date}', 9, 0)"
        ),
        "wholesale": F.expr(f"wholesale + if(price_date > '{cutoff_date}', 9, 0)"),
    }
    original_features, perturbed_features = (
        collect_rows(
            models.build_nowcast_features(df)
            .filter(F.col("price_date") <= cutoff_date)
            .drop("actual")
        )
        for df in (prices_df, prices_df.withColumns(perturbations))
    )
    assert original_features
    assert_same_rows(perturbed_features, original_features)


def test_clusters_cover_grades_and_are_numbered_by_density(spark, sample_dir):
    means = {row[:4]: row[9] for row in records.assay_grade_profile(sample_dir)}
    expected = {
        (
            *key[:2],
            *(
                means.get((*key[:2], *feature))
                for feature in assays.CLUSTER_FEATURES.values()
            ),
        )
        for key in means
    }
    rows = collect_rows(assays.assay_grade_clusters(spark, sample_dir))
    assert_same_rows(
        [row[:4] for row in rows], [row for row in expected if None not in row]
    )
    clusters = group_by(rows, lambda row: row[4])
    ids_by_density = sorted(
        clusters,
        key=lambda cluster_id: np.mean([row[2] for row in clusters[cluster_id]]),
    )
    assert ids_by_density == list(range(1, min(4, len({row[2:4] for row in rows})) + 1))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_explain_at_least_ninety_percent_of_variance(spark, data_set, name):
    grades_df = assays.assay_grade_clusters(spark, data_set(name))
    rows = np.array(collect_rows(grades_df.select("density", "sulphur", "family")))
    scaled_features = (rows[:, :2] - rows[:, :2].mean(axis=0)) / rows[:, :2].std(axis=0)
    clusters = [
        scaled_features[rows[:, 2] == cluster_id] for cluster_id in (1, 2, 3, 4)
    ]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.1 * (scaled_features**2).sum()


def test_topic_model_recovers_synthetic_topics(spark):
    topics = [
        "tax levy rebate budget",
        "pump litre station queue",
        "rail barge tank terminal",
    ]
    choices = random.Random(8).choices
    texts = [
        (n, " ".join(choices(topics[n % 3].split() + ["the"], k=30)))
        for n in range(150)
    ]
    edge_case_texts = [(-1, None), (-2, ""), (-3, "unique")]
    df = spark.createDataFrame(texts + edge_case_texts, "n int, text string")
    distributions = group_by(
        compute_topic_distributions(df, "text", 3).collect(), lambda row: row.n
    )
    assert [row.share for row in distributions.pop(-2)] == pytest.approx([1 / 3] * 3)
    assert sum(row.share for row in distributions.pop(-3)) == pytest.approx(1)
    assert distributions.keys() == dict(texts).keys()
    for n, distribution in distributions.items():
        dominant_topic = max(distribution, key=lambda row: row.share)
        assert sum(row.share for row in distribution) == pytest.approx(1)
        assert dominant_topic.share > 0.8 and set(dominant_topic.top_terms[:4]) == set(
            topics[n % 3].split()
        )


def test_topic_model_keeps_all_documents_with_large_vocabulary(spark):
    texts = [" ".join(f"w{n % 50}x{m}" for m in range(500)) for n in range(150)]
    texts += ["pipeline spill river"] * 2
    df = spark.createDataFrame(enumerate(texts), "n int, text string")
    totals_df = (
        compute_topic_distributions(df, "text", 2).groupBy("n").agg(F.sum("share"))
    )
    assert_same_rows(totals_df, [(n, 1.0) for n in range(152)])


def test_each_letter_with_comments_has_full_topic_distribution(spark, sample_dir):
    distributions = group_by(
        comments.comment_topics(spark, sample_dir).collect(), lambda row: row.fetch_id
    )
    assert distributions.keys() == {
        row[0] for row in documents.comment_sections(sample_dir)
    }
    for distribution in distributions.values():
        assert sorted(row.topic for row in distribution) == list(
            range(1, comments.NUM_TOPICS + 1)
        )
        assert sum(row.share for row in distribution) == pytest.approx(1)


def test_text_extraction_succeeds_for_pdfs_and_fails_for_other_files(spark, sample_dir):
    files = documents.latest_by_file_name(
        read_successful_fetches(sample_dir, "filings", kind="quarterly")
    )
    rows = filings.pdf_text_extract(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(files)
    for row in rows:
        body = files[row[:2]].body
        assert (
            (row.outcome == "extracted")
            == body.startswith(b"%PDF")
            == (row.error is None)
        )
        lines = (row.document_text or "").splitlines()
        assert len(lines) == body.count(b") Tj") and all(
            f"({line})".encode() in body for line in lines
        )
