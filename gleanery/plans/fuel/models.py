"""Pass-through and nowcast models relating weekly pre-tax retail prices to wholesale prices."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.operators.regression import fit_lines, fit_least_squares
from gleanery.plans.fuel.analysis import pivot_price_types
from gleanery.plans.fuel.prices import MARKET_KEY, RETAIL, WEEKLY, read_history
from gleanery.plans.runs import JobOutputs
from gleanery.stores import RunLog, Store
from gleanery.workspace import materialize

MAX_PLAUSIBLE_PRICE = 400
MIN_POINTS = 8
TRAINING_END = date(2019, 3, 1)
MARGIN_WINDOW_DAYS = 182
FEATURES = ("drift", "wholesale_change", "margin_gap")
NOWCAST_MODEL_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def _is_plausible(price_col: str) -> Column:
    return (F.col(price_col) > 0) & (F.col(price_col) < MAX_PLAUSIBLE_PRICE)


def get_weekly_price_pairs(history: DataFrame) -> DataFrame:
    """Return the weeks in which a market has both a `wholesale` and a `retail_ex_tax` price."""
    weekly = history.filter(
        (F.col("frequency") == WEEKLY) & (F.col("report") != RETAIL)
    )
    return (
        pivot_price_types(weekly)
        .select(*MARKET_KEY, "price_date", "wholesale", "retail_ex_tax")
        .dropna()
    )


def fit_passthrough(price_pairs: DataFrame) -> DataFrame:
    """Fit a linear regression of pre-tax on wholesale price per market, ignoring invalid prices."""
    valid_pairs = price_pairs.filter(
        _is_plausible("wholesale") & _is_plausible("retail_ex_tax")
    )
    coefficients = fit_lines(valid_pairs, MARKET_KEY, x="wholesale", y="retail_ex_tax")
    return coefficients.filter(F.col("n_points") >= MIN_POINTS)


def build_nowcast_features(price_pairs: DataFrame) -> DataFrame:
    """Build nowcast features for each week that has an observation exactly one week earlier.

    Features use only data available before the week's retail price is reported. `baseline` is this
    week's wholesale price plus the last margin. The features let a model correct it for partial
    pass-through of wholesale changes and mean reversion of margins. Implausible values are
    forward-filled from the last plausible value.
    """
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("day")
    preceding_window = market_window.rowsBetween(Window.unboundedPreceding, -1)
    cost = F.when(_is_plausible("wholesale"), F.col("wholesale"))
    margin = F.when(_is_plausible("retail_ex_tax"), F.col("retail_ex_tax") - cost)
    with_margins = price_pairs.withColumns(
        {"day": F.unix_date("price_date"), "cost": cost, "margin": margin}
    )
    with_lags = with_margins.select(
        "*",
        F.max("retail_ex_tax")
        .over(market_window.rangeBetween(-7, -7))
        .alias("previous"),
        F.last("cost", ignorenulls=True).over(preceding_window).alias("last_cost"),
        F.last("margin", ignorenulls=True).over(preceding_window).alias("last_margin"),
        F.avg("margin")
        .over(market_window.rangeBetween(-MARGIN_WINDOW_DAYS, -1))
        .alias("usual_margin"),
    )
    return with_lags.filter("previous IS NOT NULL").selectExpr(
        *MARKET_KEY,
        "price_date",
        "retail_ex_tax AS actual",
        "previous",
        "coalesce(cost, last_cost) + last_margin AS baseline",
        "1D AS drift",
        "zeroifnull(cost - last_cost) AS wholesale_change",
        "zeroifnull(usual_margin - last_margin) AS margin_gap",
    )


def train_nowcast(samples: DataFrame, model_store: Store) -> None:
    """Fit the baseline residuals across all markets and save the weights as a one-row table."""
    training_data = samples.filter(_is_plausible("actual")).selectExpr(
        "*", "actual - baseline AS surprise"
    )
    weights = fit_least_squares(training_data, FEATURES, "surprise")
    weight_cols = [F.lit(weight).alias(name) for name, weight in zip(FEATURES, weights)]
    model_store.replace(
        samples.sparkSession.range(1, numPartitions=1).select(*weight_cols)
    )


def score_nowcast(samples: DataFrame, model_store: Store, log: RunLog) -> DataFrame:
    """Score samples with the saved model and log its median absolute error vs. a naive forecast."""
    weights = model_store.read().first()
    estimate = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.col("baseline")
    )
    predicted = F.coalesce(estimate, "previous").alias("predicted")
    scored = samples.select(*MARKET_KEY, "price_date", "actual", "previous", predicted)
    error_metrics = scored.selectExpr(
        "percentile_approx(abs(predicted - actual), 0.5) AS model_median_error",
        "percentile_approx(abs(previous - actual), 0.5) AS previous_price_median_error",
    )
    log.record("nowcast", **error_metrics.first().asDict())
    return scored


def fuel_passthrough_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write the wholesale-to-retail pass-through coefficients for each market."""
    coefficients = fit_passthrough(
        get_weekly_price_pairs(read_history(spark, data_dir))
    )
    return JobOutputs(spark, out_dir).publish("passthrough_coefficients", coefficients)


def fuel_price_nowcast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train a pre-tax retail price nowcast on weeks before `training_end` and score the rest."""
    outputs = JobOutputs(spark, out_dir)
    samples = materialize(
        build_nowcast_features(get_weekly_price_pairs(read_history(spark, data_dir)))
    )
    model_store = outputs.parquet("nowcast_model", NOWCAST_MODEL_SCHEMA)
    train_nowcast(samples.filter(F.col("price_date") < training_end), model_store)
    return score_nowcast(
        samples.filter(F.col("price_date") >= training_end), model_store, outputs.log
    )
