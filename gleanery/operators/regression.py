"""Least-squares regression computed from aggregates, so no task holds the data in memory."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> list[float]:
    """Fit one coefficient per feature in a single pass, ignoring rows with missing values.

    Coefficients that the data does not determine, for example on empty input, are 0.
    """
    columns = [*features, target]
    product_exprs = [f"zeroifnull(sum({a} * {b}))" for a in features for b in columns]
    sums = np.array(
        df.dropna(subset=columns).selectExpr(*product_exprs).first(), dtype=float
    )
    normal_equations = sums.reshape(len(features), len(columns))
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0].tolist()


def fit_lines(points: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a linear regression per key, returning `n_points`, `slope`, `intercept` and `rmse`.

    Keys with fewer than two distinct `x` values are dropped. Residuals are computed in a second
    pass, because deriving them from sums loses precision when the fit is close.
    """
    fits = points.groupBy(*keys).agg(
        F.regr_count(y, x).alias("n_points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        (F.min(x) < F.max(x)).alias("varies"),
    )
    residual = F.col(y) - F.col("intercept") - F.col("slope") * F.col(x)
    return (
        join_on(points, fits.filter("varies"), keys)
        .groupBy(*keys, "n_points", "slope", "intercept")
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    )
