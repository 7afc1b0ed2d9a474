"""Daily time series. With one row per key and day, the date range bounds each window partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions import calendars


def forward_fill_daily(
    df: DataFrame, keys: Sequence[str], date_col: str, output_col: str
) -> DataFrame:
    """Forward-fill each row daily until the key's next row, adding the date as `output_col`."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans = df.withColumn("_last", F.coalesce(F.date_sub(next_date, 1), date_col))
    return spans.withColumn(
        output_col, F.explode(calendars.days(date_col, "_last"))
    ).drop("_last")


def densify(
    df: DataFrame, keys: Sequence[str], date_col: str, start: date, end: date
) -> DataFrame:
    """Return one row per key and day from `start` to `end`, with null measures on added days.

    Keys with no rows in the range are dropped. Each row is exploded over the gap that follows it,
    so only the sparse input is shuffled, never the dense result.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    bounds = {
        "_first": F.when(F.lag(date_col).over(window).isNull(), start).otherwise(
            F.col(date_col)
        ),
        "_last": F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), F.lit(end)),
    }
    spans = df.filter(F.col(date_col).between(start, end)).withColumns(bounds)
    dense = spans.withColumn("_day", F.explode(calendars.days("_first", "_last")))
    is_observed = F.col("_day") == F.col(date_col)
    measures = {
        name: F.when(is_observed, F.col(name))
        for name in df.columns
        if name not in keys
    }
    return dense.withColumns({**measures, date_col: F.col("_day")}).select(*df.columns)


def find_weekday_gaps(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Find ranges of missing weekdays (Monday to Friday) between each key's consecutive rows.

    Each gap has `gap_start`, `gap_end`, `n_days` and the values before and after it.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    candidate_gaps = df.select(
        *keys,
        calendars.next_weekday(F.lag(date_col).over(window)).alias("gap_start"),
        calendars.previous_weekday(date_col).alias("gap_end"),
        F.lag(value_col).over(window).alias(f"{value_col}_before"),
        F.col(value_col).alias(f"{value_col}_after"),
    )
    n_days = (
        calendars.weekday_ordinal("gap_end")
        - calendars.weekday_ordinal("gap_start")
        + 1
    )
    return candidate_gaps.filter("gap_start <= gap_end").select(
        *keys,
        "gap_start",
        "gap_end",
        n_days.alias("n_days"),
        f"{value_col}_before",
        f"{value_col}_after",
    )
