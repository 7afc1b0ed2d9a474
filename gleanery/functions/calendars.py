"""Array expressions for years, quarters and days. Explode them per key to avoid a join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column

SATURDAY = 5
REFERENCE_MONDAY = date(1970, 1, 5)


def _ascending_sequence(
    start: ColumnOrName, end: ColumnOrName, step: Column | None = None
) -> Column:
    # Without this guard, `sequence` counts down or fails when start > end.
    start, end = as_column(start), as_column(end)
    return F.when(start <= end, F.sequence(start, end, step)).otherwise(F.array())


def year_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the years from `start` to `end`, inclusive."""
    return _ascending_sequence(start, end)


def days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from `start` to `end`, inclusive."""
    return _ascending_sequence(start, end)


def quarter_start_dates(start_date: date, run_date: date) -> Column:
    """Return the start of each quarter that overlaps `start_date` to `run_date`, latest first."""
    start, end = (F.trunc(F.lit(day), "quarter") for day in (start_date, run_date))
    return F.reverse(_ascending_sequence(start, end, F.expr("INTERVAL 3 MONTHS")))


def is_business_day(day: ColumnOrName, holidays: Sequence[date] = ()) -> Column:
    """Return whether `day` is a weekday (Monday to Friday) and not a holiday."""
    return (F.weekday(day) < SATURDAY) & ~as_column(day).isin(list(holidays))


def business_days(
    start_date: date, run_date: date, holidays: Sequence[date] = ()
) -> Column:
    """Return the weekdays from `start_date` to the day before `run_date`, excluding `holidays`."""
    calendar_days = days(F.lit(start_date), F.date_sub(F.lit(run_date), 1))
    return F.filter(calendar_days, lambda day: is_business_day(day, holidays))


def next_weekday(day: ColumnOrName) -> Column:
    """Return the first weekday (Monday to Friday) after `day`."""
    return F.date_add(day, F.get(F.lit([1, 1, 1, 1, 3, 2, 1]), F.weekday(day)))


def previous_weekday(day: ColumnOrName) -> Column:
    """Return the last weekday (Monday to Friday) before `day`."""
    return F.date_sub(day, F.get(F.lit([3, 1, 1, 1, 1, 1, 2]), F.weekday(day)))


def weekday_ordinal(day: ColumnOrName) -> Column:
    """Number weekdays consecutively, so that subtracting two ordinals gives a weekday count."""
    weeks = F.floor(F.datediff(day, F.lit(REFERENCE_MONDAY)) / 7)
    return (weeks * 5 + F.weekday(day)).cast("int")
