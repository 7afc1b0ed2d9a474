"""Date parsing with explicit formats. Formats are never inferred and invalid dates are rejected."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column
from gleanery.functions.strings import between_delimiters, render_template, trim

ISO_DATE = "yyyy-MM-dd"
US_DATE = "M/d/yyyy"

# Regex for each date format field. Spark's own parser accepts extra digits and ignores case.
FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def _format_to_regex(fmt: str) -> str:
    parts = re.findall("|".join(FIELD_PATTERNS) + "|.", fmt)
    return "".join(FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)


def _parse(text: Column, fmt: str) -> Column:
    parsed = text.try_cast("date") if fmt == ISO_DATE else F.try_to_date(text, fmt)
    return F.when(text.rlike(rf"^{_format_to_regex(fmt)}\z"), parsed)


def to_date(text: ColumnOrName, *formats: str, strict: bool = False) -> Column:
    """Parse `text` with the first matching format, by default M/D/YYYY or YYYY-MM-DD.

    Unparseable values become null, or raise an error if `strict` is set.
    """
    text = as_column(text)
    attempts = [_parse(text, fmt) for fmt in formats or (US_DATE, ISO_DATE)]
    if strict:
        parse_error = F.raise_error(render_template("not a date: {text}", text=text))
        attempts.append(F.when(text.isNotNull(), parse_error))
    return F.coalesce(*attempts)


def parse_leading_date(text: ColumnOrName, fmt: str) -> Column:
    """Parse the date at the start of `text`, ignoring any trailing characters."""
    return to_date(F.regexp_extract(text, f"^{_format_to_regex(fmt)}", 0), fmt)


def parse_wall_clock_time(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DD or YYYY-MM-DDThh:mm:ssZ as `timestamp_ntz`, with no time zone conversion."""
    regex = rf"^{_format_to_regex(ISO_DATE)}(?:T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z)?\z"
    return F.when(
        as_column(text).rlike(regex),
        F.btrim(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )


def date_from_header(month_day: ColumnOrName, year: ColumnOrName) -> Column:
    """Build a date from an `M/D` column header and the report year."""
    return to_date(render_template("{day}/{year}", day=month_day, year=year), US_DATE)


def month_from_header(month_day: ColumnOrName, year: ColumnOrName) -> Column:
    """Return the first day of the month in an `M/D` header. The day part is not validated."""
    month = F.substring_index(month_day, "/", 1)
    return to_date(render_template("{month}/1/{year}", month=month, year=year), US_DATE)


def month_from_label(label: ColumnOrName) -> Column:
    """Parse a label such as `Mar-2019` into the first day of that month."""
    return to_date(label, "MMM-yyyy")


def to_form_value(day: ColumnOrName) -> Column:
    """Format a date for search forms, e.g. 1 March 2019 as `01/03/2019 12:00:00 AM`."""
    return F.date_format(day, "dd/MM/yyyy' 12:00:00 AM'")


def from_form_value(value: ColumnOrName) -> Column:
    """Parse a date in the format produced by `to_form_value`, ignoring the time."""
    return parse_leading_date(value, "dd/MM/yyyy")


def parse_trade_label(label: ColumnOrName) -> tuple[Column, Column]:
    """Split `Friday, 08 Mar 2019 (Final)` into its date and its settlement status."""
    trade_date = to_date(trim(between_delimiters(label, ",", "(")), "d MMM yyyy")
    return trade_date, between_delimiters(label, "(", ")")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))
