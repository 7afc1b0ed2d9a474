"""Number parsing. Missing values are always null, never NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column
from gleanery.functions.strings import trim

# Stricter than a cast, which also accepts `1d`, `NaN` and `inf`.
NUMBER = r"(?U)^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
# Fast path for the common case, which needs no trimming and cannot overflow.
PLAIN_NUMBER = r"^-?+[0-9]{1,18}+(?:\.[0-9]++)?+\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def to_number(text: ColumnOrName) -> Column:
    """Parse a number such as `+.25`, `7.` or `1e3` as a double, or return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")).when(
        text.rlike(NUMBER), finite_or_null(trim(text).try_cast("double"))
    )


def remove_commas(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","))


def parse_formatted_number(text: ColumnOrName) -> Column:
    """Parse a number that uses commas as thousands separators."""
    return to_number(remove_commas(text))
