"""String helpers for cleaning and splitting labels."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName, as_column


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only strips spaces."""
    return F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def trim_to_null(text: ColumnOrName) -> Column:
    return F.nullif(trim(text), F.lit(""))


def squeeze(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to one space and trim. Empty strings become null."""
    return trim_to_null(F.regexp_replace(text, r"(?U)\s+", " "))


def decode_text(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(content).cast("string"))


def strip_symbols(text: ColumnOrName, symbols: str = "$*") -> Column:
    """Remove currency signs and footnote marks, then trim. Empty strings become null."""
    return trim_to_null(F.translate(text, symbols, ""))


def add_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Append `suffix`, preserving nulls."""
    return F.concat(text, F.lit(suffix))


def between_delimiters(text: ColumnOrName, left: str, right: str) -> Column:
    """Extract the substring between the first `left` and the first `right` character.

    Return '' if either delimiter is missing, if they are out of order, or if `text` is null.
    """
    left, right = re.escape(left), re.escape(right)
    extracted = F.regexp_extract(
        text, f"^[^{left}{right}]*{left}([^{right}]*){right}", 1
    )
    return F.coalesce(extracted, F.lit(""))


def split_measure_unit(header: ColumnOrName) -> tuple[Column, Column]:
    """Split `Coking (Mb/d)` into `Coking` and `Mb/d`; both are null without such brackets."""
    has_unit = as_column(header).rlike(r"^[^()]*\([^)]*\)")
    measure = trim(F.substring_index(header, "(", 1))
    unit = trim(between_delimiters(header, "(", ")"))
    return F.when(has_unit, measure), F.when(has_unit, unit)


def unit_from_header(header: ColumnOrName, caption: str = "Units:") -> Column:
    """Extract the unit from a table's corner cell, e.g. `Mb/d` from `Units: Mb/d`."""
    return trim(F.replace(header, F.lit(caption)))


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name.

    Any null value makes the result null, so the string "null" is never interpolated into a URL.
    """
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return F.concat(*parts)
