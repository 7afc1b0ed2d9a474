"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_column_list(names: Iterable[str]) -> str:
    """Format a quoted SQL column list, which Spark parses in one call regardless of length."""
    return ", ".join(map(quoted, names))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, avoiding the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, no matter how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def lookup(key: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Look up `key` in a small static mapping, returning `default` for missing or null keys."""
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))
