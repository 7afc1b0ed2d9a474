"""Clean and unpivot wide reports with dynamic headers.

Headers vary between reports, so no single wide schema fits them all. Instead, each report is one
row with a `header` array and a `rows` array of arrays, each of which may be shorter than the
header. Every transformation works within that row, so any number of reports of any shape can be
cleaned in one stage without a shuffle. Other columns pass through, which tags each cell with its
source request.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.columns import string_array_literal
from gleanery.operators.rows import compute_once, explode_numbered


def split_header(
    reports: DataFrame, at: int | Column = 0, depth: int | Column = 1
) -> DataFrame:
    """Split `grid` into a `header`, padded to the widest row, and the data `rows` below it.

    Rows before index `at` are skipped as preamble. The header spans `depth` rows, and the first of
    them supplies the column names.
    """
    grid, at = F.col("grid"), F.lit(at)
    width = F.array_max(F.transform(grid, lambda row: F.size(row)))
    header = F.coalesce(F.get(grid, at), F.array())
    padding = F.array_repeat(F.lit(None).cast("string"), width - F.size(header))
    rows = F.slice(grid, at + depth + 1, F.array_size(grid))
    return compute_once(reports, header=F.concat(header, padding), rows=rows).drop(
        "grid"
    )


def column_number(name: str | Column) -> Column:
    """Return the zero-based index of the first column with header `name`, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def has_columns(names: Iterable[str]) -> Column:
    """Check whether the header contains all of `names`; false if the header is null."""
    has_all = F.array_size(F.array_except(string_array_literal(names), "header")) == 0
    return F.coalesce(has_all, F.lit(False))


def disambiguate_headers(header: Column) -> Column:
    """Append the column index, as in `Price #3`, to blank, repeated or already suffixed headers."""

    def disambiguate(name: Column, index: Column) -> Column:
        is_unambiguous = (F.array_position(header, name) == index + 1) & ~name.rlike(
            r"#[0-9]+\z"
        )
        suffixed = F.concat_ws(" ", name, F.concat(F.lit("#"), index))
        return F.when(is_unambiguous, name).otherwise(suffixed)

    return F.transform(header, disambiguate)


def _filter_rows(
    reports: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    return reports.withColumn("rows", F.filter("rows", predicate))


def _filter_columns(
    reports: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Keep the first (row label) column and any column matching `predicate(header, index)`."""
    keep_mask = F.transform(
        "header", lambda name, index: (index == 0) | predicate(name, index)
    )

    def apply_mask(cells: Column) -> Column:
        return F.filter(cells, lambda _, index: F.get("_kept", index))

    with_mask = compute_once(reports, _kept=keep_mask)
    filtered_cols = {
        "header": apply_mask(F.col("header")),
        "rows": F.transform("rows", apply_mask),
    }
    return with_mask.withColumns(filtered_cols).drop("_kept")


def drop_marker_rows(
    reports: DataFrame, is_marker: Callable[[Column], Column]
) -> DataFrame:
    """Drop footnotes, section titles and totals by label; keep rows where `is_marker` is null."""
    return _filter_rows(reports, lambda row: ~is_marker(F.get(row, 0)).eqNullSafe(True))


def drop_repeated_headers(reports: DataFrame) -> DataFrame:
    """Drop rows whose label matches the header's, since long reports repeat it on every page."""
    return drop_marker_rows(reports, lambda label: label == F.get("header", 0))


def drop_blank_rows(reports: DataFrame, where: bool | Column = True) -> DataFrame:
    """Drop all-null rows from the reports matching `where`."""
    return _filter_rows(reports, lambda row: ~F.lit(where) | F.exists(row, F.isnotnull))


def drop_columns(reports: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop any value columns whose header is in `names`."""
    return _filter_columns(
        reports, lambda name, _: name.isNull() | ~name.isin(list(names))
    )


def drop_empty_columns(reports: DataFrame, where: bool | Column = True) -> DataFrame:
    """Drop all-null value columns from the reports matching `where`."""

    def should_keep(_: Column, index: Column) -> Column:
        return ~F.lit(where) | F.exists(
            "rows", lambda row: F.get(row, index).isNotNull()
        )

    return _filter_columns(reports, should_keep)


def explode_rows(reports: DataFrame) -> DataFrame:
    """Explode reports to one row per data row, with a zero-based `row_no` and its `cells`."""
    return explode_numbered(reports, "rows", "row_no", "cells").drop("rows")


def select_by_header(reports: DataFrame, **headers: str) -> DataFrame:
    """Apply `explode_rows` and add a column per `alias=header` keyword, null if it is absent."""
    positions = F.transform(string_array_literal(headers.values()), column_number)
    exploded = explode_rows(compute_once(reports, _positions=positions))
    selected_cols = {
        name: F.expr(f"get(cells, _positions[{i}])") for i, name in enumerate(headers)
    }
    return exploded.withColumns(selected_cols).drop("_positions")


def explode_cells(reports: DataFrame) -> DataFrame:
    """Explode reports to one row per cell, including empty cells.

    Each row has `row_no`, `col_no`, `header`, `row_key` and `cell_text`.
    """
    cells = explode_numbered(explode_rows(reports), "header", "col_no", "_name")
    cell_cols = {
        "header": F.col("_name"),
        "row_key": F.get("cells", 0),
        "cell_text": F.get("cells", "col_no"),
    }
    return cells.withColumns(cell_cols).drop("_name", "cells")


def unpivot(reports: DataFrame, complete_only: bool | Column = False) -> DataFrame:
    """Return one row per value cell. With `complete_only`, cell and row label must be non-null."""
    is_complete = F.col("cell_text").isNotNull() & F.col("row_key").isNotNull()
    cells = explode_cells(reports).filter(F.col("col_no") > 0)
    return cells.filter(~F.lit(complete_only) | is_complete)
