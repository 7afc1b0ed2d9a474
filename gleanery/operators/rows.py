"""Common DataFrame helpers for deduplicating, filtering, exploding, unioning and casting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from gleanery.functions.columns import ColumnOrName, to_sql_column_list, quoted
from gleanery.functions.numbers import finite_or_null


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values (nulls lowest).

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_columns = to_sql_column_list(
        name for name in rows.columns if name not in keys
    )
    latest_row = F.expr(
        f"max_by(struct({value_columns}), struct({to_sql_column_list(order_by)})) AS _winner"
    )
    select_exprs = [
        quoted(n) if n in keys else f"_winner.{quoted(n)}" for n in rows.columns
    ]
    return rows.groupBy(*keys).agg(latest_row).selectExpr(*select_exprs)


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, evaluating each only once per row.

    With `withColumns`, the optimizer inlines the expression into every filter that references the
    column. Passing the values through a generator blocks that predicate pushdown.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def explode_numbered(
    rows: DataFrame,
    array: ColumnOrName,
    position_col: str,
    element_col: str,
    start: int = 0,
) -> DataFrame:
    """Explode `array` into one row per element, adding columns for the position and element."""
    # For an inner explode, Spark would evaluate the array a second time to filter out empty ones.
    exploded = rows.select(
        "*", F.posexplode_outer(array).alias(position_col, element_col)
    )
    exploded = exploded.filter(f"{quoted(position_col)} IS NOT NULL")
    return (
        exploded.withColumn(position_col, F.col(position_col) + start)
        if start
        else exploded
    )


def expand_parameter_grid(rows: DataFrame, **param_grid: Sequence) -> DataFrame:
    """Expand each row over the Cartesian product of small, fixed lists of request parameters."""
    for name, values in param_grid.items():
        rows = rows.withColumn(name, F.explode(F.lit(list(values))))
    return rows


def where_equal(rows: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep the rows that match every column value in `filters`; null never matches."""
    for name, value in filters.items():
        rows = rows.filter(F.col(name) == value)
    return rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each one's name in a leading `source` column."""
    return union_by_name(
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing from `rows`."""
    available = rows.columns
    if missing := [name for name in required if name not in available]:
        raise ValueError(
            f"no source for the columns {missing}; the rows have {available}"
        )


def align_types(
    rows: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Cast the columns in `schema` to their declared types; other columns pass through.

    Missing columns raise an error. Failed casts also raise, or yield null if `lenient` is set.
    NaN and infinities are normalised to null so that missing values compare consistently.
    """
    require_columns(rows, schema.names)
    casts, input_schema = {}, rows.schema
    for field in schema:
        is_floating = isinstance(field.dataType, (DoubleType, FloatType))
        if is_floating or input_schema[field.name].dataType != field.dataType:
            column = F.col(quoted(field.name))
            column = (
                column.try_cast(field.dataType)
                if lenient
                else column.cast(field.dataType)
            )
            casts[field.name] = finite_or_null(column) if is_floating else column
    return rows.withColumns(casts) if casts else rows
