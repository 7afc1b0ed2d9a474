"""Null-safe equi-joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.columns import to_sql_column_list, quoted
from gleanery.operators.rows import require_columns


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join null-safely on the shared `keys`, keeping the left side's key columns.

    Put the large side on the left. Spark broadcasts the right side if its runtime size allows,
    and otherwise splits the left side's skewed partitions. Skew join optimisation requires both
    sides to come directly from a shuffle, which is not the case when one was just aggregated by
    the same keys. Adding a hash of the keys to the join condition forces those shuffles and
    provides a cheap leading sort key.
    """
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    right_keys = ", ".join(
        f"CAST({alias} AS {left.schema[key].dataType.simpleString()})"
        for key, alias in aliases.items()
    )
    conditions = [
        f"xxhash64({to_sql_column_list(keys)}) = xxhash64({right_keys})",
        *(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()),
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, raising an error if any column is missing."""
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns)).distinct()


def find_unmatched(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in `other`, preserving duplicates."""
    return join_on(df, distinct_values(other, keys), keys, "left_anti")


def flag_matched(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's keys exist in `other`."""
    other_keys = distinct_values(other, keys).withColumn(flag_col, F.lit(True))
    return join_on(df, other_keys, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
