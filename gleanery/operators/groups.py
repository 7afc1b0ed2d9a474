"""Detect and separate groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on
from gleanery.workspace import get_max_group_rows, materialize


def find_oversized_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the keys of groups that exceed the per-task row limit."""
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
    return group_sizes.filter(
        F.col("_size") > get_max_group_rows(df.sparkSession)
    ).drop("_size")


def split_by_size(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none).

    Iterative algorithms use this to process the many small groups in one stage, and to pay for a
    shuffle per iteration only on the few that need the whole cluster.
    """
    df = materialize(df)
    oversized_keys = find_oversized_groups(df, group_cols)
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = materialize(oversized_keys)
    small_groups = join_on(df, oversized_keys, group_cols, "left_anti")
    return small_groups, materialize(
        join_on(df, oversized_keys, group_cols, "left_semi")
    )
