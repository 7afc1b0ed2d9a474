"""Window functions that scale to groups too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.functions.columns import ColumnOrName
from gleanery.operators.groups import find_oversized_groups
from gleanery.operators.joins import join_on
from gleanery.workspace import materialize

BLOCK_COL = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, in ascending order of columns that are unique within each group.

    If any group is oversized, all rows are range-partitioned into evenly sized blocks. Window
    functions then run within each block, and carry-over values from the group's neighbouring
    blocks are joined back. Only groups that span a block boundary have a carry-over value, so the
    carry table has at most one row per block.
    """

    table: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Materialize `df` and range-partition it into blocks if any group is oversized."""
        df = materialize(df)
        if find_oversized_groups(df, group_cols).isEmpty():
            return cls(df, group_cols, order_cols, is_split=False)
        blocks = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            BLOCK_COL, F.spark_partition_id()
        )
        # Range boundaries are sampled, so materialize the blocks to keep their assignment stable.
        return cls(materialize(blocks), group_cols, order_cols, is_split=True)

    def rows(self) -> DataFrame:
        return self.table.drop(BLOCK_COL)

    def with_total_before(
        self, output_col: str, value: ColumnOrName
    ) -> "OrderedGroups":
        """Add the running total of `value` over the group's preceding rows; 0 in its first row."""

        def preceding_rows(window: WindowSpec) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, -1)

        df = self.table.withColumn(
            output_col, F.zeroifnull(F.sum(value).over(preceding_rows(self._within())))
        )
        if self.is_split:
            carry = F.sum("_summary").over(preceding_rows(self._across()))
            df = self._with_carry(df, F.sum(value), carry)
            df = df.withColumn(
                output_col, F.col(output_col) + F.zeroifnull("_carry")
            ).drop("_carry")
        return replace(self, table=df)

    def with_previous(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add the previous row's `columns` as a struct; null in a group's first row."""
        return self._with_neighbour(output_col, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, output_col: str, *columns: str) -> "OrderedGroups":
        """Add the next row's `columns` as a struct; null in a group's last row."""
        return self._with_neighbour(output_col, F.struct(*columns), F.lead, F.min_by)

    def with_versions(self, value_col: str, *extra_cols: str) -> "OrderedGroups":
        """Number each run of consecutive rows with the same `value_col` as `version_no`, from 1.

        Also adds `is_change`, true in the first row of a run, and `previous`, a struct of the
        previous row's `value_col` and `extra_cols`.
        """
        lagged = self.with_previous("previous", value_col, *extra_cols)
        previous = F.col("previous")
        is_change = previous.isNull() | ~previous[value_col].eqNullSafe(
            F.col(value_col)
        )
        change_flag = F.col("is_change").cast("int")
        flagged = replace(self, table=lagged.table.withColumn("is_change", is_change))
        with_change_count = flagged.with_total_before("version_no", change_flag).table
        version_no = (F.col("version_no") + change_flag).cast("int")
        return replace(
            self, table=with_change_count.withColumn("version_no", version_no)
        )

    def _with_neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> "OrderedGroups":
        df = self.table.withColumn(output_col, offset_fn(value).over(self._within()))
        if self.is_split:
            boundary_value = boundary_agg(value, F.struct(*self.order))
            df = self._with_carry(
                df, boundary_value, offset_fn("_summary").over(self._across())
            )
            df = df.withColumn(output_col, F.coalesce(output_col, "_carry")).drop(
                "_carry"
            )
        return replace(self, table=df)

    def _within(self) -> WindowSpec:
        partition_cols = [*self.group, BLOCK_COL] if self.is_split else self.group
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(BLOCK_COL)

    def _with_carry(self, df: DataFrame, block_agg: Column, carry: Column) -> DataFrame:
        """Add `_carry`, a window function over the group's per-block `_summary` aggregates."""
        keys = [*self.group, BLOCK_COL]
        block_summaries = self.table.groupBy(*keys).agg(block_agg.alias("_summary"))
        carry_df = block_summaries.select(*keys, carry.alias("_carry")).filter(
            "_carry IS NOT NULL"
        )
        return join_on(df, F.broadcast(carry_df), keys, "left")


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count the rows equal to (`n_equal`) and below (`n_lower`) each distinct value in a group.

    `n_rows` is the group size. Rows are aggregated by value before sorting.
    """
    value_counts = df.groupBy(*group_cols, *value_cols).agg(
        F.count("*").alias("n_equal")
    )
    ordered = OrderedGroups.of(value_counts, group_cols, value_cols)
    group_sizes = (
        ordered.rows().groupBy(*group_cols).agg(F.sum("n_equal").alias("n_rows"))
    )
    return join_on(
        ordered.with_total_before("n_lower", "n_equal").rows(), group_sizes, group_cols
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact `median` over its `n_rows` non-null values.

    For an even count, this is the mean of the two middle values. Avoids Spark's built-in `median`,
    which holds all of a group's distinct values in one task's memory.
    """
    ranks = compute_value_ranks(
        df.filter(F.col(value_col).isNotNull()), group_cols, [value_col]
    )
    middle_values = ranks.filter(
        "2 * n_lower <= n_rows AND 2 * (n_lower + n_equal) >= n_rows"
    )
    median = (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    return middle_values.groupBy(*group_cols).agg(
        median, F.max("n_rows").alias("n_rows")
    )
