"""Correlation matrices of daily time series, computed in tiles.

A self-join on date would produce one row per pair per day. Instead, each group's series are
partitioned into blocks of bounded size. Each pair of blocks that overlap in time goes to one task,
which computes that tile of the matrix with a few matrix multiplications. Only the requested
coefficients are emitted as rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gleanery.operators.graphs import min_reachable_nodes
from gleanery.operators.joins import join_on
from gleanery.operators.ordered import OrderedGroups
from gleanery.workspace import materialize

SERIES_PER_BLOCK = 256
# A variance this small relative to its sum of squares has lost too much precision to cancellation.
CANCELLATION_THRESHOLD = 1e-4
TIE_DECIMALS = 9
FIGURES = "n_days bigint, correlation double"


def _two_pass_correlation(a: np.ndarray, b: np.ndarray) -> float:
    """Correlate two series over their overlapping days; NaN if either is constant on those days."""
    overlap = ~np.isnan(a) & ~np.isnan(b)
    a, b = a[overlap], b[overlap]
    return np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]


def correlate_rows(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson correlation for each left/right row pair.

    NaN in the input marks a missing value.
    """
    mask_a, mask_b = ((~np.isnan(side)).astype(float) for side in (left, right))
    with np.errstate(all="ignore"):
        a, b = (
            np.nan_to_num(s - np.nanmean(s, axis=1, keepdims=True))
            for s in (left, right)
        )
        n_days = mask_a @ mask_b.T
        sum_a, sum_b = a @ mask_b.T, mask_a @ b.T
        sum_sq_a = (a * a) @ mask_b.T
        sum_sq_b = mask_a @ (b * b).T
        sq_dev_a = sum_sq_a - sum_a**2 / n_days
        sq_dev_b = sum_sq_b - sum_b**2 / n_days
        corr = (a @ b.T - sum_a * sum_b / n_days) / np.sqrt(sq_dev_a * sq_dev_b)
        is_stable = (sq_dev_a > CANCELLATION_THRESHOLD * sum_sq_a) & (
            sq_dev_b > CANCELLATION_THRESHOLD * sum_sq_b
        )
        for i, j in np.argwhere((n_days >= min_days) & ~is_stable):
            corr[i, j] = _two_pass_correlation(left[i], right[j])
    return n_days.astype(np.int64), np.clip(corr, -1.0, 1.0)


def _to_series_matrix(points: pa.ChunkedArray) -> np.ndarray:
    """Pivot points to a matrix with one row per series and one column per observed day."""
    points = points.combine_chunks()
    flat = points.flatten()
    days, day_indices = np.unique(flat.field("day").to_numpy(), return_inverse=True)
    matrix = np.full((len(points), len(days)), np.nan)
    matrix[pc.list_parent_indices(points).to_numpy(), day_indices] = flat.field(
        "value"
    ).to_numpy()
    return matrix


class CorrelationTile(NamedTuple):
    """A tile's pairs with enough overlapping days; `a` and `b` index into the sorted `names`."""

    names: pa.Array
    a: np.ndarray
    b: np.ndarray
    days: np.ndarray
    correlation: np.ndarray


@dataclass(frozen=True)
class Correlations:
    """Pairwise correlations between the series in each group, over their overlapping days.

    `rows` has one row per series and day. Pairs with fewer than `min_days` overlapping days are
    omitted. The correlation is null if either series is constant on those days.
    """

    rows: DataFrame
    group: Sequence[str]
    series: str
    day: str
    value: str
    min_days: int
    block_size: int = SERIES_PER_BLOCK

    def pairs(self) -> DataFrame:
        """Return one row per series pair, with `source` < `target`. Output grows quadratically."""

        def emit_all_pairs(tile: CorrelationTile):
            endpoints = np.minimum(tile.a, tile.b), np.maximum(tile.a, tile.b)
            return *endpoints, tile.days, pa.array(tile.correlation, from_pandas=True)

        return self._from_tiles(emit_all_pairs, FIGURES)

    def strongest(self, top_n: int) -> DataFrame:
        """Return the `top_n` most correlated series for each `source`, ranked in `position`.

        Coefficients equal to nine decimal places are tied; ties are broken by ascending `target`.
        """

        def emit_top_pairs(tile: CorrelationTile):
            valid_idx = np.tile(np.flatnonzero(~np.isnan(tile.correlation)), 2)
            is_reversed = np.arange(len(valid_idx)) >= len(valid_idx) // 2
            a = tile.a[valid_idx]
            b = tile.b[valid_idx]
            corr = tile.correlation[valid_idx]
            source = np.where(is_reversed, b, a)
            target = np.where(is_reversed, a, b)
            order = np.lexsort((target, -corr.round(TIE_DECIMALS), source))
            rank = np.arange(len(order)) - np.searchsorted(source[order], source[order])
            top_idx = order[rank < top_n]
            return (
                source[top_idx],
                target[top_idx],
                tile.days[valid_idx[top_idx]],
                corr[top_idx],
            )

        rounded_corr = F.round("correlation", TIE_DECIMALS)
        rank_window = Window.partitionBy(*self.group, "source").orderBy(
            rounded_corr.desc(), "target"
        )
        candidates = self._from_tiles(emit_top_pairs, FIGURES)
        ranked = candidates.withColumn("position", F.row_number().over(rank_window))
        return ranked.where(F.col("position") <= top_n)

    def forest(self, min_correlation: float) -> DataFrame:
        """Return a spanning forest per tile of the pairs with correlation >= `min_correlation`.

        There is at most one row per series and tile. The `source` to `target` edges give the same
        connected components as the full edge list, and a source's `n_links` sum to its degree.
        """

        def emit_spanning_edges(tile: CorrelationTile):
            is_edge = tile.correlation >= min_correlation
            a, b = tile.a[is_edge], tile.b[is_edge]
            nodes, degrees = np.unique(np.concatenate([a, b]), return_counts=True)
            return nodes, min_reachable_nodes(len(tile.names), a, b)[nodes], degrees

        return self._from_tiles(emit_spanning_edges, "n_links bigint")

    def _tiled_series(self) -> DataFrame:
        """Replicate each series to the tiles whose other block may overlap it by `min_days`.

        Series are assigned to blocks by start date, so blocks from disjoint periods are not paired.
        """
        day = F.unix_date(self.day)
        series_key = [*self.group, "name"]
        point = F.struct(day.alias("day"), F.col(self.value).alias("value"))
        date_bounds = F.min(day).alias("begins"), F.max(day).alias("ends")
        series_df = materialize(
            self.rows.where(F.col(self.value).isNotNull())
            .groupBy(*self.group, F.col(self.series).alias("name"))
            .agg(F.collect_list(point).alias("points"), *date_bounds)
            .where(F.size("points") >= self.min_days)
        )
        by_start_date = OrderedGroups.of(
            series_df.drop("points"), self.group, ["begins", "name"]
        )
        indexed = by_start_date.with_total_before("place", F.lit(1)).rows()
        indexed = indexed.withColumn("block", F.expr(f"place DIV {self.block_size}"))
        block_ranges = indexed.groupBy(*self.group, F.col("block").alias("other")).agg(
            F.min("begins").alias("other_begins"), F.max("ends").alias("other_ends")
        )
        overlap = (
            F.least("ends", "other_ends") - F.greatest("begins", "other_begins") + 1
        )
        return (
            join_on(
                join_on(series_df, indexed.select(*series_key, "block"), series_key),
                block_ranges,
                self.group,
            )
            .where(overlap >= self.min_days)
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .select(*series_key, "points", "block", "low", "high")
        )

    def _from_tiles(
        self, emit_fn: Callable[[CorrelationTile], Sequence], metrics_ddl: str
    ) -> DataFrame:
        """Compute each tile and convert it to rows with `emit_fn`.

        `emit_fn` returns source and target indices into the tile's `names`, followed by the columns
        declared in `metrics_ddl`.
        """
        input_schema = self.rows.schema
        min_days = self.min_days
        pair_fields = [
            StructField(name, input_schema[self.series].dataType)
            for name in ("source", "target")
        ]
        key_fields = [input_schema[name] for name in self.group]
        schema = StructType(
            [*key_fields, *pair_fields, *StructType.fromDDL(metrics_ddl)]
        )
        arrow_schema = to_arrow_schema(schema)

        def correlate_tile(key, series):
            *group_key, low, high = key
            series = series.sort_by("name")
            blocks = series["block"].to_numpy()
            matrix = _to_series_matrix(series["points"])
            left, right = (
                np.flatnonzero(blocks == block.as_py()) for block in (low, high)
            )
            n_days, corr = correlate_rows(matrix[left], matrix[right], min_days)
            i, j = np.nonzero(
                np.triu(n_days >= min_days, 1) if low == high else n_days >= min_days
            )
            tile = CorrelationTile(
                series["name"], left[i], right[j], n_days[i, j], corr[i, j]
            )
            source, target, *metrics = emit_fn(tile)
            key_arrays = [pa.repeat(part, len(source)) for part in group_key]
            names = [tile.names.take(source), tile.names.take(target)]
            return pa.table([*key_arrays, *names, *metrics], schema=arrow_schema)

        tiles = self._tiled_series().groupBy(*self.group, "low", "high")
        return tiles.applyInArrow(correlate_tile, schema)
