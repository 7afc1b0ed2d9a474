"""Opponent-adjusted strength ratings computed from the margins of pairwise results.

Each team's strength `x` solves `(games + 1) * x = margin + sum of its opponents' x`, where the sum
has one term per game and an opponent without results of its own counts as 0. The extra game
shrinks teams with few results towards 0. It also makes the system diagonally dominant by at least
1, so Jacobi iteration converges and the error of each strength is bounded by the largest residual.

Each iteration only scales the error by `games / (games + 1)`. To speed this up, reduced rank
extrapolation runs after each cycle and finds the weighted combination of iterates that minimises
the combined step. The extrapolation is accepted only if it improves on the last iterate, which
preserves the convergence guarantee.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from gleanery.functions.numbers import finite_or_null
from gleanery.operators.groups import split_by_size
from gleanery.operators.joins import join_on
from gleanery.workspace import materialize

RESIDUAL_TOLERANCE = 1e-8
RELATIVE_STEP_TOLERANCE = 1e-14
SWEEPS_PER_CYCLE = 12


def compute_adjusted_strengths(
    results: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute each team's `games` and `strength` from rows of `team`, `opponent` and `margin`.

    Rows without a finite margin are dropped. Groups that fit in a single task are solved in
    memory; larger groups are solved with distributed joins on each iteration.
    """
    valid_results = results.where(finite_or_null("margin").isNotNull())
    pairings = valid_results.groupBy(*group_keys, "team", "opponent").agg(
        F.count("*").alias("games"), F.sum("margin").cast("double").alias("margin")
    )
    small, large = split_by_size(pairings, group_keys)
    solved = _solve_in_tasks(small, group_keys)
    return solved if large is None else solved.union(_solve_by_joins(large, group_keys))


def _has_converged(residual: float, last_step: float, scale: float) -> bool:
    return (
        residual <= RESIDUAL_TOLERANCE or last_step <= RELATIVE_STEP_TOLERANCE * scale
    )


def _mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimise the norm of the weighted sum of a cycle's steps."""
    regularized = gram_matrix / np.trace(
        gram_matrix
    ) + RELATIVE_STEP_TOLERANCE * np.eye(SWEEPS_PER_CYCLE)
    weights = np.linalg.solve(regularized, np.ones(SWEEPS_PER_CYCLE))
    return weights / weights.sum()


def _solve_fixed_point(
    update: Callable[[np.ndarray], np.ndarray], games: np.ndarray
) -> np.ndarray:
    """Apply `update` in cycles, starting from a zero vector, until the strengths converge."""
    iterates = [np.zeros(len(games))]
    while True:
        for _ in range(SWEEPS_PER_CYCLE):
            iterates.append(update(iterates[-1]))
        steps = np.diff(iterates, axis=0)
        last_step = np.abs(steps[-1])
        if _has_converged(
            (last_step * (games + 1)).max(), last_step.max(), np.abs(iterates[-1]).max()
        ):
            return iterates[-1]
        weights = _mixing_weights(steps @ steps.T)
        is_better = np.abs(weights @ steps).max() < last_step.max()
        iterates = [weights @ iterates[1:] if is_better else iterates[-1]]


def _solve_in_tasks(pairings: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Solve each group in memory in a single task. The caller must check that the groups fit."""
    base_schema = pairings.select(*group_keys, "team", "games").schema
    schema = StructType([*base_schema, StructField("strength", DoubleType())])
    arrow_schema = to_arrow_schema(schema)

    def solve_group(key, table):
        teams = table["team"].unique()
        team_idx = pc.index_in(table["team"], teams).to_numpy()
        opponent_idx = pc.index_in(table["opponent"], teams).fill_null(-1).to_numpy()
        games, margins = (
            np.bincount(team_idx, table[name].to_numpy())
            for name in ("games", "margin")
        )
        pair_games = np.where(opponent_idx >= 0, table["games"].to_numpy(), 0)
        strengths = _solve_fixed_point(
            lambda x: (margins + np.bincount(team_idx, pair_games * x[opponent_idx]))
            / (games + 1),
            games,
        )
        key_arrays = [pa.repeat(value, len(teams)) for value in key]
        return pa.table(
            [*key_arrays, teams, games.astype(np.int64), strengths], schema=arrow_schema
        )

    return pairings.groupBy(*group_keys).applyInArrow(solve_group, schema)


def _solve_by_joins(pairings: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Run the `_solve_fixed_point` algorithm with joins; `trail` holds each team's iterates."""
    team_keys = [*group_keys, "team"]
    totals = pairings.groupBy(*team_keys).agg(
        *[F.sum(name).alias(name) for name in ("games", "margin")]
    )
    state = materialize(totals.withColumn("trail", F.array(F.lit(0.0))))
    last_iterate = F.element_at("trail", -1)
    while True:
        for _ in range(SWEEPS_PER_CYCLE):
            opponents = state.select(
                *group_keys, F.col("team").alias("opponent"), last_iterate.alias("x")
            )
            joined = join_on(pairings, opponents, [*group_keys, "opponent"])
            opponent_sums = joined.groupBy(*team_keys).agg(
                F.expr("sum(games * x) AS faced")
            )
            iterates = F.array_append(
                "trail", F.expr("(margin + zeroifnull(faced)) / (games + 1)")
            )
            state = (
                join_on(state, opponent_sums, team_keys, "left")
                .withColumn("trail", iterates)
                .drop("faced")
            )
            state = materialize(state)
        step = F.abs(last_iterate - F.element_at("trail", -2))
        residual, last_step, scale = state.agg(
            F.max(step * (F.col("games") + 1)), F.max(step), F.max(F.abs(last_iterate))
        ).first()
        if _has_converged(residual, last_step, scale):
            return state.select(*team_keys, "games", last_iterate.alias("strength"))
        state = state.withColumn("trail", F.array(_next_cycle_start(state, last_step)))


def _next_cycle_start(state: DataFrame, last_step: float) -> Column:
    """Return the extrapolated strength if it reduces the step size, otherwise the last iterate."""
    iterates = [f"trail[{i + 1}]" for i in range(SWEEPS_PER_CYCLE)]
    steps = [f"(trail[{i + 1}] - trail[{i}])" for i in range(SWEEPS_PER_CYCLE)]
    dot_products = state.selectExpr(
        *[f"sum({a} * {b})" for a in steps for b in steps]
    ).first()
    weights = _mixing_weights(
        np.array(dot_products).reshape(SWEEPS_PER_CYCLE, -1)
    ).tolist()

    def weighted_sum(terms: Sequence[str]) -> Column:
        return F.expr(
            " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
        )

    is_better = state.agg(F.max(F.abs(weighted_sum(steps)))).first()[0] < last_step
    return weighted_sum(iterates) if is_better else F.expr(iterates[-1])
