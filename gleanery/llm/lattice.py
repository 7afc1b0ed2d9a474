"""Locality-sensitive hashing of vector directions using the E8 lattice.

Each hash table projects a vector onto a few random eight-dimensional spaces and finds the nearest
lattice point in each (Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice
Quantizers and Codes", 1982). Together these points identify the vector's home cell.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from gleanery.llm.arrays import combine

# The 240 shortest vectors of E8: the offsets from a cell to the cells that share a face with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)
# Per-coordinate variance within an E8 cell.
CELL_VARIANCE = 929 / 12960
PRECISION = 1 << 16
MIN_CELLS = 32
MAX_CELLS_PER_LATTICE = 1000
TRIAL_PAIRS = 500
TRIAL_TABLES = 16
TRIAL_DIMENSIONS = 64


def _nearest_even_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points with an even coordinate sum.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        errors[odd_rows, max_error_dims] < 0, -1, 1
    )
    return rounded


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest points of E8: the even-sum integer points and their shifts by 0.5."""
    integer = _nearest_even_point(points)
    half_integer = _nearest_even_point(points - 0.5) + 0.5
    is_integer_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integer, half_integer)


@dataclass(frozen=True)
class LatticeIndex:
    """Multi-probe LSH index over the E8 lattice.

    Increasing `scale` or `lattices` shrinks cells; increasing `tables` or `probes` improves recall.
    """

    tables: int
    lattices: int
    scale: float
    probes: int = 2
    seed: int = 0

    def cells(
        self, vectors: np.ndarray, tables: Iterable[int] | None = None
    ) -> np.ndarray:
        """Return the keys of the home cell and nearest adjacent cells for each vector and table.

        Values are quantized so that all sums are exact, which makes the keys identical across
        machines regardless of summation order.
        """
        quantized = np.rint(
            vectors / np.abs(vectors).max(axis=1, keepdims=True) * PRECISION
        )
        table_ids = range(self.tables) if tables is None else tables
        return np.stack(
            [self._table_cells(quantized, table) for table in table_ids], 1
        ).view(np.int64)

    def _table_cells(self, quantized: np.ndarray, table: int) -> np.ndarray:
        n_vectors, dimensions = quantized.shape
        rng = np.random.default_rng([self.seed, table])
        width = 8 * self.lattices
        shifts = rng.integers(2 * PRECISION, size=width)
        projection = np.rint(rng.normal(0, self.scale * PRECISION, (dimensions, width)))
        projected = (
            quantized
            @ projection
            / np.sqrt((quantized * quantized).sum(axis=1, keepdims=True))
        )
        points = ((np.rint(projected) + shifts) / PRECISION).reshape(-1, 8)
        home_points = nearest_point(points)
        probe_scores = ((points - home_points) @ ROOTS.T).reshape(n_vectors, -1)
        cells = np.repeat(
            home_points.reshape(n_vectors, 1, self.lattices, 8), 1 + self.probes, axis=1
        )
        rows = np.arange(n_vectors)
        for probe in range(1, 1 + self.probes):
            nearest = probe_scores.argmax(axis=1)
            cells[rows, probe, nearest // len(ROOTS)] += ROOTS[nearest % len(ROOTS)]
            probe_scores[rows, nearest] = -np.inf
        keys = np.full(cells.shape[:2], dimensions << 32 | table, np.uint64)
        for coordinate in np.moveaxis((2 * cells).reshape(n_vectors, -1, width), 2, 0):
            keys = combine(keys, coordinate.astype(np.int64))
        return keys


def cells_collide(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return whether either vector probes the other's home cell; the last axis holds one table."""
    return ((cells == other_cells[..., :1]) | (other_cells == cells[..., :1])).any(
        axis=-1
    )


def tune_index(
    n_vectors: int, threshold: float, recall: float, cell_rows: int
) -> LatticeIndex:
    """Tune an index so each of `n_vectors` unrelated vectors shares a cell with about `cell_rows`.

    The number of tables is chosen to find a pair exactly at `threshold` with probability `recall`,
    estimated from random pairs at that angle. Closer pairs have higher recall.
    """
    n_cells = max(n_vectors / cell_rows, MIN_CELLS)
    lattices = math.ceil(math.log(n_cells, MAX_CELLS_PER_LATTICE))
    variance = n_cells ** (1 / (4 * lattices)) / (4 * math.pi) - CELL_VARIANCE
    trial_index = LatticeIndex(TRIAL_TABLES, lattices, math.sqrt(variance))
    rng = np.random.default_rng(0)
    planes = np.linalg.qr(rng.normal(size=(TRIAL_PAIRS, TRIAL_DIMENSIONS, 2))).Q
    paired_vectors = planes @ [threshold, math.sqrt(1 - threshold**2)]
    collisions = cells_collide(
        trial_index.cells(planes[:, :, 0]), trial_index.cells(paired_vectors)
    )
    collision_prob = (collisions.sum() + 1) / (collisions.size + 2)
    return replace(
        trial_index, tables=max(2, math.ceil(math.log(1 - recall, 1 - collision_prob)))
    )
