"""Hashed maximum-entropy sequence model with a class-factored softmax.

The output space is a fixed number of *cells*, grouped into equal-sized classes. The model predicts
the class of the next cell and then the cell within it (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). Features are hashed into fixed-size tables (Mikolov et al., "Strategies for
Training Large Scale Neural Network Language Models", 2011).
"""

from collections.abc import Iterator

import numpy as np

from gleanery.llm.arrays import combine

CLASSES = 16
CELLS_PER_CLASS = 32
CELLS = CLASSES * CELLS_PER_CLASS
BOS_CELL = CELLS
# Context lags for each feature template: bigram, trigram and skip-bigram.
TEMPLATES = ((1,), (1, 2), (2,))
# Trigram contexts far outnumber their hash buckets, so they use a lower learning rate.
LEARNING_RATES = (0.8, 0.15, 0.5)
ROWS_PER_TEMPLATE = 1 << 14
ROW_MASK = ROWS_PER_TEMPLATE - 1
BATCH_TOKENS = 2048
PRIOR_VISITS = 16
MAX_BATCH_STEP = 2.0
MAX_LOGIT = 60


def _context_hashes(cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 16-bit tabulation hash of each token's context for every feature template."""
    hashes = np.zeros((len(TEMPLATES), len(cells)), np.uint16)
    lagged = cells
    for lag in range(1, max(map(max, TEMPLATES)) + 1):
        lagged = np.roll(lagged, 1)
        lagged[offsets[:-1]] = BOS_CELL
        table = combine(
            np.full(CELLS + 1, lag, np.uint64), np.arange(CELLS + 1)
        ).astype(np.uint16)
        hashes[[lag in template for template in TEMPLATES]] ^= table.take(lagged)
    return hashes


class Softmax:
    """One softmax factor. Logits are a bias plus the weight rows indexed by a token's features."""

    def __init__(self, priors: np.ndarray):
        self.bias = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self.weights = np.zeros(
            (len(TEMPLATES), ROWS_PER_TEMPLATE, priors.shape[1]), np.float32
        )
        self.visits = np.zeros(self.weights.shape[:2])

    def chances(self, bias_rows: np.ndarray, feature_rows: np.ndarray) -> np.ndarray:
        logits = self.bias.take(bias_rows, axis=0)
        for table, rows in zip(self.weights, feature_rows):
            logits += table.take(rows, axis=0)
        probs = np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
        probs /= (probs @ np.ones(probs.shape[1], np.float32))[:, None]
        return probs

    def learn(
        self, bias_rows: np.ndarray, feature_rows: np.ndarray, labels: np.ndarray
    ) -> None:
        """Run one gradient descent step. Each row's learning rate decays with its visit count."""
        gradient = self.chances(bias_rows, feature_rows)
        gradient[np.arange(len(labels)), labels] -= 1
        # View the weights as complex64 to scatter-add two at a time. Put tokens on the last axis
        # so the vectorized operations have long inner loops.
        pairs = np.ascontiguousarray(gradient.view(np.complex64).T).view(np.float32)
        columns = np.arange(len(pairs))[:, None]
        for table, visits, rows, lr in zip(
            self.weights, self.visits, feature_rows, LEARNING_RATES
        ):
            visits_before = visits.take(rows)
            np.add.at(visits, rows, 1.0)
            visits_after = visits.take(rows)
            step = lr / np.sqrt(visits_after + PRIOR_VISITS)
            step = np.minimum(step, MAX_BATCH_STEP / (visits_after - visits_before))
            delta = (pairs * np.repeat(-step.astype(np.float32), 2)).view(np.complex64)
            flat_indices = columns + rows * len(pairs)
            np.add.at(
                table.view(np.complex64).ravel(), flat_indices.ravel(), delta.ravel()
            )


class MaxEnt:
    """Maximum-entropy model, initialized to the unigram distribution proportional to `masses`."""

    def __init__(self, masses: np.ndarray):
        by_class = masses.reshape(CLASSES, CELLS_PER_CLASS)
        self.factors = Softmax(by_class.sum(axis=1)[None]), Softmax(by_class)
        self.update_size = sum(
            factor.weights.size + factor.visits.size for factor in self.factors
        )

    def _batches(
        self, cells: np.ndarray, offsets: np.ndarray, is_mixed: bool
    ) -> Iterator[tuple]:
        """Yield (factor, token slice, bias rows, feature rows, labels) per batch and factor."""
        cells = cells.astype(np.uint16)
        hashes = _context_hashes(cells, offsets)
        class_factor, member_factor = self.factors
        n_batches = -(-len(cells) // BATCH_TOKENS)
        for i in range(n_batches):
            contiguous = slice(i * BATCH_TOKENS, (i + 1) * BATCH_TOKENS)
            tokens = slice(i, None, n_batches) if is_mixed else contiguous
            contexts = hashes[:, tokens].astype(np.intp)
            labels = cells[tokens].astype(np.intp)
            classes = labels // CELLS_PER_CLASS
            members = labels - classes * CELLS_PER_CLASS
            yield class_factor, tokens, np.zeros_like(
                classes
            ), contexts & ROW_MASK, classes
            yield member_factor, tokens, classes, (
                contexts + classes
            ) & ROW_MASK, members

    def log10_chances(self, cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each cell given the preceding cells in its sequence."""
        probs = np.ones(len(cells))
        for factor, tokens, bias_rows, feature_rows, labels in self._batches(
            cells, offsets, is_mixed=False
        ):
            probs[tokens] *= factor.chances(bias_rows, feature_rows)[
                np.arange(len(bias_rows)), labels
            ]
        return np.log10(probs)

    def learn(self, cells: np.ndarray, offsets: np.ndarray) -> None:
        """Train on every token once, using mini-batches strided across all sequences."""
        for factor, _, *batch in self._batches(cells, offsets, is_mixed=True):
            factor.learn(*batch)

    def update_since(self, baseline: "MaxEnt") -> np.ndarray:
        """Return the update since `baseline` as a vector that can be summed across replicas."""
        parts = []
        for current, initial in zip(self.factors, baseline.factors):
            visits = (current.visits - initial.visits).astype(np.float32)
            parts += [visits, (current.weights - initial.weights) * visits[..., None]]
        return np.concatenate([part.ravel() for part in parts])

    def apply(self, updates: np.ndarray) -> None:
        """Update each row by the mean of the replicas' deltas, weighted by their visit counts."""
        for factor in self.factors:
            split_points = np.cumsum([factor.visits.size, factor.weights.size])
            visits, deltas, updates = np.split(updates, split_points)
            visits = visits.reshape(factor.visits.shape)
            factor.weights += (
                deltas.reshape(factor.weights.shape) / visits.clip(1)[..., None]
            )
            factor.visits += visits
