"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a window of bytes, max-pooled and passed to a softmax
classifier. A document's prediction is the average over all its windows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.columns import lookup
from gleanery.llm.arrays import chunk_rows, pad_rows, row_sums, text_bytes
from gleanery.llm.tasks import (
    add_text_metrics,
    quoted_col,
    repartition_small_corpus,
    sanitize_text,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
WINDOWS_PER_PASS = 2048
# This byte never occurs in valid UTF-8.
PADDING = 0xFF
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

MAX_LANGUAGES = 1000
WINDOWS_PER_EXAMPLE = 4
TRAINING_STEPS = 500
BATCH_WINDOWS = 64
LEARNING_RATE = 0.02


def _build_windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a matrix with one window per column, padded so every filter can start at every byte."""
    matrix = pad_rows(data, offsets, WINDOW_BYTES + max(FILTER_WIDTHS) - 1, PADDING)
    return LOWERCASE_TABLE.take(np.ascontiguousarray(matrix.T)).astype(np.intp)


def _convolve(
    bank: np.ndarray, windows: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Apply a filter bank over [start, stop). Bytes are one-hot, so each product is a lookup."""
    total = bank[0].take(windows[start:stop], axis=0)
    for tap in range(1, len(bank)):
        total += bank[tap].take(windows[start + tap : stop + tap], axis=0)
    return total


class LanguageNetwork:
    """Convolutional classifier with one filter bank per width and a softmax output layer."""

    def __init__(self, languages: Sequence[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        n_features = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH

        def init_weights(*shape):
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.languages = list(languages)
        self.banks = [
            init_weights(width, 256, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS
        ]
        self.output = init_weights(n_features, len(languages))
        self.bias = init_weights(len(languages))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield mean cross-entropy gradients for the output weights, bias and each filter bank."""
        feature_maps = [
            _convolve(bank, windows, 0, WINDOW_BYTES) for bank in self.banks
        ]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        example_indices = np.arange(len(labels))
        error = self._softmax(pooled)
        error[example_indices, labels] -= 1
        error /= len(labels)
        yield np.maximum(pooled, 0).T @ error
        yield error.sum(axis=0)
        pooled_errors = np.hsplit(
            (error @ self.output.T) * (pooled > 0), len(self.banks)
        )
        for bank, feature_map, pooled_error in zip(
            self.banks, feature_maps, pooled_errors
        ):
            gradient = np.zeros_like(bank)
            max_positions = feature_map.argmax(axis=0)
            for tap in range(len(bank)):
                input_bytes = windows[max_positions + tap, example_indices[:, None]]
                np.add.at(
                    gradient[tap],
                    (input_bytes, np.arange(FILTERS_PER_WIDTH)),
                    pooled_error,
                )
            yield gradient

    def fit(self, examples: pa.Array, labels: np.ndarray, seed: int = 0) -> None:
        """Train with Adam on byte strings that are each at most one window long."""
        rng = np.random.default_rng(seed)
        windows = _build_windows(*text_bytes(examples))
        weights = [self.output, self.bias, *self.banks]
        moments = [np.zeros((2, *weight.shape), np.float32) for weight in weights]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(labels), size=BATCH_WINDOWS)
            gradients = list(
                self._gradients(windows.take(batch, axis=1), labels[batch])
            )
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = LEARNING_RATE * (1 - step / TRAINING_STEPS) * bias_correction
            for weight, (first_moment, second_moment), gradient in zip(
                weights, moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the language probabilities for one batch of windows."""
        windows = _build_windows(data[offsets[0] : offsets[-1]], offsets - offsets[0])

        def max_pool(bank):
            activations = (
                _convolve(bank, windows, pos, pos + 1)[0] for pos in range(WINDOW_BYTES)
            )
            return reduce(np.maximum, activations)

        return self._softmax(np.hstack([max_pool(bank) for bank in self.banks]))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top language and its probability, weighting windows by byte length."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        data, offsets = text_bytes(texts)
        bounds, text_window_offsets = chunk_rows(offsets, WINDOW_BYTES)
        batch_starts = range(0, len(bounds), WINDOWS_PER_PASS)
        batches = (
            bounds[start : start + WINDOWS_PER_PASS + 1] for start in batch_starts
        )
        probabilities = np.vstack([self._chances(data, batch) for batch in batches])
        scores = row_sums(
            probabilities * np.diff(bounds)[:, None], text_window_offsets, np.float64
        )
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[scores.argmax(axis=1)]
        confidence = scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9)
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, confidence, 0.0
        )


def train_network(
    docs: DataFrame,
    max_examples: int = 8000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageNetwork:
    """Train on at most `max_examples` labelled documents, sampled evenly across languages.

    Documents, and four windows from anywhere in each, are sampled by id hash, so the network does
    not depend on partitioning. Rows with a null label or no letters are ignored; if no rows remain,
    the returned network has no languages.
    """
    labelled = docs.select(
        F.xxhash64(quoted_col(id_col)).alias("draw"),
        sanitize_text(text_col).alias("text"),
        quoted_col(label_col).cast("string").alias("label"),
    ).filter("label IS NOT NULL")
    label_counts = dict(
        labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    if not label_counts:
        return LanguageNetwork([])

    def sample_window(n):
        start = F.pmod(
            F.xxhash64("draw", n), F.greatest(F.octet_length("text") - 16, F.lit(1))
        )
        return F.substring(
            F.col("text").cast("binary"), start.cast("int") + 1, WINDOW_BYTES
        )

    # Approximate each row's rank in a random ordering of the rows for its language.
    sample_rank = (
        F.pmod("draw", F.lit(1 << 52)) / (1 << 52) * lookup("label", label_counts)
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.lit(WINDOWS_PER_EXAMPLE)), sample_window
    )
    sampled = labelled.filter(
        (sample_rank < max_examples / len(label_counts)) & F.col("text").rlike(LETTER)
    )
    sampled = sampled.select("draw", "label", windows.alias("windows"))
    examples = sampled.orderBy(*sampled.columns).limit(max_examples).collect()
    languages, labels = np.unique(
        [example.label for example in examples], return_inverse=True
    )
    network = LanguageNetwork(languages.tolist())
    if examples:
        training_windows = pa.array(
            [bytes(window) for example in examples for window in example.windows]
        )
        network.fit(training_windows, np.repeat(labels, WINDOWS_PER_EXAMPLE))
    return network


def identify_languages(
    docs: DataFrame, network: LanguageNetwork, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using the full text as the only input.

    Texts that are null or have no letters get `und` and 0, as do all texts if the network has no
    languages. Ties go to the language that sorts first; duplicate rows get the same prediction.
    """
    schema = "lang_pred string, score double"
    return add_text_metrics(
        repartition_small_corpus(docs), sanitize_text(text_col), network.predict, schema
    )
