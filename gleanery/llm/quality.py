"""Heuristic quality filters, applied as a cascade that short-circuits on the first rejection.

Rules are ordered by their cost and rejection rate on a sample. The order affects runtime and which
rule is reported as the rejection reason, but never whether a text is rejected.

A word is a run of characters other than ASCII whitespace.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm import arrays
from gleanery.llm.tasks import (
    add_text_metrics,
    repartition_small_corpus,
    map_text_partitions,
    sanitize_text,
)

# Both take a batch of texts. A measure returns a count per text; a rule returns a rejection mask.
Measure = Rule = Callable[[pa.Array], np.ndarray]

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_WORD_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.25
MAX_DUPLICATE_LINE_SHARE = 0.5
WORD_LENGTH_RANGE = (2, 15)


def count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.text_bytes(texts)
    return np.diff(arrays.find_words(~arrays.is_space(data), offsets).offsets)


def count_word_chars(texts: pa.Array) -> np.ndarray:
    """Count the code points in each text, excluding ASCII whitespace."""
    data, offsets = arrays.text_bytes(texts)
    return pc.utf8_length(texts).to_numpy() - arrays.row_counts(
        arrays.is_space(data), offsets
    )


def count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.text_bytes(texts)
    return arrays.row_counts(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
    )


def _line_counts(texts: pa.Array) -> np.ndarray:
    """Return the total and distinct counts of non-blank lines in each text."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    doc_lines = (list(filter(bytes.strip, text.split(b"\n"))) for text in raw)
    return (
        np.array([(len(lines), len(set(lines))) for lines in doc_lines], np.int64)
        .reshape(-1, 2)
        .T
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    return np.subtract(*_line_counts(texts))


def count_repeated_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by n-grams that repeat within a text, compared by 64-bit hash."""
    data, offsets = arrays.text_bytes(texts)
    words = arrays.find_words(~arrays.is_space(data), offsets)
    hashes = arrays.hash_words(data, words)
    row_idx = arrays.offsets_to_row_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(row_idx)) + WINDOW_WORDS <= words.offsets[row_idx + 1]
    )
    ngram_hashes = row_idx[starts].astype(np.uint64)
    for i in range(WINDOW_WORDS):
        ngram_hashes = arrays.combine(ngram_hashes, hashes[starts + i])
    order = np.argsort(ngram_hashes)
    occurrences = np.diff(arrays.run_offsets(ngram_hashes[order]))
    repeated_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    is_covered = np.zeros(len(row_idx), bool)
    is_covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return arrays.row_counts(is_covered, words.offsets)


def too_few_words(texts: pa.Array) -> np.ndarray:
    return count_words(texts) < MIN_WORDS


def repeated_phrases(texts: pa.Array) -> np.ndarray:
    return count_repeated_words(texts) > MAX_REPEATED_WORD_SHARE * count_words(texts)


def many_symbols(texts: pa.Array) -> np.ndarray:
    return count_symbols(texts) > MAX_SYMBOLS_PER_WORD * count_words(texts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    n_lines, n_distinct = _line_counts(texts)
    return n_lines - n_distinct > MAX_DUPLICATE_LINE_SHARE * n_lines


def odd_word_length(texts: pa.Array) -> np.ndarray:
    mean_length = count_word_chars(texts) / np.maximum(count_words(texts), 1)
    return (mean_length < WORD_LENGTH_RANGE[0]) | (mean_length > WORD_LENGTH_RANGE[1])


def shouting(texts: pa.Array) -> np.ndarray:
    """Flag texts with more ASCII uppercase letters than lowercase plus non-ASCII characters."""
    data, offsets = arrays.text_bytes(texts)
    n_upper = arrays.row_counts((data >= ord("A")) & (data <= ord("Z")), offsets)
    is_lower_or_non_ascii = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0xC0)
    return n_upper > np.diff(offsets) - arrays.row_counts(
        ~is_lower_or_non_ascii, offsets
    )


RULES: dict[str, Rule] = {
    "too_few_words": too_few_words,
    "repeated_phrases": repeated_phrases,
    "many_symbols": many_symbols,
    "repeated_lines": repeated_lines,
    "odd_word_length": odd_word_length,
    "shouting": shouting,
}
MEASURES: dict[str, Measure] = {
    "n_words": count_words,
    "word_chars": count_word_chars,
    "n_symbols": count_symbols,
    "n_dup_lines": count_duplicate_lines,
    "n_repeat_words": count_repeated_words,
}


def order_rules_by_efficiency(
    costs: Mapping[str, float], outcomes: Mapping[frozenset, int]
) -> list[str]:
    """Greedily order rules by the number of remaining texts they reject per second.

    `outcomes` counts texts by the set of rules that reject them, so texts already rejected by an
    earlier rule are excluded. Ties go to the cheaper rule.
    """
    order, remaining = [], dict(outcomes)

    def efficiency_key(rule):
        n_rejected = sum(count for rules, count in remaining.items() if rule in rules)
        return n_rejected / max(costs[rule], 1e-9), -costs[rule]

    while len(order) < len(costs):
        order.append(
            max((rule for rule in costs if rule not in order), key=efficiency_key)
        )
        remaining = {
            rules: count for rules, count in remaining.items() if order[-1] not in rules
        }
    return order


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample_size: int = 5000,
    text_col: str = "text",
) -> dict[str, Rule]:
    """Profile the rules on about `sample_size` texts and return them ordered by efficiency.

    Profiling runs on the executors, and only aggregates are collected. An empty corpus preserves
    the input order.
    """

    def profile_rules(batches: Iterator[pa.Array]):
        for texts in batches:
            masks = []
            for name, rule in rules.items():
                start_time = time.thread_time()
                masks.append(rule(texts))
                yield [True], [[name]], [time.thread_time() - start_time]
            names = np.array(list(rules))
            outcomes = Counter(
                tuple(names[row].tolist()) for row in np.column_stack(masks)
            )
            yield [False] * len(outcomes), list(outcomes), list(outcomes.values())

    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    stats = map_text_partitions(
        sample,
        text_col,
        profile_rules,
        "is_cost boolean, rules array<string>, n double",
    )
    costs, outcomes = dict.fromkeys(rules, 0.0), {}
    for is_cost, names, total in (
        stats.groupBy("is_cost", "rules").agg(F.sum("n")).collect()
    ):
        if is_cost:
            costs[names[0]] = total
        else:
            outcomes[frozenset(names)] = total
    return {name: rules[name] for name in order_rules_by_efficiency(costs, outcomes)}


def first_rejections(texts: pa.Array, cascade: Mapping[str, Rule]) -> np.ndarray:
    """Return the name of the first rule that rejects each text, or None if it passes all rules."""
    rejected_by = np.full(len(texts), None)
    active_rows = np.arange(len(texts))
    for name, rule in cascade.items():
        if not len(active_rows):
            break
        is_rejected = rule(texts)
        rejected_by[active_rows[is_rejected]] = name
        active_rows = active_rows[~is_rejected]
        texts = texts.filter(~is_rejected)
    return rejected_by


def apply_cascade(
    docs: DataFrame,
    cascade: Mapping[str, Rule],
    measures: Mapping[str, Measure] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Apply the rules, adding `kept`, `rejected_by` and one column per entry in `measures`.

    Measures are computed for all texts, including rejected ones. Null or empty text has no words,
    so its counts are 0 and the default rules reject it. A text exactly at a threshold passes. Texts
    are never truncated, and duplicate rows are evaluated independently.
    """
    measures = measures or {}

    def evaluate_batch(texts: pa.Array):
        reasons = pa.array(first_rejections(texts, cascade), pa.string())
        return [
            reasons.is_null(),
            reasons,
            *(measure(texts) for measure in measures.values()),
        ]

    schema = ", ".join(
        ["kept boolean, rejected_by string", *(f"{name} long" for name in measures)]
    )
    return add_text_metrics(
        repartition_small_corpus(docs), sanitize_text(text_col), evaluate_batch, schema
    )
