import numpy as np
import pyarrow as pa

from gleanery.llm import arrays, tasks


def test_tree_sum_aggregates_vectors_across_multiple_levels(spark, monkeypatch):
    monkeypatch.setattr(tasks, "SUM_FAN_IN", 3)
    monkeypatch.setattr(tasks, "SUM_BLOCK", 4)

    def count_last_digits(batches):
        batch_counts = (
            np.bincount(batch[0].to_numpy() % 10, minlength=10) for batch in batches
        )
        return sum(batch_counts, np.zeros(10))

    df = spark.range(1005, numPartitions=11)
    total = tasks.tree_sum_vectors(
        df, count_last_digits, 10, np.int64, splits_per_task=1
    )
    assert total.tolist() == [101] * 5 + [100] * 5


def test_slices_respect_max_bytes_unless_single_text_exceeds_it():
    slices = tasks.slices(
        [pa.array(["ab", "", "cd", "e", "too long", "f"])], max_bytes=4
    )
    assert [batch.to_pylist() for batch in slices] == [
        ["ab", "", "cd"],
        ["e"],
        ["too long"],
        ["f"],
    ]


def test_word_hashes_match_only_for_identical_bytes():
    words = [
        "a",
        "a\0",
        "a" * 8,
        "a" * 9,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 99 + "b",
    ]
    data, offsets = arrays.text_bytes(pa.array([" ".join(words), *words]))
    hashes = arrays.hash_words(
        data, arrays.find_words(~arrays.is_space(data), offsets)
    ).tolist()
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )
