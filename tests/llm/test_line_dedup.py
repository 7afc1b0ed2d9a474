import random
import re
from collections import defaultdict
from itertools import combinations, product

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import edit_distance, line_dedup, queries, simhash
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    reference_component_ids,
    generate_text,
    read_table_rows,
)


def find_close_fingerprint_pairs(fingerprints):
    """Yield index pairs within the Hamming distance limit that match in at least two blocks."""
    for n in range(len(fingerprints)):
        differences = (fingerprints[n + 1 :] ^ fingerprints[n]).view(np.uint64)
        hamming_distances = np.add(*np.bitwise_count(differences).T)
        for offset in np.flatnonzero(hamming_distances <= simhash.MAX_DIFFERING_BITS):
            if np.count_nonzero(differences[offset].view(np.uint16)) <= 6:
                yield n, n + 1 + int(offset)


def find_candidate_line_pairs(lines):
    sketches = line_dedup._sketch_lines(pa.array(lines))[0].flatten()
    packed = sketches.field("prints").to_pylist()
    nodes_by_key = defaultdict(set)
    for n, sketch in enumerate(sketches.to_pylist()):
        for key in sketch["gap_keys"] + sketch["long_gap_keys"]:
            nodes_by_key[key].add(n)
    gap_key_pairs = {
        pair
        for nodes in nodes_by_key.values()
        for pair in combinations(sorted(nodes), 2)
    }
    line_ids = [
        n
        for n, fingerprints in enumerate(packed)
        for _ in fingerprints[:: simhash.FINGERPRINT_BYTES]
    ]
    fingerprints = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 2)
    return gap_key_pairs | {
        (line_ids[m], line_ids[n])
        for m, n in find_close_fingerprint_pairs(fingerprints)
    }


def brute_force_deduplicate(texts):
    lines = [(n, line) for n, text in enumerate(texts) for line in text.split("\n")]
    normalised_lines = [
        " ".join(re.findall(r"[^\W_]+", line.lower())) for _, line in lines
    ]
    distinct = list(dict.fromkeys(filter(None, normalised_lines)))
    edges = [
        (m, n)
        for m, n in find_candidate_line_pairs(distinct)
        for a, b in [(distinct[m], distinct[n])]
        if 5 * edit_distance.edit_distance(a, b) <= max(len(a), len(b))
    ]
    component_by_line = dict(
        zip(distinct, reference_component_ids(len(distinct), edges))
    )
    retained_lines, seen = [[] for _ in texts], set()
    for (n, line), normalised in zip(lines, normalised_lines):
        if not normalised or component_by_line[normalised] not in seen:
            retained_lines[n].append(line)
            seen.add(component_by_line.get(normalised))
    return ["\n".join(doc_lines) for doc_lines in retained_lines]


def test_edit_distance_and_similarity_match_duckdb():
    rng = random.Random(0)
    for _ in range(300):
        a = b = "".join(rng.choices("abc ", k=rng.randrange(150)))
        for _ in range(rng.randrange(30)):
            pos = rng.randint(0, len(b))
            b = b[:pos] + rng.choice(["", "a", "dd"]) + b[pos + rng.randrange(2) :]
        ((distance,),) = duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchall()
        assert edit_distance.edit_distance(a, b) == distance
        assert edit_distance.is_similar(a, b, 0.8) == (
            5 * distance <= max(len(a), len(b))
        )


def test_very_long_near_duplicates_pass_similarity_check():
    line = generate_text(0, 200_000)
    assert edit_distance.is_similar(line, replace_random_words(line, 1, 2000), 0.8)


def test_normalises_case_punctuation_and_whitespace():
    lines = pa.array(
        ["  Hello,\tWORLD!\r", "«Ça» — “va”\xa0x_2…", "***", "", "日本、語。"]
    )
    assert line_dedup.normalise(lines).to_pylist() == [
        "hello world",
        "ça va x 2",
        "",
        "",
        "日本 語",
    ]


@pytest.mark.parametrize(
    "words, least_share",
    [(5, 0.5), (10, 0.95), (16, 0.99), (20, 0.85), (40, 0.9), (100, 0.9)],
)
def test_candidate_recall_with_one_changed_word(words, least_share):
    lines = [generate_text(n, words) for n in range(300)]
    candidates = find_candidate_line_pairs(
        lines + [replace_random_words(line, line, 1) for line in lines]
    )
    assert (
        candidates <= {(n, n + 300) for n in range(300)}
        and len(candidates) > 300 * least_share
    )


def brute_force_similar_pairs(pairs):
    """Return the ASCII line pairs that meet the edit similarity threshold, ignoring fingerprints."""
    table = duckdb.from_arrow(pa.table(list(map(list, zip(*pairs))), ["a", "b"]))
    return table.filter(
        "5 * levenshtein(a, b) <= greatest(length(a), length(b))"
    ).fetchall()


def random_words(rng, count):
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 10)))
        for _ in range(count)
    ]


def test_dedup_recall_with_up_to_20_percent_of_words_changed(spark):
    rng, cases = random.Random(0), {}
    for n_words, change_rate in product([10, 20, 40, 60, 150], [0.03, 0.1, 0.2]):
        lines = [" ".join(random_words(rng, n_words)) for _ in range(100)]
        pairs = [
            (
                line,
                replace_random_words(line, line, max(1, round(change_rate * n_words))),
            )
            for line in lines
        ]
        cases[n_words, change_rate] = brute_force_similar_pairs(pairs)
    texts = ["\n".join(pair) for pairs in cases.values() for pair in pairs]
    removed_counts = iter(
        collect_sorted_by_id(
            line_dedup.dedup_lines(documents(spark, texts)), "n_removed"
        )
    )
    recalls = {
        case: np.mean([next(removed_counts) for _ in pairs])
        for case, pairs in cases.items()
    }
    assert all(recall >= 0.9 for recall in recalls.values()), recalls


def test_short_lines_differing_by_one_word_are_always_deduplicated(spark):
    rng = random.Random(0)
    originals = []
    variants = []
    for n_words in [*range(5, 16)] * 30:
        *words, new_word = (
            "".join(rng.choices("abcdefghij", k=6)) for _ in range(n_words + 1)
        )
        originals.append(" ".join(words))
        pos = rng.randrange(n_words)
        words[pos : pos + rng.randrange(2)] = [new_word]
        variants.append(" ".join(words))
    actual = collect_sorted_by_id(
        line_dedup.dedup_lines(documents(spark, originals + variants)), "text"
    )
    assert actual == originals + [""] * len(variants)


def test_lines_with_small_edits_in_long_words_are_always_deduplicated(spark):
    rng, lines = random.Random(0), [
        "subscribe to our newsletter",
        "subscribe to our newsletters",
    ]
    for template, size in product(
        ["{}", "the {}", "your order {} is here"], [*range(4, 30)] * 2
    ):
        word = "".join(rng.choices("abcdefghijklmnop", k=size))
        lines.append(template.format(word))
        for _ in range(rng.choice([1, max(1, size // 5)])):
            pos = rng.randrange(len(word))
            word = word[:pos] + rng.choice(["", "z", word[pos] + "z"]) + word[pos + 1 :]
        lines.append(template.format(word))
    lines = list(dict.fromkeys(lines))
    edges = [
        map(lines.index, pair)
        for pair in brute_force_similar_pairs(combinations(lines, 2))
    ]
    representative_ids = set(reference_component_ids(len(lines), edges))
    actual = collect_sorted_by_id(
        line_dedup.dedup_lines(documents(spark, lines), block_rows=16), "text"
    )
    assert actual == [
        line if n in representative_ids else "" for n, line in enumerate(lines)
    ]


def test_templated_lines_with_long_values_share_no_gap_keys():
    lines = pa.array([f"your order number is {n:x>30}" for n in range(200)])
    keys = line_dedup._sketch_lines(lines)[0].flatten().field("gap_keys").flatten()
    assert len(keys.unique()) == len(keys) == 5 * len(lines)


def test_long_lines_with_small_vocabulary_yield_no_false_candidates():
    rng = random.Random(0)
    vocabulary = generate_text(0, 30).split()
    lines = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(100)]
    assert find_candidate_line_pairs(
        [*lines, replace_random_words(lines[0], 0, 1)]
    ) == {(0, 100)}


@pytest.mark.parametrize(
    "distinct, changes", [(49, 1), (39, 1), (59, 1), (45, 10), (39, 15)]
)
def test_candidate_recall_with_repeated_words(distinct, changes):
    rng, hits = random.Random(0), []
    for _ in range(100):
        words = random_words(rng, distinct)
        repeats = " ".join(rng.choices(words, k=100 - distinct))
        pair = [
            " ".join([*words, suffix])
            for suffix in (repeats, replace_random_words(repeats, repeats, changes))
        ]
        hits.append((0, 1) in find_candidate_line_pairs(pair))
    assert np.mean(hits) >= 0.95


def test_numbers_affect_matching_only_in_mostly_numeric_lines():
    notices = [f"Copyright {year} Some Press, all rights kept" for year in (2019, 2020)]
    assert find_candidate_line_pairs(
        [*notices, "total 12 345 6789", "total 98 765 4321"]
    ) == {(0, 1)}


@pytest.mark.parametrize("max_slot_rows", [3, simhash.MAX_SLOT_ROWS])
def test_every_close_fingerprint_pair_shares_a_bucket(spark, max_slot_rows):
    rng = np.random.default_rng(0)
    bits = rng.integers(2, size=(150, 128))[[*range(150), *range(150), *[0] * 60]]
    fingerprints = np.packbits(bits ^ (rng.random(bits.shape) < 0.03), axis=1).view(
        np.int64
    )
    rows = [
        (node, fingerprint.tobytes()) for node, fingerprint in enumerate(fingerprints)
    ]
    df = spark.createDataFrame(rows, "node long, prints binary")
    nodes_by_bucket = defaultdict(set)
    for posting in simhash.build_pigeonhole_postings(df, max_slot_rows).collect():
        nodes_by_bucket[posting.bucket].add(posting.node)
    candidates = {
        pair
        for nodes in nodes_by_bucket.values()
        for pair in combinations(sorted(nodes), 2)
    }
    assert candidates == set(find_close_fingerprint_pairs(fingerprints))


def test_deduplicates_large_clusters_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_KEYS", 0)
    notice = generate_text("notice", 60)
    texts = [
        f"{generate_text(n, 20)}\n{replace_random_words(notice, n, n % 4)}\n\nShare this!"
        for n in range(80)
    ]
    # Reordered words give the same fingerprint, but the edit distance check rejects the match.
    texts.append(" ".join(sorted(notice.split())))
    actual = collect_sorted_by_id(
        line_dedup.dedup_lines(documents(spark, texts), block_rows=8), "text"
    )
    assert actual == brute_force_deduplicate(texts)
    assert (actual[0], actual[-1]) == (texts[0], texts[-1])
    assert sum(text.count("\n") == 1 for text in actual) > 70


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, "Hello, world\n---\n\nhello WORLD!\n---", "Hello, world\n---\n\n---", 5, 1),
        *[(4, "own line\nhello world", "own line", 2, 1)] * 2,
        (4, "hello world\nanother text", "another text", 2, 1),
        (None, "no id", "no id", 1, 0),
        (5, "No id.", "", 1, 1),
        (6, "again\n" * 200_000, "again\n", 200_001, 199_999),
    ]
    docs = spark.createDataFrame(
        [case[:2] for case in cases], "doc_id long, text string"
    )
    result = line_dedup.dedup_lines(
        docs.selectExpr("*", "'old' AS n_lines", "7 AS version")
    )
    expected = [
        (doc_id, text, n_lines, 7, n_removed)
        for doc_id, _, text, n_lines, n_removed in cases
    ]
    assert_same_rows(result, expected)


def test_full_corpus_matches_brute_force(spark, corpus_dir):
    texts = [row["text"] for row in read_table_rows(corpus_dir, "documents")]
    result = queries.documents_without_repeated_lines(spark, corpus_dir)
    assert collect_sorted_by_id(result, "text") == brute_force_deduplicate(texts)
