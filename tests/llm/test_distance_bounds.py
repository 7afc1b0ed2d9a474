import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import edit_distance


@pytest.mark.parametrize("tight", [False, True])
@pytest.mark.parametrize("slack", [-20, -1, 0, 100])
def test_vectorised_bounds_classify_pairs_exactly(monkeypatch, tight, slack):
    rng, pairs = random.Random(0), []
    for size in [0, 1, 63, 64, 65, 128, 150, 300] * 150:
        a = b = "".join(rng.choices("abcdef ", k=size))
        for _ in range(rng.randrange(size // 3 + 2)):
            pos = rng.randint(0, len(b))
            b = b[:pos] + rng.choice(["", "a", "dd"]) + b[pos + rng.randrange(3) :]
        pairs.append(rng.sample([a, b], 2))
    table = duckdb.from_arrow(pa.table(list(map(list, zip(*pairs))), ["a", "b"]))
    distances = np.ravel(table.project("levenshtein(a, b)").fetchall())
    to_multibyte = str.maketrans("ab", "語🙂")
    limits = (distances + slack).clip(0)
    a, b = ([text.translate(to_multibyte) for text in side] for side in zip(*pairs))
    monkeypatch.setattr(edit_distance, "FEW_PAIRS", 1)
    monkeypatch.delattr(edit_distance, "_edits")
    lower, upper = edit_distance.distance_bounds(a, b, limits, tight)
    within_limit = distances <= limits
    assert (lower <= distances).all() and (distances <= upper).all()
    assert ((upper <= limits) == within_limit).all() and (
        (lower <= limits) == within_limit
    ).all()
    assert not tight or (lower == upper)[within_limit].all()
