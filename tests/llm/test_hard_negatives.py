"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from airgrain.llm import hard_negatives
from airgrain.llm.hard_negatives import bounds, mine_hard_negatives, summarize

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"
ANCHOR = "vec_id % 10 = 0"


def plain_search(rows, positives=5, negatives=10, least=30, most=90):
    """rows: (vec_id, vector, label), each vec_id once."""
    longest = max(len(v) for _, v, _ in rows)
    vectors = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (longest - len(v)) for i, v, _ in rows}
    labels, found = {i: label for i, _, label in rows}, set()
    for a in (i for i in vectors if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(vectors[a], vectors[i])) for i in vectors}
        order = sorted((i for i in vectors if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and least * scores[p] <= 100 * scores[i] <= most * scores[p]]
            found |= {(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(fits[:negatives], 1)}
    return found


def clustered(rng, n, size, spread):
    centres = rng.normal(size=(6, size))
    return [(i, (centres[k := int(rng.integers(6))] + spread * rng.normal(size=size)).tolist(), k % 4) for i in range(n)]


@pytest.mark.parametrize("size, spread, block", [(24, 0.3, 1_500_000), (10, 2.0, 100), (1, 1.0, 1_500_000)])
def test_equals_the_plain_search(spark, monkeypatch, size, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block)
    rows = clustered(np.random.default_rng(size), 300, size, spread)
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(df, ANCHOR).collect()
    assert {tuple(r) for r in found} == plain_search(rows) and len(found) == len(set(found))


def test_ties_and_rows_that_take_no_part(spark):
    good = [(i, [1.0, 0.5 + (i % 3)], i % 2) for i in range(40)] + [(50, [2.0], 1), (60, [], 0)]
    bad = [(70, None, 1), (71, [1.0, None], 1), (72, [float("nan"), 1.0], 0), (73, [float("inf"), 1.0], 0), (80, [9.0, 9.0], None), (None, [9.0, 9.0], 1)]
    df = spark.createDataFrame([(*r, None) for r in good + bad + good[:20]], SCHEMA)
    assert {tuple(r) for r in mine_hard_negatives(df, ANCHOR).collect()} == plain_search(good)


def test_nothing_to_search(spark):
    for rows in ([], [(1, [1.0], 1, None)], [(10, [1.0], 1, None)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), ANCHOR).collect() == []


def test_bounds_hold_and_tighten():
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(40, 22)) + 1, rng.normal(size=(30, 22)) - 2
    widths = []
    for segments in (1, 4, 16, 22):
        low, high = bounds(summarize(a, segments), summarize(b, segments))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True) and widths[-1] < 1e-4
