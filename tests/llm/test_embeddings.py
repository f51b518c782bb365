"""Vector links against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from airgrain.llm import embedding_dedup
from airgrain.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, copies string"


def plain_links(rows, least):
    ids = [i for i, _ in rows]
    usable = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v) and len(v) == 16]
    unit = np.array([rows[k][1] for k in usable], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    links, label = dict.fromkeys(ids, 0), {i: i for i in ids}
    near = {ids[usable[a]]: [ids[usable[b]] for b in np.flatnonzero(linked[a])] for a in range(len(usable))}
    links |= {i: len(n) for i, n in near.items()}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            low = min([label[i], *[label[o] for o in others]])
            changed |= low < label[i]
            label[i] = low
    return {i: (links[i], label[i], label[i] == i) for i in ids}


@pytest.mark.parametrize(("tile", "least"), [(8192, 0.9), (40, 0.9), (40, 0.6)])
def test_links_equal_all_pairs(spark, monkeypatch, tile, least):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((20, 16)) * np.linspace(2, 0.3, 16)
    near = centres[rng.integers(0, 20, 300)] + rng.standard_normal((300, 16)) * 0.15
    vectors = [*np.concatenate([near, near[:15] * 3, near[:9], rng.standard_normal((200, 16))]).astype(np.float32).tolist()]
    vectors += [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [float("inf")] * 16, [1.0] * 8, [1e-30] * 16]
    rows = [(1000 - i, v) for i, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4), least)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == plain_links(rows, least)


def test_odd_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, [1.0, 0.0], "a"), (5, [1.0, 0.0], "a"), (5, [1.0, 0.0], "a"), (None, None, "b")]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, False), (None, 2, 5, False)]


def test_vectors_of_every_length_are_compared(spark):
    vectors = {1: [1.0, 0.0, 0.0], 2: [0.0, 1.0, 0.0], 3: [0.0, 1.0, 0.1], 4: [1.0, 1.0], 5: [1.0, 1.1], 6: [1.0, 1.0], 7: [1.0, -1.0], 8: [2.0]}
    got = near_duplicate_vectors(spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)).collect()
    groups = {1: (0, 1), 2: (1, 2), 3: (1, 2), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7), 8: (0, 8)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == groups


def test_a_vector_is_stored_once_however_many_tiles_it_meets(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 20)
    rng = np.random.default_rng(3)
    near = [np.eye(4)[i % 2] * 9 + rng.standard_normal(4) * 0.01 for i in range(200)]  # two groups far apart
    vectors = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(near)], "node bigint, copies bigint, embedding array<double>")
    blocks = embedding_dedup.choose_blocks(np.diag([0.5, 0.5, 0, 0]), 2, 0.2)
    tiles = embedding_dedup._tiles(embedding_dedup._slabs(vectors, blocks), blocks).localCheckpoint()
    groups = [set(np.frombuffer(r.node, np.int64).tolist()) for r in tiles.collect()]
    assert len(groups) >= 10 and sum(map(len, groups)) == 200 and set().union(*groups) == set(range(200))
    pairs = embedding_dedup._near_tiles(tiles, 0.2)
    assert "hashpartitioning" not in pairs._jdf.queryExecution().sparkPlan().toString()
    assert len(groups) <= pairs.count() < 0.8 * len(groups) * (len(groups) + 1) / 2
