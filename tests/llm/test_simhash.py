"""SimHash grouping against a direct comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from airgrain.llm import bktree, simhash
from airgrain.llm.components import connected_components

SCHEMA = "doc_id bigint, text string"


def plain_simhash(text, words=4):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        found = found.replace(c, " ")
    found = [w for w in found.split(" ") if w]
    if not found:
        return 0
    shingles = [" ".join(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """prints: id -> fingerprint. Smallest id reachable, by repeated passes over all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[a], changed = label[b], True
    return label


def invented_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(30, 200))
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "Changed"
            texts.append(" ".join(copy))
    return texts + [None, "", "  \n", "one", "ONE", "two words", "é É x y z", texts[0], "long " * 70_000]


def test_groups_equal_direct_comparison(spark):
    texts = invented_texts()
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_simhash(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 4)


def test_crowded_blocks_are_dealt_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    texts = invented_texts()[:60]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA), max_bits=12).collect()
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints, 12)


def test_odd_tables(spark):
    empty = simhash.near_duplicates(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "fingerprint", "component_id"] and empty.count() == 0
    rows = [(None, "a b c d e", 1, "x"), (7, "a b c d e", 2, "y"), (7, "a b c d e", 2, "y"), (None, "alone in its group", 3, "z")]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string, node int, fingerprint string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(odd).collect()), key=repr)
    assert got == [(7, 7), (7, 7), (None, 7), (None, None)]


@pytest.mark.parametrize("radius", [0, 4, 20])
def test_tree_search_equals_scan(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 400, dtype=np.uint64) & np.uint64(0xFFFFFFFF)
    values[200:] = values[:200] ^ np.uint64(5)
    groups = rng.integers(0, 3, 400)
    q, t = bktree.search(bktree.build(values, groups, 4), values, groups, radius)
    want = {(i, j) for i in range(400) for j in range(400) if groups[i] == groups[j] and (int(values[i]) ^ int(values[j])).bit_count() <= radius}
    assert set(zip(q.tolist(), t.tolist(), strict=True)) == want


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    edges = [*chain, *star, (9, 9), (None, 4), (3, 2), (2, 3), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}, 2: 2, 3: 2}


def test_a_node_with_very_many_edges_is_split(spark):
    from pyspark.sql import functions as F

    from airgrain.llm.components import with_lowest
    from airgrain.llm.storage import stored

    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {name: spark.conf.get(name, None) for name in limits}
    edges = spark.range(1, 200_000).select(F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("a"), F.col("id").alias("b"))
    edges = stored(edges.repartition(6), "test-edges")
    lowest = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "test-lowest")
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        joined = with_lowest(edges, lowest).select("b", "m").distinct()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
