"""Shards against a plain loop over each key, and what growing them moves."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airgrain.llm import sharding
from airgrain.llm.queries import sharded_documents

SCHEMA = "doc_id bigint, text string, shard string, place string"


def plain_jump(seed: int, shards: int) -> int:
    at, following = -1, 0
    while following < shards:
        at = following
        seed = (seed * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (2**31 / ((seed >> 33) + 1)))
    return at


@pytest.mark.parametrize("shards", [1, 2, 24, 25, 700])
def test_jump_hash_equals_the_plain_loop(spark, shards):
    keys = spark.range(-500, 1500).select(F.xxhash64("id").alias("seed"), sharding.jump_hash("id", shards).alias("shard"))
    assert all(plain_jump(r.seed % 2**64, shards) == r.shard for r in keys.collect())


def test_jump_hash_takes_any_key_and_refuses_no_shards(spark):
    found = spark.createDataFrame([("a",), (None,), (None,)], "k string").select(sharding.jump_hash("k", 9)).collect()
    assert found[1] == found[2] and all(0 <= r[0] < 9 for r in found)
    with pytest.raises(ValueError):
        sharding.jump_hash("k", 0)


def contents(spark, path, schema, shards):
    rows = sharding.with_slots(sharding.read_shards(spark, path, schema, shards)).collect()
    slots, where = defaultdict(list), defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        where[tuple(r["row"])].append(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return dict(where)


def test_growing_moves_rows_into_new_shards_only(spark, tmp_path):
    # Repeated rows, null keys and columns named like the shards' own.
    rows = [(i % 900, f"t{i % 900}", "own", None) for i in range(1000)] + [(None, None, None, "own")] * 300
    df, path = spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "shards")
    sharding.write_shards(df, path, 6)
    before = contents(spark, path, df.schema, 6)
    assert {row: len(at) for row, at in before.items()} == {row: rows.count(row) for row in set(rows)}
    sharding.add_shards(spark, path, df.schema, 6, 8)
    sharding.add_shards(spark, path, df.schema, 8, 9)
    after = contents(spark, path, df.schema, 9)
    assert after.keys() == before.keys() and all(len(after[row]) == len(before[row]) for row in before)
    moved = [row for row in before if before[row] != after[row]]
    assert moved and all(set(after[row]) <= {6, 7, 8} for row in moved)
    assert len(moved) < 0.45 * len(before)
    assert contents(spark, path, df.schema, 6) == before


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], SCHEMA)
    sharding.write_shards(df, str(tmp_path / "none"), 3)
    assert contents(spark, str(tmp_path / "none"), df.schema, 3) == {}


def test_stored_documents(spark, tmp_path):
    import zlib

    rows = [(i, None if i % 7 == 0 else "é" * i) for i in range(60)] + [(None, "")] * 3
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sharded_documents(spark, str(tmp_path)).collect()
    expected = sorted((str(i), len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in found) == expected
    assert all(r.law == "key" and r.grown_shard in (r.shard, 24) for r in found)
