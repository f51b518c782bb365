"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A fingerprint has 64 bits. Two fingerprints that differ in at most r bits
agree on all but r of r + 2 blocks of bits, so they agree on some pair of
blocks. Each distinct fingerprint therefore goes to one small tree for each
pair of blocks, and only trees with two or more members are built. A pair of
blocks that very many fingerprints share is dealt over several trees of
bounded size, and each of those is sent to the fingerprints of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.llm import bktree
from airgrain.llm.components import connected_components, merge_labels
from airgrain.llm.storage import stored, text_slices

SEED = 42
TREE_SIZE = 1024  # members of one tree, about
BUFFER_ROWS = 100_000
HASHES_AT_ONCE = 65_536


def simhash(text: str | None, words: int = 4) -> int:
    """The 64-bit fingerprint of ``text`` over shingles of ``words`` words.

    Letters A-Z are lower-cased and words are split at ASCII white space.
    Repeated shingles count each time. A text with fewer words is one shingle;
    a text without words (or null) has fingerprint zero. A bit is set if it is
    set in more than half of the shingles' hashes.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[:-1]]
    n = max(len(found) - words + 1, 1)
    stops = ends[min(words, len(found)) - 1 :]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at : min(at + HASHES_AT_ONCE, n)], stops[at : at + HASHES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[s : e - 1], SEED) for s, e in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (bigint holding the 64 bits) for each row of ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([simhash(t, words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def _block_keys(max_bits: int) -> F.Column:
    """One key for each pair of max_bits + 2 blocks of the fingerprint: the pair's number, then its bits."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]

    def block(i: int) -> F.Column:
        mask = (1 << (edges[i + 1] - edges[i])) - 1
        return F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit(mask))

    return F.array(*[
        F.struct(F.lit(n).alias("pair"), F.shiftleft(block(i), 32).bitwiseOR(block(j)).alias("bits"))
        for n, (i, j) in enumerate(combinations(range(max_bits + 2), 2))
    ])


def _links_of_units(unit: np.ndarray, value: np.ndarray, node: np.ndarray, side: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that join the members of each unit as its near pairs do, at most one for a member."""
    order = np.lexsort((node, unit))
    unit, value, node, side = unit[order], value[order].view(np.uint64), node[order], side[order]
    n_units = int(unit[-1]) + 1 if len(unit) else 0
    tree, query = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    forest = bktree.build(value[tree], unit[tree], n_units)
    label = np.arange(len(unit))
    largest = np.bincount(unit[tree], minlength=1).max(initial=1)
    step = max(1, 4_000_000 // int(largest))
    for at in range(0, len(query), step):
        part = query[at : at + step]
        q, t = bktree.search(forest, value[part], unit[part], radius)
        label = merge_labels(label, part[q], tree[t])
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.record_batch([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])


def _near_links(members: DataFrame, radius: int) -> DataFrame:
    """Search the trees of ``members`` (pair, bits, low, high: the unit; side: -1 tree, 1 query, 0 both)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            if len(held[0]) >= BUFFER_ROWS:
                starts = _unit_starts(held)
                if starts[-1]:
                    yield _links_of_units(*_numbered([x[: starts[-1]] for x in held]), radius)
                    held = [x[starts[-1] :] for x in held]
        if held is not None and len(held[0]):
            yield _links_of_units(*_numbered(held), radius)

    unit = ["pair", "bits", "low", "high"]
    return (
        members.select(*unit, "fingerprint", "node", "side")
        .repartition(*unit)
        .sortWithinPartitions(*unit)
        .mapInArrow(run, "a bigint, b bigint")
    )


def _unit_starts(columns: list[np.ndarray]) -> np.ndarray:
    changed = np.zeros(len(columns[0]), bool)
    changed[0] = True
    for c in columns[:4]:
        changed[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(changed)


def _numbered(columns: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    number = np.zeros(len(columns[0]), np.int64)
    number[_unit_starts(columns)[1:]] = 1
    return np.cumsum(number), *columns[4:]


def near_duplicates(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``max_bits`` bits.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``fingerprint`` (bigint)
    and ``component_id``, the smallest doc_id reachable over links, itself
    included. Null and empty texts have fingerprint zero and link like any
    other. Rows that repeat a doc_id keep a row each. Rows with a null doc_id
    take their group's id, and have none if no row of the group has one.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "classes")
    members = classes.select("fingerprint", "node", F.explode(_block_keys(max_bits)).alias("key")).select(
        "fingerprint", "node", "key.*"
    )
    # Stored before the join, so that Spark can split the partition of a very frequent block.
    crowded = stored(members.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1"), "crowded-blocks")
    trees = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    units = (
        members.join(crowded, ["pair", "bits"])
        .withColumn("trees", trees)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("side", F.signum(F.col("own") - F.col("other")).cast("int"))
    )
    components = connected_components(_near_links(units, max_bits))
    labelled = classes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
