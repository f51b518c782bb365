"""Compressed token-id files: Re-Pair grammars with random access.

A table of blocks, one row each, holds the ids of all documents in order of
doc_id. A block's ids are compressed by a grammar: frequent pairs of ids are
replaced by new symbols, then frequent pairs of those, and so on. The block
keeps the pairs (rules), the number of ids that each rule expands to, and the
remaining sequence, so any range of ids is decoded without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrain.llm.storage import text_slices
from airgrain.llm.token_ids import word_encoder

BLOCK_IDS = 1 << 18  # a block is closed at this many ids
LEAST_USES = 12  # a pair that occurs less often gets no rule
LEAST_GAIN = 0.01  # rounds end when one shortens the sequence by less
BUCKETS = 1 << 17  # their counts fit a processor's cache

BLOCK_SCHEMA = (
    "shard int, block int, shard_start bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "n_terminals bigint, rules binary, rule_lengths binary, sequence binary"
)


class Grammar(NamedTuple):
    """Symbol n_terminals + i stands for the pair rules[i] and expands to lengths[i] ids."""

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Build the grammar of ``ids``.

    Each round counts all neighbouring pairs, and replaces the occurrences of
    frequent ones where pairs overlap in favour of the more frequent.
    """
    base = int(ids.max(initial=0)) + 1
    sequence, rules, lengths = ids.astype(np.int64), [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)]
    size, known = np.ones(base, np.int64), base
    while len(sequence) > 1:
        pair = sequence[:-1] << 32 | sequence[1:]
        bucket = (pair * 0x9E3779B97F4A7C1 >> 40) & (BUCKETS - 1)
        likely = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS)[bucket] >= LEAST_USES)
        found, which, uses = np.unique(pair[likely], return_inverse=True, return_counts=True)
        frequent = (uses >= LEAST_USES)[which]
        at, which = likely[frequent], which[frequent]
        # What follows looks only at places of frequent pairs. Two of them overlap where one is next to the other.
        score = (uses * len(found) + np.arange(len(found)))[which]
        overlap = np.diff(at) == 1
        before, after = np.zeros_like(score), np.zeros_like(score)
        before[1:], after[:-1] = score[:-1] * overlap, score[1:] * overlap
        # One id repeated makes a run of equal pairs, of which every other one is replaced.
        place = np.arange(len(at))
        odd = (place - np.maximum.accumulate(np.where(score != before, place, 0))) & 1
        chosen = (score >= before) & (score >= after) & (odd == 0)
        at, which = at[chosen], which[chosen]
        kept = np.bincount(which, minlength=len(found)) >= LEAST_USES
        at, which = at[kept[which]], which[kept[which]]
        if len(at) < LEAST_GAIN * len(sequence):
            break
        symbol = np.cumsum(kept) - 1 + known
        sequence[at] = symbol[which]
        sequence = np.delete(sequence, at + 1)
        new = np.stack([found[kept] >> 32, found[kept] & 0xFFFFFFFF], axis=1)
        rules.append(new)
        lengths.append(size[new].sum(1))
        size, known = np.concatenate([size, lengths[-1]]), known + len(new)
    return Grammar(base, np.concatenate(rules), np.concatenate(lengths), sequence)


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` (all of them by default), expanding only the symbols that hold them."""
    sequence, base = grammar.sequence, grammar.n_terminals
    sizes = np.concatenate([np.ones(base, np.int64), grammar.lengths])[sequence]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    first, last = np.searchsorted(ends, [start, stop - 1], side="right")
    sequence = sequence[first : last + 1]
    skipped = int(ends[first - 1]) if first else 0
    while (composed := sequence >= base).any():
        places = np.cumsum(1 + composed) - 1 - composed
        pairs = grammar.rules[sequence[composed] - base]
        sequence = np.repeat(sequence, 1 + composed)
        sequence[places[composed]] = pairs[:, 0]
        sequence[places[composed] + 1] = pairs[:, 1]
    return sequence[start - skipped : stop - skipped].astype(np.uint32)


def _packed(values: np.ndarray) -> bytes:
    """Little-endian, two bytes each where all values fit, else four, after a byte that says which."""
    width = 2 if values.max(initial=0) < 1 << 16 else 4
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) and write their ids to ``path`` in ascending order of doc_id.

    ``tokenizer`` is the file, which every executor can open, of a tokenizer
    that lower-cases and drops white space. ``end_id``
    follows each document, so an empty or null text has that id alone. Rows
    with a null doc_id come first; rows that repeat one follow each other in
    order of text. Other columns are ignored. An empty table gives no blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, ids, held, start, block = [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            grammar = compress(np.concatenate(ids))
            row = {
                "shard": shard, "block": block, "shard_start": start, "n_ids": held, "doc_ids": doc_ids,
                "doc_lengths": [len(x) for x in ids], "n_terminals": grammar.n_terminals,
                "rules": _packed(grammar.rules.ravel()), "rule_lengths": _packed(grammar.lengths),
                "sequence": _packed(grammar.sequence),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in text_slices(batches):
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(found, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield closed()
                    doc_ids, ids, held, start, block = [], [], 0, start + held, block + 1
        if ids:
            yield closed()

    kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64()), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in BLOCK_SCHEMA.split(", "))])
    (
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, BLOCK_SCHEMA)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id, start`` (ids of all documents before it) and ``ids``.

    ``ids`` is binary: unsigned 32-bit little-endian, with the end id.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rules = _unpacked(row["rules"]).reshape(-1, 2)
                ids = expand(Grammar(row["n_terminals"], rules, _unpacked(row["rule_lengths"]), _unpacked(row["sequence"])))
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                data = ids.astype("<u4").tobytes()
                yield pa.record_batch(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["shard_start"] + row["before"]),
                        pa.array([data[4 * s : 4 * e] for s, e in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(run, "doc_id bigint, start bigint, ids binary")
