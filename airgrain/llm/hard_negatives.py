"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Anchors are taken in blocks, and each block is compared with all vectors. Most
pairs need no exact score. Every vector is cut into segments, of which the mean
and the deviation (the length of what is left when the mean is taken off) are
kept. The inner product of two segments is their size times the product of the
means, give or take the product of the deviations. The sums of these bounds
rule out vectors that can't be among an anchor's best, first with long segments
and then with shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrain.llm.storage import stored
from airgrain.session import workspace

SEGMENTS = (1, 4, 16)  # of each vector, level by level
BLOCK_VALUES = 1_500_000  # components of the anchors that are sent to all tasks at once
ANCHORS_IN_TILE, VECTORS_IN_TILE = 256, 4096
FILE_ROWS = 20_000

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


class Summary(NamedTuple):
    """Of each vector's segments: the means times the root of the segments' size, and the deviations."""

    means: np.ndarray
    deviations: np.ndarray


def summarize(vectors: np.ndarray, segments: int) -> Summary:
    """Cut vectors into ``segments`` of one size; the last ones may be filled up with zeros."""
    size = -(-vectors.shape[1] // segments) or 1
    padded = np.pad(vectors, ((0, 0), (0, size * segments - vectors.shape[1]))).reshape(len(vectors), segments, size)
    means = padded.mean(axis=2)
    return Summary(means * np.sqrt(size), np.sqrt(((padded - means[:, :, None]) ** 2).sum(axis=2)))


def bounds(a: Summary, b: Summary) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each vector of ``a`` may have with each of ``b``."""
    middle, spread = a.means @ b.means.T, a.deviations @ b.deviations.T
    spread = spread + 1e-9 * (np.abs(middle) + spread) + 1e-6  # rounding must not rule out a vector
    return middle - spread, middle + spread


class Wanted(NamedTuple):
    """A block of anchors and, for each, scores ``least`` to ``most`` (one column for each search) of what it looks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    count: int


class Best(NamedTuple):
    """What was found so far; ``search`` is the anchor's place times the number of searches, plus the search's."""

    search: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _first(found: Best, count: int) -> tuple[Best, np.ndarray]:
    """The ``count`` first of each search by score, then id, and where the last of as many stands."""
    order = np.lexsort((found.ids, -found.scores, found.search))
    found = Best(*(x[order] for x in found))
    at = np.arange(len(order))
    rank = at - np.maximum.accumulate(np.where(np.diff(found.search, prepend=-1) != 0, at, 0))
    found, rank = Best(*(x[rank < count] for x in found)), rank[rank < count]
    return found, np.flatnonzero(rank == count - 1)


def _exact(vectors: np.ndarray, anchors: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places and inner products of the possible pairs."""
    i, j = np.nonzero(possible)
    if len(i) > possible.size // 16:
        return i, j, (vectors @ anchors.T)[i, j]
    return i, j, np.einsum("ij,ij->i", vectors[i], anchors[j])


def search_tile(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: list[Summary],
    wanted: Wanted, anchors: list[Summary], found: Best,
) -> Best:
    """Add a tile of vectors to what the anchors of ``wanted`` have found; raises ``wanted.least`` in place."""
    possible = ((labels[:, None] == wanted.labels) == wanted.same_label) & (ids[:, None] != wanted.ids)
    least, most = wanted.least.min(axis=1), wanted.most.max(axis=1)
    rows = np.arange(len(ids))
    for level, of_anchors in zip(summaries, anchors, strict=True):
        low, high = bounds(Summary(*(x[rows] for x in level)), of_anchors)
        possible &= (high >= least) & (low <= most)
        some = possible.any(axis=1)
        rows, possible = rows[some], possible[some]
    i, j, scores = _exact(vectors[rows], wanted.vectors, possible)
    ids, searches = ids[rows], wanted.least.shape[1]
    new = [found]
    for search in range(searches):
        fits = (scores >= wanted.least[j, search]) & (scores <= wanted.most[j, search])
        new.append(Best(j[fits] * searches + search, ids[i[fits]], scores[fits]))
    found, full = _first(Best(*map(np.concatenate, zip(*new))), wanted.count)
    wanted.least[np.divmod(found.search[full], searches)] = found.scores[full]
    return found


def _search(rows: DataFrame, wanted: Wanted, positives: np.ndarray | None = None) -> DataFrame:
    """The best rows for each search, ranked over all of ``rows``; ``positives`` has each search's positive and its score."""
    sent = rows.sparkSession.sparkContext.broadcast((wanted, positives))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, positives = sent.value
        tiles = []
        for start in range(0, len(wanted.ids), ANCHORS_IN_TILE):
            tile = Wanted(*(x[start : start + ANCHORS_IN_TILE].copy() for x in wanted[:5]), *wanted[5:])
            nothing = Best(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            tiles.append([tile, [summarize(tile.vectors, n) for n in SEGMENTS], nothing])
        size = ANCHORS_IN_TILE  # small at first, as any vector may be among the best until some are found
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            width = len(batch.column("vector")[0]) if len(ids) else 0  # vectors have one length
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), width)
            start = 0
            while start < len(ids):
                part = slice(start, start + size)
                start, size = start + size, min(2 * size, VECTORS_IN_TILE)
                summaries = [summarize(vectors[part], n) for n in SEGMENTS]
                for tile in tiles:
                    tile[2] = search_tile(ids[part], labels[part], vectors[part], summaries, *tile)
        for number, (tile, _, found) in enumerate(tiles):
            anchor, search = np.divmod(found.search, tile.least.shape[1])
            known = np.zeros((2, len(anchor)), np.int64)
            if positives is not None:
                known = positives[:, number * ANCHORS_IN_TILE + anchor, search]
            columns = [tile.ids[anchor], *known, found.ids, found.scores.astype(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], [f.split()[0] for f in FOUND.split(", ")])

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted.count)


def _usable(vectors: DataFrame, scale: float) -> DataFrame:
    """Rows that take part, with whole-numbered components and zeros at the end up to the longest vector."""
    given = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = given.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    longest = given.agg(F.max(F.size("embedding"))).first()[0] or 0
    # Floor gives a long, which a large component doesn't fit in.
    whole = lambda x: F.when(F.abs(x * scale) < 2.0**53, F.floor(x * scale).cast("double")).otherwise(x * scale)
    filled = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("embedding")))
    first = F.min(F.struct("label", filled.alias("vector"))).alias("row")
    return given.groupBy("vec_id").agg(first).select("vec_id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 10,
    least_percent: int = 30, most_percent: int = 90, scale: float = 256.0,
) -> DataFrame:
    """Find each anchor's closest rows of its label, and for each of them the closest rows of other labels.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored.
    ``is_anchor`` is a condition on vec_id. A score is the inner product of two
    vectors whose components are multiplied by ``scale`` and rounded down, so
    it is a whole number and the same wherever it is computed (up to 2**53).
    Ties go to the smaller vec_id. A negative's score lies between
    ``least_percent`` and ``most_percent`` of the positive's, as closer ones
    are likely to be of the anchor's label in truth.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, up to ``negatives`` rows for each of up to ``positives``
    positives; an anchor without either has no rows. Rows take no part if
    vec_id, label or vector is null, or a component is null or not finite. Of
    rows that repeat a vec_id, the least by label and vector counts. Shorter
    vectors count as filled up with zeros. An empty table gives an empty result.
    """
    spark, path = vectors.sparkSession, workspace(vectors.sparkSession, "labelled-vectors")
    usable = _usable(vectors, scale)
    usable.write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)  # files enough for all cores
    rows = spark.read.schema(usable.schema).parquet(path)
    anchors = rows.where(is_anchor)
    size = anchors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("values")).first()
    blocks, results = -(-size["n"] * (size["values"] or 0) // BLOCK_VALUES) or 1, workspace(spark, "hard-negatives")
    for block in range(blocks):
        taken = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().sort_by("vec_id").combine_chunks()
        ids, labels = taken["vec_id"].to_numpy(), taken["label"].to_numpy()
        matrix = np.array(taken["vector"].to_pylist(), float).reshape(len(ids), size["values"] or 0)
        ends = np.full((2, len(ids), 1), np.inf)
        close = _search(rows, Wanted(ids, labels, matrix, -ends[0], ends[1], True, positives)).toArrow()
        # Searches without a positive look for scores from infinity down to minus infinity, and find nothing.
        least, most = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        at = np.searchsorted(ids, close["anchor_id"].to_numpy()), close["rank"].to_numpy() - 1
        score = close["score"].to_numpy()
        least[at], most[at] = -(-least_percent * score // 100), most_percent * score // 100
        known = np.zeros((2, len(ids), positives), np.int64)
        known[0][at], known[1][at] = close["vec_id"].to_numpy(), score
        found = _search(rows, Wanted(ids, labels, matrix, least, most, False, negatives), known)
        found.write.mode("append").parquet(results)
    schema = FOUND + ", rank int"
    return spark.read.schema(schema).parquet(results).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
