"""Near-duplicate embeddings by an exact join over subspaces.

The squared distance of two unit vectors is the sum of their squared distances
in any blocks of rotated axes. If it is within a limit, then in one block at
least it is within that block's share of the limit. Each block is searched on
its own, and pairs within the share are verified on the whole vectors. A pair
counts in the one block where it is closest for its share, so nothing has to be
made distinct afterwards.

Vectors are dealt into slabs along each block's widest axis and packed into
tiles of neighbours. Each tile is stored once, with its bounds. Pairs of tiles
are joined from there without a shuffle, so a vector isn't copied for the tiles
it meets, and tiles or blocks of tiles that lie too far apart are left out. What
a pair of tiles gives are counts and groups, never the pairs of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.llm.components import connected_components, merge_labels
from airgrain.llm.storage import stored

TILE = 8192  # vectors, about
LEAST_WIDTH = 0.2  # of a slab, so that unit vectors lie in few of them
ROWS_AT_ONCE = 64
PAIRS_AT_ONCE = 50_000
SLACK = 1e-4  # pairs at a share's limit are found in single precision, so look a little farther


class Blocks(NamedTuple):
    """``rotation`` turns vectors so that block b has columns starts[b] onwards, the widest first."""

    rotation: np.ndarray
    starts: np.ndarray
    shares: np.ndarray  # of the limit, as squared distances


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one a row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    scaled = values / np.abs(values).max(1, keepdims=True)  # no overflow or underflow in the squares
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def choose_blocks(moments: np.ndarray, n_blocks: int, limit: float) -> Blocks:
    """Rotate to the principal axes, and deal them out so that all blocks vary about equally.

    ``moments`` is the mean outer product of the vectors. A block's share of
    ``limit`` is in proportion to its variance.
    """
    variance, axes = np.linalg.eigh(moments)
    variance, axes = np.maximum(variance[::-1], 0), axes[:, ::-1]
    n_blocks = min(n_blocks, len(variance))
    rounds = np.arange(len(variance)) // n_blocks
    block = np.arange(len(variance)) % n_blocks
    block = np.where(rounds % 2, n_blocks - 1 - block, block)
    order = np.lexsort((rounds, block))
    total = np.bincount(block, variance)
    total += total.sum() * 1e-3 / n_blocks  # each share is above zero
    return Blocks(axes[:, order], np.searchsorted(block[order], np.arange(n_blocks)), limit * total / total.sum())


def _mean_outer_product(vectors: DataFrame, size: int) -> np.ndarray:
    """Over all vectors; each task sums its own, and what is collected has size x size rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            unit = _matrix(batch.column(0))
            total += unit.T @ unit
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("embedding").mapInArrow(run, "place bigint, total double").groupBy("place").agg(F.sum("total"))
    flat = np.zeros(size * size)
    for place, total in sums.collect():
        flat[place] = total
    return flat.reshape(size, size) / max(np.trace(flat.reshape(size, size)), 1e-300)


def _slabs(vectors: DataFrame, blocks: Blocks) -> DataFrame:
    """``node, copies, embedding`` and ``slabs``, the number of the vector's slab in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = np.maximum(np.sqrt(blocks.shares), LEAST_WIDTH)
        for batch in batches:
            slabs = np.floor(_matrix(batch.column("embedding")) @ blocks.rotation[:, blocks.starts] / widths).astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.array(list(slabs), pa.list_(pa.int32()))], [*batch.schema.names, "slabs"])

    return vectors.select("node", "copies", "embedding").mapInArrow(
        run, "node bigint, copies bigint, embedding array<double>, slabs array<int>"
    )


def deal_tiles(counts: dict[tuple[int, ...], int], most: int) -> dict[tuple[int, ...], tuple[int, int]]:
    """The first tile of the vectors that share their slabs, and the number of their tiles.

    Those with more than ``most`` vectors are cut; those with fewer share a tile with the next.
    """
    tiles, tile, held = {}, 0, 0
    for slabs, count in sorted(counts.items()):
        if held and held + count > most:
            tile, held = tile + 1, 0
        cuts = -(-count // most)
        tiles[slabs] = tile, cuts
        tile, held = (tile, held + count) if cuts == 1 else (tile + cuts, 0)
    return tiles


def _tiles(slabs: DataFrame, blocks: Blocks) -> DataFrame:
    """One row for each tile: its vectors, and their bounds ``low`` and ``high`` on the rotated axes."""
    counts = {tuple(r["slabs"]): r["count"] for r in slabs.groupBy("slabs").count().collect()}  # of slabs, not vectors
    tiles = deal_tiles(counts, TILE)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = np.array([tiles[tuple(s)] for s in batch.column("slabs").to_pylist()], np.int64).reshape(-1, 2)
            mixed = (batch.column("node").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            tile = dealt[:, 0] + mixed.astype(np.int64) % dealt[:, 1]
            kept = batch.select(["node", "copies", "embedding"])
            yield pa.record_batch([pa.array(tile), *kept.columns], ["tile", *kept.schema.names])

    def pack(table: pa.Table) -> pa.Table:
        unit = _matrix(table.column("embedding").combine_chunks())
        turned = unit @ blocks.rotation
        node, copies = (table.column(c).to_numpy().tobytes() for c in ("node", "copies"))
        bounds = [pa.array([x], pa.list_(pa.float64())) for x in (turned.min(0), turned.max(0))]
        packed = [pa.array([x], pa.binary()) for x in (node, copies, unit.tobytes())]
        return pa.table([table.column("tile").combine_chunks()[:1], *bounds, *packed], [*TILE_COLUMNS])

    numbered = slabs.mapInArrow(number, "tile bigint, node bigint, copies bigint, embedding array<double>")
    return numbered.groupBy("tile").applyInArrow(pack, ", ".join(f"{name} {kind}" for name, kind in TILE_COLUMNS.items()))


TILE_COLUMNS = {
    "tile": "bigint", "low": "array<double>", "high": "array<double>", "node": "binary", "copies": "binary", "unit": "binary",
}


def _near_tiles(tiles: DataFrame, limit: float) -> DataFrame:
    """Each pair of tiles, and each tile with itself, whose bounds come within ``limit``, a squared distance."""
    one, other = (tiles.select([F.col(c).alias(f"{c}_{k}") for c in TILE_COLUMNS]) for k in (1, 2))
    gaps = F.zip_with(
        F.zip_with("low_1", "high_2", lambda a, b: a - b), F.zip_with("low_2", "high_1", lambda a, b: a - b),
        lambda a, b: F.greatest(a, b, F.lit(0.0)),
    )
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return one.join(other, (F.col("tile_1") <= F.col("tile_2")) & (distance <= limit * (1 + SLACK) + 1e-6))


def _links(blocks: Blocks, min_cosine: float):
    """What a pair of tiles gives: for each vector, how many others it links with, and its group's smallest."""
    ends = [*blocks.starts[1:], len(blocks.rotation)]

    def within(one: np.ndarray, other: np.ndarray, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the pairs whose squared distance in a block is within its share."""
        one, other = one.astype(np.float32), other.astype(np.float32)
        squares = [(x**2).sum(1, keepdims=True) for x in (one, other)]
        left = np.concatenate([2 * one, -squares[0], -np.ones_like(squares[0])], axis=1)
        right = np.concatenate([other, np.ones_like(squares[1]), squares[1]], axis=1).T.copy()
        for at in range(0, len(left), ROWS_AT_ONCE):
            near = left[at : at + ROWS_AT_ONCE] @ right >= -share * (1 + SLACK) - 1e-6
            i, j = np.divmod(np.flatnonzero(near), len(other))
            for k in range(0, len(i), PAIRS_AT_ONCE):
                yield at + i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]

    def compare(pair: dict) -> pa.RecordBatch:
        sides = (1,) if pair["tile_1"] == pair["tile_2"] else (1, 2)
        node, copies = (np.concatenate([np.frombuffer(pair[f"{c}_{k}"], np.int64) for k in sides]) for c in ("node", "copies"))
        order = np.argsort(node, kind="stable")
        rank = np.argsort(order)  # groups are named by their smallest node
        unit = np.concatenate([np.frombuffer(pair[f"unit_{k}"]).reshape(-1, len(blocks.rotation)) for k in sides])
        turned = unit @ blocks.rotation
        second = len(pair["node_1"]) // 8 if len(sides) == 2 else 0
        one, other = turned[: second or None], turned[second:]
        gaps = np.maximum(np.maximum(one.min(0) - other.max(0), other.min(0) - one.max(0)), 0)
        links, label = np.zeros(len(node), np.int64), np.arange(len(node))
        for b, (start, end, share) in enumerate(zip(blocks.starts, ends, blocks.shares, strict=True)):
            if (gaps[start:end] ** 2).sum() > share * (1 + SLACK):
                continue
            for i, j in within(one[:, start:end], other[:, start:end], share):
                a, c = i, j + second
                once = a < c
                a, c = a[once], c[once]
                linked = np.einsum("ij,ij->i", unit[a], unit[c]) >= min_cosine
                a, c = a[linked], c[linked]
                parts = np.add.reduceat((turned[a] - turned[c]) ** 2, blocks.starts, axis=1) / blocks.shares
                here = parts.argmin(1) == b
                a, c = a[here], c[here]
                if len(a):
                    links += np.bincount(a, copies[c], len(node)).astype(np.int64) + np.bincount(c, copies[a], len(node)).astype(np.int64)
                    label = merge_labels(label, rank[a], rank[c])
        found = np.flatnonzero(links)
        low = node[order[label[rank[found]]]]
        return pa.record_batch([pa.array(node[found]), pa.array(links[found]), pa.array(low)], ["node", "links", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield compare({name: batch.column(name)[i].as_py() for name in batch.schema.names})

    return run


def _links_of_length(vectors: DataFrame, size: int, min_cosine: float, n_blocks: int) -> DataFrame:
    """``node, links, low`` as the pairs of tiles of ``vectors``, all with ``size`` components, gave them."""
    limit = 2 - 2 * min_cosine
    blocks = choose_blocks(_mean_outer_product(vectors, size), n_blocks, limit)
    tiles = stored(_tiles(_slabs(vectors, blocks), blocks), "vector-tiles")
    pairs = _near_tiles(tiles, limit).drop("low_1", "high_1", "low_2", "high_2")
    return stored(pairs.mapInArrow(_links(blocks, min_cosine), "node bigint, links bigint, low bigint"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, n_blocks: int = 4) -> DataFrame:
    """Link all rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``min_cosine``, above 0.

    Returns one row for each input row: ``vec_id``, ``n_links`` (other rows it
    links with), ``component_id`` (the smallest vec_id reachable over links,
    itself included) and ``kept``, true where these are equal. A vector links
    with nothing if it is null, empty or zero, or has null or non-finite
    components. Vectors are compared with all others of their length. Equal
    vectors link, and so do rows that repeat a vec_id. Rows with a null vec_id
    are not kept. Other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = given.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("size", F.size("embedding")), "vector-classes")
    named = classes.where("node IS NOT NULL")
    sizes = sorted(r["size"] for r in named.groupBy("size").count().where("count > 1").collect())
    found = spark.createDataFrame([], "node bigint, links bigint, low bigint, size int")
    for size in sizes:
        links = _links_of_length(named.where(F.col("size") == size), size, min_cosine, n_blocks)
        found = found.unionByName(links.withColumn("size", F.lit(size)))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("node", "size").agg(F.sum("links").alias("links"))
    labelled = classes.join(links, ["node", "size"], "left").join(components, "node", "left")
    labelled = labelled.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.join(labelled, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )
