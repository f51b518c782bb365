"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.llm.storage import stored


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]`` for every i.

    ``label`` has the smallest index of each index's group, before and after;
    it starts as ``arange(n)``. For groups small enough for one task.
    """
    a, b, joined = label[a], label[b], np.arange(len(label))
    while len(a):
        low = np.minimum(joined[a], joined[b])
        new = joined.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, joined):
            break
        joined = new
    return joined[label]


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def with_lowest(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Edges ``a, b`` with ``m``, the smallest neighbour that the stored table ``lowest`` has for ``a``."""
    return edges.join(lowest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``: bigint) with the smallest node it reaches.

    Returns ``node, component`` for each node with an edge to another node; a
    node's own component is its smallest member. Edges with a null end and
    loops are ignored, repeated edges count once, and an empty table gives an
    empty result.

    Two steps alternate until nothing changes. The first links each node's
    larger neighbours to its smallest one, the second links its smaller
    neighbours to the smallest of them, so every component shrinks to a star
    in a number of passes that grows with the logarithm of its size. The
    smallest neighbour is a map-side aggregate. It is stored before it is joined
    with the edges, as Spark splits the partition of a node with very many edges
    only where a join reads its keys' shuffle itself.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = with_lowest(both.where("b > a"), stored(lowest, "lowest-neighbours"))
        large = stored(larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-edges")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("m")), "lowest-neighbours")
        small = with_lowest(large, lowest).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
