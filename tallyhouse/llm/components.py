"""Connected components by iterative graph contraction, using only DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import settled, prepare_skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a ``root`` representing its component.

    Each iteration merges every node into the one with the lowest hash within two hops, then
    relabels the edges (Łącki, Mirrokni and Włodarczyk, 2018). A star takes one iteration and any
    graph a logarithmic number. Minima use partial aggregation and adjacency lists are never
    collected, so very large components scale well. Each iteration is written to shared storage.
    """
    edges = settled(edges.select("a", "b").filter(F.col("a") != F.col("b")), "links")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(
            settled(_min_hash_neighbours(edges, seed=len(mappings)), "contraction")
        )
        edges = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = settled(
            canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "links"
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = relabel(mapping, "root", roots)
    return roots


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("root"))
        for x in "ab"
        for y in "ab"
    ]
    neighbours = edges.select(F.inline(F.array(*pairs)))
    min_hash_root = F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("root")
    one_hop_roots = prepare_skew_join(neighbours.groupBy("node").agg(min_hash_root))
    return relabel(neighbours, "root", one_hop_roots).groupBy("node").agg(min_hash_root)
