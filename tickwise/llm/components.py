"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import Steps


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame, steps: Steps, name: str) -> DataFrame:
    """Label each linked node with the smallest node it reaches.

    ``links`` has columns a and b (long); direction, repeats and self-links do
    not matter.  Returns (node, component), one row for each node with a link.

    Each round joins every node's neighbours to the least of them, first the
    larger neighbours, then the smaller ones, until only stars are left: about
    log(n) rounds.  All steps are joins and minimum aggregates, so no node's
    neighbours are ever collected, and each round is a stored table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = steps.store(edges, f"{name}-0")
    seen, turn = _fingerprint(edges), 0
    while seen[0]:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        least = least.select("n", F.least("n", "m").alias("m"))
        # larger neighbours move to the least neighbour
        larger = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        # smaller neighbours and the node itself do the same
        low = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = larger.join(low, F.col("a") == F.col("n")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = steps.store(smaller.union(low.select("n", "m")).distinct(), f"{name}-{turn}")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
