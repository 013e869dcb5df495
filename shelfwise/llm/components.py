"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.storage import Workspace


def _to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Reattach the neighbours ``v`` of each ``u`` to the smallest node among them and ``u``."""
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = pairs.join(smallest, "u")
    if larger_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it reaches.

    Alternates two steps until nothing moves: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step
    leaves at most as many edges as before and takes a logarithmic number of
    passes in practice; no node's neighbours are ever gathered in one place.
    A loop (a = b) names a node that has no other link.
    """
    cast = lambda x, y: edges.select(F.col(x).cast("long").alias("u"), F.col(y).cast("long").alias("v"))
    now = work.save(cast("a", "b").where("u is not null and v is not null").distinct(), "edges")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _to_smallest(both, True).unionByName(now.where("u = v")).distinct()
        down = stars.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        now = work.save(_to_smallest(down, False).distinct(), "edges")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    every = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return every.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
