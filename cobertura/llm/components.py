"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobertura.llm.tables import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with ``low``, the smallest v of each u."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("low")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b): rows (node, root), root the smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours
    to its smallest one, then does the same with its smaller neighbours. Stars remain,
    with the smallest node in the middle. Links stay in tables throughout; each round
    is written out, so that a lost executor costs one round at most. Links from a node
    to itself, repeated links and links with a null end add nothing.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = stored(links, "links"), None
    while True:
        found = links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if found == before or not found[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = found
        both = links.union(links.select("v", "u"))
        larger = _lowest_neighbour(both).filter("v > u").select(
            F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        smaller = _lowest_neighbour(larger)
        links = stored(
            smaller.select(F.explode(F.array(
                F.struct(F.col("u"), F.col("low").alias("v")),
                F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
            )).alias("link")).select("link.*").filter("u != v").distinct(), "links")


def groups_by_key(keys: DataFrame) -> DataFrame:
    """The component of every node that shares a key with another, from rows (node, key): rows (node, root)."""
    keys = stored(keys.distinct(), "keys")
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("nodes")).filter("nodes > 1")
    return connected_components(keys.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))
