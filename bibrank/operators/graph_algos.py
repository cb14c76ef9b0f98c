"""Distributed algorithms on the undirected co-author graph.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a min-aggregation and a join, and the number of rounds grows
with log^2 of the node count rather than with the graph's diameter.  The
edge set is materialised between rounds so lineage stays short.  The rounds
end when every component has become a star around its smallest node.

Triangles are counted without enumerating pairs of neighbours: nodes are
numbered by their degree, and each keeps its neighbours of greater number
(at most sqrt(2m) of them, in order).  Every node sends each of these the ones
that come after it; those among them that the receiver keeps as well close a
triangle.  Each triangle is found exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.operators.ordering import with_global_position
from bibrank.session import Steps, materialize


def undirected_links(pairs: DataFrame) -> DataFrame:
    """Distinct ``(u, v)`` with ``u > v`` from any pairs of different nodes."""
    return pairs.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(smallest, "u").where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    to_min = (
        links.join(smallest, "u").where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    return to_min.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node points to one root only and no root points any further."""
    parents = links.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    split = parents.where("low <> high").select("u")
    chained = links.select("v").distinct().join(parents.select(F.col("u").alias("v")), "v", "left_semi")
    return split.unionByName(chained.select(F.col("v").alias("u"))).isEmpty()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node of each connected component.

    ``nodes`` has one column ``node``; ``links`` holds ``(u, v)`` with
    ``u > v``.  A node without links is its own component.
    """
    steps = Steps(links.sparkSession, "components")
    current = steps.store(links)
    while not _all_stars(current):
        previous, current = current, steps.store(_small_star(_large_star(current)))
        steps.drop(previous)
    roots = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def triangle_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, neighbors, triangles)`` for an undirected simple graph (eager).

    ``links`` holds each undirected link once as ``(u, v)``.
    """
    steps = Steps(links.sparkSession, "triangles")
    links = steps.store(links)
    degree = steps.store(links.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("deg")))
    ids = steps.store(with_global_position(degree, [F.col("deg"), F.col("node")], "id", sorted_output=False))
    # Numbers of four bytes halve what is sent; a graph with more nodes needs longer ones.
    number = F.col("id").cast("int" if ids.count() < 2**31 else "long")
    end = lambda name: ids.select(F.col("node").alias(name), number.alias(f"id_{name}"))
    ahead = steps.store(
        links.join(end("u"), "u").join(end("v"), "v").select(F.least("id_u", "id_v").alias("a"), F.greatest("id_u", "id_v").alias("b"))
        .groupBy("a").agg(F.array_sort(F.collect_list("b")).alias("ahead")), spread=True)
    sent = ahead.select("a", "ahead", F.posexplode("ahead").alias("pos", "b")).where(F.col("pos") + 1 < F.size("ahead")).select(
        "a", "b", F.slice("ahead", F.col("pos") + 2, F.size("ahead")).alias("after"))
    third = F.array_intersect("after", "ahead_b")
    credit = lambda node, n: F.struct(node.alias("id"), n.cast("long").alias("t"))
    credits = sent.join(ahead.select(F.col("a").alias("b"), F.col("ahead").alias("ahead_b")), "b").select("a", "b", third.alias("third")).where(
        F.size("third") > 0
    ).select(F.explode(F.concat(
        F.array(credit(F.col("a"), F.size("third")), credit(F.col("b"), F.size("third"))), F.transform("third", lambda c: credit(c, F.lit(1))))).alias("c"))
    totals = credits.groupBy("c.id").agg(F.sum("c.t").alias("triangles"))
    counted = ids.join(totals, "id", "left").select("node", "deg", "triangles")
    return materialize(nodes.join(counted, "node", "left").select(
        "node", F.coalesce("deg", F.lit(0)).cast("long").alias("neighbors"), F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))
