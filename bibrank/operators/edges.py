"""Graph construction: publications to directed edges.

Every author occurrence links to the publication's venue (one way), and
every ordered pair of co-author occurrences whose names differ links both
ways.  Authors are exploded before pairing, so no row ever holds the n^2
pairs of a 400-author paper; Spark streams them out of one generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def author_venue_edges(pubs: DataFrame) -> DataFrame:
    """One edge author -> venue per author occurrence; duplicates kept."""
    return pubs.select(F.explode("authors").alias("src"), F.col("venue").alias("dst"))


def coauthor_edges(pubs: DataFrame) -> DataFrame:
    """Ordered pairs of a publication's author occurrences with different names."""
    occ = pubs.select(F.explode("authors").alias("src"), "authors")
    return occ.select(
        "src",
        F.explode(F.filter("authors", lambda other: other != F.col("src"))).alias("dst"),
    )


def publication_edges(pubs: DataFrame, *keep: str) -> DataFrame:
    """Author-to-venue edges plus co-author edges, as one multiset.

    A publication with n distinct authors gives n^2 edges: each author sends
    one edge to the venue and one to each differently named co-author.
    Columns in ``keep`` (such as ``year``) are carried onto every edge.
    """
    occ = pubs.select(*keep, F.explode("authors").alias("src"), "authors", "venue")
    return occ.select(
        *keep,
        "src",
        F.explode(
            F.concat(F.array("venue"), F.filter("authors", lambda other: other != F.col("src")))
        ).alias("dst"),
    )


def distinct_edges(edges: DataFrame, *by: str) -> DataFrame:
    """The edge set E: repeated edges removed (partial aggregation map-side).

    ``by`` names extra key columns (such as ``year``) that split the corpus
    into independent graphs.
    """
    return edges.select(*by, "src", "dst").distinct()


def edges_by_source(pubs: DataFrame) -> DataFrame:
    """The edge set E of ``pubs``, shuffled once and left clustered by ``src``.

    An author's neighbours on a publication travel as one row, and removing
    repeats, counting degrees and joining ranks by source need no other shuffle.
    """
    partitions = int(pubs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = pubs.select(F.explode("authors").alias("src"), "authors", "venue").select(
        "src", F.concat(F.array("venue"), F.filter("authors", lambda other: other != F.col("src"))).alias("neighbors"))
    return sent.repartition(partitions, "src").select("src", F.explode("neighbors").alias("dst")).distinct()


def out_degree(edge_set: DataFrame, *by: str) -> DataFrame:
    """Distinct out-neighbours per source node, venues and self-loops included."""
    return edge_set.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("out_degree"))


def adjacency_list(edge_set: DataFrame) -> DataFrame:
    """Each source node with its distinct neighbours, sorted by code point."""
    return edge_set.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))


def degree_distribution(edge_set: DataFrame) -> DataFrame:
    """Histogram of out-degrees: how many nodes have each out-degree."""
    return (
        out_degree(edge_set)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("nodes"))
    )
