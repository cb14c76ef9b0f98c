"""Ranking jobs over the publication table ``bib_records``.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame; the multi-round jobs run their rounds eagerly and
return the materialised result.  Every record row is a publication (repeated rows
and all versions count); its authors are the non-null elements of
``authors`` and its venue is ``journal``, else ``booktitle``, else ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions.records import publications
from bibrank.operators import edges as E
from bibrank.operators import paper_rank as P
from bibrank.operators import rank as R
from bibrank.session import materialize
from bibrank.sources.tables import bib_records


def _pubs(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    return publications(bib_records(spark, tables_dir), *keep)


def edge_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated graph every ranking uses."""
    return E.distinct_edges(E.publication_edges(_pubs(spark, tables_dir)))


def author_venue_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One author -> venue edge per author occurrence of every record row."""
    return E.author_venue_edges(_pubs(spark, tables_dir))


def coauthor_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered co-author pairs with different names, both directions, duplicates kept."""
    return E.coauthor_edges(_pubs(spark, tables_dir))


def publication_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author-to-venue plus co-author edges of every record row, duplicates kept."""
    return E.publication_edges(_pubs(spark, tables_dir))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct edge set E over the whole corpus."""
    return edge_set(spark, tables_dir)


def adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source node with its sorted distinct neighbours."""
    return E.adjacency_list(edge_set(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct out-neighbours per source node."""
    return E.out_degree(edge_set(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each out-degree."""
    return E.degree_distribution(edge_set(spark, tables_dir))


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank 1.0 for every node with an out-edge."""
    return R.initial_ranks(edge_set(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-1 shares: every edge carries 1.0 / out-degree of its source."""
    es = E.edges_by_source(_pubs(spark, tables_dir))
    joined = R.link_rank_join(R.link_table(es), R.initial_ranks(es))
    return R.rank_contributions(joined).select("src", "dst", "share")


def sum_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-1 totals received per node."""
    graph = P.paper_graph(_pubs(spark, tables_dir))
    result = materialize(P.named(graph, P.totals(graph, P.initial_ranks(graph))))
    graph.release()
    return result


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one round from the initial ranks."""
    return P.pagerank(_pubs(spark, tables_dir), rounds=1)


def link_rank_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose source is ranked after round 1, with out-degree and that rank."""
    r1 = pagerank_step(spark, tables_dir)
    return R.link_rank_join(R.link_table(E.edges_by_source(_pubs(spark, tables_dir))), r1).select("src", "dst", "out_degree", "rank")


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rounds of the ranking over all record rows: ``(node, rank)``."""
    return P.pagerank(_pubs(spark, tables_dir))


def ranked_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes hold a rank after five rounds."""
    return pagerank(spark, tables_dir).agg(F.count(F.lit(1)).alias("ranked_nodes"))


def ranks_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ranked nodes by descending rank, ties by node, with positions."""
    return R.ranks_sorted(pagerank(spark, tables_dir))


def top_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single highest-ranked node."""
    return R.top_ranked(pagerank(spark, tables_dir), 1)


def pagerank_round_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round 0..5: ranked nodes, rank sum and the leader."""
    graph = P.paper_graph(_pubs(spark, tables_dir))
    rounds = [P.initial_ranks(graph)]
    for _ in range(R.ROUNDS):
        rounds.append(P.next_ranks(graph, rounds[-1]))
    traces = [
        ranks.agg(
            F.lit(k).cast("int").alias("round"),
            F.count(F.lit(1)).alias("ranked_nodes"),
            F.sum("rank").alias("rank_sum"),
            F.min_by("node", F.struct(-F.col("rank"), F.col("node"))).alias("top_node"),
            F.max("rank").alias("top_rank"),
        )
        for k, ranks in enumerate(P.named(graph, ranks) for ranks in rounds)
    ]
    out = traces[0]
    for t in traces[1:]:
        out = out.unionByName(t)
    result = materialize(out)
    graph.release()
    return result


def pagerank_all_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking that keeps every node, with the reset value as a floor."""
    return P.pagerank(_pubs(spark, tables_dir), all_nodes=True)
