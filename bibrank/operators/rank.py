"""The bibliography ranking: a fixed number of PageRank-style rounds.

Semantics (kept on purpose, they decide the ranks):

* ``r0(u) = 1.0`` for every node with an out-edge; venues start unranked.
* ``rk(v) = reset + damping * sum(r(k-1)(u) / deg(u))`` over edges ``(u, v)``
  whose source is ranked; ``rk(v)`` exists only if ``v`` received a share.
* Exactly ``rounds`` rounds, no convergence test, no redistribution of the
  rank that reaches a venue (venues have no out-edges), no renormalisation.

Plan shape.  The links ``(src, dst, out_degree)`` are built and cached
once (memory, then disk) by the job that runs the rounds, so no round
recomputes the edge pipeline.  Each round is an inner join of links with
the previous ranks on ``src`` followed by a sum over ``dst`` with map-side
partial aggregation, so a venue that receives a tenth of all edges is
pre-summed in every map task before the shuffle.  The ranks side is one row per node: adaptive execution turns
the join into a broadcast join when the materialised ranks are below the
broadcast threshold, and otherwise keeps a sort-merge join whose skewed
partitions (a prolific author with many links) it splits.  The final ranks
are materialised (a reliable checkpoint when the session has a checkpoint
folder) and the cached links released before the function returns.

Every function accepts ``by`` key columns.  With ``by=("year",)`` the same
plan ranks one independent graph per year in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.operators.edges import out_degree
from bibrank.operators.ordering import with_global_position
from bibrank.session import materialize

RESET = 0.15
DAMPING = 0.85
ROUNDS = 5
# A source with more distinct neighbours than this is split over several
# salts (one per this many links), so no task holds all of a hub's links.
HOT_LINKS = 1_000_000


def link_table(edge_set: DataFrame, by: Sequence[str] = (),
               hot_links: int = HOT_LINKS) -> DataFrame:
    """Distinct edges with their source's out-degree: ``(src, dst, out_degree, salt)``.

    ``salt`` is 0 for ordinary sources; a source with more than
    ``hot_links`` links gets ``ceil(out_degree / hot_links)`` salts and each
    link one of them by a hash of its destination.
    """
    links = edge_set.join(out_degree(edge_set, *by), [*by, "src"])
    return links.withColumn("salt", F.pmod(F.xxhash64("dst"), _salts(hot_links)).cast("int"))


def _salts(hot_links: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(hot_links))).cast("int")


def hot_sources(links: DataFrame, by: Sequence[str] = (),
                hot_links: int = HOT_LINKS) -> DataFrame:
    """``(node, salts)`` for the sources split over several salts.

    At most ``links / hot_links`` rows, however large the graph.
    """
    return (
        links.where(F.col("out_degree") > hot_links)
        .select(*by, F.col("src").alias("node"), _salts(hot_links).alias("salts"))
        .distinct()
    )


def salted_ranks(ranks: DataFrame, hot: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ranks with one row per salt of each source (one row, salt 0, for most)."""
    joined = ranks.join(hot, [*by, "node"], "left")
    return joined.select(
        *by, "node", "rank",
        F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)).alias("salt"),
    )


def initial_ranks(edge_set: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank 1.0 for every node with an out-edge."""
    return (
        edge_set.select(*by, F.col("src").alias("node"))
        .distinct()
        .withColumn("rank", F.lit(1.0))
    )


def link_rank_join(links: DataFrame, ranks: DataFrame, by: Sequence[str] = (),
                   hot: DataFrame | None = None) -> DataFrame:
    """Inner join of links with the current ranks of their sources.

    An unranked source sends nothing, so its edges are absent.  With
    ``hot`` (see :func:`hot_sources`) the join also matches on the salt, so
    a hub's links are met by its rank in as many tasks as it has salts.
    """
    if hot is None:
        sources = ranks.select(*by, F.col("node").alias("src"), "rank")
        return links.join(sources, [*by, "src"], "inner")
    sources = salted_ranks(ranks, hot, by).withColumnRenamed("node", "src")
    return links.join(sources, [*by, "src", "salt"], "inner")


def rank_contributions(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each ranked source's rank split equally over its out-neighbours."""
    return joined.select(*by, "src", "dst", (F.col("rank") / F.col("out_degree")).alias("share"))


def sum_contributions(contributions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total share received per node; nodes that receive nothing have no row."""
    return (
        contributions.groupBy(*by, "dst")
        .agg(F.sum("share").alias("total"))
        .withColumnRenamed("dst", "node")
    )


def damp(totals: DataFrame, reset: float = RESET, damping: float = DAMPING,
         by: Sequence[str] = ()) -> DataFrame:
    """``reset + damping * total``; reset is its own constant (1 - 0.85 != 0.15)."""
    return totals.select(
        *by, "node", (F.lit(reset) + F.lit(damping) * F.col("total")).alias("rank")
    )


def pagerank_step(links: DataFrame, ranks: DataFrame, reset: float = RESET,
                  damping: float = DAMPING, by: Sequence[str] = (),
                  hot: DataFrame | None = None) -> DataFrame:
    """One round: join, share, sum, damp.  Replaces the previous ranks."""
    shares = rank_contributions(link_rank_join(links, ranks, by, hot), by)
    return damp(sum_contributions(shares, by), reset, damping, by)


def _linked_nodes(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Initial ranks read from the links (one row per source)."""
    return (
        links.select(*by, F.col("src").alias("node")).distinct()
        .withColumn("rank", F.lit(1.0))
    )


def cached_links(edge_set: DataFrame, by: Sequence[str] = (),
                 hot_links: int = HOT_LINKS) -> tuple[DataFrame, DataFrame | None]:
    """Persisted links for the rounds, and the hot sources if there are any.

    The hot sources are found on the cached links (one small pass that also
    fills the cache).  Without hot sources the links keep the partitioning
    of the degree join and the rounds join on ``src`` alone; with them the
    links are re-partitioned by ``(src, salt)`` and the rounds join on both.
    """
    links = link_table(edge_set, by, hot_links).persist(StorageLevel.MEMORY_AND_DISK)
    hot = hot_sources(links, by, hot_links).persist(StorageLevel.MEMORY_AND_DISK)
    if hot.isEmpty():
        hot.unpersist()
        return links, None
    # A fixed partition count and a filled cache keep the partitioning
    # visible to the planner, so the rounds join the links without
    # re-shuffling them.
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = (
        links.repartition(partitions, *by, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Fill the cache now: a materialised cached plan reports its partitioning.
    salted.count()
    links.unpersist()
    return salted, hot


def ranking_chain(edge_set: DataFrame, rounds: int = ROUNDS, reset: float = RESET,
                  damping: float = DAMPING, by: Sequence[str] = (),
                  cache_rounds: bool = False,
                  hot_links: int = HOT_LINKS) -> tuple[list[DataFrame], list[DataFrame]]:
    """The cached inputs and the lazy ranks ``[r0, ..., r_rounds]`` built on them.

    See :func:`cached_links` for the links.  With ``cache_rounds`` every
    round's ranks (one row per node) are persisted as well, so a job that
    reads several rounds computes each round once; a job that reads only the
    last round is faster without.  The caller releases the caches with
    :func:`release` once its result is materialised.
    """
    def kept(df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK) if cache_rounds else df

    links, hot = cached_links(edge_set, by, hot_links)
    history = [kept(_linked_nodes(links, by))]
    for _ in range(rounds):
        history.append(kept(pagerank_step(links, history[-1], reset, damping, by, hot)))
    return [df for df in (links, hot) if df is not None], history


def release(cached: list[DataFrame], history: list[DataFrame]) -> None:
    """Drop the cached inputs and rounds of :func:`ranking_chain`."""
    for df in [*cached, *history]:
        df.unpersist()


def pagerank_rounds(edge_set: DataFrame, rounds: int = ROUNDS, reset: float = RESET,
                    damping: float = DAMPING, by: Sequence[str] = ()) -> list[DataFrame]:
    """Ranks after every round, ``[r0, r1, ..., r_rounds]`` (lazy, links not cached)."""
    links = link_table(edge_set, by)
    history = [initial_ranks(edge_set, by)]
    for _ in range(rounds):
        history.append(pagerank_step(links, history[-1], reset, damping, by))
    return history


def pagerank(edge_set: DataFrame, rounds: int = ROUNDS, reset: float = RESET,
             damping: float = DAMPING, by: Sequence[str] = (),
             hot_links: int = HOT_LINKS) -> DataFrame:
    """Ranks ``(node, rank)`` after ``rounds`` rounds over a distinct edge set.

    Runs eagerly: one job computes all rounds over the cached links, the
    final ranks are materialised, and the links are released.
    """
    cached, history = ranking_chain(edge_set, rounds, reset, damping, by,
                                    hot_links=hot_links)
    result = materialize(history[-1].select(*by, "node", "rank"))
    release(cached, history)
    return result


def pagerank_all_nodes(edge_set: DataFrame, rounds: int = ROUNDS, reset: float = RESET,
                       damping: float = DAMPING, hot_links: int = HOT_LINKS) -> DataFrame:
    """Variant that keeps every node: a node receiving nothing gets ``reset``.

    The node set is every source and destination of the edge set; nodes
    without out-edges start unranked but never send anything anyway.
    """
    links, hot = cached_links(edge_set, hot_links=hot_links)
    nodes = (
        links.select(F.col("src").alias("node"))
        .union(links.select(F.col("dst").alias("node")))
        .distinct()
    )
    ranks = _linked_nodes(links, ())
    for _ in range(rounds):
        totals = sum_contributions(rank_contributions(link_rank_join(links, ranks, hot=hot)))
        filled = nodes.join(totals, "node", "left").fillna(0.0, subset=["total"])
        ranks = damp(filled, reset, damping)
    result = materialize(ranks)
    release([df for df in (links, hot) if df is not None], [])
    return result


def ranks_sorted(ranks: DataFrame) -> DataFrame:
    """All ranked nodes in descending rank, ties by node, with 1-based positions.

    A range-partitioned global sort numbered from per-partition counts; a
    ``row_number`` over the whole order would pull every row into one task.
    """
    return with_global_position(ranks, [F.desc("rank"), F.asc("node")], "position").select(
        "position", "node", "rank"
    )


def top_ranked(ranks: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` highest-ranked nodes; ties broken by node (top-k, no full sort)."""
    return ranks.orderBy(F.desc("rank"), F.asc("node")).limit(k).select("node", "rank")
