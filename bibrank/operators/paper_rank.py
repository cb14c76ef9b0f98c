"""The ranking of :mod:`bibrank.operators.rank` computed from publications, without sending their edges.

A publication of n authors has n^2 edges, and a ranking round over edges sends
one share along each of them.  Here every author sends one share to each of
their publications, and the publication hands the sum of its shares on to all
its authors and its venue: 2n + 1 messages for the same sum.

What an author so sends to a neighbour more often than the one link between
them allows (because they share several publications), and what comes back to
the author, is counted once beforehand and taken off again in every round.
Whether a node receives anything at all is decided on whole numbers, so nodes
without ranked neighbours drop out exactly as they do in a round over edges.

Only the count of links looks at pairs: each author's rows with the numbers of
all co-authors are shuffled once, and everything else follows in that stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibrank.operators.rank import DAMPING, RESET, ROUNDS
from bibrank.session import Steps, materialize


@dataclass
class PaperGraph:
    """Publications prepared for ranking rounds; nodes are numbers that ``names`` explains.

    ``memberships`` has ``node, paper, degree`` for every author of every
    publication, ``receivers`` each publication's authors and venue, and
    ``surplus`` how many shares too many ``node`` sends to ``to``.
    """

    by: tuple[str, ...]
    steps: Steps
    names: DataFrame
    degrees: DataFrame
    memberships: DataFrame
    receivers: DataFrame
    surplus: DataFrame

    def release(self) -> None:
        """Give back everything that was cached or stored; no rows of the graph may be read again."""
        for df in (self.memberships, self.receivers, self.surplus):
            df.unpersist()
        self.steps.clear()


def node_names(pubs: DataFrame) -> DataFrame:
    """Every distinct author and venue of ``pubs`` as ``name``, found in one pass."""
    return pubs.select(F.explode(F.concat("authors", F.array("venue"))).alias("name")).distinct()


def numbered_names(names: DataFrame) -> tuple[DataFrame, int]:
    """``(id, name)`` of every distinct ``name``, and the seed with which no two of them have the same hash."""
    seed = 0
    while True:
        numbered = names.select(F.xxhash64("name", F.lit(seed)).alias("id"), "name")
        if numbered.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
            return numbered, seed
        seed += 1


def _link_counts(papers: DataFrame, by: Sequence[str], partitions: int) -> DataFrame:
    """``node, to, n``: the node's out-degree where ``to`` is null, else the shares too many that it sends there."""
    sent = papers.select(*by, F.explode("members").alias("node"), "venue", "receivers").repartition(partitions, *by, "node")
    times = sent.select(*by, "node", "venue", F.explode("receivers").alias("to")).groupBy(*by, "node", "to").agg(
        F.count(F.lit(1)).alias("times"),
        F.max(((F.col("to") != F.col("node")) | (F.col("venue") == F.col("node"))).cast("long")).alias("linked"))
    surplus = F.col("times") - F.col("linked")
    degree = F.struct(F.lit(None).cast("long").alias("to"), F.col("linked").alias("n"))
    counts = F.when(surplus > 0, F.array(degree, F.struct("to", surplus.alias("n")))).otherwise(F.array(degree))
    return times.select(*by, "node", F.explode(counts).alias("c")).groupBy(*by, "node", F.col("c.to").alias("to")).agg(F.sum("c.n").alias("n"))


def paper_graph(pubs: DataFrame, by: Sequence[str] = ()) -> PaperGraph:
    """The graph of ``pubs`` (``authors``, ``venue`` and the columns ``by``, one graph for each of their values)."""
    spark = pubs.sparkSession
    steps = Steps(spark, "paper-ranks")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pubs = pubs.where(F.size("authors") > 0)
    names, seed = numbered_names(steps.store(node_names(pubs)))
    members = F.array_sort(F.array_distinct(F.transform("authors", lambda a: F.xxhash64(a, F.lit(seed)))))
    # Repeated records and versions with the same authors and venue add no links.
    papers = steps.store(
        pubs.select(*by, members.alias("members"), F.xxhash64("venue", F.lit(seed)).alias("venue")).distinct()
        .select("*", F.monotonically_increasing_id().alias("paper"))
    ).withColumn("receivers", F.concat("members", F.array("venue")))
    counts = steps.store(_link_counts(papers, by, partitions))
    degrees = counts.where("to IS NULL AND n > 0").select(*by, "node", F.col("n").alias("degree"))

    def kept(df: DataFrame, *keys: str) -> DataFrame:
        """``df`` cached by its join keys; a filled cache shows its partitioning, so no round shuffles it again."""
        df = df.repartition(partitions, *keys).persist(StorageLevel.MEMORY_AND_DISK)
        df.count()
        return df

    return PaperGraph(
        tuple(by), steps, names, degrees,
        kept(papers.select(*by, F.explode("members").alias("node"), "paper").join(degrees, [*by, "node"]), *by, "node"),
        kept(papers.select(*by, "paper", "receivers"), "paper"),
        kept(counts.where("to IS NOT NULL").join(degrees, [*by, "node"]).select(*by, "node", "to", "n", "degree"), *by, "node"),
    )


def initial_ranks(graph: PaperGraph) -> DataFrame:
    """Rank 1.0 for every author."""
    return graph.degrees.select(*graph.by, "node", F.lit(1.0).alias("rank"))


def totals(graph: PaperGraph, ranks: DataFrame, all_nodes: bool = False) -> DataFrame:
    """``node, total``: the shares each node receives in one round; with ``all_nodes`` 0 for those that receive none."""
    by, share = graph.by, F.col("rank") / F.col("degree")
    gathered = graph.memberships.join(ranks, [*by, "node"]).groupBy("paper").agg(F.sum(share).alias("share"), F.count(F.lit(1)).alias("senders"))
    received = graph.receivers.join(gathered, "paper").select(*by, F.explode("receivers").alias("node"), "share", "senders")
    taken_off = graph.surplus.join(ranks, [*by, "node"]).select(*by, F.col("to").alias("node"), (-share * F.col("n")).alias("share"), (-F.col("n")).alias("senders"))
    messages = received.unionByName(taken_off)
    if all_nodes:
        messages = messages.unionByName(graph.names.select(F.col("id").alias("node"), F.lit(0.0).alias("share"), F.lit(0).cast("long").alias("senders")))
    summed = messages.groupBy(*by, "node").agg(F.sum("share").alias("total"), F.sum("senders").alias("senders"))
    if all_nodes:
        return summed.select("node", F.when(F.col("senders") > 0, F.col("total")).otherwise(0.0).alias("total"))
    return summed.where("senders > 0").select(*by, "node", "total")


def next_ranks(graph: PaperGraph, ranks: DataFrame, reset: float = RESET, damping: float = DAMPING, all_nodes: bool = False) -> DataFrame:
    """The ranks after one more round, computed and stored."""
    return graph.steps.store(totals(graph, ranks, all_nodes).select(*graph.by, "node", (F.lit(reset) + F.lit(damping) * F.col("total")).alias("rank")))


def ranks_after(graph: PaperGraph, rounds: int = ROUNDS, reset: float = RESET, damping: float = DAMPING, all_nodes: bool = False) -> DataFrame:
    """The ranks after ``rounds`` rounds from the initial ones."""
    ranks = initial_ranks(graph)
    for _ in range(rounds):
        ranks = next_ranks(graph, ranks, reset, damping, all_nodes)
    return ranks


def links_to_venues(graph: PaperGraph, venues: DataFrame) -> DataFrame:
    """The distinct links ``(src, dst)`` of one graph that end at a publication's venue or another one of ``venues`` (``name``)."""
    papers = graph.receivers.select("paper", F.slice("receivers", 1, F.size("receivers") - 1).alias("members"), F.element_at("receivers", -1).alias("venue"))
    published = papers.select(F.explode("members").alias("src"), F.col("venue").alias("dst"))
    # Co-authors of an author who bears a venue's name.
    numbers = graph.names.join(venues, "name", "left_semi").select(F.col("id").alias("node"))
    named_so = graph.memberships.join(numbers, "node", "left_semi").select("paper", F.col("node").alias("dst"))
    beside = papers.join(named_so, "paper").select(F.explode("members").alias("src"), "dst").where("src <> dst")
    return published.unionByName(beside).distinct()


def named(graph: PaperGraph, rows: DataFrame) -> DataFrame:
    """``rows`` with the nodes' names instead of their numbers."""
    others = [c for c in rows.columns if c not in (*graph.by, "node")]
    return rows.join(graph.names.withColumnRenamed("id", "node"), "node").select(*graph.by, F.col("name").alias("node"), *others)


def numbered(graph: PaperGraph, rows: DataFrame) -> DataFrame:
    """The reverse of :func:`named`."""
    others = [c for c in rows.columns if c not in (*graph.by, "node")]
    return rows.withColumnRenamed("node", "name").join(graph.names, "name").select(*graph.by, F.col("id").alias("node"), *others)


def pagerank(pubs: DataFrame, rounds: int = ROUNDS, reset: float = RESET, damping: float = DAMPING,
             by: Sequence[str] = (), all_nodes: bool = False) -> DataFrame:
    """Ranks ``(node, rank)`` after ``rounds`` rounds over the distinct edges of ``pubs``.

    Runs eagerly and stores every round, so a lost executor costs one round.
    With ``all_nodes`` (for a single graph) nodes that receive nothing keep
    the rank ``reset`` instead of dropping out.
    """
    graph = paper_graph(pubs, by)
    result = materialize(named(graph, ranks_after(graph, rounds, reset, damping, all_nodes)))
    graph.release()
    return result
