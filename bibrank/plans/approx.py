"""Cheap one-pass estimates: graph size, authors per venue, rank quantiles, top authors.

The distinct counts are HyperLogLog sketches (mergeable, so every map task
sketches its share and only the sketches are shuffled); quantiles use
Spark's approximate percentile summary, and frequent authors come from its
frequent-items sketch.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions.records import publications
from bibrank.operators import edges as E
from bibrank.plans.analytics import ranks_of
from bibrank.sources.tables import bib_records

# 2^16 registers: about 0.4% standard error, well inside a 2% bound.
SKETCH_LG_K = 16
# Per venue: small venues stay in the sketch's exact list mode, large ones
# get 2^14 registers (about 0.8% standard error against a 5% bound).
VENUE_LG_K = 14
QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def _nonempty(column: str) -> F.Column:
    """The sketch skips empty strings, and '' is a real node; prefix every value."""
    return F.concat(F.lit("="), F.col(column))


def approx_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct nodes, distinct edges and distinct authors of the ranking graph."""
    edges = E.publication_edges(publications(bib_records(spark, tables_dir)))
    # A length prefix makes the pair encoding unambiguous for any names.
    pair = F.concat(F.length("src").cast("string"), F.lit(":"), F.col("src"), F.col("dst"))
    sketches = edges.agg(
        F.hll_sketch_agg(_nonempty("src"), SKETCH_LG_K).alias("s"),
        F.hll_sketch_agg(_nonempty("dst"), SKETCH_LG_K).alias("d"),
        F.hll_sketch_agg(pair, SKETCH_LG_K).alias("e"),
    )
    return sketches.select(
        F.hll_sketch_estimate(F.hll_union("s", "d")).cast("double").alias("nodes"),
        F.hll_sketch_estimate("e").cast("double").alias("edges"),
        F.hll_sketch_estimate("s").cast("double").alias("authors"),
    )


def approx_distinct_authors_per_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors of every venue string (0 when it has none)."""
    pubs = publications(bib_records(spark, tables_dir))
    return (
        pubs.select("venue", F.explode_outer("authors").alias("author"))
        .groupBy("venue")
        .agg(F.hll_sketch_agg(_nonempty("author"), VENUE_LG_K).alias("_s"))
        .select("venue", F.hll_sketch_estimate("_s").cast("double").alias("authors"))
    )


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate rank quantiles (rank error at most 0.0001 of the node count)."""
    ranks = ranks_of(bib_records(spark, tables_dir))
    qs = ranks.agg(F.percentile_approx("rank", QUANTILES, 10000).alias("q"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("q")))
        .alias("pq")
    ).select(F.col("pq.p").alias("p"), F.col("pq.q").alias("q"))


def approx_top_authors(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Authors holding more than ``share`` of all author occurrences.

    One pass keeps a frequent-items sketch of fixed size per task.  It tracks
    ``100 / share`` authors, which keeps an estimate within 3 % of the share
    that it is compared with; the cut lies 5 % below that share, so no author
    above it is missed and none below nine tenths of it is returned.
    """
    occ = publications(bib_records(spark, tables_dir)).select(F.explode("authors").alias("author"))
    top = occ.where("author IS NOT NULL").agg(
        F.expr(f"approx_top_k(author, {ceil(1.2 / share)}, {ceil(100 / share)})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    return top.select("total", F.inline("top").alias("author", "n")).where(
        F.col("n") > 0.95 * share * F.col("total")
    ).select("author", F.col("n").cast("double").alias("occurrences"))
