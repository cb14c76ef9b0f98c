"""Mixing sources to target weights by temperature.

A source with the share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``: 1 keeps the corpus as it is, 0 treats all sources alike.
The exponent is found by repeated section of the interval, for a target
entropy of the weights or for a limit on how often a source repeats.

Budgets are realised in blocks.  Each source is dealt by hash into blocks of
documents; every epoch runs through the blocks in an order of its own, and the
last epoch of a source stops when its token budget is met.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibrank.llm.keys import broadcast_if_small, row_key, written
from bibrank.sources.tables import read_table

BLOCKS = 1024
MAX_REPEATS = 2.0


def _tokens() -> Column:
    return F.when(F.col("text").rlike(r"\S"), F.size(F.split(F.trim("text"), r"\s+"))).otherwise(0).cast("long")


def _measures(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """``(entropy of the weights, most repeats)`` for each exponent, in one pass.

    Repeats count from the source that is used least: it is seen once, whole.
    """
    sums = []
    for i, a in enumerate(exponents):
        power = F.pow("share", F.lit(a))
        sums += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log("share")).alias(f"l{i}"),
                 (F.max(power / F.col("share")) / F.min(power / F.col("share"))).alias(f"r{i}")]
    row = shares.agg(*sums).first()
    return [(float(log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"]), float(row[f"r{i}"])) for i, a in enumerate(exponents)]


def find_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent from 0 to 1 that meets the target.

    With ``entropy`` (in nats) the weights' entropy comes closest to it; with
    ``max_repeats`` the weights are as even as the limit allows.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        grid = [low + (high - low) * i / 16 for i in range(17)]
        fits = [h <= entropy if entropy is not None else r <= max_repeats for h, r in _measures(shares, grid)]
        first = fits.index(True) if True in fits else 16
        low, high = grid[max(first - 1, 0)], grid[first]
    return high


def mixing_plan(documents: DataFrame, entropy: float | None = None, max_repeats: float | None = MAX_REPEATS,
                total_tokens: int | None = None, seed: int = 0) -> DataFrame:
    """``(source, block, epoch, position)``: which blocks of each source are used, how often and in what order.

    Without ``total_tokens`` the total is the least that uses every source
    whole, so that no document is lost.  A block of the last epoch counts if
    at least half of it fits in the budget.
    """
    blocks = written(documents.select("source", _block(seed), _tokens().alias("tokens"))
                     .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "source-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    corpus = sources.agg(F.sum("source_tokens")).first()[0] or 0
    shares = sources.where("source_tokens > 0").withColumn("share", F.col("source_tokens") / F.lit(max(corpus, 1))).persist()
    exponent = find_exponent(shares, entropy, max_repeats) if corpus else 1.0
    power = F.pow("share", F.lit(exponent))
    norm, least = shares.agg(F.sum(power), F.min(power / F.col("share"))).first() if corpus else (1.0, 1.0)
    total = total_tokens if total_tokens is not None else corpus * norm / least if corpus else 0
    budgets = sources.select("source", "source_tokens", F.when(
        F.col("source_tokens") > 0,
        F.pow(F.col("source_tokens") / max(corpus, 1), F.lit(exponent)) / norm * total / F.col("source_tokens"),
    ).otherwise(1.0).alias("epochs"))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    return (
        blocks.join(budgets, blocks["source"].eqNullSafe(budgets["source"])).drop(budgets["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.round("epochs", 9)).cast("int") - 1)))
        .withColumn("position", F.row_number().over(order))
        .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens") / 2)
        .where(F.col("before") <= (F.col("epochs") - F.col("epoch") + 1e-9) * F.col("source_tokens"))
        .select("source", "block", "epoch", "position")
    )


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(row_key(), F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block")


def mix_sources(documents: DataFrame, **targets) -> DataFrame:
    """``documents`` repeated to the target weights, with ``mix_epoch`` and ``mix_position``.

    Reading each source by epoch and position gives its permuted order.
    ``targets`` are those of ``mixing_plan``.  Documents without a source
    form a source of their own; a source without any words is passed on once.
    An empty table stays empty.
    Columns that already have the names of the two new ones are replaced.
    """
    plan = mixing_plan(documents, **targets).select(
        F.col("source").alias("__source"), F.col("block").alias("__block"), F.col("epoch").alias("__epoch"), F.col("position").alias("__position"))
    columns = [c for c in documents.columns if c.lower() not in ("mix_epoch", "mix_position")]
    seed = targets.get("seed", 0)
    plan = broadcast_if_small(written(plan, "mixing-plan"))
    joined = documents.withColumn("__own_block", _block(seed)).join(
        plan, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__own_block") == F.col("__block")))
    return joined.select(*(F.col(f"`{c}`") for c in columns), F.col("__epoch").alias("mix_epoch"), F.col("__position").alias("mix_position"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more, none used more than twice as often as another."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "source", "mix_epoch", "mix_position")
