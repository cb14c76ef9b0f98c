"""From raw documents to a training mix, in five stages.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last one adds the place of each document in the mix.  The
stages are written as Parquet, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.decontamination import drop_contaminated
from bibrank.llm.keys import written
from bibrank.llm.line_dedup import drop_repeated_lines
from bibrank.llm.mixing import mix_sources
from bibrank.llm.ngram_join import drop_near_copies
from bibrank.llm.toxicity import drop_toxic, fit_toxicity
from bibrank.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled documents does not predict to be toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line blocks that an earlier one holds; those that lose all their text go."""
    left = drop_repeated_lines(docs, count="__lines_removed")
    left = left.where((F.col("__lines_removed") == 0) | (F.trim("text") != ""))
    return left.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The kept documents, with small sources repeated up to twice."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_join", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
