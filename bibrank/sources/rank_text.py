"""Ranks as unquoted ``(node,rank)`` text lines, and back.

Lines are written in descending rank, ties by node, so the part files read
in file-name order give the ranking.  Names are not escaped; reading splits
each line at its last comma.  The rank is Spark's text form of the double,
which reads back as the same double.  Writing fails if the folder exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.operators.ordering import with_global_position

_LINE = r"(?s)^\((.*),([^,]*)\)\z"


def rank_lines(ranks: DataFrame) -> DataFrame:
    """One ``value`` line per rank row, globally sorted (range-partitioned)."""
    return ranks.orderBy(F.desc("rank"), F.asc("node")).select(
        F.concat(F.lit("("), F.col("node"), F.lit(","), F.col("rank").cast("string"), F.lit(")"))
        .alias("value")
    )


def write_rank_text(ranks: DataFrame, path: str) -> None:
    """Write sorted ``(node,rank)`` lines into a new folder; error if it exists."""
    rank_lines(ranks).write.mode("errorifexists").text(path)


def read_rank_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines read back in file-name order: ``line_no, node, rank``.

    Only a line feed ends a line, so names may hold any other character.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_lid"),
        "value",
    )
    numbered = with_global_position(lines, [F.col("_file"), F.col("_block"), F.col("_lid")],
                                    "line_no")
    return numbered.select(
        "line_no",
        F.regexp_extract("value", _LINE, 1).alias("node"),
        F.regexp_extract("value", _LINE, 2).cast("double").alias("rank"),
    )
