"""Spelling jobs: entity decoding, accent stripping and merged-name ranking.

Decoding runs once per distinct raw string (after a map-side combined
count), and the Python accent step runs once per distinct decoded string,
so the slow path sees each spelling once however often it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions.entities import (
    canonical_name_col,
    canonical_names_col,
    decode_entities_col,
    strip_accents_col,
)
from bibrank.functions.records import present_authors, spread, venue_of
from bibrank.operators import paper_rank as P
from bibrank.session import Steps
from bibrank.sources.tables import bib_records


def author_occurrences(records: DataFrame) -> DataFrame:
    """Distinct raw author strings with their number of occurrences."""
    return (
        records.select(F.explode(present_authors("authors")).alias("raw"))
        .groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"))
    )


def decode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw author string, its decoded form and its occurrences."""
    occ = author_occurrences(bib_records(spark, tables_dir))
    return occ.select("raw", decode_entities_col(F.col("raw")).alias("decoded"), "occurrences")


def strip_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct decoded author name and its accent-free form."""
    decoded = decode_entities(spark, tables_dir).select(F.col("decoded").alias("name")).distinct()
    return decoded.select("name", strip_accents_col(F.col("name")).alias("stripped"))


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical spellings that at least two distinct raw strings map to."""
    occ = author_occurrences(bib_records(spark, tables_dir))
    canon = occ.select("raw", "occurrences", canonical_name_col(F.col("raw")).alias("canonical"))
    groups = canon.groupBy("canonical").agg(
        F.array_sort(F.collect_list("raw")).alias("variants"),
        F.sum("occurrences").alias("occurrences"),
    )
    return groups.where(F.size("variants") >= 2).select("canonical", "variants", "occurrences")


def canonical_publications(records: DataFrame) -> DataFrame:
    """Publications with every author and the venue in canonical form.

    Decoding and white space run on the JVM; the accent step runs in one
    Arrow-batched Python call per batch of rows (ASCII names return at
    once), so no occurrence is shuffled to reach its canonical form.
    """
    pubs = spread(records.select(
        present_authors("authors").alias("authors"), venue_of().alias("venue")
    ))
    return pubs.select(
        canonical_names_col(F.col("authors")).alias("authors"),
        canonical_name_col(F.col("venue")).alias("venue"),
    )


def pagerank_merged_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking after replacing every spelling with its canonical form."""
    pubs = canonical_publications(bib_records(spark, tables_dir))
    return P.pagerank(Steps(spark, "canonical-publications").store(pubs))
