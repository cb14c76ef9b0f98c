"""Readers for the bibliography tables kept as Parquet.

``tables_dir`` is a folder holding one ``<name>.parquet`` per table:
``bib_records`` (publication record versions as they arrived),
``person_records`` (home-page records), ``venue_catalog`` and
``bib_xml_chunks`` (raw XML files cut into pieces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bib_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication record versions as they arrived."""
    return read_table(spark, tables_dir, "bib_records")


def person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-page records: a person's name spellings, pages and affiliation."""
    return read_table(spark, tables_dir, "person_records")


def venue_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog of known venues (fixed size)."""
    return read_table(spark, tables_dir, "venue_catalog")


def bib_xml_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw XML files cut into ordered text pieces."""
    return read_table(spark, tables_dir, "bib_xml_chunks")
