"""Round trips through the library's file sinks, for the publication table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibrank.plans.graph import pagerank
from bibrank.sources.rank_text import read_rank_text, write_rank_text
from bibrank.sources.tables import bib_records
from bibrank.sources.xml_sink import read_publication_xml, write_publication_xml


def publication_xml_round_trip(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write ``rec_key, title, authors`` of every record row as XML and read it back."""
    write_publication_xml(bib_records(spark, tables_dir), out_dir)
    return read_publication_xml(spark, out_dir)


def rank_text_round_trip(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the ranking as sorted text lines and read them back with line numbers."""
    write_rank_text(pagerank(spark, tables_dir), out_dir)
    return read_rank_text(spark, out_dir)
