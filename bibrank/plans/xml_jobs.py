"""Jobs over folders of bibliography XML files.

``xml_publications`` parses records once into the publication table
(``file_path, rec_offset, tag, rec_key, authors, venue``); the ranking jobs
build the same graph as the table jobs from it.  Names stay raw unless
``decode`` asks for HTML entities to be decoded after extraction (so a
decoded ``&lt;`` can never turn into markup).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions.entities import decode_entities_col
from bibrank.functions.records import spread
from bibrank.functions.xml_fields import line_authors, line_venue, record_key
from bibrank.operators import paper_rank as P
from bibrank.operators import rank as R
from bibrank.sources.rank_text import write_rank_text
from bibrank.session import materialize
from bibrank.sources.xml_scan import PUBLICATION_TAGS, scan_records


def xml_publications(spark: SparkSession, folder: str, tags: Sequence[str] = PUBLICATION_TAGS,
                     encoding: str = "UTF-8") -> DataFrame:
    """One publication row per kept record of the wanted tags (computed at once and stored)."""
    return materialize(scan_records(spark, folder, tags, encoding).select(
        "file_path", "rec_offset", "tag",
        record_key("xml").alias("rec_key"),
        line_authors("xml").alias("authors"),
        line_venue("xml").alias("venue"),
    ))


def xml_to_publications(spark: SparkSession, folder: str, table_path: str,
                        encoding: str = "UTF-8") -> DataFrame:
    """Parse the XML once and store the publication table as Parquet."""
    xml_publications(spark, folder, encoding=encoding).write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def rank_publications(pubs: DataFrame, decode: bool = False, rounds: int = R.ROUNDS) -> DataFrame:
    """Ranking rounds (five by default) over a publication table (``authors``, ``venue``)."""
    if decode:
        pubs = pubs.select(
            F.transform("authors", decode_entities_col).alias("authors"),
            decode_entities_col(F.col("venue")).alias("venue"),
        )
    return P.pagerank(spread(pubs.select("authors", "venue")), rounds=rounds)


def rank_xml_folder(spark: SparkSession, folder: str, tags: Sequence[str] = PUBLICATION_TAGS,
                    decode: bool = False, encoding: str = "UTF-8",
                    rounds: int = R.ROUNDS) -> DataFrame:
    """Ranks ``(node, rank)`` of the authors and venues of an XML folder."""
    return rank_publications(xml_publications(spark, folder, tags, encoding), decode, rounds)


def bibliography_pagerank(spark: SparkSession, input_folder: str, output_folder: str,
                          tags: Sequence[str] = PUBLICATION_TAGS, decode: bool = False,
                          encoding: str = "UTF-8") -> DataFrame:
    """XML folder in, sorted ``(node,rank)`` text lines out.

    Fails if ``output_folder`` exists.  Returns the ranks as ``(node, rank)``.
    """
    ranks = materialize(rank_xml_folder(spark, input_folder, tags, decode, encoding).select("node", "rank"))
    write_rank_text(ranks, output_folder)
    return ranks
