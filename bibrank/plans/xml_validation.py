"""Input checks and typed reads over XML bibliography folders.

``record_quarantine`` keeps clean records and sets malformed ones aside with
a reason; ``scan_report`` summarises a corpus per file and record type;
``structured_articles`` reads article records into typed columns, parsing
fields as XML elements rather than by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions.entities import decode_entities_col
from bibrank.session import materialize
from bibrank.functions.xml_fields import line_authors, line_venue, record_key, start_tag_attribute
from bibrank.sources.xml_scan import PUBLICATION_TAGS, RECORD_TAGS, scan_record_status

# A field line (author, journal, booktitle) that lacks its own end tag.
FIELD_UNCLOSED = r"(?md)^<(author|journal|booktitle)(?![^\n]*</\1>)"
# A field line indented by spaces or tabs.
INDENTED_FIELD = r"(?md)^[ \t]+<(author|journal|booktitle)"


def record_issues(xml: Column) -> Column:
    """Sorted labels of the problems of a kept record."""
    authors = line_authors(xml)
    labels = F.array(
        F.when(xml.rlike(FIELD_UNCLOSED), F.lit("field_unclosed")),
        F.when(xml.rlike(INDENTED_FIELD), F.lit("indented_field")),
        F.when(F.size(authors) == 0, F.lit("no_authors")),
        F.when(line_venue(xml) == "", F.lit("no_venue")),
    )
    return F.array_sort(F.filter(labels, lambda x: x.isNotNull()))


def record_status(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Every article or inproceedings start tag with status, issues and kept text."""
    status = scan_record_status(spark, folder, PUBLICATION_TAGS, encoding)
    empty = F.array().cast("array<string>")
    return status.select(
        "file_path", "rec_offset", "tag", "status",
        F.when(F.col("status") == "ok", record_issues(F.col("xml"))).otherwise(empty).alias("issues"),
        "xml",
    )


def record_quarantine(spark: SparkSession, folder: str, clean_dir: str, quarantine_dir: str,
                      encoding: str = "UTF-8") -> DataFrame:
    """Write ok records as publications and the rest to a quarantine table.

    Returns ``file_path, rec_offset, tag, status, issues`` for every start tag.
    """
    checked = record_status(spark, folder, encoding).persist()
    clean = checked.where(F.col("status") == "ok").select(
        "file_path", "rec_offset", "tag", record_key("xml").alias("rec_key"),
        line_authors("xml").alias("authors"), line_venue("xml").alias("venue"), "issues",
    )
    clean.write.mode("errorifexists").parquet(clean_dir)
    checked.where(F.col("status") != "ok").select(
        "file_path", "rec_offset", "tag", "status"
    ).write.mode("errorifexists").parquet(quarantine_dir)
    result = materialize(checked.select("file_path", "rec_offset", "tag", "status", "issues"))
    checked.unpersist()
    return result


def scan_report(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Per file and record tag: kept and dropped records and author lines."""
    status = scan_record_status(spark, folder, RECORD_TAGS, encoding)
    ok = F.col("status") == "ok"
    return status.groupBy("file_path", "tag").agg(
        F.sum(ok.cast("long")).alias("records"),
        F.sum((~ok).cast("long")).alias("dropped"),
        F.coalesce(F.sum(F.when(ok, F.size(line_authors(F.col("xml"))))), F.lit(0))
        .cast("long").alias("author_lines"),
    )


def _children(xml: Column, name: str) -> Column:
    """The content of every child of that name; empty for a self-closing one."""
    return F.regexp_extract_all(xml, F.lit(rf"(?s)<{name}(?:\s[^>]*)?(?:/>|(?<!/)>(.*?)</{name}>)"), 1)


def _text_content(raw: Column) -> Column:
    """Inner markup removed, entities decoded, white space trimmed."""
    no_markup = F.regexp_replace(raw, r"<[^>]*>", "")
    return F.regexp_replace(decode_entities_col(no_markup), r"^\s+|\s+$", "")


def _last_child(xml: Column, name: str) -> Column:
    return _text_content(F.try_element_at(_children(xml, name), F.lit(-1)))


def structured_articles(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Kept article records as typed columns (fields parsed as elements).

    ``mdate`` is null unless the attribute is a valid yyyy-mm-dd date;
    ``year`` is null unless its trimmed text is an integer.
    """
    status = scan_record_status(spark, folder, ("article",), encoding)
    xml = F.col("xml")
    mdate_text = start_tag_attribute(xml, "mdate")
    return status.where(F.col("status") == "ok").select(
        "file_path", "rec_offset",
        start_tag_attribute(xml, "key").alias("rec_key"),
        F.when(mdate_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), mdate_text.try_cast("date")).alias("mdate"),
        F.transform(_children(xml, "author"), _text_content).alias("authors"),
        _last_child(xml, "title").alias("title"),
        _last_child(xml, "journal").alias("journal"),
        _last_child(xml, "year").try_cast("int").alias("year"),
        _last_child(xml, "volume").alias("volume"),
        _last_child(xml, "number").alias("number"),
        _last_child(xml, "pages").alias("pages"),
        F.transform(_children(xml, "ee"), _text_content).alias("ee"),
        _last_child(xml, "url").alias("url"),
    )
