"""Publication columns as XML files (root ``bib``, one ``record`` per row), and back.

Uses Spark's XML data source.  An array column becomes one child element
per element (named by the column), so ``authors`` is written as repeated
``author`` children; null values and null elements give no element, and the
writer escapes markup characters so every string reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT_TAG = "bib"
ROW_TAG = "record"


def write_publication_xml(df: DataFrame, path: str, root_tag: str = ROOT_TAG,
                          row_tag: str = ROW_TAG) -> None:
    """Write ``rec_key, title, authors`` as XML into a new folder; error if it exists."""
    out = df.select(
        "rec_key", "title",
        F.filter("authors", lambda a: a.isNotNull()).alias("author"),
    )
    (out.write.format("xml").mode("errorifexists")
     .option("rootTag", root_tag).option("rowTag", row_tag)
     .save(path))


def read_publication_xml(spark: SparkSession, path: str, row_tag: str = ROW_TAG) -> DataFrame:
    """Read the files back: ``rec_key, title, authors`` (an absent list is null)."""
    back = (
        spark.read.format("xml").option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .schema("rec_key string, title string, author array<string>")
        .load(path)
    )
    return back.select(
        "rec_key", "title",
        F.when(F.size("author") > 0, F.col("author")).alias("authors"),
    )


def read_xml_rows(spark: SparkSession, path: str, row_tag: str, drop_malformed: bool = False,
                  schema: str | None = None) -> DataFrame:
    """Rows of one element type from well-formed XML files, with inferred columns.

    Spark's XML source: one row per ``row_tag`` element, attributes as
    ``_name`` columns.  ``drop_malformed`` drops records the parser rejects
    (for example, ones using entities the files do not declare) instead of
    keeping them as rows of nulls.  For bibliography files with undeclared
    entities, pretty-printing or records cut mid-file, use the record scan
    and ``structured_articles`` instead.
    """
    reader = (spark.read.format("xml").option("rowTag", row_tag)
              .option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE"))
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)
