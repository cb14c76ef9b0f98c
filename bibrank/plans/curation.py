"""Keeping the bibliography clean before it is ranked: double entries, deliveries, changes.

A publication is recognised by its fingerprint: title, authors and year in a
plain form that ignores case, accents, entities, punctuation and the order
of the authors.  A differing letter makes a different publication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.functions.entities import canonical_name_col, canonical_names_col, squeeze_spaces
from bibrank.functions.records import present_authors, spread
from bibrank.plans.analytics import SNAPSHOT_CUT, latest_versions
from bibrank.session import list_names, path_exists
from bibrank.sources.tables import bib_records, read_table

#: The 32 ASCII punctuation characters.
PUNCTUATION = r"[!-/:-@\[-`{-~]"
FINGERPRINT = ["title", "authors", "year"]


def _plain(canonical: Column) -> Column:
    return squeeze_spaces(F.regexp_replace(F.lower(canonical), PUNCTUATION, " "))


def fingerprints(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the fingerprint of every row; ``authors`` is never null."""
    canonical = spread(rows.select(*keep, "title", "authors", "year")).select(
        *keep, canonical_name_col(F.col("title")).alias("title"),
        canonical_names_col(present_authors("authors")).alias("authors"), "year")
    names = F.filter(F.transform("authors", _plain), lambda a: a != "")
    return canonical.select(*keep, _plain(F.col("title")).alias("title"),
                            F.array_sort(F.array_distinct(names)).alias("authors"), "year")


def _feed_key() -> Column:
    return F.concat(F.lit("feed/"), F.col("entry_id").cast("string"))


def duplicate_record_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publications entered under several keys, in the records or the delivered feed.

    One row per fingerprint with its keys.  Versions and repeats under one
    key are no duplicates; rows without a year or title are left out.
    """
    records = bib_records(spark, tables_dir)
    feed = read_table(spark, tables_dir, "bib_feed").withColumn("rec_key", _feed_key())
    rows = fingerprints(records, "rec_key").unionByName(fingerprints(feed, "rec_key"))
    return (
        rows.where(F.col("year").isNotNull() & (F.col("title") != ""))
        .groupBy(*FINGERPRINT).agg(F.array_sort(F.collect_set("rec_key")).alias("rec_keys"))
        .where(F.size("rec_keys") >= 2)
    )


# --------------------------------------------------------------- deliveries

def feed_decisions(records: DataFrame, feed: DataFrame) -> DataFrame:
    """``(entry_id, status, rec_key, reason)`` of every delivered entry.

    ``rejected`` entries lack a year, title or author; ``known`` ones are in
    the records already, in any version; of the others the one with the
    smallest id is ``new`` and the rest are ``repeated``.  ``rec_key`` is the
    record that the entry stands for, ``reason`` what a rejected entry lacks.
    """
    reason = (
        F.when(F.col("year").isNull(), "no year")
        .when(F.coalesce("title", F.lit("")) == "", "no title")
        .when(F.size("authors") == 0, "no authors")
    )
    entries = fingerprints(feed, "entry_id").withColumn("reason", reason)
    usable = entries.where(F.col("reason").isNull()).drop("reason")
    known = fingerprints(records, "rec_key").groupBy(*FINGERPRINT).agg(F.min("rec_key").alias("known_key"))
    first = usable.groupBy(*FINGERPRINT).agg(F.min("entry_id").alias("first_id"))
    decided = usable.join(first.join(known, FINGERPRINT, "left"), FINGERPRINT).select(
        "entry_id",
        F.when(F.col("known_key").isNotNull(), "known")
        .when(F.col("entry_id") == F.col("first_id"), "new").otherwise("repeated").alias("status"),
        F.coalesce("known_key", F.concat(F.lit("feed/"), F.col("first_id").cast("string"))).alias("rec_key"),
        F.lit(None).cast("string").alias("reason"),
    )
    rejected = entries.where(F.col("reason").isNotNull()).select(
        "entry_id", F.lit("rejected").alias("status"), F.lit(None).cast("string").alias("rec_key"), "reason")
    return decided.unionByName(rejected)


def _write_snapshot(df: DataFrame, folder: str) -> None:
    """Write ``df`` as the next numbered snapshot below ``folder``; older ones stay."""
    taken = [int(n.split("-")[1]) for n in list_names(df.sparkSession, folder) if n.startswith("snapshot-")]
    df.write.parquet(f"{folder}/snapshot-{max(taken, default=0) + 1:06d}")


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest completely written snapshot below ``folder``."""
    complete = [n for n in list_names(spark, folder)
                if n.startswith("snapshot-") and path_exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete snapshot below {folder}")
    return spark.read.parquet(f"{folder}/{max(complete)}")


def import_feed(records: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Add a delivered feed to the bibliography; returns ``(entry_id, status, rec_key)``.

    Writes three tables below ``out_dir``, each as a new snapshot (see
    :func:`read_snapshot`): ``publications``, the newest version of every
    record plus every new entry, in the columns of the records;
    ``quarantine``, the rejected entries with a reason; and ``decisions``.
    They follow from the records and the feed alone, so the same import run
    again, or after a crash, gives the same rows.
    """
    spark, root = records.sparkSession, out_dir.rstrip("/")
    _write_snapshot(feed_decisions(records, feed), f"{root}/decisions")
    decisions = read_snapshot(spark, f"{root}/decisions")
    new = feed.join(decisions.where("status = 'new'").select("entry_id", "rec_key"), "entry_id").select(
        "rec_key", F.col("received").alias("mdate"), F.col("received").cast("timestamp").alias("ingest_ts"),
        "authors", "title", F.col("venue").alias("journal"), "year", "pages", "ee")
    _write_snapshot(latest_versions(records).unionByName(new, allowMissingColumns=True), f"{root}/publications")
    rejected = decisions.where("status = 'rejected'").select("entry_id", "reason")
    _write_snapshot(feed.join(rejected, "entry_id"), f"{root}/quarantine")
    return decisions.select("entry_id", "status", "rec_key")


def bibliography_import(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Import the delivered feed of a table folder into the bibliography kept below ``out_dir``."""
    return import_feed(bib_records(spark, tables_dir), read_table(spark, tables_dir, "bib_feed"), out_dir)


# ------------------------------------------------------------------ changes

def bibliography_changes(spark: SparkSession, tables_dir: str, cut: dt.date = SNAPSHOT_CUT) -> DataFrame:
    """Records added since the snapshot before ``cut``, and those changed with the names of their changed fields.

    Compares the newest version of each record with its newest version
    before ``cut``; changes made and undone in between do not show.
    """
    records = bib_records(spark, tables_dir)
    compared = sorted(set(records.columns) - {"rec_key", "mdate", "ingest_ts"})
    before = F.col("mdate") < F.lit(cut)
    versions = records.groupBy("rec_key").agg(
        F.max("mdate").alias("mdate"),
        F.max_by(F.struct(*compared), "mdate").alias("new"),
        F.max_by(F.struct(*compared), F.when(before, F.col("mdate"))).alias("old"),
    )
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared)))
    added = F.col("old").isNull()
    return versions.select(
        "rec_key", F.when(added, "added").otherwise("changed").alias("change"), "mdate",
        F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("fields"),
    ).where((F.col("change") == "added") | (F.size("fields") > 0))
