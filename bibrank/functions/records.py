"""Column expressions that turn record rows into publications.

A publication is an author list and one venue string.  Authors and venues
share one namespace and are exact strings: no trimming, decoding or case
folding happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def venue_of(journal: str | Column = "journal", booktitle: str | Column = "booktitle") -> Column:
    """journal if set, else booktitle if set, else the empty string."""
    return F.coalesce(F.col(journal) if isinstance(journal, str) else journal,
                      F.col(booktitle) if isinstance(booktitle, str) else booktitle,
                      F.lit(""))


def present_authors(authors: str | Column = "authors") -> Column:
    """The non-null elements of an author array, in order; a null array gives []."""
    col = F.col(authors) if isinstance(authors, str) else authors
    return F.coalesce(F.filter(col, lambda a: a.isNotNull()), F.array().cast("array<string>"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields too few tasks.

    A record with n authors becomes n^2 edges, so the expansion after the
    scan is the heavy step.  A large corpus already scans in thousands of
    splits and is left alone; a single small file (one Parquet row group)
    would otherwise put the whole expansion into one task.  Only the pruned
    publication columns cross this shuffle, never the edges.  Meant for
    plans that start at a scan: asking a plan with a shuffle for its
    partition count makes adaptive execution run that shuffle first.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def publications(records: DataFrame, *keep: str, scanned: bool = True) -> DataFrame:
    """One row per record: ``authors`` (non-null, in order) and ``venue``.

    Columns named in ``keep`` (such as ``rec_key`` or ``year``) are carried
    along; every other column is pruned so the Parquet scan reads only what
    the graph needs.  ``scanned=False`` marks records that come out of a
    shuffle (already spread), which skips :func:`spread`.
    """
    pubs = records.select(
        *keep,
        present_authors("authors").alias("authors"),
        venue_of().alias("venue"),
    )
    return spread(pubs) if scanned else pubs
