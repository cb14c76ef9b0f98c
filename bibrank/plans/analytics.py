"""Profiles, leaderboards and data checks over the publication log.

All jobs read ``bib_records`` (plus ``venue_catalog`` or ``person_records``
where named) from a folder of Parquet tables.  Counting jobs de-duplicate
on the key they count (``rec_key``, author, venue) before the final
aggregation, so repeated rows and record versions never inflate counts, and
every aggregation is combinable map-side so a venue holding a tenth of all
rows is pre-summed before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibrank.functions.records import present_authors, publications, spread, venue_of
from bibrank.operators import edges as E
from bibrank.operators import paper_rank as P
from bibrank.operators.ordering import top_k_per_group, with_global_position
from bibrank.operators.rank_history import ranks_by_year
from bibrank.session import Steps, materialize
from bibrank.sources.tables import bib_records, person_records, venue_catalog

RECORD_COLUMNS = [
    "rec_key", "rec_type", "mdate", "ingest_ts", "authors", "editors", "title", "journal",
    "booktitle", "year", "volume", "number", "pages", "publisher", "ee", "url", "crossref",
]

# Rows arriving at least this many hours after 00:00 UTC of their mdate are late.
LATE_AFTER_HOURS = 72


def is_late(ingest_ts: str = "ingest_ts", mdate: str = "mdate") -> F.Column:
    """Arrival 72 hours or more after the start (00:00 UTC) of the row's mdate.

    Computed on epoch microseconds, so the session time zone plays no part.
    """
    limit = (F.unix_date(F.col(mdate)).cast("long") * 86400 + LATE_AFTER_HOURS * 3600) * 1000000
    return F.unix_micros(F.col(ingest_ts)) >= limit


def ranks_of(records: DataFrame, scanned: bool = True) -> DataFrame:
    """The five-round ranking of a set of record rows."""
    return P.pagerank(publications(records, scanned=scanned))


# ---------------------------------------------------------------- versions

def latest_versions(records: DataFrame) -> DataFrame:
    """One row per ``rec_key``: the version with the greatest ``mdate``.

    ``max_by`` is a combinable aggregate, so each map task keeps only its
    newest version per key before the shuffle; a key with thousands of
    versions costs one row per task.  Rows equal in (rec_key, mdate) are
    copies, so the winner is unique.
    """
    others = [c for c in RECORD_COLUMNS if c != "rec_key"]
    newest = records.groupBy("rec_key").agg(
        F.max_by(F.struct(*others), "mdate").alias("_v")
    )
    return newest.select("rec_key", *[F.col(f"_v.{c}").alias(c) for c in others])


def latest_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current bibliography: newest version of every record key."""
    return latest_versions(bib_records(spark, tables_dir))


def write_keyed_table(df: DataFrame, path: str, key: str = "rec_key") -> DataFrame:
    """Write ``df`` as Parquet clustered and sorted by ``key``; return it read back."""
    df.repartition(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def pagerank_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking over the newest version of every record only."""
    return ranks_of(latest_record_versions(spark, tables_dir), scanned=False)


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record type: rows, keys, repeats, versioned keys, gaps and late arrivals."""
    records = bib_records(spark, tables_dir)
    flags = records.groupBy("rec_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.size(present_authors("authors")) == 0).cast("long")).alias("no_authors"),
        F.sum((F.col("journal").isNull() & F.col("booktitle").isNull()).cast("long"))
        .alias("no_venue"),
        F.sum(is_late().cast("long")).alias("late_rows"),
    )
    per_key = (
        records.distinct()
        .groupBy("rec_type", "rec_key")
        .agg(F.count(F.lit(1)).alias("distinct_rows"),
             F.size(F.collect_set("mdate")).alias("versions"))
    )
    keys = per_key.groupBy("rec_type").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum((F.col("versions") >= 2).cast("long")).alias("versioned_keys"),
    )
    return flags.join(keys, "rec_type").select(
        "rec_type", "rows", "keys", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "versioned_keys", "no_authors", "no_venue", "late_rows",
    )


# ------------------------------------------------------------------ venues

def _loose(value) -> F.Column:
    """Trimmed, inner white space collapsed to one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(value, r"\s+", " ")))


def unknown_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue strings missing from the catalog, with their unique loose match.

    Spark broadcasts the catalog if it is small; the record side is
    aggregated per venue string (map-side combined) before any join.
    """
    records = bib_records(spark, tables_dir)
    catalog = venue_catalog(spark, tables_dir).select("venue_name")
    venues = (
        records.select(F.coalesce("journal", "booktitle").alias("venue"))
        .where(F.col("venue").isNotNull())
        .groupBy("venue").agg(F.count(F.lit(1)).alias("records"))
    )
    unknown = venues.join(catalog, venues.venue == catalog.venue_name, "left_anti")
    loose_catalog = catalog.groupBy(_loose(F.col("venue_name")).alias("loose")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("venue_name").alias("_name")
    )
    return unknown.withColumn("loose", _loose(F.col("venue"))).join(
        loose_catalog, "loose", "left"
    ).select(
        "venue", "records",
        F.when(F.col("_n") == 1, F.col("_name")).alias("close_match"),
    )


def venue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue string: rows, distinct keys, distinct authors, year span."""
    records = bib_records(spark, tables_dir).select(
        "rec_key", "year", present_authors("authors").alias("authors"), venue_of().alias("venue")
    )
    base = records.groupBy("venue").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("rec_key").alias("papers"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    authors = (
        records.select("venue", F.explode("authors").alias("author"))
        .distinct()
        .groupBy("venue").agg(F.count(F.lit(1)).alias("authors"))
    )
    return base.join(authors, "venue", "left").select(
        "venue", "records", "papers", F.coalesce("authors", F.lit(0)).alias("authors"),
        "first_year", "last_year",
    )


# ----------------------------------------------------------------- authors

def _author_rows(records: DataFrame) -> DataFrame:
    """One row per distinct author of each record row."""
    return records.select(
        "rec_key", "year", venue_of().alias("venue"),
        F.explode(F.array_distinct(present_authors("authors"))).alias("author"),
    )


def coauthor_pairs(records: DataFrame) -> DataFrame:
    """Distinct (rec_key, author_a, author_b) with author_a < author_b."""
    rows = records.select(
        "rec_key", F.array_distinct(present_authors("authors")).alias("authors")
    )
    rows = spread(rows)
    occ = rows.select("rec_key", "authors", F.explode("authors").alias("author_a"))
    return occ.select(
        "rec_key", "author_a",
        F.explode(F.filter("authors", lambda b: b > F.col("author_a"))).alias("author_b"),
    ).distinct()


def coauthor_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered co-author pairs with the number of record keys they share."""
    pairs = coauthor_pairs(bib_records(spark, tables_dir))
    return pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("papers"))


def top_coauthors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every author, the ``k`` co-authors with the most shared papers."""
    counts = coauthor_pair_counts(spark, tables_dir)
    both = counts.select(F.col("author_a").alias("author"), F.col("author_b").alias("coauthor"),
                         "papers").unionByName(
        counts.select(F.col("author_b").alias("author"), F.col("author_a").alias("coauthor"),
                      "papers"))
    top = top_k_per_group(both, ["author"], [F.desc("papers"), F.asc("coauthor")], k,
                          salt_of=F.col("coauthor"))
    return top.select("author", F.col("position").cast("int").alias("position"), "coauthor",
                      "papers")


def author_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: distinct keys, co-authors and venues, and the year span."""
    records = bib_records(spark, tables_dir)
    rows = _author_rows(records)
    base = rows.groupBy("author").agg(
        F.count_distinct("rec_key").alias("papers"),
        F.count_distinct("venue").alias("venues"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    # Every pair comes in both directions; one of them is enough to find repeated pairs.
    pairs = E.coauthor_edges(publications(records)).where(F.col("src") < F.col("dst")).distinct()
    coauthors = pairs.select(F.explode(F.array("src", "dst")).alias("author")).groupBy("author").agg(
        F.count(F.lit(1)).alias("coauthors")
    )
    return base.join(coauthors, "author", "left").select(
        "author", "papers", F.coalesce("coauthors", F.lit(0)).alias("coauthors"), "venues",
        "first_year", "last_year",
    )


def word_counts(lines: DataFrame, column: str) -> DataFrame:
    """Occurrences of every word of a text column split at single spaces.

    Only U+0020 separates words; empty pieces are dropped; case and
    punctuation stay part of the word.  Null texts are skipped.
    """
    words = lines.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated word of all titles."""
    return word_counts(bib_records(spark, tables_dir).select("title"), "title")


# ------------------------------------------------------------ leaderboards

def _roles(records: DataFrame) -> DataFrame:
    """Every node string with ``is_author`` / ``is_venue`` flags."""
    pubs = publications(records)
    authors = pubs.select(F.explode("authors").alias("node"), F.lit(1).alias("a"), F.lit(0).alias("v"))
    venues = pubs.select(F.col("venue").alias("node"), F.lit(0).alias("a"), F.lit(1).alias("v"))
    return authors.unionByName(venues).groupBy("node").agg(
        F.max("a").alias("is_author"), F.max("v").alias("is_venue")
    )


def ranks_by_node_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked nodes with role (author, venue, both) and position within the role."""
    records = bib_records(spark, tables_dir)
    ranks = ranks_of(records)
    roles = _roles(records)
    role = (F.when((F.col("is_author") == 1) & (F.col("is_venue") == 1), "both")
            .when(F.col("is_author") == 1, "author").otherwise("venue"))
    tagged = ranks.join(roles, "node", "left").select("node", role.alias("role"), "rank")
    numbered = with_global_position(tagged, [F.asc("role"), F.desc("rank"), F.asc("node")], "_g",
                                    sorted_output=False)
    starts = numbered.groupBy("role").agg(F.min("_g").alias("_start"))
    return numbered.join(F.broadcast(starts), "role").select(
        "node", "role", "rank", (F.col("_g") - F.col("_start") + 1).alias("position")
    )


def top_authors_per_venue(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-ranked authors linked to every venue string.

    A venue string that is also an author's name is linked to that author's
    co-authors as well.
    """
    pubs = publications(bib_records(spark, tables_dir))
    graph = P.paper_graph(pubs)
    ranks = P.ranks_after(graph)
    linked = P.links_to_venues(graph, pubs.select(F.col("venue").alias("name")).distinct()).join(ranks.withColumnRenamed("node", "src"), "src")
    name = lambda number, column: graph.names.select(F.col("id").alias(number), F.col("name").alias(column))
    candidates = linked.join(name("src", "author"), "src").join(name("dst", "venue"), "dst").select("venue", "author", "rank")
    top = top_k_per_group(candidates, ["venue"], [F.desc("rank"), F.asc("author")], k,
                          salt_of=F.col("author"))
    result = materialize(
        top.select("venue", F.col("position").cast("int").alias("position"), "author", "rank")
    )
    graph.release()
    return result


def venue_kind_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued venues that hold a rank, positioned within their kind.

    The catalog has a fixed size, so the ranked catalog venues are at most
    that many rows and one window per kind is cheap.
    """
    ranks = ranks_of(bib_records(spark, tables_dir))
    catalog = venue_catalog(spark, tables_dir).select("venue_id", "venue_name", "venue_kind")
    ranked = ranks.join(catalog, ranks.node == catalog.venue_name).select(
        "venue_id", "venue_name", "venue_kind", "rank"
    )
    in_kind = Window.partitionBy("venue_kind").orderBy(F.desc("rank"), F.asc("venue_name"))
    return ranked.withColumn("kind_position", F.row_number().over(in_kind).cast("long"))


# ------------------------------------------------------------- rank views

def pagerank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An independent five-round ranking per publication year, in one job."""
    pubs = publications(bib_records(spark, tables_dir).where(F.col("year").isNotNull()), "year")
    return P.pagerank(pubs, by=("year",)).select("year", "node", "rank")


SNAPSHOT_CUT = dt.date(2024, 1, 1)


def rank_change_between_snapshots(spark: SparkSession, tables_dir: str,
                                  cut: dt.date = SNAPSHOT_CUT) -> DataFrame:
    """Ranks of the records before ``cut`` against ranks of all records."""
    records = bib_records(spark, tables_dir)
    old = ranks_of(records.where(F.col("mdate") < F.lit(cut)))
    new = ranks_of(records)
    joined = old.withColumnRenamed("rank", "old_rank").join(
        new.withColumnRenamed("rank", "new_rank"), "node", "full_outer")
    return joined.select("node", "old_rank", "new_rank",
                         (F.col("new_rank") - F.col("old_rank")).alias("delta"))


# ---------------------------------------------------------- person aliases

def person_aliases(persons: DataFrame) -> DataFrame:
    """``(name, person, person_key)`` for spellings listed by exactly one person."""
    spellings = persons.select(
        "person_key", F.element_at("names", 1).alias("main"), F.explode("names").alias("name")
    ).where(F.col("name").isNotNull())
    return spellings.groupBy("name").agg(
        F.count_distinct("person_key").alias("_owners"),
        F.min("main").alias("person"),
        F.min("person_key").alias("person_key"),
    ).where(F.col("_owners") == 1).drop("_owners")


def person_alias_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking with every alias spelling replaced by its person's main name.

    Author occurrences are joined with the alias table (a shuffle join that
    adaptive execution turns into a broadcast when the table is small) and
    regrouped per record in their byline order.
    """
    records = bib_records(spark, tables_dir).select(
        F.monotonically_increasing_id().alias("_rid"),
        present_authors("authors").alias("authors"), venue_of().alias("venue"),
    )
    aliases = person_aliases(person_records(spark, tables_dir))
    occ = records.select("_rid", "venue", F.posexplode("authors").alias("_pos", "name"))
    mapped = occ.join(aliases.select("name", "person"), "name", "left").select(
        "_rid", "venue", "_pos", F.coalesce("person", "name").alias("author")
    )
    # A record without authors makes no edges, so only records with authors
    # need to be regrouped.
    pubs = mapped.groupBy("_rid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "author"))),
                    lambda x: x["author"]).alias("authors"),
        F.first("venue").alias("venue"),
    )
    ranks = P.pagerank(Steps(spark, "alias-publications").store(pubs.drop("_rid")))
    owners = person_records(spark, tables_dir).select(
        F.element_at("names", 1).alias("node"), "person_key"
    ).where(F.col("node").isNotNull()).groupBy("node").agg(
        F.count_distinct("person_key").alias("_n"), F.min("person_key").alias("_key")
    )
    return ranks.join(owners, "node", "left").select(
        "node", "rank", F.when(F.col("_n") == 1, F.col("_key")).alias("person_key")
    )


# ------------------------------------------------------------ added views

def venue_series_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking summed per catalog series, so renamed or split venues compare as one.

    One row per ``series_key`` with at least one ranked venue: its ranked
    venues, their rank sum and the best single venue rank.
    """
    ranks = ranks_of(bib_records(spark, tables_dir))
    catalog = venue_catalog(spark, tables_dir).select("venue_name", "series_key")
    ranked = ranks.join(catalog, ranks.node == catalog.venue_name)
    return ranked.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("venues"),
        F.sum("rank").alias("rank_sum"),
        F.max("rank").alias("best_rank"),
    )


def author_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank of every author as the bibliography stood at the end of each publication year.

    A publication belongs to the graph of its year and to all later ones; all
    graphs are ranked together.
    """
    return ranks_by_year(publications(bib_records(spark, tables_dir).where(F.col("year").isNotNull()), "year"))


def related_venues(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every venue the ``k`` venues whose authors overlap most with its own (Jaccard similarity).

    Shared authors are counted per pair of venues before the shuffle; there
    are far fewer such pairs than authors' venue lists.
    """
    venues = bib_records(spark, tables_dir).select(
        F.coalesce("journal", "booktitle").alias("venue"), F.explode(present_authors("authors")).alias("author")
    ).where(F.col("venue").isNotNull()).distinct()
    sizes = venues.groupBy("venue").agg(F.count(F.lit(1)).alias("size"))
    lists = venues.groupBy("author").agg(F.collect_list("venue").alias("venues")).where(F.size("venues") > 1)
    pairs = (
        lists.select("venues", F.explode("venues").alias("venue"))
        .select("venue", F.explode(F.filter("venues", lambda w: w != F.col("venue"))).alias("related"))
        .groupBy("venue", "related").agg(F.count(F.lit(1)).alias("shared"))
    )
    scored = (
        pairs.join(sizes, "venue").join(sizes.select(F.col("venue").alias("related"), F.col("size").alias("related_size")), "related")
        .select("venue", "related", "shared", (F.col("shared") / (F.col("size") + F.col("related_size") - F.col("shared"))).alias("similarity"))
    )
    top = top_k_per_group(scored, ["venue"], [F.desc("similarity"), F.asc("related")], k, salt_of=F.col("related"))
    return top.select("venue", "related", F.col("position").cast("int").alias("position"), "shared", "similarity")
