"""Double entries, deliveries, changes and co-author searches against brute force over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bibrank.plans import analytics, curation, graph
from tests.support import assert_same_rows

RECORD = ("rec_key string, rec_type string, mdate date, ingest_ts timestamp, authors array<string>, title string, "
          "journal string, booktitle string, year int, pages string, ee array<string>")


def record(key, authors, title="T", year=2020, mdate=dt.date(2020, 1, 1), journal="J", ee=None):
    return (key, "article", mdate, dt.datetime(2024, 1, 1), authors, title, journal, None, year, None, ee)


@pytest.fixture
def tables(spark, tmp_path):
    """Write made-up rows as the tables of a folder."""
    def write(records, feed=()):
        full = {c: F.lit(None).cast("string") for c in ("volume", "number", "publisher", "url", "crossref")}
        full["editors"] = F.lit(None).cast("array<string>")
        spark.createDataFrame(records, RECORD).withColumns(full).write.parquet(f"{tmp_path}/bib_records.parquet")
        spark.createDataFrame(list(feed), "entry_id long, source string, received date, authors array<string>, title string, "
                              "venue string, year int, pages string, ee array<string>").write.parquet(f"{tmp_path}/bib_feed.parquet")
        return str(tmp_path)
    return write


def entry(n, authors, title, year=2020):
    return (n, "s", dt.date(2025, 1, 1), authors, title, "J", year, None, None)


def test_feed_import_and_duplicates(spark, tables, tmp_path):
    folder = tables(
        [record("a", ["Jos&eacute; B.", "Ann"], "On  Graphs!"), record("b", ["ann", "JOSE B"], "on graphs"),
         record("b", ["ann", "JOSE B"], "on graphs"), record("c", None, None, None)],
        [entry(1, ["Ann", "José B"], "On-Graphs"), entry(2, ["Ann"], "New"), entry(3, ["ann", None, " "], "new."),
         entry(4, [], "New"), entry(5, None, " . "), entry(6, ["Ann"], "New", None), entry(7, ["Ann"], "Newt")])
    found = curation.duplicate_record_candidates(spark, folder).collect()
    assert_same_rows(found, [("on graphs", ["ann", "jose b"], 2020, ["a", "b", "feed/1"]), ("new", ["ann"], 2020, ["feed/2", "feed/3"])])
    want = [(1, "known", "a"), (2, "new", "feed/2"), (3, "repeated", "feed/2"), (4, "rejected", None),
            (5, "rejected", None), (6, "rejected", None), (7, "new", "feed/7")]
    stored = []
    for _ in range(2):
        assert_same_rows(curation.bibliography_import(spark, folder, f"{tmp_path}/out").collect(), want)
        kept = curation.read_snapshot(spark, f"{tmp_path}/out/publications")
        stored.append((sorted(map(str, kept.collect())), curation.read_snapshot(spark, f"{tmp_path}/out/quarantine").select("entry_id", "reason").collect()))
    assert stored[0][0] == stored[1][0] and sorted(stored[0][1]) == sorted(stored[1][1])
    assert sorted(r.rec_key for r in kept.collect()) == ["a", "b", "c", "feed/2", "feed/7"]
    assert sorted(map(tuple, stored[0][1])) == [(4, "no authors"), (5, "no title"), (6, "no year")]


def test_changes(spark, tables):
    new = dt.date(2025, 1, 1)
    folder = tables([
        record("same", ["A", None], ee=[]), record("same", ["A", None], ee=[], mdate=new),
        record("ee", ["A"], ee=None), record("ee", ["A"], ee=[], mdate=new),
        record("two", ["A", "B"]), record("two", ["B", "A"], journal=None, mdate=new), record("added", ["A"], mdate=new), record("old", ["A"])])
    assert_same_rows(curation.bibliography_changes(spark, folder).collect(), [
        ("ee", "changed", new, ["ee"]), ("two", "changed", new, ["authors", "journal"]), ("added", "added", new, [])])


def _papers(spark, folder):
    rows = spark.read.parquet(f"{folder}/bib_records.parquet").select("rec_key", "authors", "journal", "booktitle", "year").collect()
    return [(r.rec_key, {a for a in r.authors or [] if a is not None}, r.journal if r.journal is not None else r.booktitle, r.year) for r in rows]


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_related_venues(spark, request, name):
    folder = request.getfixturevalue(name)
    members = defaultdict(set)
    for _, authors, venue, _ in _papers(spark, folder):
        if venue is not None:
            members[venue] |= authors
    best = defaultdict(list)
    for v, w in combinations(members, 2):
        if shared := len(members[v] & members[w]):
            similarity = Fraction(shared, len(members[v] | members[w]))
            best[v].append((-similarity, w, shared))
            best[w].append((-similarity, v, shared))
    want = [(v, w, i + 1, n, float(-s)) for v, found in best.items() for i, (s, w, n) in enumerate(sorted(found)[:5])]
    assert_same_rows(analytics.related_venues(spark, folder).collect(), want)


def test_rank_history(spark, tables):
    rows = [record("a", ["A", "B"], year=2001), record("b", ["B", "C", "J"], year=2003), record("c", ["C", "A"], year=2004, journal="K"),
            record("d", ["A", "D"], year=None)]
    folder = tables(rows)
    got = analytics.author_rank_history(spark, folder).collect()
    want = []
    for year in (2001, 2003, 2004):
        part = [r for r in rows if r[8] is not None and r[8] <= year]
        edges = graph.E.distinct_edges(graph.E.publication_edges(graph.publications(spark.createDataFrame(part, RECORD))))
        names = {a for r in part for a in r[4]}
        want += [(year, r.node, r.rank) for r in graph.R.pagerank(edges).collect() if r.node in names]
    assert_same_rows(got, want)
