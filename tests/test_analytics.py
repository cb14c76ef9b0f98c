"""Analytics, name cleaning and estimates against reference SQL or brute force."""

from __future__ import annotations

import html.entities
import re
import unicodedata
from collections import defaultdict

import pytest

from bibrank.plans import analytics, approx, names
from bibrank.plans.sql import load_sql
from support import assert_same_rows, duck_over

TABLES = ("bib_records", "venue_catalog", "person_records")

EXACT = [
    (analytics.latest_record_versions, "latest_record_versions"),
    (analytics.pagerank_latest_versions, "pagerank_latest_versions"),
    (analytics.record_quality_report, "record_quality_report"),
    (analytics.unknown_venues, "unknown_venues"),
    (analytics.venue_stats, "venue_stats"),
    (analytics.author_stats, "author_stats"),
    (analytics.coauthor_pair_counts, "coauthor_pair_counts"),
    (analytics.top_coauthors, "top_coauthors"),
    (analytics.word_count, "word_count"),
    (analytics.pagerank_by_year, "pagerank_by_year"),
    (analytics.rank_change_between_snapshots, "rank_change_between_snapshots"),
    (analytics.person_alias_pagerank, "person_alias_pagerank"),
]


def _by_position(rows, group):
    ordered = defaultdict(list)
    for row in rows:
        ordered[row[group]].append(row)
    return ordered


# --------------------------------------------------------------- names

def _decode(text: str) -> str:
    def repl(m):
        name, dec, hexa = m.group(1), m.group(2), m.group(3)
        if name is not None:
            cp = html.entities.name2codepoint.get(name)
        else:
            cp = int(dec) if dec is not None else int(hexa, 16)
            if not (1 <= cp <= 0x10FFFF) or 0xD800 <= cp <= 0xDFFF:
                cp = None
        return chr(cp) if cp is not None else m.group(0)
    return re.sub(r"&(?:([A-Za-z][A-Za-z0-9]*)|#([0-9]{1,8})|#[xX]([0-9A-Fa-f]{1,7}));", repl, text)


def _strip(text: str) -> str:
    nfd = unicodedata.normalize("NFD", text).replace("Ł", "L").replace("ł", "l")
    return re.sub("[̀-ͯ]", "", nfd)


def _canonical(text: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", _strip(_decode(text)))).strip()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_entities(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counts = duck_over(tables, *TABLES).execute(load_sql("decode_entities_counts")).fetchall()
    expected = [(raw, _decode(raw), n) for raw, n in counts]
    assert_same_rows(names.decode_entities(spark, tables).collect(), expected)
    assert any(raw != dec for raw, dec, _ in expected)


def test_decode_entity_edge_cases(spark):
    from pyspark.sql import functions as F
    from bibrank.functions.entities import decode_entities_col
    cases = ["&amp;ouml;", "M&uuml;ller", "&#322;", "&#x142;", "&Ouml", "& x", "&bogus;",
             "&#1114112;", "&#xD800;", "a&lt;b&gt;", "plain", "&&amp;", "&#65;&#x42;"]
    got = spark.createDataFrame([(c,) for c in cases], "s string").select(
        decode_entities_col(F.col("s")).alias("d")).collect()
    assert [r.d for r in got] == [_decode(c) for c in cases]
    assert _decode("&amp;ouml;") == "&ouml;"


def test_strip_accents(spark, sf01):
    rows = names.strip_accents(spark, sf01).collect()
    assert rows
    for r in rows:
        assert r.stripped == _strip(r.name)
        assert not re.search("[̀-ͯ]", r.stripped)
        if r.name.isascii():
            assert r.stripped == r.name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_variant_groups(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    counts = duck_over(tables, *TABLES).execute(load_sql("decode_entities_counts")).fetchall()
    groups = defaultdict(lambda: [set(), 0])
    for raw, n in counts:
        g = groups[_canonical(raw)]
        g[0].add(raw)
        g[1] += n
    expected = [(c, sorted(v), n) for c, (v, n) in groups.items() if len(v) >= 2]
    assert_same_rows(names.name_variant_groups(spark, tables).collect(), expected)
    assert expected


# ---------------------------------------------------------- structure

def _coauthor_sets(con):
    rows = con.execute("SELECT authors FROM bib_records").fetchall()
    adj = defaultdict(set)
    for (authors,) in rows:
        present = [a for a in (authors or []) if a is not None]
        for a in present:
            adj[a]
        for a in present:
            for b in present:
                if a != b:
                    adj[a].add(b)
    return adj


# ---------------------------------------------------------- estimates

def test_approx_graph_size(spark, sf01):
    exact = duck_over(sf01, *TABLES).execute(load_sql("approx_graph_size_exact")).fetchall()[0]
    got = approx.approx_graph_size(spark, sf01).collect()[0]
    for g, e in zip(got, exact):
        assert abs(g - e) <= 0.02 * e


def test_approx_authors_per_venue(spark, sf01):
    exact = dict(duck_over(sf01, *TABLES).execute(load_sql("venue_author_counts_exact")).fetchall())
    got = {r.venue: r.authors for r in approx.approx_distinct_authors_per_venue(spark, sf01).collect()}
    assert set(got) == set(exact)
    for venue, n in exact.items():
        assert abs(got[venue] - n) <= 0.05 * n, venue


def test_approx_rank_quantiles(spark, sf01):
    from bibrank.plans import graph
    ranks = sorted(r.rank for r in graph.pagerank(spark, sf01).collect())
    n = len(ranks)
    slack = -(-n // 1000)
    for row in approx.approx_rank_quantiles(spark, sf01).collect():
        target = -(-int(row.p * n * 1000000) // 1000000)
        positions = [i + 1 for i, r in enumerate(ranks) if r == row.q]
        assert positions and min(abs(p - target) for p in positions) <= slack, row


def test_approx_top_authors(spark, sf01):
    counts = duck_over(sf01, *TABLES).execute(load_sql("author_occurrence_counts")).fetchall()
    total = sum(n for _, n in counts)
    got = {r.author: r.occurrences for r in approx.approx_top_authors(spark, sf01).collect()}
    exact = dict(counts)
    for author, n in counts:
        if n > 0.001 * total:
            assert author in got
        if n < 0.0009 * total:
            assert author not in got
    for author, est in got.items():
        assert abs(est - exact[author]) <= 0.0001 * total


def test_late_rule_ignores_session_time_zone(spark, sf01):
    expected = duck_over(sf01, *TABLES).execute(load_sql("record_quality_report")).fetchall()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        actual = analytics.record_quality_report(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(actual, expected)


def test_pagerank_merged_names_brute_force(spark, odd_dir):
    from bibrank.operators import edges as E
    from bibrank.operators import rank as R
    rows = duck_over(odd_dir, "bib_records").execute(
        "SELECT authors, coalesce(journal, booktitle, '') FROM bib_records").fetchall()
    pubs = [([_canonical(a) for a in (authors or []) if a is not None], _canonical(venue))
            for authors, venue in rows]
    table = spark.createDataFrame(pubs, "authors array<string>, venue string")
    want = R.pagerank(E.distinct_edges(E.publication_edges(table))).collect()
    assert_same_rows(names.pagerank_merged_names(spark, odd_dir).collect(), want)


ADDED = [
    (analytics.venue_series_rollup, "venue_series_rollup"),
]


def test_write_keyed_table(spark, odd_dir, scratch):
    import os
    import uuid
    path = os.path.join(scratch, f"latest-{uuid.uuid4().hex}")
    latest = analytics.latest_record_versions(spark, odd_dir)
    back = analytics.write_keyed_table(latest, path)
    assert_same_rows(back.collect(), latest.collect())
    assert back.select("rec_key").distinct().count() == back.count()
    with pytest.raises(Exception):
        analytics.write_keyed_table(latest, path)


def test_author_stats_compares_each_pair_once(spark, sf01):
    plan = analytics.author_stats(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\(src#\d+ < dst#\d+\)", plan)


def test_author_stats_of_repeated_and_incomplete_rows(spark, scratch):
    rows = [
        ("k1", ["a", "b", "a", None], "J", None, 2001), ("k1", ["a", "b", "a", None], "J", None, 2001), ("k2", ["b", "a"], None, "B", None),
        ("k3", ["b", "", "é"], None, None, 1999), ("k4", ["alone"], "J", "B", None), ("k5", [None], "J", None, 2000), ("k6", [], "J", None, 2000),
        ("k7", None, "J", None, 2000),
    ]
    folder = f"{scratch}/odd-authors"
    spark.createDataFrame(rows, "rec_key string, authors array<string>, journal string, booktitle string, year int").write.parquet(f"{folder}/bib_records.parquet")
    assert_same_rows(analytics.author_stats(spark, folder).collect(), [
        ("a", 2, 1, 2, 2001, 2001), ("b", 3, 3, 3, 1999, 2001), ("", 1, 2, 1, 1999, 1999), ("é", 1, 2, 1, 1999, 1999), ("alone", 1, 0, 1, None, None),
    ])
