"""Sinks round-trip, resumable and converging ranking runs, XML checks."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

import xml_brute_force as ref
from bibrank.functions.records import publications
from bibrank.operators import edges as E
from bibrank.operators import rank as R
from bibrank.plans import graph, sinks, xml_validation
from bibrank.sources.rank_text import read_rank_text, write_rank_text
from bibrank.sources.tables import bib_records
from bibrank.sources.xml_sink import read_publication_xml, read_xml_rows, write_publication_xml
from support import assert_same_rows


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def test_xml_sink_round_trip(spark, odd_dir, scratch):
    out = _fresh(scratch, "xml-sink")
    back = sinks.publication_xml_round_trip(spark, odd_dir, out).collect()
    records = bib_records(spark, odd_dir).select(
        "rec_key", "title",
        F.filter("authors", lambda a: a.isNotNull()).alias("a"),
    ).select("rec_key", "title", F.when(F.size("a") > 0, F.col("a")).alias("authors"))
    assert_same_rows(back, records.collect())
    with pytest.raises(Exception):
        write_publication_xml(bib_records(spark, odd_dir), out)


def test_xml_sink_odd_strings(spark, scratch):
    # Made-up strings with markup characters, quotes and surrounding spaces.
    rows = [("k<1>", " a & b ", ["x \"q\"", None, "ü"]), ("k2", None, []), ("k3", "t", None)]
    df = spark.createDataFrame(rows, "rec_key string, title string, authors array<string>")
    out = _fresh(scratch, "xml-odd")
    write_publication_xml(df, out)
    back = read_publication_xml(spark, out).collect()
    assert_same_rows(back, [("k<1>", " a & b ", ["x \"q\"", "ü"]), ("k2", None, None),
                            ("k3", "t", None)])


def test_rank_text_round_trip(spark, sf01, scratch):
    out = _fresh(scratch, "rank-text")
    back = sinks.rank_text_round_trip(spark, sf01, out).collect()
    want = graph.pagerank(spark, sf01).collect()
    assert_same_rows([(r.node, r.rank) for r in back], [(r.node, r.rank) for r in want], rel=0.0)
    assert [r.line_no for r in back] == list(range(1, len(back) + 1))
    assert all((a.rank, b.node) >= (b.rank, a.node) or a.rank > b.rank for a, b in zip(back, back[1:]))


def test_rank_text_order_across_part_files(spark, sf01, scratch):
    out = _fresh(scratch, "rank-parts")
    ranks = graph.pagerank(spark, sf01)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_rank_text(ranks, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) > 1
    lines = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as handle:
            lines += [line.rstrip("\n") for line in handle]
    values = [float(line[line.rindex(",") + 1:-1]) for line in lines]
    assert values == sorted(values, reverse=True)
    assert [r.rank for r in read_rank_text(spark, out).collect()] == values


def _exact_fixed_point(edges):
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    ranks = {u: 1.0 for u in out}
    for k in range(1, 1000):
        totals = {}
        for u, r in ranks.items():
            for v in out.get(u, ()):
                totals[v] = totals.get(v, 0.0) + r / len(out[u])
        new = {v: 0.15 + 0.85 * t for v, t in totals.items()}
        if set(new) == set(ranks) and all(abs(new[v] - ranks[v]) <= 1e-12 for v in new):
            return new
        ranks = new
    return ranks


def test_quarantine_matches_brute_force(spark, odd_dir, scratch):
    texts = ref.file_texts(odd_dir)
    folder = ref.write_folder(texts, _fresh(scratch, "xml-q"))
    clean, quarantine = _fresh(scratch, "clean"), _fresh(scratch, "quarantine")
    got = xml_validation.record_quarantine(spark, folder, clean, quarantine).collect()
    want = []
    for path, off, tag, status, xml in ref.scan(texts):
        issues = []
        if status == "ok":
            lines = xml.split("\n")
            fields = ("author", "journal", "booktitle")
            if any(line.startswith("<" + f) and f"</{f}>" not in line for line in lines for f in fields
                   if line.startswith("<" + f)):
                issues.append("field_unclosed")
            if any(line.lstrip(" \t") != line and line.lstrip(" \t").startswith(tuple("<" + f for f in fields))
                   for line in lines):
                issues.append("indented_field")
            if not ref.authors(xml):
                issues.append("no_authors")
            if ref.venue(xml) == "":
                issues.append("no_venue")
        want.append((path, off, tag, status, issues))
    assert_same_rows(got, want)
    assert spark.read.parquet(clean).count() == sum(1 for w in want if w[3] == "ok")
    assert spark.read.parquet(quarantine).count() == sum(1 for w in want if w[3] != "ok")


def test_scan_report_matches_brute_force(spark, odd_dir, scratch):
    texts = ref.file_texts(odd_dir)
    folder = ref.write_folder(texts, _fresh(scratch, "xml-r"))
    counts = {}
    for path, _, tag, status, xml in ref.scan(texts, ref.RECORD_TAGS):
        c = counts.setdefault((path, tag), [0, 0, 0])
        if status == "ok":
            c[0] += 1
            c[2] += len(ref.authors(xml))
        else:
            c[1] += 1
    want = [(p, t, a, b, n) for (p, t), (a, b, n) in counts.items()]
    assert_same_rows(xml_validation.scan_report(spark, folder).collect(), want)


def test_structured_articles(spark, scratch):
    # A made-up pretty-printed record with markup, entities and a bad date.
    text = ('<bib>\n<article mdate="2020-13-01" key="x/1">\n  <author orcid="1">  M&uuml;ller\n  </author>\n'
            '  <author>B</author>\n  <title>On <i>graphs</i> &amp; trees</title>\n  <year> 2020 </year>\n'
            '  <ee>e1</ee><ee>e2</ee>\n  <journal>J1</journal>\n  <journal>J2</journal>\n</article>\n'
            '<article key="x/2" mdate="2021-02-03">\n<year>20x</year>\n</article>\n</bib>\n')
    folder = ref.write_folder({"s.xml": text}, _fresh(scratch, "xml-s"))
    rows = {r.rec_key: r for r in xml_validation.structured_articles(spark, folder).collect()}
    a = rows["x/1"]
    assert a.mdate is None and a.authors == ["Müller", "B"] and a.title == "On graphs & trees"
    assert a.year == 2020 and a.ee == ["e1", "e2"] and a.journal == "J2" and a.volume is None
    b = rows["x/2"]
    assert str(b.mdate) == "2021-02-03" and b.year is None and b.authors == [] and b.ee == []


def test_read_xml_rows_well_formed(spark, scratch):
    # Made-up well-formed file: one record uses an undeclared entity.
    text = ('<bib><article key="a"><author>X</author><journal>J</journal></article>'
            '<article key="b"><author>Y&ouml;</author><journal>K</journal></article></bib>')
    folder = ref.write_folder({"w.xml": text}, _fresh(scratch, "xml-w"))
    kept = read_xml_rows(spark, folder, "article", drop_malformed=True,
                         schema="_key string, author string, journal string").collect()
    assert [(r._key, r.author, r.journal) for r in kept] == [("a", "X", "J")]
