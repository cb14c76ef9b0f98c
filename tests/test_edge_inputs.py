"""Inputs off the beaten track: odd names, paths and references, and zigzag graphs."""

from __future__ import annotations

import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibrank.functions.entities import decode_entities_col
from bibrank.functions.xml_fields import record_key
from bibrank.operators.graph_algos import connected_components
from bibrank.plans.xml_validation import structured_articles
from bibrank.session import checkpoint_root, discard, materialize
from bibrank.sources.rank_text import read_rank_text, write_rank_text
from bibrank.sources.xml_scan import scan_records

RECORD = "<bib>\n<article key='a/1' mdate=\"2020-01-02\">\n<author>Ann</author>\n<journal>J</journal>\n<ee/>\n<ee>x</ee>\n</article>\n</bib>\n"


def components(spark, edges):
    names = sorted({n for e in edges for n in e})
    links = spark.createDataFrame([(max(e), min(e)) for e in set(edges)], "u string, v string").distinct()
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    return {r.node: r.component for r in connected_components(nodes, links).collect()}


def test_zigzag_is_one_component(spark):
    assert components(spark, [("A", "C"), ("B", "C"), ("B", "D")]) == dict.fromkeys("ABCD", "A")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ABCDEFGHIJ"), st.sampled_from("ABCDEFGHIJ")).filter(lambda e: e[0] != e[1]), min_size=1, max_size=12))
def test_components_agree_with_union_find(spark, edges):
    parent = {n: n for e in edges for n in e}

    def root(n):
        return n if parent[n] == n else root(parent[n])

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    assert components(spark, edges) == {n: root(n) for n in parent}


def test_zero_padded_references(spark):
    rows = [("&#0000000233;", "é"), ("&#x000000E9;a", "éa"), ("&#233;&#00038;", "é&"), ("&#99999999999;", "&#99999999999;")]
    got = spark.createDataFrame(rows, "raw string, want string").select(decode_entities_col(F.col("raw")), "want").collect()
    assert all(r[0] == r[1] for r in got)


def test_rank_text_keeps_line_separators_in_names(spark, scratch):
    names = ["a\u0085", "b c", "d\re", "f,(g)"]
    path = os.path.join(scratch, uuid.uuid4().hex)
    write_rank_text(spark.createDataFrame([(n, float(i)) for i, n in enumerate(names)], "node string, rank double"), path)
    assert {r.node: r["rank"] for r in read_rank_text(spark, path).collect()} == {n: float(i) for i, n in enumerate(names)}


def test_relative_paths_and_fields(spark, scratch):
    folder = os.path.join(scratch, "in put " + uuid.uuid4().hex)
    os.makedirs(os.path.join(folder, "s+b"))
    for name in ("a b.xml", "s+b/50%.xml"):
        with open(os.path.join(folder, name), "w") as out:
            out.write(RECORD)
    records = scan_records(spark, folder)
    assert {(r.file_path, r.k) for r in records.select("file_path", record_key("xml").alias("k")).collect()} == {("a b.xml", "a/1"), ("s+b/50%.xml", "a/1")}
    row = structured_articles(spark, folder).first()
    assert (row.rec_key, row.ee) == ("a/1", ["", "x"])


def test_discarded_rows_leave_the_checkpoint_folder(spark):
    def stored():
        return {path for path, _, files in os.walk(checkpoint_root(spark).removeprefix("file:")) if files}

    before = stored()
    kept, dropped = materialize(spark.range(5)), materialize(spark.range(7))
    assert len(stored() - before) == 2
    discard(dropped)
    assert len(stored() - before) == 1 and kept.count() == 5
    discard(spark.range(3))
