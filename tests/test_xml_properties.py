"""Random XML soups: the scan equals the brute-force rules at any split size."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import xml_brute_force as brute
from bibrank.sources.xml_scan import RECORD_TAGS, scan_record_status
from support import assert_same_rows

# Made-up XML pieces: start and end tags of several record types, decoys that
# must start nothing, field lines, CR characters and newlines.
PIECES = st.sampled_from([
    "<article>", '<article key="k">', "<article\n", "</article>", "<inproceedings>",
    "</inproceedings>", "<www>", "</www>", "<book>", "</book>", "<articles>", "<booktitle>B</booktitle>",
    "<author>A</author>", "<journal>J</journal>", "text", "\n", "\r\n", " ", "<data>", "</data>",
])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PIECES, max_size=40), min_size=1, max_size=3),
       st.sampled_from([5, 17, 64, 1 << 20]))
def test_scan_matches_brute_force(spark, scratch, files, split_bytes):
    texts = {f"f{i}.xml": "".join(parts) for i, parts in enumerate(files)}
    folder = brute.write_folder(texts, os.path.join(scratch, f"soup-{uuid.uuid4().hex}"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = [(r.file_path, r.rec_offset, r.tag, r.status, r.xml)
               for r in scan_record_status(spark, folder, RECORD_TAGS).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert_same_rows(got, brute.scan(texts, RECORD_TAGS))


# Made-up field lines, including awkward ones.
LINES = st.lists(st.sampled_from([
    "<author>A</author>", "<author x=\"1\">B</author>", "<author>C</author>x</author>",
    "<author></author>", "<author>D", "  <author>E</author>", "<author>F</author>\r",
    "<authors>G</authors>", "<author>H</author><author>I</author>", "<author>></author>",
    "<journal>J</journal>", "<journal>K </journal>", "<booktitle>L</booktitle>",
    "<booktitle>M</booktitle></booktitle>", "<journal>N</booktitle>", "\t<journal>O</journal>",
    "<editor>P</editor>", "<journalx>Q</journal>", "", "text",
]), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINES, min_size=1, max_size=60))
def test_field_rules_match_line_rules(spark, bodies):
    from bibrank.functions.xml_fields import line_authors, line_venue
    xmls = ["<article>\n" + "\n".join(lines) + "\n</article>" for lines in bodies]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xmls)], "i int, xml string")
    got = [(r.i, list(r.a), r.v) for r in df.select(
        "i", line_authors("xml").alias("a"), line_venue("xml").alias("v")).collect()]
    want = [(i, brute.authors(x), brute.venue(x)) for i, x in enumerate(xmls)]
    assert sorted(got) == sorted(want)
