"""XML scanning, field extraction and the XML ranking job."""

from __future__ import annotations

import os

import pytest
import xml_brute_force as ref
from bibrank.functions.xml_fields import line_authors, line_venue
from bibrank.plans import xml_jobs
from bibrank.sources.rank_text import read_rank_text
from bibrank.sources.xml_scan import RECORD_TAGS, scan_record_status, scan_records
from support import assert_same_rows

# The seven-record golden bibliography (invented names) with a record that
# starts mid-line and an encoded name.
GOLDEN_XML = """<?xml version="1.0" encoding="ISO-8859-1"?>
<!DOCTYPE bib SYSTEM "bib.dtd">
<bib>
<article key="p/1">
<author>A</author>
<journal>V1</journal>
</article><article key="p/2">
<author>B</author>
<journal>V1</journal>
</article><article key="p/3">
<author>C</author>
<author>A</author>
<author>D</author>
<journal>V2</journal>
</article><article key="p/4">
<author>E</author>
<journal>V1</journal>
</article><article key="p/5">
<author>F&ouml;</author>
<author>A</author>
<journal>V3</journal>
</article>
<inproceedings key="p/6">
<author>G</author>
<booktitle>V4</booktitle>
</inproceedings>
<inproceedings key="p/7">
<author>H</author>
<author>I</author>
<booktitle>V5</booktitle>
</inproceedings>
</bib>
"""


@pytest.fixture(scope="module")
def sf_texts(sf01):
    return ref.file_texts(sf01)


@pytest.fixture(scope="module")
def odd_texts(odd_dir):
    return ref.file_texts(odd_dir)


@pytest.fixture(scope="module")
def sf_folder(sf_texts, scratch):
    return ref.write_folder(sf_texts, os.path.join(scratch, "xml-sf"))


@pytest.fixture(scope="module")
def odd_folder(odd_texts, scratch):
    return ref.write_folder(odd_texts, os.path.join(scratch, "xml-odd"))


def _rows(df):
    return [(r.file_path, r.rec_offset, r.tag, r.xml) for r in df.collect()]


def _expected(texts, tags=("article", "inproceedings")):
    return [(p, o, t, x) for p, o, t, s, x in ref.scan(texts, tags) if s == "ok"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_scan_matches_brute_force(spark, which, sf_folder, odd_folder, sf_texts, odd_texts):
    folder, texts = (sf_folder, sf_texts) if which == "sf" else (odd_folder, odd_texts)
    assert_same_rows(_rows(scan_records(spark, folder)), _expected(texts))


def test_scan_all_tags_matches_brute_force(spark, odd_folder, odd_texts):
    assert_same_rows(_rows(scan_records(spark, odd_folder, RECORD_TAGS)),
                     _expected(odd_texts, RECORD_TAGS))


def test_status_matches_brute_force(spark, odd_folder, odd_texts):
    got = [(r.file_path, r.rec_offset, r.tag, r.status)
           for r in scan_record_status(spark, odd_folder, ("article", "inproceedings")).collect()]
    want = [(p, o, t, s) for p, o, t, s, _ in ref.scan(odd_texts)]
    assert_same_rows(got, want)
    assert {s for *_, s in want} >= {"ok"}


@pytest.mark.parametrize("split_bytes", [3000, 65536])
def test_scan_is_split_invariant(spark, odd_folder, odd_texts, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert_same_rows(_rows(scan_records(spark, odd_folder, RECORD_TAGS)),
                         _expected(odd_texts, RECORD_TAGS))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_scan_reads_gzip(spark, odd_texts, scratch):
    folder = ref.write_folder(odd_texts, os.path.join(scratch, "xml-gz"), compress=True)
    got = [(p[:-3], o, t, x) for p, o, t, x in _rows(scan_records(spark, folder))]
    assert_same_rows(got, _expected(odd_texts))


def test_extraction_matches_line_rules(spark, odd_folder, odd_texts):
    records = scan_records(spark, odd_folder)
    got = [(r.file_path, r.rec_offset, list(r.authors), r.venue) for r in records.select(
        "file_path", "rec_offset", line_authors("xml").alias("authors"),
        line_venue("xml").alias("venue")).collect()]
    want = [(p, o, ref.authors(x), ref.venue(x)) for p, o, _, x in _expected(odd_texts)]
    assert_same_rows(got, want)


EXTRACTION_CASES = [
    ("<author>X</author>\n<author>Y</author>\n<journal>J</journal>", ["X", "Y"], "J"),
    ("<author>X</author>", ["X"], ""),
    ("<journal>J</journal>", [], "J"),
    ("<author>X</author>\n<journal>J</journal>\n<booktitle>K</booktitle>", ["X"], "K"),
    ("<author>X</author>\n<booktitle>K</booktitle>\n<journal>J</journal>", ["X"], "J"),
    ('<author id="1">X</author>\n<journal>J</journal>', ["X"], "J"),
    ("  <author>X</author>\n<journal>J</journal>", [], "J"),
    ("<author>X</author><author>Y</author>\n<journal>J</journal>", ["X</author><author>Y"], "J"),
    ("<author>X</author>\n<author>X</author>\n<author>Y</author>\n<journal>J</journal>",
     ["X", "X", "Y"], "J"),
    ("<author>X</author>\r\n<journal>J</journal>\r", ["X"], "J"),
    ("<author>X\n</author>\n<journal>J</journal>", [], "J"),
    ("<author></author>\n<journal>J</journal>", [""], "J"),
    ("<editor>X</editor>\n<journal>J </journal>", [], "J "),
]


def test_extraction_cases(spark):
    rows = [("<article>\n" + body + "\n</article>",) for body, _, _ in EXTRACTION_CASES]
    df = spark.createDataFrame(rows, "xml string")
    got = df.select(line_authors("xml").alias("a"), line_venue("xml").alias("v")).collect()
    assert [(list(r.a), r.v) for r in got] == [(a, v) for _, a, v in EXTRACTION_CASES]


@pytest.fixture(scope="module")
def golden_folder(scratch):
    return ref.write_folder({"golden.xml": GOLDEN_XML}, os.path.join(scratch, "xml-golden"))


def test_golden_records(spark, golden_folder):
    assert scan_records(spark, golden_folder).count() == 7


@pytest.mark.parametrize("split_bytes", [7, 33, 200])
def test_golden_records_any_split(spark, golden_folder, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert_same_rows(_rows(scan_records(spark, golden_folder)),
                         _expected({"golden.xml": GOLDEN_XML}))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_bibliography_pagerank_golden(spark, golden_folder, scratch):
    out = os.path.join(scratch, "golden-ranks")
    ranks = {r.node: r.rank for r in xml_jobs.bibliography_pagerank(spark, golden_folder, out).collect()}
    assert len(ranks) == 10
    assert ranks["A"] == pytest.approx(0.4355402787824717, abs=1e-12)
    assert ranks["F&ouml;"] == pytest.approx(0.215056243047518, abs=1e-12)
    lines = read_rank_text(spark, out).collect()
    assert [r.line_no for r in lines] == list(range(1, 11))
    assert lines[0].node == "A"
    assert all(a.rank >= b.rank for a, b in zip(lines, lines[1:]))
    first_part = sorted(p for p in os.listdir(out) if p.startswith("part-"))[0]
    with open(os.path.join(out, first_part), encoding="utf-8") as handle:
        assert handle.readline().rstrip("\n") == "(A,0.4355402787824717)"
    with pytest.raises(Exception):
        xml_jobs.bibliography_pagerank(spark, golden_folder, out)


def test_bibliography_pagerank_decoded_merges(spark, scratch):
    # Made-up records: one spelling encoded, one plain.
    text = ("<bib>\n<article key=\"a\">\n<author>M&uuml;ller</author>\n<author>Z</author>\n"
            "<journal>J</journal>\n</article>\n<article key=\"b\">\n<author>Müller</author>\n"
            "<author>Z</author>\n<journal>J</journal>\n</article>\n</bib>\n")
    folder = ref.write_folder({"x.xml": text}, os.path.join(scratch, "xml-decode"))
    raw = {r.node for r in xml_jobs.rank_xml_folder(spark, folder).collect()}
    dec = {r.node for r in xml_jobs.rank_xml_folder(spark, folder, decode=True).collect()}
    assert "M&uuml;ller" in raw and "Müller" in raw
    assert "M&uuml;ller" not in dec and "Müller" in dec


def test_rank_xml_matches_table_ranking(spark, odd_folder, odd_texts):
    """Ranking the XML equals ranking its brute-force publication table."""
    pubs = [(ref.authors(x), ref.venue(x)) for _, _, _, x in _expected(odd_texts)]
    table = spark.createDataFrame(pubs, "authors array<string>, venue string")
    want = xml_jobs.rank_publications(table).collect()
    got = xml_jobs.rank_xml_folder(spark, odd_folder).collect()
    assert_same_rows(got, want)
    assert len(got) > 0


def test_scan_edge_cases(spark, scratch):
    # Made-up files exercising the record boundary rules.
    files = {
        "cut.xml": '<bib>\n<article key="a">\n<author>A</author>\n</article>\n'
                   '<article key="b">\n<author>B</author>\n',
        "unclosed.xml": '<bib>\n<article key="1">\n<author>X</author>\n</article>\n'
                        '<article key="2">\n<author>Y</author>\n'
                        '<inproceedings key="3">\n<author>Z</author>\n</inproceedings>\n</bib>\n',
        "mixed.xml": '<articles>\n<www key="h">\n<author>P</author>\n</www>\n'
                     '<book key="k">\n<booktitle>T</booktitle>\n</book>\n'
                     '<article key="m">\n<author>Q</author>\n<booktitle>T</booktitle>\n</article>\n</articles>\n',
        "empty.xml": "",
    }
    folder = ref.write_folder(files, os.path.join(scratch, "xml-edge"))
    rows = {(r.file_path, r.tag): r for r in scan_records(spark, folder).collect()}
    keys = sorted((p, r.xml.split('"')[1]) for (p, _), r in rows.items())
    assert keys == [("cut.xml", "a"), ("mixed.xml", "m"), ("unclosed.xml", "1"), ("unclosed.xml", "3")]
    statuses = sorted((r.file_path, r.status) for r in scan_record_status(
        spark, folder, ("article", "inproceedings")).collect())
    assert statuses == [("cut.xml", "ok"), ("cut.xml", "truncated"), ("mixed.xml", "ok"),
                        ("unclosed.xml", "ok"), ("unclosed.xml", "ok"), ("unclosed.xml", "unclosed")]
    all_tags = sorted(r.tag for r in scan_records(spark, folder, RECORD_TAGS).collect())
    assert all_tags == ["article", "article", "article", "book", "inproceedings", "www"]


def test_start_tag_needs_a_character_after_its_name(spark, scratch):
    # Made-up files that end in or right after the name of a start tag.
    record = '<bib>\n<article key="a">\n<author>A</author>\n'
    files = {"name.xml": record + "<article", "line.xml": record + "<article\n", "break.xml": record + "<article\n key='b'></article>"}
    for compress in (False, True):
        folder = ref.write_folder(files, os.path.join(scratch, f"xml-name-{compress}"), compress)
        got = sorted((r.file_path.split(".")[0], r.rec_offset == 6, r.status) for r in scan_record_status(spark, folder).collect())
        assert got == [("break", False, "ok"), ("break", True, "unclosed"), ("line", False, "truncated"),
                       ("line", True, "unclosed"), ("name", True, "truncated")]


def test_text_between_records_is_dropped(spark, scratch):
    """A gap over many splits, in a made-up file without line ends, changes no record and joins no row."""
    gap = "<note>between</note>" * 5000
    text = "<bib><article key='a'><author>A</author></article>" + gap + "<book key='b'>" + gap + "</book></bib>"
    folder = ref.write_folder({"gap.xml": text}, os.path.join(scratch, "xml-gap"))
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "8192")
    try:
        got = [tuple(r) for r in scan_record_status(spark, folder).collect()]
    finally:
        spark.conf.set(name, before)
    assert_same_rows(got, ref.scan({"gap.xml": text}, RECORD_TAGS))


def test_scan_decodes_latin1(spark, scratch):
    # A made-up ISO-8859-1 file: byte 0xF6 is the letter o with diaeresis.
    folder = os.path.join(scratch, "xml-latin1")
    os.makedirs(folder)
    body = '<bib>\n<article key="x">\n<author>F\xf6</author>\n<journal>J</journal>\n</article>\n</bib>\n'
    with open(os.path.join(folder, "l.xml"), "wb") as handle:
        handle.write(body.encode("iso-8859-1"))
    got = scan_records(spark, folder, encoding="ISO-8859-1").select(
        line_authors("xml").alias("a")).collect()
    assert [list(r.a) for r in got] == [["Fö"]]
    offsets = [r.rec_offset for r in scan_records(spark, folder, encoding="ISO-8859-1").collect()]
    assert offsets == [body.index("<article")]


def test_rank_all_tags_matches_table_ranking(spark, odd_folder, odd_texts):
    """Ranking every record type equals ranking its brute-force publication table."""
    pubs = [(ref.authors(x), ref.venue(x)) for _, _, _, x in _expected(odd_texts, RECORD_TAGS)]
    table = spark.createDataFrame(pubs, "authors array<string>, venue string")
    want = xml_jobs.rank_publications(table).collect()
    got = xml_jobs.rank_xml_folder(spark, odd_folder, tags=RECORD_TAGS).collect()
    assert_same_rows(got, want)
    assert len(got) > len(xml_jobs.rank_xml_folder(spark, odd_folder).collect())


def test_command_line_ranks_a_folder(spark, golden_folder, scratch):
    from bibrank.__main__ import main
    out = os.path.join(scratch, "cli-ranks")
    main([golden_folder, out])
    lines = []
    for part in sorted(p for p in os.listdir(out) if p.startswith("part-")):
        with open(os.path.join(out, part), encoding="utf-8") as handle:
            lines += [line.rstrip("\n") for line in handle]
    assert len(lines) == 10
    assert lines[0] == "(A,0.4355402787824717)"
    main([golden_folder, os.path.join(scratch, "cli-all"), "--all-tags", "--rounds", "1"])
    assert os.path.exists(os.path.join(scratch, "cli-all", "_SUCCESS"))
