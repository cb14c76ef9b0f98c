"""Graph construction and ranking: golden values and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bibrank.functions.records import publications
from bibrank.operators import edges as E
from bibrank.operators import rank as R
from bibrank.plans import graph

from support import assert_same_rows

RECORD_SCHEMA = (
    "rec_key string, rec_type string, mdate date, ingest_ts timestamp, authors array<string>, "
    "editors array<string>, title string, journal string, booktitle string, year int, "
    "volume string, number string, pages string, publisher string, ee array<string>, "
    "url string, crossref string"
)

# The seven-record golden bibliography (invented names): five articles and
# two conference papers, one encoded name, 14 nodes and 21 distinct edges.
GOLDEN = [
    ("p/1", "article", ["A"], "V1", None),
    ("p/2", "article", ["B"], "V1", None),
    ("p/3", "article", ["C", "A", "D"], "V2", None),
    ("p/4", "article", ["E"], "V1", None),
    ("p/5", "article", ["F&ouml;", "A"], "V3", None),
    ("p/6", "inproceedings", ["G"], None, "V4"),
    ("p/7", "inproceedings", ["H", "I"], None, "V5"),
]

GOLDEN_RANKS = {
    "A": 0.4355402787824717,
    "V2": 0.40364416951999743,
    "V5": 0.39223638671875,
    "V3": 0.3120085953575103,
    "C": 0.3093502062837577,
    "D": 0.3093502062837577,
    "H": 0.271118193359375,
    "I": 0.271118193359375,
    "F&ouml;": 0.215056243047518,
    "V1": 0.215056243047518,
}


def record_rows(spark, rows):
    full = [
        (key, typ, dt.date(2020, 1, 1), dt.datetime(2020, 1, 2), authors, None, "t", journal,
         booktitle, 2020, None, None, None, None, None, None, None)
        for key, typ, authors, journal, booktitle in rows
    ]
    return spark.createDataFrame(full, RECORD_SCHEMA)


@pytest.fixture(scope="module")
def golden_edges(spark):
    return E.distinct_edges(E.publication_edges(publications(record_rows(spark, GOLDEN))))


def test_golden_graph_shape(golden_edges):
    assert golden_edges.count() == 21
    degrees = {r.src: r.out_degree for r in E.out_degree(golden_edges).collect()}
    assert degrees == {"A": 6, "B": 1, "C": 3, "D": 3, "E": 1, "F&ouml;": 2, "G": 1, "H": 2, "I": 2}


def test_golden_ranks(golden_edges):
    ranks = {r.node: r.rank for r in R.pagerank(golden_edges).collect()}
    assert set(ranks) == set(GOLDEN_RANKS)
    for node, value in GOLDEN_RANKS.items():
        assert ranks[node] == pytest.approx(value, abs=1e-12)
    top = R.top_ranked(R.pagerank(golden_edges)).collect()
    assert [(r.node, r.rank) for r in top] == [("A", pytest.approx(0.4355402787824717, abs=1e-12))]


def test_salted_hubs_give_the_same_ranks(golden_edges, spark, data_root):
    # A threshold of 2 links splits every source with 3 or more neighbours.
    plain = R.pagerank(golden_edges).collect()
    salted = R.pagerank(golden_edges, hot_links=2).collect()
    assert_same_rows(salted, plain, rel=1e-12)
    assert R.hot_sources(R.link_table(golden_edges, hot_links=2), hot_links=2).count() == 3
    every = R.pagerank_all_nodes(golden_edges, hot_links=2).collect()
    assert_same_rows(every, R.pagerank_all_nodes(golden_edges).collect(), rel=1e-12)
    es = graph.edge_set(spark, f"{data_root}/odd")
    assert_same_rows(R.pagerank(es, hot_links=50).collect(), R.pagerank(es).collect())


def test_golden_round_counts(golden_edges):
    counts = [r.count() for r in R.pagerank_rounds(golden_edges)]
    assert counts == [9, 11, 10, 10, 10, 10]


def test_golden_all_nodes_keeps_fourteen(golden_edges):
    rows = R.pagerank_all_nodes(golden_edges).orderBy(F.desc("rank"), "node").collect()
    assert len(rows) == 14
    assert rows[0].node == "V1"
    assert rows[0].rank == pytest.approx(0.470056, abs=1e-6)


def test_edge_rules(spark):
    # Authors [X, X, Y] at J: three edges to J and four between X and Y.
    pubs = publications(record_rows(spark, [("k", "article", ["X", "X", "Y"], "J", None)]))
    assert sorted(tuple(r) for r in E.publication_edges(pubs).collect()) == sorted(
        [("X", "J"), ("X", "J"), ("Y", "J"), ("X", "Y"), ("X", "Y"), ("Y", "X"), ("Y", "X")]
    )
    # Two authors and a journal give four edges.
    pubs = publications(record_rows(spark, [("k", "article", ["X", "Y"], "J", None)]))
    assert E.publication_edges(pubs).count() == 4
    # Null array, null element and a missing venue.
    pubs = publications(record_rows(spark, [("a", "article", None, "J", None),
                                            ("b", "article", ["X", None], None, None),
                                            ("c", "article", ["X"], "X", None)]))
    assert sorted(tuple(r) for r in E.publication_edges(pubs).collect()) == [("X", ""), ("X", "X")]


def test_ranks_sorted_positions(spark, golden_edges):
    rows = R.ranks_sorted(R.pagerank(golden_edges)).collect()
    assert [r.position for r in rows] == list(range(1, 11))
    assert [r.node for r in rows][:3] == ["A", "V2", "V5"]
    assert [r.node for r in rows][4:6] == ["C", "D"]


GRAPH_QUERIES = [
    "author_venue_edges", "coauthor_edges", "publication_edges", "distinct_edges",
    "adjacency_list", "out_degree", "degree_distribution", "initial_ranks",
    "link_rank_join", "rank_contributions", "sum_contributions", "pagerank_step",
    "pagerank", "ranked_node_count", "top_ranked", "pagerank_round_trace",
    "pagerank_all_nodes",
]
