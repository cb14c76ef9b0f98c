"""Plan shape: column pruning and filter pushdown reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from bibrank.functions.records import publications
from bibrank.operators import edges as E
from bibrank.plans import analytics, graph
from bibrank.sources.tables import bib_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_edge_set_reads_only_graph_columns(spark, sf01):
    plan = _plan(graph.edge_set(spark, sf01))
    assert "ReadSchema: struct<authors:array<string>,journal:string,booktitle:string>" in plan
    assert "title:string" not in plan.replace("booktitle:string", "")


def test_snapshot_filter_is_pushed(spark, sf01):
    records = bib_records(spark, sf01).where(F.col("mdate") < F.lit(analytics.SNAPSHOT_CUT))
    plan = _plan(E.distinct_edges(E.publication_edges(publications(records))))
    assert "PushedFilters: [IsNotNull(mdate), LessThan(mdate," in plan


def test_year_filter_is_pushed(spark, sf01):
    pubs = publications(bib_records(spark, sf01).where(F.col("year").isNotNull()), "year")
    plan = _plan(E.distinct_edges(E.publication_edges(pubs, "year"), "year"))
    assert "IsNotNull(year)" in plan
    assert "ReadSchema: struct<authors:array<string>,journal:string,booktitle:string,year:int>" in plan


def test_edges_aggregate_map_side(spark, sf01):
    plan = _plan(graph.edge_set(spark, sf01))
    # The distinct edge set is combined in every map task before its one shuffle.
    assert plan.count("HashAggregate") >= 2


def test_rounds_do_not_reshuffle_cached_links(spark, sf01):
    from bibrank.operators import rank as R
    es = graph.edge_set(spark, sf01)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        for hot_links in (R.HOT_LINKS, 50):
            cached, rounds = R.ranking_chain(es, rounds=2, hot_links=hot_links)
            plan = _plan(rounds[-1])
            top = plan.split("InMemoryRelation")[0]
            scan_line = [line for line in top.splitlines() if "InMemoryTableScan" in line][0]
            above = top[:top.index(scan_line)].splitlines()[-3:]
            assert not any("Exchange" in line for line in above), (hot_links, above)
            R.release(cached, rounds)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
