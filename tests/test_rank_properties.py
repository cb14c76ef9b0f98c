"""Random small bibliographies: the ranking equals its recurrence in exact fractions."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bibrank.operators import edges as E
from bibrank.operators import rank as R

NAMES = st.sampled_from(["a", "b", "c", "d", "e", "", "V", "W"])
RECORD = st.tuples(st.lists(st.one_of(NAMES, st.none()), max_size=5),
                   st.one_of(st.sampled_from(["V", "W", "a", ""]), st.none()))


def exact_ranks(records, rounds=5):
    edges = set()
    for authors, venue in records:
        present = [a for a in authors if a is not None]
        v = venue if venue is not None else ""
        for a in present:
            edges.add((a, v))
            for b in present:
                if a != b:
                    edges.add((a, b))
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    ranks = {u: Fraction(1) for u in out}
    reset, damping = Fraction(15, 100), Fraction(85, 100)
    for _ in range(rounds):
        totals = {}
        for u, r in ranks.items():
            for v in out.get(u, ()):
                totals[v] = totals.get(v, Fraction(0)) + r / len(out[u])
        ranks = {v: reset + damping * t for v, t in totals.items()}
    return ranks


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=8))
def test_ranking_matches_exact_recurrence(spark, records):
    pubs = spark.createDataFrame(
        [([a for a in authors if a is not None], venue if venue is not None else "")
         for authors, venue in records],
        "authors array<string>, venue string",
    )
    got = {r.node: r.rank for r in R.pagerank(E.distinct_edges(E.publication_edges(pubs))).collect()}
    want = exact_ranks(records)
    assert set(got) == set(want)
    for node, value in want.items():
        assert abs(got[node] - float(value)) <= 1e-12
