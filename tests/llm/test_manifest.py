"""Dataset manifests against hashing the trees by hand."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bibrank.llm.merkle_manifest import document_witnesses

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, steps int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 4, "": 1, "a": 40, "é": 3, "b": 27, "Z": 28}
    return [(i, source, None if i % 5 == 0 else "en", i, None if i % 7 == 0 else "" if i % 7 == 1 else f"text {i}\nß", "x", 1)
            for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("pass_levels", [1, 2, 7])
def test_manifest_equals_hashing_by_hand(spark, rows, pass_levels):
    got = document_witnesses(spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(5), pass_levels=pass_levels).collect()
    by_source: dict = {}
    for row in sorted([*rows, rows[9]], key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append(leaf(*row[:5]))
    subroots = {source: root(leaves) for source, leaves in by_source.items()}
    whole = root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted((r.leaf, r.subroot, r.root, r.folded_root) for r in got) == sorted(
        (node, subroots[source], whole, whole) for source, leaves in by_source.items() for node in leaves)
    assert all(r.verified for r in got)


def test_changed_texts_do_not_agree(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    got = document_witnesses(documents, F.replace("text", F.lit("\n"), F.lit(""))).collect()
    texts = {(r[0], r[1]): r[4] for r in rows}
    assert all(r.verified == ("\n" not in (texts[r.doc_id, r.source] or "")) for r in got)


def test_lone_document_and_empty_table(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    got = document_witnesses(one).first()
    assert got.leaf == got.subroot == got.root == leaf(*rows[0][:5]) and got.steps == []
    assert document_witnesses(one.limit(0)).isEmpty()
