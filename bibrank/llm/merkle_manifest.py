"""A Merkle manifest of a document table, with a witness for every document.

Each document is a leaf.  The leaves of a source form one tree, the roots of
all sources another one above them, so one digest vouches for the table and a
short witness proves that a document belongs to it.

Trees grow by appending.  A task receives aligned stretches of a tree in order
and appends node after node.  When a run of siblings is complete, the partial
witness of every leaf below it is extended by the run's other members, and the
run's digest is appended one level up.  The root of a stretch is then a node
that is appended in the next pass, so a source of any size is spread over many
tasks, and a few passes reach its root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibrank.llm.keys import broadcast_if_small, written
from bibrank.operators.ordering import with_global_position

#: Siblings that are hashed together.
ARITY = 3
#: Levels that one pass adds to a tree, 2187 nodes a stretch.
PASS_LEVELS = 7
STEPS = "steps array<struct<left: string, right: string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields in order: ``-`` for a null, else the number of UTF-8 bytes, ``:`` and the value."""
    def written_out(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written_out, fields)), 256)


class OpenSubtrees:
    """A stretch of a tree that is still growing, and the partial witnesses of its leaves."""

    def __init__(self, leaves: int, levels: int):
        self.left = np.full((leaves, levels), "", object)
        self.right = np.full((leaves, levels), "", object)
        self.runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def append(self, level: int, digest: str, first: int, end: int) -> None:
        """Append the node above leaves ``first`` up to ``end``; a completed run becomes a node one level up."""
        self.runs[level].append((digest, first, end))
        if len(self.runs[level]) == ARITY and level + 1 < len(self.runs):
            self.complete(level)

    def complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            self.left[first:end, level] = "".join(digests[:i])
            self.right[first:end, level] = "".join(digests[i + 1:])
        self.append(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def root(self) -> str:
        """End the stretch: shorter last runs are completed as they are, from the leaves up."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self.complete(level)
        return self.runs[-1][0][0]


def levels_to_add(nodes: int, most: int) -> int:
    """Levels that a pass adds to a tree of so many nodes: up to its root, but no more than ``most``."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def _grown(pass_levels: int, rows: pa.Table) -> pa.RecordBatch:
    digests, sizes = rows.column("digest").to_pylist(), np.asarray(rows.column("size"))
    starts = [*np.flatnonzero(np.asarray(rows.column("place")) % ARITY**pass_levels == 0), len(rows)]
    left, right, tops, lengths = [], [], [], []
    for first, end in zip(starts, starts[1:]):
        levels = levels_to_add(int(sizes[first]), pass_levels)
        stretch = OpenSubtrees(end - first, levels)
        for i in range(end - first):
            stretch.append(0, digests[first + i], i, i + 1)
        tops += [stretch.root()] * (end - first)
        lengths += [levels] * (end - first)
        left.append(stretch.left.ravel())
        right.append(stretch.right.ravel())
    siblings = pa.StructArray.from_arrays([pa.array(np.concatenate(side), pa.string()) for side in (left, right)], ["left", "right"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    grown = rows.append_column("steps", pa.ListArray.from_arrays(offsets, siblings)).append_column("top", pa.array(tops, pa.string()))
    return grown.combine_chunks().to_batches()[0]


def _append_stretches(pass_levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow all stretches of a partition, in which the rows of each stand together in order."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(np.asarray(batch.column("place")) % ARITY**pass_levels == 0)
        if len(starts):
            whole = pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            if len(whole):
                yield _grown(pass_levels, whole)
            held = []
        held.append(batch.slice(starts[-1] if len(starts) else 0))
    if held and sum(map(len, held)):
        yield _grown(pass_levels, pa.Table.from_batches(held))


def grow_trees(nodes: DataFrame, pass_levels: int = PASS_LEVELS) -> DataFrame:
    """Add ``steps`` and ``root`` to the nodes of any number of trees.

    ``nodes`` has ``tree``, ``place`` (0, 1, 2, ... within the tree), ``size``
    (the tree's number of nodes) and ``digest``; other columns are kept.
    ``steps`` holds, level by level, the digests joined left and right of the
    node's own branch; it is empty for a lone node, which is its own root.
    """
    stretch = ARITY**pass_levels
    dealt = nodes.withColumn("block", F.floor(F.col("place") / stretch)).repartition("tree", "block").sortWithinPartitions("tree", "place")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema)
    grown = written(dealt.mapInArrow(partial(_append_stretches, pass_levels), f"{columns}, {STEPS}, top string"), "subtrees")
    if grown.where(F.col("size") > stretch).isEmpty():
        return grown.withColumnRenamed("top", "root").drop("block")
    above = grow_trees(grown.where((F.col("size") > stretch) & (F.col("place") % stretch == 0)).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / stretch).alias("size"), F.col("top").alias("digest")), pass_levels)
    above = above.select("tree", F.col("place").alias("block"), F.col("steps").alias("higher"), "root")
    return grown.join(broadcast_if_small(above, 100_000), ["tree", "block"], "left").withColumns({
        "steps": F.when(F.col("higher").isNull(), F.col("steps")).otherwise(F.concat("steps", "higher")),
        "root": F.coalesce("root", "top")}).drop("block", "top", "higher")


def folded(steps: str | Column, leaf: str | Column) -> Column:
    """The root that a witness gives for ``leaf``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_witnesses(documents: DataFrame, received: Column | None = None, pass_levels: int = PASS_LEVELS) -> DataFrame:
    """The manifest of ``(doc_id, source, lang, n_chars, text)``, and whether a received text agrees with it.

    One row per document: ``doc_id``, ``source``, ``leaf``, ``subroot`` (of its
    source), ``root`` (of the table), ``steps`` (the witness from the leaf to
    the root), ``folded_root`` (what the witness gives for the received text)
    and ``verified``.  ``received`` is a column of ``documents`` with the texts
    of a copy, by default the text itself.

    Leaves stand in the order of ``doc_id``, null first, then of their digest;
    repeated rows are leaves of their own.  Null fields and sources are values
    like others, an empty text differs from a null one, texts of any length are
    hashed whole, further columns are left out, and an empty table has no rows.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = written(documents.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), "source", "doc_id",
        leaf_digest(*fields, "text").alias("digest"),
        leaf_digest(*fields, F.col("text") if received is None else received).alias("received")), "leaves")
    numbered = with_global_position(leaves, [F.col("tree"), F.asc_nulls_first("doc_id"), F.col("digest"), F.col("received")], sorted_output=False)
    sources = written(numbered.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")), "sources")
    trees = grow_trees(numbered.join(broadcast_if_small(sources), "tree").withColumn("place", F.col("position") - F.col("first")).drop("position", "first"), pass_levels)
    subroots = with_global_position(trees.where("place = 0").select("tree", F.col("root").alias("digest")), [F.col("tree")], sorted_output=False)
    above = grow_trees(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), (F.col("position") - 1).alias("place"), F.lit(subroots.count()).cast("long").alias("size"), "digest"), pass_levels)
    above = above.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("higher"), F.col("root").alias("whole"))
    return (
        trees.join(broadcast_if_small(above, 100_000), "tree")
        .select("doc_id", "source", F.col("digest").alias("leaf"), "subroot", F.col("whole").alias("root"), F.concat("steps", "higher").alias("steps"), "received")
        .withColumn("folded_root", folded("steps", "received"))
        .withColumn("verified", F.col("folded_root") == F.col("root")).drop("received")
    )
