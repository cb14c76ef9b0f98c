"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors of cosine ``c`` lie ``2 - 2c`` apart in squared distance, and
a rotation keeps that distance.  Cut into blocks, at least one block must hold
no more than its proportional share of it.  So each block is joined by range
on its own: a grid over its first coordinates brings together all vectors
that may lie within the share, and the block distance is checked there.  Going round
the blocks, some starting block also keeps its sum with the next one within two
shares, so a pair that misses this goes no further.  The union of all blocks'
pairs is verified on the whole vectors.  Crowded cells are
dealt into parts, and each pair of parts is compared in a group of its own, so
no task has to hold a whole cluster or all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.keys import broadcast_if_small, written
from bibrank.operators.graph_algos import connected_components
from bibrank.sources.tables import read_table

MIN_COSINE = 0.95
BLOCK_DIMENSIONS = 8
GRID_DIMENSIONS = 3
#: Block distances compared at once.
CHUNK = 1 << 18
#: Room for the rounding of block distances, which are compared in single precision.
ROUNDING = 1e-5
#: Vectors at home, and visitors, that one group compares on average at most.  A vector is sent once for every
#: part it meets, so parts are as large as a task's memory easily holds (about 100 bytes a vector).
PART_VECTORS = 100_000


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The usable vectors at length 1, as bytes of doubles."""
    for batch in batches:
        ids, vectors = [], []
        for vec_id, values in zip(batch.column("vec_id"), batch.column("embedding").to_pylist()):
            if values and None not in values:
                vector = np.array(values, np.float64)
                largest = np.abs(vector).max()
                if np.isfinite(largest) and largest > 0:
                    vector /= largest
                    ids.append(vec_id.as_py())
                    vectors.append((vector / np.sqrt(vector @ vector)).tobytes())
        yield pa.record_batch({"vec_id": pa.array(ids, batch.schema.field("vec_id").type), "vector": pa.array(vectors, pa.binary())})


def _grid_rows(min_cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's blocks, at home in one grid cell and as a visitor in the cells within reach."""
    for batch in batches:
        nodes, vectors = np.asarray(batch.column("node")), batch.column("vector").to_pylist()
        sizes = np.array([len(v) // 8 for v in vectors])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            turned = np.frombuffer(b"".join(vectors[i] for i in own)).reshape(len(own), size) @ _rotation(size)
            blocks = np.zeros((len(own), -(-size // BLOCK_DIMENSIONS), BLOCK_DIMENSIONS))
            blocks.reshape(len(own), -1)[:, :size] = turned
            reach = _reach(min_cosine, size)
            for start in range(blocks.shape[1]):
                following = blocks[:, (start + 1) % blocks.shape[1]] if blocks.shape[1] > 1 else np.zeros_like(blocks[:, 0])
                grid = blocks[:, start, :GRID_DIMENSIONS] / (2 * reach)
                home = np.floor(grid).astype(np.int64)
                aside = np.where(grid - home < 0.5, -1, 1)
                gap = np.where(aside < 0, grid - home, 1 - grid + home)
                values = pa.array([row.tobytes() for row in np.concatenate([blocks[:, start], following], axis=1).astype(np.float32)], pa.binary())
                for step in (None, *product((0, 1), repeat=GRID_DIMENSIONS)):
                    beside = np.array(step or (0,) * GRID_DIMENSIONS)
                    near = np.flatnonzero(((gap * beside) ** 2).sum(1) <= 0.25 + ROUNDING)
                    code = np.full(len(near), size * 1000 + start, np.int64)
                    for column in (home + aside * beside)[near].T:
                        code = code * 4001 + column + 2000
                    yield pa.record_batch({"cell": code, "node": nodes[own][near], "home": np.full(len(near), step is None), "block": values.take(pa.array(near))})


def _reach(min_cosine: float, size: int) -> float:
    """The distance that a block may hold: its share of the squared distance, and a little for rounding."""
    return float(np.sqrt((2 - 2 * min_cosine) / -(-size // BLOCK_DIMENSIONS)) * (1 + 1e-6) + 1e-9)


def in_parts(rows: DataFrame) -> DataFrame:
    """Grid rows with ``home_part`` and ``visitor_part``; each visitor of a cell meets each vector at home there in one group."""
    n_parts = lambda at_home: F.greatest(F.lit(1).cast("long"), F.ceil(F.count_if(at_home) / PART_VECTORS))
    crowded = written(rows.groupBy("cell").agg(n_parts(F.col("home")).alias("home_parts"), n_parts(~F.col("home")).alias("visitor_parts"))
                      .where("home_parts > 1 OR visitor_parts > 1"), "crowded-cells")
    dealt = rows.join(broadcast_if_small(crowded), "cell", "left")
    own = lambda n: F.array(F.pmod(F.xxhash64("node"), F.coalesce(n, F.lit(1))))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.coalesce(n, F.lit(1)) - 1)
    return (
        dealt.withColumn("home_part", F.explode(F.when(F.col("home"), own("home_parts")).otherwise(every("home_parts"))))
        .withColumn("visitor_part", F.explode(F.when(F.col("home"), every("visitor_parts")).otherwise(own("visitor_parts"))))
        .drop("home_parts", "visitor_parts")
    )


def _close_blocks(min_cosine: float, size: int, table: pa.Table) -> pa.Table:
    home = np.asarray(table.column("home"))
    nodes = np.asarray(table.column("node"))
    blocks = np.frombuffer(b"".join(table.column("block").to_pylist()), np.float32).reshape(len(nodes), 2 * BLOCK_DIMENSIONS)
    block, following = blocks[:, :BLOCK_DIMENSIONS], blocks[:, BLOCK_DIMENSIONS:]
    order = np.argsort(nodes)
    here, visitors, found = order[home[order]], order[~home[order]], []
    squares, ones = (block**2).sum(1, keepdims=True), np.ones((len(nodes), 1), np.float32)
    # Squared distances as one product: |a|^2 + |b|^2 - 2ab.
    left, right = np.hstack([block, squares, ones]), np.hstack([-2 * block, ones, squares])[here].T
    share = _reach(min_cosine, size) ** 2
    step = max(1, CHUNK // max(1, len(here)))
    for at in range(0, len(visitors), step):
        some = visitors[at:at + step]
        # Each of two near vectors visits the other; only the visit of the greater one counts.
        smaller = int(np.searchsorted(nodes[here], nodes[some[-1]]))
        if not smaller:
            continue
        distance = (left[some] @ right[:, :smaller]).ravel()
        close = np.flatnonzero(distance <= share + ROUNDING)
        i, j = some[close // smaller], here[close % smaller]
        both = distance[close] + ((following[i] - following[j]) ** 2).sum(1) <= 2 * share + ROUNDING
        u, v = nodes[i[both]], nodes[j[both]]
        found.append(np.unique(np.stack([u, v])[:, u > v], axis=1))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"u": pairs[0].astype(np.int64), "v": pairs[1].astype(np.int64)})


def _close_in_cell(min_cosine: float, size: int) -> Callable[[pa.Table], pa.Table]:
    return lambda cell: _close_blocks(min_cosine, size, cell)


def _verified(min_cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cosines = [float(np.frombuffer(a.as_buffer()) @ np.frombuffer(b.as_buffer())) for a, b in zip(batch.column("vector_u"), batch.column("vector_v"))]
        yield batch.select(["u", "v"]).filter(pa.array([c >= min_cosine for c in cosines], pa.bool_()))


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``(vec_id, embedding)``.

    Vectors whose cosine is at least ``min_cosine`` are linked; ``n_links``
    counts the rows linked directly, ``component_id`` is the smallest id
    reachable by links and ``kept`` marks its row.  Vectors that are null,
    empty, zero or hold a null or non-finite number link with nothing, and so
    do vectors of different lengths.  Equal vectors are joined once for all.
    """
    rows = vectors.select("vec_id", "embedding")
    id_type = rows.schema["vec_id"].dataType.simpleString()
    units = written(rows.mapInArrow(_unit_vectors, f"vec_id {id_type}, vector binary").withColumn("node", F.xxhash64("vector")), "unit-vectors")
    distinct = written(units.groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least")), "vectors")
    grid = distinct.select("node", "vector").withColumn("size", F.length("vector") / 8)
    lengths = [int(r["size"]) for r in grid.select("size").distinct().collect()]
    found = None
    for size in lengths:
        same = grid.where(F.col("size") == size).select("node", "vector")
        cells = same.mapInArrow(lambda b: _grid_rows(min_cosine, b), "cell long, node long, home boolean, block binary")
        near = (
            in_parts(cells).groupBy("cell", "home_part", "visitor_part").applyInArrow(_close_in_cell(min_cosine, size), "u long, v long")
        )
        found = near if found is None else found.unionByName(near)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    side = lambda name: distinct.select(F.col("node").alias(name), F.col("vector").alias(f"vector_{name}"))
    links = written(found.distinct().join(side("u"), "u").join(side("v"), "v")
                    .mapInArrow(lambda b: _verified(min_cosine, b), "u long, v long"), "vector-links")
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.join(distinct.select(F.col("node").alias("v"), "n"), "v").groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("others"))
    components = connected_components(linked.select("node"), links)
    nodes = (
        distinct.join(linked, "node", "left").join(components, "node", "left")
        .select("node", "least", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    roots = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = units.select("vec_id", "node").join(nodes.join(roots, "component").select("node", "n_links", "component_id"), "node").drop("node").distinct()
    return rows.select("vec_id").join(placed.withColumnRenamed("vec_id", "__id"), F.col("vec_id") == F.col("__id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings whose cosine is 0.95 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
