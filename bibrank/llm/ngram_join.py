"""N-gram Jaccard join with Bayesian candidate pruning.

Texts become sets of five-word shingles.  Texts with equal sets are one node.
Each node carries MinHash values; nodes that agree on all values of a band
share a bucket.  Two texts of similarity 0.8 share no band in 3 of a million
cases.

First each bucket compares its members with its leaders, the smallest and the
largest node.  A pair's MinHash values are compared a few at a time, and the
pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance.  The pairs that are left are
verified on their whole shingle sets.  A group of thousands of near copies of
each other so becomes one class at the cost of a few pairs per text.

Then all members of a bucket that are still in different classes are compared
with each other, because texts edited from one base may resemble that base
only.  Buckets are cut into parts of bounded size, and each pair of parts is a
task of its own that counts common shingles with a matrix product and returns
no more links than connect its texts.

With the classes known, all texts of a class are compared with each other, so
that every link is counted, also between texts that share no band.  This grows
with the square of a class's different texts, again in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.keys import keep_batches_small, row_key, written
from bibrank.llm.tokens import Words, hash_words, mix, phrase_hashes
from bibrank.operators.graph_algos import connected_components
from bibrank.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_SIZE = 24, 4
#: Texts and bytes of shingles in one part of a bucket.
PART_TEXTS, PART_BYTES = 1000, 1 << 24
#: MinHash values compared between two looks at the posterior.
STEP = 8
TOLERANCE = 1e-6

_VALUES = BANDS * BAND_SIZE
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, (2, _VALUES)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts under five words are one shingle, empty ones none."""
    for words in hash_words(texts):
        starts, hashes = phrase_hashes(words, SHINGLE_WORDS)
        bounds = np.searchsorted(starts, words.offsets)
        for row in range(len(words.offsets) - 1):
            own = hashes[bounds[row]:bounds[row + 1]]
            yield np.unique(own) if len(own) else _short_text(words, row)


def _short_text(words: Words, row: int) -> np.ndarray:
    own = words.hashes[words.offsets[row]:words.offsets[row + 1]]
    total = np.zeros(min(1, len(own)), np.uint64)
    for value in own:
        total = mix(total + value)
    return total


def _minhash(shingles: np.ndarray) -> np.ndarray:
    """``BANDS * BAND_SIZE`` MinHash values, a few thousand shingles at a time."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_VALUES, np.uint32(0xFFFFFFFF))
    for at in range(0, len(shingles), 4096):
        mixed = low[at:at + 4096, None] * _FACTORS[0] + high[at:at + 4096, None] * _FACTORS[1]
        np.minimum(least, mixed.min(0), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sketches = [], []
        for shingles in shingle_sets(batch.column("text")):
            weights = np.uint64(2) * np.arange(len(shingles), dtype=np.uint64) + np.uint64(1)
            nodes.append(int(mix(np.array([(shingles * weights).sum(dtype=np.uint64)]))[0].view(np.int64)) if len(shingles) else None)
            sketches.append(_minhash(shingles).tobytes() if len(shingles) else None)
        yield pa.record_batch({"key": batch.column("key"), "node": pa.array(nodes, pa.int64()), "sketch": pa.array(sketches, pa.binary())})


def least_matches(step: int = STEP, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Matches needed after each ``step`` compared values for the posterior to stay at ``tolerance`` or above.

    With a uniform prior, ``m`` matches among ``n`` values leave the
    similarity a Beta(m + 1, n - m + 1) posterior, whose upper tail is a
    binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold**i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return [next(m for m in range(n + 1) if tail(m, n) >= tolerance) for n in range(step, _VALUES + 1, step)]


_LEAST = least_matches()


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose similarity may still reach the threshold once their MinHash values are compared."""
    for batch in batches:
        left = np.frombuffer(b"".join(batch.column("sketch_u").to_pylist()), np.uint32).reshape(-1, _VALUES)
        right = np.frombuffer(b"".join(batch.column("sketch_v").to_pylist()), np.uint32).reshape(-1, _VALUES)
        alive, matches = np.arange(len(left)), np.zeros(len(left), int)
        for i, least in enumerate(_LEAST):
            at = slice(i * STEP, (i + 1) * STEP)
            matches = matches + (left[alive, at] == right[alive, at]).sum(1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        yield batch.select(["u", "v"]).take(pa.array(alive))


def _shingle_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.record_batch({"node": batch.column("node"), "shingles": pa.array(sets, pa.binary())})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_u"), batch.column("shingles_v")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            common = np.intersect1d(a, b, assume_unique=True).size
            keep.append(common >= THRESHOLD * (len(a) + len(b) - common))
        yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right set; both may be the same list."""
    def flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    sides = [flat(left)] if left is right else [flat(left), flat(right)]
    values, times = np.unique(np.concatenate([v if left is right else np.unique(v) for v, _ in sides]), return_counts=True)
    shared = values[times > 1]
    located = []
    for own, rows in sides:
        at = np.searchsorted(shared, own)
        hit = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == own) if len(shared) else np.zeros(0, int)
        hit = hit[np.argsort(at[hit])]
        located.append((at[hit], rows[hit]))
    counts = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(shared), 4096):
        tables = []
        for (at, rows), n in zip(located, (len(left), len(right))):
            piece = slice(*np.searchsorted(at, [low, low + 4096]))
            table = np.zeros((n, min(4096, len(shared) - low)), np.float32)
            table[rows[piece], at[piece] - low] = 1
            tables.append(table)
        counts += tables[0] @ tables[-1].T
    if left is right:
        counts[np.diag_indices(len(left))] = [len(s) for s in left]
    return counts


def _connecting_links(texts: pa.Table) -> pa.Table:
    """Links between similar texts of different classes in one pair of parts, as many as connect them."""
    parts = []
    for second in (False, True):
        own = texts.filter(pa.compute.equal(texts["second"], second))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in own["shingles"]]
        parts.append((own["node"].to_pylist(), own["component"].to_numpy(), sets))
    (nodes, classes, sets), (others, other_classes, other_sets) = parts[0], parts[1] if parts[1][0] else parts[0]
    common = common_counts(sets, other_sets).astype(float)
    total = np.add.outer([len(s) for s in sets], [len(s) for s in other_sets])
    similar = (common >= THRESHOLD * (total - common)) & (classes[:, None] != other_classes)
    parent: dict[int, int] = {}

    def root(label: int) -> int:
        while (up := parent.get(label, label)) != label:
            parent[label] = parent.get(up, up)
            label = up
        return label

    links = []
    for i, j in zip(*(side.tolist() for side in np.nonzero(similar))):
        a, b = root(int(classes[i])), root(int(other_classes[j]))
        if a != b:
            parent[a] = b
            links.append((max(nodes[i], others[j]), min(nodes[i], others[j])))
    return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})


def _count_links(texts: pa.Table) -> pa.Table:
    """How many similar texts each text has in one pair of parts of a class."""
    first, other = (texts.filter(pa.compute.equal(texts["second"], second)) for second in (False, True))
    left, right = ([np.frombuffer(s.as_buffer(), np.uint64) for s in own["shingles"]] for own in (first, other))
    within = texts["low"][0] == texts["high"][0]
    if not left or not (within or right):
        return pa.table({"node": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    right = left if within else right
    common = common_counts(left, right).astype(float)
    total = np.add.outer([len(s) for s in left], [len(s) for s in right])
    similar = common >= THRESHOLD * (total - common)
    if within:
        np.fill_diagonal(similar, False)
        return pa.table({"node": first["node"], "n": pa.array(similar.sum(1), pa.int64())})
    nodes = pa.concat_arrays([*first["node"].chunks, *other["node"].chunks])
    return pa.table({"node": nodes, "n": pa.array(np.concatenate([similar.sum(1), similar.sum(0)]), pa.int64())})


def link_counts(classes: DataFrame, shingles: DataFrame) -> DataFrame:
    """``node, n_links``: with how many other texts of its class each text is similar.

    ``classes`` holds ``node, component`` of all texts with links and
    ``shingles`` the set of each node.
    """
    sized = classes.join(shingles.select("node", F.length("shingles").alias("size")), "node")
    parts = written(sized.groupBy("component").agg(
        F.count(F.lit(1)).alias("n"), F.ceil(F.greatest(F.count(F.lit(1)) / PART_TEXTS, F.sum("size") / PART_BYTES)).alias("n_parts")), "class-parts")
    placed = classes.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "n_parts"))
    met = placed.where("n > 2").select("component", "node", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)).alias("other"))
    counted = (
        met.select("component", "node", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), (F.col("part") > F.col("other")).alias("second"))
        .join(shingles, "node").groupBy("component", "low", "high").applyInArrow(_count_links, "node long, n long")
    )
    # Two texts form a class only if they are similar.
    pairs = placed.where("n = 2").select("node", F.lit(1).cast("long").alias("n"))
    return counted.unionByName(pairs).groupBy("node").agg(F.sum("n").alias("n_links"))


def _with_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    side = lambda name: table.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))
    return pairs.join(side("u"), "u").join(side("v"), "v")


def _links_between_classes(rows: DataFrame, classes: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links that connect the classes whose texts meet in a bucket and are similar.

    ``rows`` holds ``node, bucket``, ``classes`` ``node, component`` and
    ``shingles`` the set of each node.  A class that fills more than one part
    has parts of its own, which are not compared with each other.
    """
    members = written(rows.join(classes, "node").join(shingles.select("node", F.length("shingles").alias("size")), "node"), "members")
    # Leaders have met everybody, so up to three members have all met.
    mixed = (
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.bit_xor(F.xxhash64("node")).alias("same"))
        .where("n > 3 AND low <> high").groupBy("n", "same").agg(F.min("bucket").alias("bucket")).select("bucket")
    )
    n_parts = F.ceil(F.greatest(F.sum("n") / PART_TEXTS, F.sum("size") / PART_BYTES))
    by_class = members.join(mixed, "bucket").groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    large = (F.col("n") > PART_TEXTS) | (F.col("size") > PART_BYTES)
    by_class = written(by_class.select("*", large.alias("large"), F.when(large, F.col("component")).otherwise(0).alias("owner")), "bucket-classes")
    owners = by_class.groupBy("bucket", "large", "owner").agg(n_parts.alias("n_parts"))
    parts = owners.select("bucket", "large", "owner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)).alias("part"))
    parts = parts.select("bucket", F.struct("large", "owner", "part").alias("part"))
    tasks = (
        parts.join(parts.select("bucket", F.col("part").alias("other")), "bucket")
        .where("part <= other AND NOT (part.large AND other.large AND part.owner = other.owner)")
        .select("bucket", F.xxhash64("bucket", "part", "other").alias("task"),
                F.explode(F.when(F.col("part") == F.col("other"), F.array(F.struct("part", F.lit(False).alias("second"))))
                          .otherwise(F.array(F.struct("part", F.lit(False).alias("second")), F.struct(F.col("other").alias("part"), F.lit(True).alias("second"))))).alias("side"))
        .select("bucket", "task", "side.part", "side.second")
    )
    placed = (
        members.select("bucket", "component", "node").join(by_class.select("bucket", "component", "large", "owner"), ["bucket", "component"])
        .join(owners, ["bucket", "large", "owner"])
        .select("bucket", "component", "node", F.struct("large", "owner", F.pmod(F.xxhash64("node"), "n_parts").alias("part")).alias("part"))
    )
    return (
        placed.join(tasks, ["bucket", "part"]).join(shingles, "node").select("task", "second", "node", "component", "shingles")
        .groupBy("task").applyInArrow(_connecting_links, "u long, v long")
    )


def connecting_pairs(documents: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verified pairs ``(u, v)`` with ``u > v`` that connect each node with all its near copies, and the shingles of all compared nodes.

    ``documents`` holds ``key`` and ``text``; ``nodes`` holds ``key, node,
    sketch``, the node of texts without words being null.
    """
    sketches = nodes.where("node IS NOT NULL").dropDuplicates(["node"])
    size = 4 * BAND_SIZE
    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                                  lambda b: F.xxhash64(b, F.substring("sketch", b * size + 1, F.lit(size)))))
    rows = sketches.select("node", bands.alias("bucket"))
    several = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"), F.max("node").alias("high")).where("n > 1")
    led = written(rows.join(several, "bucket").select("node", "bucket", "low", "high"), "buckets")
    members = led.select("node").distinct()
    texts = sketches.join(members, "node").select("key", "node", "sketch")
    compared = written(texts.select("node", "sketch"), "sketches")
    shingles = written(documents.dropDuplicates(["key"]).join(texts.select("key", "node"), "key").select("node", "text")
                       .mapInArrow(_shingle_bytes, "node long, shingles binary"), "shingles")
    pairs = (
        led.select(F.col("node").alias("u"), F.col("low").alias("v"))
        .unionByName(led.select(F.col("high").alias("u"), F.col("node").alias("v"))).where("u <> v").distinct()
    )
    plausible = _with_sides(pairs, compared, "sketch").mapInArrow(_plausible, "u long, v long")
    found = written(_with_sides(plausible, shingles, "shingles").mapInArrow(_similar, "u long, v long"), "links")
    classes = connected_components(members, found)
    return found.unionByName(_links_between_classes(led.select("node", "bucket"), classes, shingles)).distinct(), shingles


def _placed(documents: DataFrame, count_links: bool = False) -> DataFrame:
    """``doc_id, key, node, component`` of every document row, and its ``n_links`` if asked for; texts without words have no component."""
    keyed = keep_batches_small(documents).select("doc_id", "text", row_key().alias("key"))
    nodes = written(keyed.select("key", "text").mapInArrow(_sketch, "key long, node long, sketch binary"), "minhash")
    pairs, shingles = connecting_pairs(keyed.select("key", "text"), nodes)
    links = written(pairs, "connecting-pairs")
    classes = connected_components(links.select(F.explode(F.array("u", "v")).alias("node")).distinct(), links)
    if count_links:
        classes = written(classes, "classes")
        classes = classes.join(link_counts(classes, shingles), "node")
    rows = keyed.select("doc_id", "key").join(nodes.select("key", "node").dropDuplicates(["key"]), "key").join(classes, "node", "left")
    counts = [F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")] if count_links else []
    return written(rows.select("doc_id", "key", "node", F.coalesce("component", "node").alias("component"), *counts), "placed")


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, key, class_id, n_copies, n_links`` of every document row.

    ``class_id`` is the smallest id among the documents that verified links of
    similarity 0.8 or more connect.  ``n_copies`` counts other rows with the
    same shingles, ``n_links`` the different texts that are similar to the text.
    Texts without words form no class: their ``class_id`` is their own id.
    Repeated rows share everything; a class whose ids are all null has a null id.
    """
    placed = _placed(documents, count_links=True)
    copies = placed.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return (
        placed.join(copies, "node", "left").join(names, "component", "left")
        .select("doc_id", "key", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                F.when(F.col("node").isNull(), F.lit(0)).otherwise(F.col("n") - 1).cast("long").alias("n_copies"), "n_links")
    )


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each class of near copies: one with the smallest id.

    Rows without an id come last.  Documents without words all stay.
    """
    placed = _placed(documents).where("node IS NOT NULL")
    kept = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("kept"))
    rows = placed.join(kept, "component").groupBy(F.col("key").alias("__row_key")).agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("key") == F.col("kept.key")).alias("stays"))
    left = documents.withColumn("__row_key", row_key()).join(rows.where("NOT stays").select("__row_key"), "__row_key", "left_anti")
    repeated = rows.where("stays AND n > 1").select("__row_key")
    left = left.join(repeated, "__row_key", "left_anti").unionByName(left.join(repeated, "__row_key", "left_semi").dropDuplicates(["__row_key"]))
    return left.select(*(F.col(f"`{c}`") for c in documents.columns))


def near_copy_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copy_classes(read_table(spark, tables_dir, "documents")).drop("key")
