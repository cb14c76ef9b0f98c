"""Line deduplication by pairwise alignment.

Two kinds of units are looked up across the corpus; a repeated unit points
from each later document to the first document that holds it.

Passages are the shortest runs of neighbouring lines, of any length, that are
long enough to be deleted.  One starts and one ends at every line, so each line
of a longer common block lies in a passage inside that block, and all of the
block goes, whichever documents hold its single lines.  Blank lines do not count.

Lines of five words or more also find blocks whose short lines differ.  They
occur once per document and so are rare enough to anchor an alignment: the n-th
repetition of a line inside one document counts as a line of its own.  Each
later document is aligned with each first document its lines point to by
patience diff: the longest run of shared lines in the same order.  Blocks of
adjacent aligned lines are deleted from the later document.

A unit points to one document only, so the work grows with the number of
repeated lines, however many documents share them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bibrank.llm.keys import keep_batches_small, row_key
from bibrank.sources.tables import read_table

MIN_LINE_WORDS = 5
#: Words that a block of lines must hold to be deleted.
MIN_BLOCK_WORDS = 10
#: Letters of scripts without spaces between words (Thai to Khmer, Japanese, Chinese); two count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def line_size(words: list[bytes]) -> int:
    """The number of words in a line split at white space, estimated from its letters where words are not spaced."""
    letters = sum(len(_UNSPACED.findall(w.decode("utf-8", "replace"))) for w in words if not w.isascii())
    return max(len(words), letters // 2)


def passages(sizes: list[int], min_words: int = MIN_BLOCK_WORDS) -> set[tuple[int, int]]:
    """``(first, last)`` of the shortest runs of lines from each line on, and up to each line, that hold ``min_words``."""
    ends = [0, *accumulate(sizes)]
    onward = ((i, bisect_left(ends, ends[i] + min_words) - 1) for i in range(len(sizes)))
    back = ((bisect_right(ends, ends[i + 1] - min_words) - 1, i) for i in range(len(sizes)))
    return {(first, last) for first, last in (*onward, *back) if first >= 0 and last < len(sizes)}


def _document_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The long lines and the passages of each document.

    Only passages have a ``last`` place and only lines a number of ``words``; a
    line that is a passage by itself is one unit with both.
    """
    for batch in batches:
        units: list[tuple[int, int, int, int, int | None]] = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            seen: Counter[bytes] = Counter()
            lines, places, sizes = [], [], []
            for place, line in enumerate(text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else ()):
                if words := line.split():
                    lines.append(b" ".join(words))
                    places.append(place)
                    sizes.append(line_size(words))
            for line, place, size in zip(lines, places, sizes):
                if size >= MIN_LINE_WORDS:
                    alone = size >= MIN_BLOCK_WORDS
                    units.append((key, xxhash.xxh3_64_intdigest(line, seen[line]) - (1 << 63), place, size, place if alone and not seen[line] else None))
                    if alone and seen[line]:
                        units.append((key, xxhash.xxh3_64_intdigest(line) - (1 << 63), place, 0, place))
                    seen[line] += 1
            for first, last in passages(sizes):
                if first < last:
                    units.append((key, xxhash.xxh3_64_intdigest(b"\n".join(lines[first:last + 1])) - (1 << 63), places[first], 0, places[last]))
        columns = zip(*units) if units else [()] * 5
        types = {"key": pa.int64(), "unit": pa.int64(), "place": pa.int32(), "words": pa.int32(), "last": pa.int32()}
        yield pa.record_batch({name: pa.array(values, kind) for (name, kind), values in zip(types.items(), columns)})


def longest_increasing(values: list[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence, by patience piles."""
    tops: list[int] = []
    top_index: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(top_index[pile - 1] if pile else -1)
        tops[pile:pile + 1], top_index[pile:pile + 1] = [value], [i]
    chain, i = [], top_index[-1] if top_index else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def aligned_blocks(matches: list[tuple[int, int, int]], min_words: int = MIN_BLOCK_WORDS) -> list[int]:
    """Places in the later document to delete.

    ``matches`` holds ``(place, place in the first document, words)`` of the
    shared lines, each place once.  Blocks are aligned lines whose
    matches directly follow each other in both documents, short lines between
    them aside.
    """
    matches = sorted(matches)
    aligned = [matches[i] for i in longest_increasing([m[1] for m in matches])]
    deleted: list[int] = []
    block: list[tuple[int, int, int]] = []
    for match in [*aligned, None]:
        if block and (match is None or match[0] - block[-1][0] != match[1] - block[-1][1]):
            if sum(m[2] for m in block) >= min_words:
                deleted += [m[0] for m in block]
            block = []
        if match:
            block.append(match)
    return deleted


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = []
        for matches in batch.column("matches").to_pylist():
            by_first: dict[int, list[tuple[int, int, int]]] = {}
            gone: set[int] = set()
            for m in matches:
                if m["words"]:
                    by_first.setdefault(m["first_key"], []).append((m["place"], m["first_place"], m["words"]))
                if m["last"] is not None:
                    gone.update(range(m["place"], m["last"] + 1))
            removed.append(sorted(gone.union(*map(aligned_blocks, by_first.values()))))
        yield pa.record_batch({"key": batch.column("key"), "removed": pa.array(removed, pa.list_(pa.int32()))})


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: str | None, places) -> str | None:
        if places is None or text is None:
            return text
        gone = set(places)
        left = "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)
        return left if left.strip() else ""

    return pd.Series([cut(t, p) for t, p in zip(texts, removed)], dtype=object)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``(key, removed)``: the line places to delete from each document that repeats an earlier one.

    The first document is the one with the smallest id; rows without an id come last.
    """
    keyed = keep_batches_small(documents).select("doc_id", "text", row_key().alias("key"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    ids = keyed.select("key", order.alias("at")).dropDuplicates(["key"])
    units = keyed.select("key", "text").mapInArrow(_document_units, "key long, unit long, place int, words int, last int").dropDuplicates()
    shared = units.groupBy("unit").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("unit")
    candidates = units.join(shared, "unit").join(ids, "key")
    first = candidates.groupBy("unit").agg(F.min(F.struct("at", "place")).alias("first"))
    return (
        candidates.join(first, "unit").where(F.col("first.at.key") != F.col("key"))
        .groupBy("key").agg(F.collect_list(F.struct(
            F.col("first.at.key").alias("first_key"), "place", F.col("first.place").alias("first_place"), "words", "last")).alias("matches"))
        .mapInArrow(_align, "key long, removed array<int>")
        .where(F.size("removed") > 0)
    )


def drop_repeated_lines(documents: DataFrame, count: str | None = None) -> DataFrame:
    """``documents`` with the blocks of lines deleted that an earlier document holds in the same order.

    All columns and rows stay, repeated rows included (rows equal in id and
    text count as one document and keep their lines).  Null and empty texts,
    blocks under ten words and lines that only one document holds are left
    alone; a text that keeps nothing but white space becomes empty.  ``count`` names an
    extra column for the number of deleted lines.
    """
    key = "__row_key"
    joined = documents.withColumn(key, row_key()).join(
        repeated_lines(documents).select(F.col("key").alias(key), F.col("removed").alias("__removed")), key, "left")
    columns = [_without_lines("text", "__removed").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    extra = [F.coalesce(F.size("__removed"), F.lit(0)).alias(count)] if count else []
    return joined.select(*columns, *extra)


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document already holds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, count="lines_removed")
