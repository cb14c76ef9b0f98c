"""Removal of repeated passages with Aho-Corasick automata.

A passage repeats if a window of 35 consecutive words also starts anywhere
else.  Windows are confirmed in two steps.  First every document picks
phrases by winnowing: from each stretch of phrase starts the one with the
smallest hash, so two equal windows always pick a phrase in common.  Only
windows around a phrase that occurs twice are then counted exactly.

The confirmed windows of a document join into passages.  Each shard of
documents compiles the passages of its documents into one automaton and
streams its whole texts through it; every word that a match covers is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.keys import keep_batches_small, row_key, written
from bibrank.llm.tokens import Words, hash_words, phrase_hashes
from bibrank.sources.tables import read_table

WINDOW_WORDS = 35
PHRASE_WORDS = 8
#: Bits of the filter of repeated phrases; a fuller filter lets more windows through to the exact count.
FILTER_BITS = 1 << 26


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(start words, smallest phrase hash)`` of every window."""
    first = phrase_hashes(words, WINDOW_WORDS)[0]
    if not len(first):
        return first, np.zeros(0, np.uint64)
    starts, phrases = phrase_hashes(words, PHRASE_WORDS)
    every = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    every[starts] = phrases
    return first, _sliding_minimum(every, WINDOW_WORDS - PHRASE_WORDS + 1)[first]


def _pick_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hash_words(batch.column("text")):
            _, least = _windows(words)
            _, phrases = phrase_hashes(words, PHRASE_WORDS)
            picked = phrases[np.isin(phrases, least)]
            yield pa.record_batch({"phrase": picked.view(np.int64)})


def _candidate_windows(bits: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.asarray(batch.column("key"))
        for words in hash_words(batch.column("text")):
            first, least = _windows(words)
            slot = least % np.uint64(FILTER_BITS)
            may_repeat = (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
            _, hashes = phrase_hashes(words, WINDOW_WORDS)
            first, hashes = first[may_repeat], hashes[may_repeat]
            rows = np.searchsorted(words.offsets, first, "right") - 1
            yield pa.record_batch({"window": hashes.view(np.int64), "key": keys[words.first_row + rows], "start": (first - words.offsets[rows]).astype(np.int32)})


def _phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap of fixed size of the phrases that occur twice or more."""
    repeated = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slot = F.col("phrase").bitwiseAND(F.lit(FILTER_BITS - 1))
    filled = repeated.select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, int((phrase & {FILTER_BITS - 1}L) & 63L))").alias("bit"))
    rows = filled.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``(key, starts)``: the first words of the windows of each ``(key, text)`` that start elsewhere too."""
    bits = documents.sparkSession.sparkContext.broadcast(_phrase_filter(documents.select("text").mapInArrow(_pick_phrases, "phrase long")))
    windows = documents.select("key", "text").mapInArrow(lambda b: _candidate_windows(bits.value, b), "window long, key long, start int")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return windows.join(repeated, "window").groupBy("key").agg(F.collect_set("start").alias("starts"))


def _passages(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(first word, end)`` of each run of neighbouring windows."""
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > 1)
    for a, b in zip(np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(starts) - 1]))):
        yield int(starts[a]), int(starts[b]) + WINDOW_WORDS


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compile a shard's passages into one automaton and cut what it finds in the shard's texts."""
    for batch in batches:
        texts = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in batch.column("text")]
        codes: dict[bytes, int] = {}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        marked = [i for i, s in enumerate(batch.column("starts")) if s.is_valid]
        for i in marked:
            for first, end in _passages(np.asarray(batch.column("starts")[i].values)):
                automaton.add_word(tuple(codes.setdefault(w, len(codes) + 1) for w in texts[i][first:end]), end - first)
        if marked:
            automaton.make_automaton()
        kept, removed = [], []
        for i, words in enumerate(texts):
            gone = np.zeros(len(words) + 1, np.int32)
            if marked and len(words) >= WINDOW_WORDS:
                for last, length in automaton.iter(tuple(codes.get(w, 0) for w in words)):
                    gone[last + 1 - length] += 1
                    gone[last + 1] -= 1
            covered = np.cumsum(gone[:-1]) > 0
            kept.append(b" ".join(w for w, c in zip(words, covered.tolist()) if not c).decode())
            removed.append(int(covered.sum()))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
                               "n_words": pa.array([len(w) for w in texts], pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` with the repeated passages cut from every text.

    Words are split at ASCII white space and joined by one space.  All
    occurrences go, the first included; repeated rows count as occurrences.
    Null and empty texts give an empty text.  One row per input row.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = keep_batches_small(documents).select("doc_id", "text", row_key().alias("key"))
    return keyed.join(repeated_windows(keyed), "key", "left").select("doc_id", "text", "starts").mapInArrow(
        _remove, f"doc_id {id_type}, text string, n_words long, n_removed long")


def passage_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a digest."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
