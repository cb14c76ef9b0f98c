"""Toxic passages: maximum-scoring segments over word log-odds.

Every word gets the log-odds of standing in a toxic rather than a clean
document, smoothed by a Dirichlet prior in proportion to the word's overall
use, and only words whose log-odds are significant keep a positive score; all
others cost a little.  A score is the log-odds less some standard errors, so rare words weigh less.  A linear-time scan then finds every passage of a text
whose summed score cannot be improved by extending or cutting it.

Long texts hold high sums by chance, so passages are judged by extreme-value
statistics: in ``n`` clean words, ``K n exp(-lambda S)`` passages of score
``S`` are expected.  The evidence of a document's passages against that
expectation becomes a probability through a logistic curve fitted on labelled
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.keys import keep_batches_small
from bibrank.llm.tokens import Words, hash_words
from bibrank.sources.tables import read_table

#: Labelled documents that a model is fitted on at most.
MAX_TRAINING_DOCUMENTS = 20_000
#: Weight of the Dirichlet prior as a share of all training words.
PRIOR_SHARE = 0.03
MIN_Z = 3.0
#: Standard errors taken off a word's log-odds.
CAUTION = 1.5
MIN_SCORE = 1.0
#: Evidence is held within this distance of 0; texts without any passage get the lower end.
EVIDENCE_BOUND = 10.0
#: Share of clean documents whose best passage may exceed the level that the chance model is fitted at.
TAIL = 0.05
#: Expected number of equally strong passages in clean text below which a passage is reported.
MAX_EXPECTED = 0.01

PASSAGES = "array<struct<first_word:int,last_word:int,score:double,expected:double,text:string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` (sorted hashes) with their scores; ``gap`` is the score of any other word."""

    words: np.ndarray
    scores: np.ndarray
    gap: float
    rate: float
    scale: float
    intercept: float
    slope: float

    def evidence(self, scores: list[float], n_words: int) -> float:
        """Minus the logarithm of how often ``n_words`` clean words reach the best passage's score by chance."""
        if not scores:
            return -EVIDENCE_BOUND
        return float(np.clip(self.rate * max(scores) - np.log1p(self.scale * n_words), -EVIDENCE_BOUND, EVIDENCE_BOUND))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.intercept + self.slope * evidence, -50, 50)))


def maximal_segments(positions: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)`` in time linear in ``positions``.

    ``positions`` hold the words with a positive score in ascending order;
    every word between them scores ``gap`` (below 0).
    """
    found: list[list] = []  # first, last, sum before, sum after, index of the nearest lower sum before
    total, next_word = 0.0, 0
    for at, score in zip(positions, scores):
        before = total + gap * (at - next_word)
        total, next_word = before + score, at + 1
        first, after = at, total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append([first, at, before, after, j])
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _lexicon_hits(words: Words, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Where each text first uses each scored word: a word repeated in a text is no new evidence."""
    if not len(model.words):
        return np.zeros(0, np.int64), np.zeros(0)
    index = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
    hits = np.flatnonzero(model.words[index] == words.hashes)
    rows = np.searchsorted(words.offsets, hits, "right") - 1
    first_uses = np.sort(np.unique(np.stack([rows, index[hits]]), axis=1, return_index=True)[1])
    hits = hits[first_uses]
    return hits, model.scores[index[hits]]


def _document_passages(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple], Words, int]]:
    """``(word count, segments, words, first word)`` of each text."""
    for words in hash_words(texts, lower=True, punctuation=True):
        hits, scores = _lexicon_hits(words, model)
        bounds = np.searchsorted(hits, words.offsets)
        for row in range(len(words.offsets) - 1):
            first, lo, hi = int(words.offsets[row]), bounds[row], bounds[row + 1]
            segments = maximal_segments((hits[lo:hi] - first).tolist(), scores[lo:hi].tolist(), model.gap) if hi > lo else []
            yield int(words.offsets[row + 1]) - first, segments, words, first


def _count_document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        for words in hash_words(batch.column("text"), lower=True, punctuation=True):
            rows = words.rows()
            seen = np.unique(np.rec.fromarrays([rows, words.hashes]))
            label = toxic[words.first_row + seen.f0]
            for value in (0, 1):
                distinct, count = np.unique(seen.f1[label == value], return_counts=True)
                yield pa.record_batch({
                    "word": distinct.view(np.int64), "toxic": np.full(len(distinct), value, np.int32),
                    "n": count.astype(np.int64),
                })


def _chance_rate(probabilities: np.ndarray, scores: np.ndarray, gap: float) -> float:
    """The positive root ``r`` of ``sum p exp(r s) = 1`` over the words of clean text."""
    rest = 1.0 - probabilities.sum()
    low, high = 0.0, 1.0
    excess = lambda r: float((probabilities * np.exp(np.minimum(r * scores, 500))).sum() + rest * np.exp(r * gap) - 1.0)
    while excess(high) < 0 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return high


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a small ridge."""
    design, weight = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        gradient = design.T @ (p - y) / len(y) + ridge * weight
        hessian = (design * (p * (1 - p))[:, None]).T @ design / len(y) + ridge * np.eye(2)
        weight -= np.linalg.solve(hessian, gradient)
    return float(weight[0]), float(weight[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on up to ``max_documents`` labelled documents, drawn by a hash of their id.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1).  Rows without an id, text or label are left out.  With
    no toxic or no clean document the model scores every text alike, at the
    share of toxic labels (0 if there is none).
    """
    drawn = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents).dropDuplicates(["doc_id"])
    )
    training = keep_batches_small(documents).select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id").select("text", "toxic").dropDuplicates().persist()
    sizes = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_docs or not clean_docs:
        training.unpersist()
        share = float(np.clip(toxic_docs / max(1, toxic_docs + clean_docs), 1e-6, 1 - 1e-6))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0, 1.0, 1.0, float(np.log(share / (1 - share))), 0.0)

    counted = training.mapInArrow(_count_document_words, "word long, toxic int, n long")
    by_word = counted.groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).cast("double").alias("y1"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).cast("double").alias("y0")).persist()
    n1, n0 = by_word.agg(F.sum("y1"), F.sum("y0")).first()
    n1, n0 = n1 or 0.0, n0 or 0.0
    prior, prior_words = (F.col("y1") + F.col("y0")) * PRIOR_SHARE, PRIOR_SHARE * (n1 + n0)
    odds = lambda y, n: F.log((y + prior) / (n + prior_words - y - prior))
    lexicon = by_word.select(
        "word", "y0", "y1", (odds(F.col("y1"), n1) - odds(F.col("y0"), n0)).alias("score"),
        F.sqrt(1 / (F.col("y1") + prior) + 1 / (F.col("y0") + prior)).alias("error"), prior.alias("prior"),
    ).where(F.col("score") >= MIN_Z * F.col("error")).withColumn("score", F.col("score") - CAUTION * F.col("error")).where(F.col("score") >= MIN_SCORE).toPandas()
    by_word.unpersist()
    lexicon = lexicon.assign(word=lexicon.word.to_numpy(np.int64).view(np.uint64)).sort_values("word")
    scores = lexicon.score.to_numpy(float)
    clean_share = (lexicon.y0 + lexicon.prior).to_numpy(float) / (n0 + prior_words)
    gap = -max(0.05, 2 * float((clean_share * scores).sum()) / max(1e-9, 1 - clean_share.sum()))
    rate = _chance_rate(clean_share, scores, gap) if len(scores) else 1.0
    draft = ToxicityModel(lexicon.word.to_numpy(np.uint64), scores, gap, rate, 1.0, 0.0, 1.0)

    def passage_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, [s[2] for s in segments]) for n, segments, _, _ in _document_passages(batch.column("text"), draft)]
            yield pa.record_batch({"toxic": batch.column("toxic"), "n": np.array([f[0] for f in found], np.int64),
                                   "scores": pa.array([f[1] for f in found], pa.list_(pa.float64()))})

    sample = training.mapInArrow(passage_scores, "toxic int, n long, scores array<double>").toPandas()
    training.unpersist()
    clean = sample[sample.toxic == 0]
    best = clean.scores.map(lambda x: max(x, default=0.0)).to_numpy(float)
    scale = TAIL / (max(1.0, clean.n.mean()) * np.exp(-rate * max(np.quantile(best, 1 - TAIL), MIN_SCORE)))
    draft = ToxicityModel(draft.words, scores, gap, rate, scale, 0.0, 1.0)
    evidence = np.array([draft.evidence(list(t), n) for t, n in zip(sample.scores, sample.n)])
    intercept, slope = _fit_logistic(evidence, sample.toxic.to_numpy(float))
    return ToxicityModel(draft.words, scores, gap, rate, scale, intercept, max(slope, 0.0))


def toxic_passages(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id, score, predicted, passages``.

    ``score`` is the probability that the document is toxic, ``predicted`` is 1
    from 0.5 on, and ``passages`` lists the passages that clean text of the
    same length would hardly hold by chance.  Null and empty texts hold no
    passage and get the score of a text without evidence.  One row per input
    row, repeated rows included; other columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, passages = [], []
            for n, segments, words, first in _document_passages(batch.column("text"), model):
                evidence.append(model.evidence([s[2] for s in segments], n))
                rated = [(a, b, s, float(model.scale * n * np.exp(-model.rate * s))) for a, b, s in segments]
                passages.append([
                    {"first_word": a, "last_word": b, "score": s, "expected": e, "text": words.text(first + a, first + b)}
                    for a, b, s, e in rated if e <= MAX_EXPECTED])
            p = model.probability(np.array(evidence, float))
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()),
                                       ("expected", pa.float64()), ("text", pa.string())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": p,
                                   "predicted": (p >= 0.5).astype(np.int32), "passages": pa.array(passages, kind)})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return keep_batches_small(documents).select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, predicted int, passages {PASSAGES}")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without those predicted to be toxic; columns and repeated rows stay as they are."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [model.evidence([s[2] for s in segments], n) for n, segments, _, _ in _document_passages(batch.column("__text"), model)]
            clean = pa.array(model.probability(np.array(evidence, float)) < 0.5, pa.bool_())
            yield batch.filter(clean).select(list(range(batch.num_columns - 1)))

    return keep_batches_small(documents).withColumn("__text", F.col("text")).mapInArrow(keep, documents.schema)


def held_out(modulus: int, remainder: int) -> F.Column:
    """Whether ``doc_id`` falls in the part of the ids that is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out(5, 0)))
    return toxic_passages(documents, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", "predicted", "passages")
