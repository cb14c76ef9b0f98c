"""Language-model scores from Brown-style word classes.

Every word that the training texts hold often enough gets a class.  Exchange
clustering of the most common words gives the first classes: one word after
the other moves to the class where the likelihood of the class bigrams gains
most, until few words move.  Then all words choose at once, pass by pass: Spark
counts after which classes each word stands, and the word joins the class that
makes these counts likeliest.  Only words too rare to choose share one class.

A word's probability is the transition from the class of the nearest word
before it that has one, times the word's share of its own class, interpolated
with its smoothed overall frequency.  Frequent words are looked up in a table
of bounded size inside the tasks; the long tail is joined with its counts and
classes by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibrank.llm.keys import keep_batches_small, written
from bibrank.llm.tokens import hash_words
from bibrank.llm.toxicity import held_out
from bibrank.sources.tables import read_table

#: Words whose counts and classes every task holds.
FREQUENT_WORDS = 200_000
#: Words that the first classes are made from.
FIRST_WORDS = 2_000
#: At most 63: a class and a word share one 64-bit key.
CLASSES = 32
MAX_PASSES = 8
#: Passes in which all words choose their classes.
CHOICES = 2
#: Occurrences from which a word has a class of its own choice.
MIN_COUNT = 3
#: Weight of the overall frequency in the interpolation.
BACKGROUND = 0.1
#: Distinct keys that a task counts before it hands them on.
HELD_KEYS = 2_000_000
END = np.int64(1)


@dataclass(frozen=True)
class ClassModel:
    """``words`` (sorted) with ``counts``, ``classes`` and ``histories``: the classes that they give the words after them.

    Class ``CLASSES`` holds all words that are too rare to choose; they are
    no history.  ``emission`` is the probability of each class (column) after
    each history (row), divided by the size of the class.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    histories: np.ndarray
    emission: np.ndarray
    n_tokens: int
    n_words: int


def _sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(tokens, offsets)``: the words of each text and one end, after an end that starts the piece."""
    for words in hash_words(texts, lower=True):
        hashes = (words.hashes >> np.uint64(6)).view(np.int64)
        tokens = np.insert(np.where(hashes == END, 2, hashes), words.offsets[1:], END)
        yield np.concatenate(([END], tokens)), words.offsets + np.arange(len(words.offsets)) + 1


def _look_up(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The index of each token in the sorted ``table``, -1 if it is missing."""
    if not len(table):
        return np.full(len(tokens), -1)
    index = np.minimum(np.searchsorted(table, tokens), len(table) - 1)
    return np.where(table[index] == tokens, index, -1)


def _last_clustered(clustered: np.ndarray) -> np.ndarray:
    """For every token but the first, the position of the nearest clustered token before it."""
    return np.maximum.accumulate(np.where(clustered, np.arange(len(clustered)), 0))[:-1]


def _histories(words: np.ndarray, classes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """For every token but the first, the class of the nearest word before it that has one."""
    index = _look_up(words, tokens)
    own = np.where(index >= 0, classes[index], CLASSES)
    return own[_last_clustered(own < CLASSES)]


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(part) for part in zip(*held))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _count_keys(pieces: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``key, n``: how often each key occurs, combined over as many pieces as fit in memory."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for piece in pieces:
        held.append(np.unique(piece, return_counts=True))
        if sum(len(keys) for keys, _ in held) > HELD_KEYS:
            held = [_merged(held)]
            if len(held[0][0]) > HELD_KEYS // 2:
                yield pa.record_batch(dict(zip(("key", "n"), held.pop())))
    if held:
        yield pa.record_batch(dict(zip(("key", "n"), _merged(held))))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _count_keys(tokens[1:] for batch in batches for tokens, _ in _sequences(batch.column("text")))


def _count_histories(words: np.ndarray, classes: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word follows each class; a key holds the word and, in its last six bits, the class."""
    return _count_keys(tokens[1:] << 6 | _histories(words, classes, tokens)
                       for batch in batches for tokens, _ in _sequences(batch.column("text")))


def _count_pairs(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word of ``table`` follows each other one; words outside of it are passed over."""
    size = len(table)
    total = np.zeros(size * size, np.int64)
    for batch in batches:
        for tokens, _ in _sequences(batch.column("text")):
            ids = _look_up(table, tokens)
            ids = ids[ids >= 0]
            pairs, counts = np.unique(ids[:-1] * size + ids[1:], return_counts=True)
            total[pairs] += counts
    used = np.flatnonzero(total)
    yield pa.record_batch({"pair": used, "n": total[used]})


def exchange_classes(pairs: np.ndarray, n_classes: int = CLASSES, passes: int = MAX_PASSES) -> np.ndarray:
    """The class of each word from the counts of word pairs, by exchange clustering.

    Words start in classes by frequency rank; each pass moves every word to
    the class that raises the likelihood of the class bigrams most.
    """
    n = len(pairs)
    classes = np.arange(n) % n_classes
    member = np.eye(n_classes)[classes]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    gain = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1e-300)), 0.0)
    for _ in range(passes):
        moved = 0
        for w in range(n):
            old, own = classes[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            rows, columns = table.sum(1), table.sum(0)
            diagonal = np.diag(table)
            value = (gain(table + out) - gain(table)).sum(1) + (gain(table.T + into) - gain(table.T)).sum(1)
            value += gain(diagonal + out + into + own) - gain(diagonal + out) - gain(diagonal + into) + gain(diagonal)
            value -= gain(rows + out.sum() + own) - gain(rows) + gain(columns + into.sum() + own) - gain(columns)
            new = int(value.argmax())
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            if new != old:
                moved += 1
                classes[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if moved <= n // 200:
            break
    return classes


def likeliest_classes(after: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best class of each word, from its counts ``after`` each history and the counts of classes after them."""
    smoothed = transitions + 0.5
    return (after @ np.log(smoothed / smoothed.sum(0))).argmax(1)


def _choose(transitions: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = batch.column("found")
        rows = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
        pairs = found.flatten()
        after = np.zeros((len(found), CLASSES))
        after[rows, pairs.field("history").to_numpy()] = pairs.field("n").to_numpy()
        total = after.sum(1)
        classes = np.where(total >= MIN_COUNT, likeliest_classes(after, transitions), CLASSES)
        yield pa.record_batch({"word": batch.column("word"), "n": total.astype(np.int64), "class": classes.astype(np.int32), "found": found})


def _choose_classes(rows: DataFrame, words: np.ndarray, classes: np.ndarray, transitions: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Let all words choose: ``(word, n, class)`` of each, and how often each class follows each history."""
    counted = rows.mapInArrow(lambda b: _count_histories(words, classes, b), "key long, n long")
    # Dealt by word alone, so that both groupings share one shuffle.
    by_word = (
        counted.select(F.shiftrightunsigned("key", 6).alias("word"), F.col("key").bitwiseAND(63).cast("int").alias("history"), "n").repartition("word")
        .groupBy("word", "history").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("history", "n")).alias("found"))
    )
    chosen = written(by_word.mapInArrow(lambda b: _choose(transitions, b), "word long, n long, class int, found array<struct<history:int,n:long>>"), "word-classes")
    sums = chosen.select("class", F.explode("found").alias("f")).groupBy("class", "f.history").agg(F.sum("f.n").alias("n")).toArrow()
    table = np.zeros((CLASSES, CLASSES + 1))
    table[sums["history"].to_numpy(), sums["class"].to_numpy()] = sums["n"].to_numpy()
    return chosen.drop("found"), table


def _first_classes(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most common words (sorted), their classes by exchange clustering, and how often each class follows each."""
    first = (
        rows.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "key").limit(FIRST_WORDS).toArrow()
    )
    words = np.unique(np.append(first["key"].to_numpy(), END))
    size = len(words)
    found = rows.mapInArrow(lambda b: _count_pairs(words, b), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    for batch in found.to_batches():
        pairs[batch.column("pair").to_numpy()] = batch.column("n").to_numpy()
    del found
    pairs = pairs.reshape(size, size)
    by_use = np.argsort(-pairs.sum(0), kind="stable")
    classes = np.zeros(size, int)
    classes[by_use] = exchange_classes(pairs[np.ix_(by_use, by_use)])
    member = np.eye(CLASSES)[classes]
    return words, classes, member.T @ pairs @ member


def fit_classes(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all rows of ``(text)`` and ``(word, n, class)`` of every word in them."""
    rows = keep_batches_small(texts).select("text")
    words, histories, table = _first_classes(rows)
    for choice in range(CHOICES):
        chosen, table = _choose_classes(rows, words, histories, table[:, :CLASSES])
        frequent = chosen.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
        order = np.argsort(frequent["word"].to_numpy())
        ranked, counts, classes = (frequent[name].to_numpy()[order] for name in ("word", "n", "class"))
        if choice < CHOICES - 1:
            words, histories = ranked, classes.copy()
            # A text's first word follows an end, which always needs a class.
            histories[(words == END) & (histories == CLASSES)] = 0
    sizes = chosen.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas().set_index("class").reindex(range(CLASSES + 1), fill_value=0)
    n_tokens, n_words = int(sizes.n.sum()), int(sizes.words.sum())
    weights = sizes.n.to_numpy(float)
    # Words seen too rarely share their class with one unknown word.
    weights[CLASSES] += sizes.words[CLASSES] + 1
    smoothed = (table + 0.5) * (weights > 0)
    emission = smoothed / smoothed.sum(1, keepdims=True) / np.maximum(weights, 1)
    place = _look_up(words, ranked)
    own = np.where(place >= 0, histories[place], CLASSES)
    return ClassModel(ranked, counts.astype(float), classes, own, emission, n_tokens, n_words), chosen


def _score_parts(model: ClassModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both scores of the frequent words, and all other words with their histories, as keys."""
    smoothed = model.n_tokens + model.n_words + 1.0
    for batch in batches:
        columns: dict[str, list] = {"n_tokens": [], "n_known": [], "base": [], "score": [], "rare": []}
        for tokens, offsets in _sequences(batch.column("text")):
            index = _look_up(model.words, tokens)
            own = np.where(index >= 0, model.histories[index], CLASSES)
            history = np.minimum(own[_last_clustered(own < CLASSES)], CLASSES - 1)
            index = index[1:]
            known = index >= 0
            counts, classes = model.counts[index], model.classes[index]
            background = (counts + 1) / smoothed
            inside = model.emission[history, classes] * (counts + (classes == CLASSES))
            starts = offsets[:-1] - 1
            columns["n_tokens"] += np.diff(offsets).tolist()
            columns["n_known"] += np.add.reduceat(known.astype(np.int64), starts).tolist()
            columns["base"] += np.add.reduceat(np.where(known, np.log10(background), 0.0), starts).tolist()
            columns["score"] += np.add.reduceat(np.where(known, np.log10((1 - BACKGROUND) * inside + BACKGROUND * background), 0.0), starts).tolist()
            rare = np.flatnonzero(~known)
            bounds, keys = np.searchsorted(rare, offsets - 1), tokens[1:][rare] << 6 | history[rare]
            columns["rare"] += [keys[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch({"key": batch.column("key"), "doc_id": batch.column("doc_id"), "n_tokens": pa.array(columns["n_tokens"], pa.int64()), "n_known": pa.array(columns["n_known"], pa.int64()),
                               "base": pa.array(columns["base"], pa.float64()), "score": pa.array(columns["score"], pa.float64()),
                               "rare": pa.array(columns["rare"], pa.list_(pa.int64()))})


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``(doc_id, text)`` by a model of the rows where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``;
    both scores are log10 probabilities of the whole text and its end.  Null
    and empty texts hold the end alone.  Repeated rows get equal scores.
    Without any training rows all words are unknown and equally likely.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    model, chosen = fit_classes(documents.where(training))
    if not len(model.words):
        # One word that no text holds keeps the look-up tables from being empty.
        model = replace(model, words=np.zeros(1, np.int64), counts=np.zeros(1), classes=np.full(1, CLASSES), histories=np.full(1, CLASSES))
    parts = written(documents.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text").mapInArrow(
        lambda b: _score_parts(model, b), f"key long, doc_id {id_type}, n_tokens long, n_known long, base double, score double, rare array<long>"), "score-parts")
    histories, classes = np.indices(model.emission.shape)
    emission = documents.sparkSession.createDataFrame(
        list(zip(histories.ravel().tolist(), classes.ravel().tolist(), model.emission.ravel().tolist())), "history int, class int, emission double")
    n = F.coalesce("n", F.lit(0))
    background = (n + 1) / F.lit(model.n_tokens + model.n_words + 1.0)
    inside = F.col("emission") * (n + (F.col("class") == CLASSES).cast("int"))
    rare = (
        parts.select("key", F.explode("rare").alias("rare"))
        .select("key", F.shiftrightunsigned("rare", 6).alias("word"), F.col("rare").bitwiseAND(63).cast("int").alias("history"))
        .join(chosen, "word", "left").withColumn("class", F.coalesce("class", F.lit(CLASSES))).join(F.broadcast(emission), ["history", "class"])
        .groupBy("key").agg(F.count("n").alias("rare_known"), F.sum(F.log10(background)).alias("rare_base"),
                            F.sum(F.log10((1 - BACKGROUND) * inside + BACKGROUND * background)).alias("rare_score"))
    )
    plus = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0)))
    return parts.drop("rare").join(rare, "key", "left").select(
        "doc_id", "n_tokens", plus("n_known", "rare_known").alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"), plus("score", "rare_score").alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(documents, ~held_out(7, 2)).withColumn("held_out", held_out(7, 2))
