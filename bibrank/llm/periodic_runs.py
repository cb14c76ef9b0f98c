"""Periodic runs: stretches of a text that repeat a group of words three times or more in a row.

Every run has a Lyndon root, a period that is smaller than all of its
rotations, under one of two opposite word orders; and that root is the longest
Lyndon word that starts at its place.  The first phase of Baier's suffix sorter
groups all places of a text by their longest Lyndon word, so under each order
it gives these words directly.  Where the next place of the same group lies one
word length ahead, a root repeats; extending it to both sides as far as the
text agrees with itself one period ahead gives the run.

A run of 24 words with three periods holds 16 neighbouring words that come
again within the run.  So a text is first reduced to the stretches covered by
phrases of 16 words that it holds twice: outside of them no run can lie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bibrank.llm.tokens import Words, hash_words, phrase_hashes

MIN_WORDS = 24
MIN_PERIODS = 3
#: Texts that a task handles at once.
ROWS = 1000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(codes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """``(lengths, groups)``: the longest Lyndon word at each place, and a number that equal such words share.

    All places start in the group of their first word.  The groups are taken
    from the greatest down; each lengthens the words that end where its members
    start, and these move to new groups right above their old ones.
    """
    n = len(codes)
    ranks = {code: rank for rank, code in enumerate(sorted(set(codes)))}
    group = [ranks[code] for code in codes]
    members: list[list[int]] = [[] for _ in ranks]
    for place, own in enumerate(group):
        members[own].append(place)
    size, below, above = [1] * len(ranks), list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    above[-1:] = [-1] if ranks else []
    # The nearest earlier place of a lower group; places are counted from 1 here, and 0 ends the search.
    nearest = list(range(n + 1))
    current = len(ranks) - 1
    while current >= 0:
        own = [place for place in members[current] if group[place] == current]
        for place in own:
            nearest[place + 1] = place
        followed: dict[int, int] = defaultdict(int)
        for place in own:
            low = place
            while nearest[low] != low:
                nearest[low] = low = nearest[nearest[low]]
            if low:
                followed[low - 1] += 1
        moved = defaultdict(list)
        for place, times in followed.items():
            moved[times, group[place]].append(place)
        for times, old in sorted(moved, reverse=True):
            new = len(size)
            size.append(size[old] + times * size[current])
            members.append(moved[times, old])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    groups = np.array(group, np.int64)
    return np.array(size, np.int64)[groups] if n else groups, groups


def agreement(codes: np.ndarray, at: int, shifted: int, step: int) -> int:
    """How many words from ``at`` on equal those from ``shifted`` on, going forward (``step`` 1) or back (-1)."""
    room = len(codes) - max(at, shifted) if step > 0 else min(at, shifted) + 1
    done, width = 0, 16
    while done < room:
        width = min(width, room - done)
        ahead = slice(at + done, at + done + width) if step > 0 else slice(at - done - width + 1, at - done + 1)
        other = slice(ahead.start + shifted - at, ahead.stop + shifted - at)
        differs = np.flatnonzero(codes[ahead] != codes[other])
        if len(differs):
            return done + int(differs[0] if step > 0 else width - 1 - differs[-1])
        done, width = done + width, width * 2
    return done


def runs_of(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All ``(start, length, period)`` of at least ``min_words`` words and ``min_periods`` (3 or more) periods, in order."""
    found = set()
    for order in (codes, -codes):
        lengths, groups = lyndon_groups(order.tolist())
        places = np.arange(len(codes))
        after, before = places + lengths, places - lengths
        again = (after < len(codes)) & (groups[np.minimum(after, len(codes) - 1)] == groups)
        first = (before < 0) | (groups[np.maximum(before, 0)] != groups)
        for place in np.flatnonzero(again & first).tolist():
            period = int(lengths[place])
            length = agreement(codes, place, place + period, 1) + period
            back = agreement(codes, place - 1, place + period - 1, -1) if place else 0
            if length + back >= max(min_words, min_periods * period):
                found.add((place - back, length + back, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: Words, phrase: int) -> list[tuple[int, int]]:
    """First and end words of the stretches that are covered by phrases which their text holds twice."""
    starts, hashes = phrase_hashes(words, phrase)
    rows = words.rows()
    keys = hashes + rows[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else starts
    steps = np.zeros(len(rows) + 1, np.int64)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + phrase, -1)
    covered = np.cumsum(steps)[:-1] > 0
    fresh = np.concatenate([[True], ~covered[:-1] | (rows[1:] != rows[:-1])]) if len(rows) else covered
    ends = np.concatenate([~covered[1:] | (rows[1:] != rows[:-1]), [True]]) if len(rows) else covered
    return list(zip(np.flatnonzero(covered & fresh).tolist(), (np.flatnonzero(covered & ends) + 1).tolist()))


def _runs_of_texts(texts: pa.Array, min_words: int, min_periods: int) -> tuple[list[int], dict[int, list[tuple[int, int, int]]]]:
    """The number of words of every text, and the runs of those that have any."""
    counts, runs = [], defaultdict(list)
    phrase = -(-min_words * (min_periods - 1) // min_periods)
    for words in hash_words(texts):
        counts += np.diff(words.offsets).tolist()
        rows = words.rows()
        for first, end in _stretches(words, phrase):
            known: dict[bytes, int] = {}
            codes = np.array([known.setdefault(words.data[a:b].tobytes(), len(known)) for a, b in zip(words.starts[first:end], words.ends[first:end])])
            row = int(rows[first])
            offset = first - int(words.offsets[row])
            runs[words.first_row + row] += [(start + offset, length, period) for start, length, period in runs_of(codes, min_words, min_periods)]
    return counts, runs


def _collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    words = (text or "").encode().split()
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return b" ".join(word for i, word in enumerate(words) if i not in gone).decode() if gone else b" ".join(words).decode()


def _find(min_words: int, min_periods: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            counts, runs = _runs_of_texts(batch.column("text"), min_words, min_periods)
            found = [runs.get(i, []) for i in range(batch.num_rows)]
            texts = [_collapsed(text, own) for text, own in zip(batch.column("text").to_pylist(), found)]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in found]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                "runs": pa.array(rows, pa.list_(RUN)), "collapsed": pa.array(texts, pa.string())})


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row of ``(doc_id, text)``.

    ``runs`` lists each stretch of at least ``min_words`` words and
    ``min_periods`` (3 or more) periods that cannot be made longer, as
    ``start`` (word number from 0), ``length`` and smallest ``period``, in the
    order of start and period.  ``collapsed`` is the text with one period of
    each run left, its words joined by one space.

    Words are separated by ASCII white space and compared byte by byte.  Null
    and empty texts have no words and no runs.  Texts are searched whole, at
    any length.  Repeated rows are rows of their own, further columns are left
    out, and an empty table has no rows.  Rows are handled where they are, so
    nothing is shuffled.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(partial(_find, min_words, min_periods), schema)
