"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bibrank.llm.periodic_runs import lyndon_groups, periodic_runs, runs_of


def all_runs(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(min_words, min_periods * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random, n: int) -> list[int]:
    words: list[int] = []
    while len(words) < n:
        part = [rng.randrange(rng.choice([2, 3, 9])) for _ in range(rng.randrange(1, 9))]
        words += (part * 9)[:rng.randrange(1, 9 * len(part))]
    return words


def test_lyndon_words_are_the_longest():
    rng = random.Random(1)
    for _ in range(300):
        codes = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(25))]
        is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(j - i for j in range(i + 1, len(codes) + 1) if is_lyndon(codes[i:j])) for i in range(len(codes))]
        lengths, groups = lyndon_groups(codes)
        words = [tuple(codes[i:i + n]) for i, n in enumerate(want)]
        assert lengths.tolist() == want
        assert len(set(zip(words, groups.tolist()))) == len(set(words)) == len(set(groups.tolist()))


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        words = repetitive(rng, rng.randrange(1, 120))
        for least in ((24, 3), (6, 3), (5, 4)):
            assert runs_of(np.array(words), *least) == all_runs(words, *least)


def test_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "x " * 24, "x " * 23, "é ü\x0b" * 12, " ".join(f"w{i}" for i in range(30_000)), "a b c " * 9000]
    texts += [" ".join(f"w{w}" for w in [*range(90), *repetitive(rng, 150), *range(50)]) for _ in range(60)]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[4], (None, "no id", None)], "doc_id long, text string, runs string").repartition(4)
    got = periodic_runs(documents).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words = ((texts[row.doc_id] if row.doc_id is not None else "no id") or "").encode().split()
        want = all_runs(words, 24, 3) if len(words) < 20_000 else [(0, len(words), 3)] if row.doc_id == 8 else []
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), want)
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    assert periodic_runs(documents.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        periodic_runs(documents, min_periods=2)
