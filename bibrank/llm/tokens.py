"""Vectorised word hashing over Arrow string columns.

Words are found and hashed from the column's bytes with numpy, so a task
handles a batch of texts without a Python object per word.  A hash depends on
the word's bytes alone: it is the same in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256).astype(np.uint64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Words:
    """The words of rows ``first_row`` up to ``first_row + len(offsets) - 1``.

    Row ``i`` of the piece owns words ``offsets[i]:offsets[i + 1]``; ``starts``
    and ``ends`` are byte positions in ``data``.
    """

    first_row: int
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The piece-relative row of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def text(self, first: int, last: int) -> str:
        """The text from word ``first`` to word ``last``, both included."""
        return self.data[self.starts[first]:self.ends[last]].tobytes().decode("utf-8", "replace")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order carries no structure."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in cache or len(cache[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        cache[base] = np.multiply.accumulate(steps)
    return cache[base][:n]


def _hash_piece(first_row: int, offsets: np.ndarray, data: np.ndarray, breaks: np.ndarray, lower: bool) -> Words:
    inside = np.concatenate(([False], ~breaks[data], [False]))
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    begin = inside[1:-1] & ~inside[:-2]
    begin[row_starts] = inside[1:-1][row_starts]
    finish = inside[1:-1] & ~inside[2:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    finish[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    values = _BYTE_VALUES[_LOWER[data] if lower else data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts]
    return Words(first_row, np.searchsorted(starts, offsets), mix(hashes), starts, ends, data)


def hash_words(texts: pa.Array, lower: bool = False, punctuation: bool = False) -> Iterator[Words]:
    """Hash the words of a string column, a few megabytes of whole rows at a time.

    Words are split at ASCII white space, or at every ASCII character that is
    no letter or digit if ``punctuation`` is set.  ``lower`` folds A-Z only.
    Null texts have no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    breaks = _PUNCTUATION if punctuation else _SPACE
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        piece = data[offsets[row]:offsets[end]]
        yield _hash_piece(row, offsets[row:end + 1] - offsets[row], piece, breaks, lower)
        row = end


def phrase_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(start words, hashes)`` of every run of ``length`` words within one row."""
    count = len(words.hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(length):
        total = total * np.uint64(_BASE) + words.hashes[j:j + count]
    rows = words.rows()
    starts = np.flatnonzero(rows[:count] == rows[length - 1:])
    return starts, mix(total[starts])
