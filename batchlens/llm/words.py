"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with the letters A-Z in lower case.  Whole columns
are hashed at once: a word's hash is a polynomial in its bytes, read off one
running sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
"""Texts are hashed in slices of about this many bytes (one text is never split)."""

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_STEP_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLANKS = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = h ^ (h >> _U(32))
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


def _byte_values(blanks: list[int], cased: bool = False) -> np.ndarray:
    """A random value for every byte, 0 for blanks and, unless ``cased``, equal for both cases of a letter."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if not cased:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[blanks] = 0
    return values


SPACED = _byte_values(_BLANKS)
"""Byte values for words between white space."""

CASED = _byte_values(_BLANKS, cased=True)
"""Byte values for words between white space whose case counts."""

UNPUNCTUATED = _byte_values([b for b in range(128) if not chr(b).isalnum()])
"""Byte values for words between anything in ASCII but letters and digits."""

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = np.full(max(n, SLICE_BYTES * 2), _STEP if kind == "up" else _STEP_INVERSE, dtype=np.uint64)
        base[0] = 1
        _powers[kind] = np.multiply.accumulate(base)
    return _powers[kind][:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields ``(first, last, offsets, bytes)`` for runs of texts of bounded total size; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def hash_words(offsets: np.ndarray, data: np.ndarray, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice and, per text, the index of its first word (one more entry at the end)."""
    size = len(data)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = (values != 0)[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[firsts] = word[firsts]
    starts = np.flatnonzero(start)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(values[data] * _power("up", size), out=total[1:])
    ends = np.append(starts[1:], size)
    hashes = mix((total[ends] - total[starts]) * _power("down", size)[starts]) if len(starts) else np.empty(0, np.uint64)
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has an empty set.
    """
    n = len(words)
    rolled = np.zeros(max(0, n - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * _U(2 * k + 3) ** _U(7)
    rolled = mix(rolled)
    out = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= width:
            shingles = np.sort(rolled[begin : end - width + 1])
            keep = np.empty(len(shingles), bool)
            keep[0] = True
            np.not_equal(shingles[1:], shingles[:-1], out=keep[1:])
            out.append(shingles[keep])
        elif end > begin:
            short = np.full(1, end - begin, np.uint64)
            for k in range(begin, end):
                short = mix(short * _STEP + words[k])
            out.append(short)
        else:
            out.append(np.empty(0, np.uint64))
    return out
