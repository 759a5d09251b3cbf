"""Adaptive context-mixing range coder for token ids, many blocks at a time.

An id's probability mixes three predictions: what mostly follows the last two
ids (order 2), what mostly follows the last one (order 1), and how frequent
each id is (order 0).  The predictions are measured over a frame and stored
with it.  How far each one is trusted is learned inside a block and reset at
its start, so blocks decode on their own; numpy codes the same position of all
blocks of a frame together.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

MAX_ID = (1 << 16) - 1
BLOCK_IDS = 1024

TRUST_BITS = 13
"""The shares of the three predictions add up to this power of two."""

FREQUENCY_BITS = 18
ADAPT_SHIFT = 5
LEAST_SHARE = 64
STATES = 16
"""How sure the order-2 and the order-1 prediction are, four steps each."""

LEAST_SEEN = 6
"""Times that an id must follow others to be stored as their prediction."""

SURE = (0.1, 0.35, 0.7)
"""Shares of an id among all that follow, from which on its prediction is the surer."""

ROWS_AT_ONCE = 32

_U = np.uint64
_WORD = _U(32)
_LOW = _U(0xFFFFFFFF)
_TOP = 1 << TRUST_BITS
_AIMS = np.array([[_TOP - 2 * LEAST_SHARE, _TOP - LEAST_SHARE], [LEAST_SHARE, _TOP - LEAST_SHARE], [LEAST_SHARE, 2 * LEAST_SHARE]])
"""Where order 2 and order 1 end in the shares that each outcome pulls towards; none ever gets nothing."""


class CorruptBlock(ValueError):
    """A block's checksum does not match its bytes."""


def _pair(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """16-bit hash of two ids."""
    mixed = last * 40503 + before * 30011
    return (mixed ^ mixed >> 13) & MAX_ID


def _successors(context: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every 16-bit context, the id that follows it most, times 4, plus how sure that is; 0 where none is."""
    keys = np.sort(context.astype(np.uint32) << np.uint32(16) | ids.astype(np.uint32))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    seen = np.diff(np.append(starts, len(keys)))
    context, follower = (keys[starts] >> np.uint32(16)).astype(np.int64), (keys[starts] & np.uint32(MAX_ID)).astype(np.int64)
    total = np.bincount(context, seen, MAX_ID + 1)
    sure = np.searchsorted(SURE, seen / total[context], side="right") * (seen >= LEAST_SEEN)
    order = np.argsort(context << 32 | seen, kind="stable")
    out = np.zeros(MAX_ID + 1, np.int64)
    out[context[order]] = follower[order] << 2 | sure[order]
    out[out & 3 == 0] = 0
    return out


class FrameModel:
    """The predictions of a frame, and the shares that every block starts with."""

    def __init__(self, frequency: np.ndarray, after1: np.ndarray, after2: np.ndarray, shares: np.ndarray):
        self.frequency, self.after1, self.after2, self.shares = frequency, after1, after2, shares
        self.upto = np.append(0, np.cumsum(frequency))

    @classmethod
    def measured(cls, rows: np.ndarray) -> FrameModel:
        """``rows`` holds position by position the ids of all blocks."""
        counts = np.bincount(rows.ravel(), minlength=MAX_ID + 1)
        used = np.count_nonzero(counts)
        frequency = np.where(counts > 0, 1 + counts * ((1 << FREQUENCY_BITS) - used) // counts.sum(), 0)
        frequency[counts.argmax()] += (1 << FREQUENCY_BITS) - frequency.sum()
        last, before = _contexts(rows, 0, len(rows))
        model = cls(frequency, _successors(last.ravel(), rows.ravel()), _successors(_pair(last, before).ravel(), rows.ravel()), np.zeros((STATES, 2), np.int64))
        seen = np.ones((STATES, 3))
        for begin in range(0, len(rows), ROWS_AT_ONCE):
            state, choice = model.outcomes(rows, begin, begin + ROWS_AT_ONCE)
            seen += np.bincount((state * 3 + choice).ravel(), minlength=STATES * 3).reshape(STATES, 3)
        share = np.maximum(seen / seen.sum(axis=1, keepdims=True) * _TOP, LEAST_SHARE)
        share = share / share.sum(axis=1, keepdims=True) * (_TOP - 3 * LEAST_SHARE) + LEAST_SHARE
        model.shares = np.cumsum(share, axis=1)[:, :2].astype(np.int64)
        return model

    def outcomes(self, rows: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """State of each position, and which prediction holds there: order 2, order 1 or neither (0, 1, 2)."""
        last, before = _contexts(rows, begin, end)
        held2, held1 = self.after2.take(_pair(last, before)), self.after1.take(last)
        now = rows[begin:end]
        choice = np.where((held1 >> 2 == now) & (held1 > 0), 1, 2)
        choice[(held2 >> 2 == now) & (held2 > 0)] = 0
        return (held2 & 3) * 4 + (held1 & 3), choice

    def to_bytes(self) -> bytes:
        parts = [t.astype(kind).tobytes() for t, kind in (
            (self.frequency, "<u4"), (self.after1 >> 2, "<u2"), (self.after1 & 3, "u1"), (self.after2 >> 2, "<u2"), (self.after2 & 3, "u1"), (self.shares, "<u2"),
        )]
        return zlib.compress(b"".join(parts), 6)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrameModel:
        plain, at, tables = zlib.decompress(data), 0, []
        for kind, size in (("<u4", MAX_ID + 1), ("<u2", MAX_ID + 1), ("u1", MAX_ID + 1), ("<u2", MAX_ID + 1), ("u1", MAX_ID + 1), ("<u2", STATES * 2)):
            tables.append(np.frombuffer(plain, kind, size, at).astype(np.int64))
            at += size * np.dtype(kind).itemsize
        frequency, id1, sure1, id2, sure2, shares = tables
        return cls(frequency, id1 << 2 | sure1, id2 << 2 | sure2, shares.reshape(STATES, 2))


def _contexts(rows: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The last id and the one before it at each position; blocks start after two zeros."""
    near = rows[max(0, begin - 2) : min(end, len(rows))]
    padded = np.concatenate([np.zeros((max(0, 2 - begin), rows.shape[1]), rows.dtype), near])
    return padded[1:-1], padded[:-2]


class _Trust:
    """The learned shares of all blocks."""

    def __init__(self, model: FrameModel, blocks: int):
        self.lane = np.arange(blocks) * STATES
        self.two, self.one = (np.tile(model.shares[:, k], blocks) for k in (0, 1))

    def ends(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.cell = self.lane + state
        self.ends_now = self.two.take(self.cell, mode="clip"), self.one.take(self.cell, mode="clip")
        return self.ends_now

    def learn(self, choice: np.ndarray) -> None:
        for table, end, aim in zip((self.two, self.one), self.ends_now, _AIMS.T):
            table[self.cell] = end + (aim.take(choice, mode="clip") - end >> ADAPT_SHIFT)


def encode_blocks(rows: np.ndarray, model: FrameModel) -> list[bytes]:
    """Codes each column of ``rows`` (positions by blocks) into bytes of its own."""
    length, blocks = rows.shape
    trust = _Trust(model, blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    first = np.arange(blocks) * (length + 3) + 1
    words, used = np.zeros(blocks * (length + 3), np.uint64), first.copy()
    whole = 1 << FREQUENCY_BITS
    for start in range(0, length, ROWS_AT_ONCE):
        states, choices = model.outcomes(rows, start, start + ROWS_AT_ONCE)
        now, rare = rows[start : start + ROWS_AT_ONCE], choices == 2
        begins = np.where(rare, model.upto.take(now), 0).astype(np.uint64)
        widths = np.where(rare, model.frequency.take(now), whole).astype(np.uint64)
        for state, choice, inner, width in zip(states, choices, begins, widths):
            two, one = trust.ends(state)
            begin = np.where(choice == 0, 0, np.where(choice == 1, two, one))
            end = np.where(choice == 0, two, np.where(choice == 1, one, _TOP))
            span >>= _U(TRUST_BITS)
            moved = low + span * begin.view(np.uint64)
            span *= (end - begin).view(np.uint64)
            span >>= _U(FREQUENCY_BITS)
            moved += span * inner
            span *= width
            carried = np.flatnonzero(moved < low)
            words[used[carried] - 1] += _U(1)
            low = moved
            full = np.flatnonzero(span <= _LOW)
            place, out = used[full], low[full]
            words[place] = out >> _WORD
            used[full] = place + 1
            low[full] = out << _WORD
            span[full] <<= _WORD
            trust.learn(choice)
    words[used] = low >> _WORD
    words[used + 1] = low & _LOW
    used += 2
    while (over := np.flatnonzero(words >> _WORD)).size:
        words[over] &= _LOW
        words[over - 1] += _U(1)
    return [words[a:b].astype("<u4").tobytes() for a, b in zip(first.tolist(), used.tolist())]


def decode_blocks(parts: list[bytes], length: int, model: FrameModel) -> np.ndarray:
    """The rows that :func:`encode_blocks` was given."""
    blocks = len(parts)
    trust = _Trust(model, blocks)
    id_at = np.repeat(np.arange(MAX_ID + 1, dtype=np.int32), model.frequency)
    sizes = np.array([len(p) // 4 for p in parts])
    words = np.frombuffer(b"".join(parts) + bytes(8), "<u4").astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    rest = words[at] << _WORD | words[at + 1]
    at += 2
    span = np.full(blocks, (1 << 64) - 1, np.uint64)
    last = before = np.zeros(blocks, np.int64)
    whole = 1 << FREQUENCY_BITS
    out = np.empty((length, blocks), np.int64)
    for now in out:
        held2, held1 = model.after2.take(_pair(last, before), mode="clip"), model.after1.take(last, mode="clip")
        two, one = trust.ends((held2 & 3) * 4 + (held1 & 3))
        span >>= _U(TRUST_BITS)
        value = np.minimum(rest // span, _U(_TOP - 1)).view(np.int64)
        is_two, rare = value < two, value >= one
        choice = np.where(is_two, 0, 1 + rare)
        begin = np.where(is_two, 0, np.where(rare, one, two))
        end = np.where(is_two, two, np.where(rare, _TOP, one))
        rest -= span * begin.view(np.uint64)
        span *= (end - begin).view(np.uint64)
        span >>= _U(FREQUENCY_BITS)
        np.copyto(now, np.where(is_two, held2, held1) >> 2)
        some = np.flatnonzero(rare)
        step = span[some]
        slot = np.minimum(rest[some] // step, _U(whole - 1)).view(np.int64)
        ids = id_at.take(slot, mode="clip")
        now[some] = ids
        rest[some] -= step * model.upto.take(ids, mode="clip").view(np.uint64)
        width = np.full(blocks, whole, np.uint64)
        width[some] = model.frequency.take(ids, mode="clip").view(np.uint64)
        span *= width
        full = np.flatnonzero(span <= _LOW)
        place = at[full]
        rest[full] = rest[full] << _WORD | words.take(place, mode="clip")
        at[full] = place + 1
        span[full] <<= _WORD
        trust.learn(choice)
        before, last = last, now
    return out


@dataclass(frozen=True)
class Frame:
    """Ids of consecutive documents, with the documents' ids and lengths."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


MAGIC = b"IDF2"


def write_frame(frame: Frame, block_ids: int = BLOCK_IDS) -> bytes:
    """A frame as bytes: sizes, document table, block table of lengths and checksums, predictions, then the coded blocks."""
    blocks = -(-len(frame.ids) // block_ids)
    padded = np.zeros(blocks * block_ids, np.int64)
    padded[: len(frame.ids)] = frame.ids
    predictions, parts = b"", []
    if blocks:
        rows = np.ascontiguousarray(padded.reshape(blocks, block_ids).T)
        model = FrameModel.measured(rows)
        predictions, parts = model.to_bytes(), encode_blocks(rows, model)
    table = np.array([(len(p), zlib.crc32(p)) for p in parts], "<u4").reshape(-1, 2)
    head = np.array([len(frame.doc_ids), len(frame.ids), blocks, block_ids, len(predictions)], "<u8").tobytes()
    head += frame.doc_ids.astype("<i8").tobytes() + frame.lengths.astype("<u8").tobytes() + table.tobytes() + predictions
    return MAGIC + zlib.crc32(head).to_bytes(4, "little") + head + b"".join(parts)


def read_frame(data: bytes | memoryview) -> Frame:
    """Decodes :func:`write_frame`'s bytes; raises :class:`CorruptBlock` where a checksum differs."""
    data = memoryview(data)
    if len(data) < 48 or bytes(data[:4]) != MAGIC:
        raise CorruptBlock("not a frame of token ids")
    docs, total, blocks, block_ids, predictions = np.frombuffer(data, "<u8", 5, 8).tolist()
    at = 48 + 16 * docs
    end = at + 8 * blocks + predictions
    if zlib.crc32(data[8:end]) != int.from_bytes(data[4:8], "little"):
        raise CorruptBlock("frame header")
    table = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(-1, 2).tolist()
    model = FrameModel.from_bytes(data[end - predictions : end]) if blocks else None
    parts = []
    for number, (size, check) in enumerate(table):
        part = bytes(data[end : end + size])
        if zlib.crc32(part) != check:
            raise CorruptBlock(f"block {number}")
        parts.append(part)
        end += size
    ids = decode_blocks(parts, block_ids, model).T.reshape(-1)[:total].astype(np.uint16) if blocks else np.empty(0, np.uint16)
    return Frame(np.frombuffer(data, "<i8", docs, 48), np.frombuffer(data, "<u8", docs, 48 + 8 * docs).astype(np.int64), ids)
