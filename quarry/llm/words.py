"""Text columns as flat numpy arrays: word positions, word hashes and hashes of word windows.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. The functions work on the UTF-8 buffer of an Arrow column, a few megabytes at a time, so a
task never holds more than one slice (or one very long document) in expanded form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.default_rng(20240229)
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


class PowerTable:
    """Powers of an odd base modulo 2**64 and of its inverse; the first ``KEPT`` are computed once and kept."""

    KEPT = (1 << 20) + 1

    def __init__(self, base: np.uint64):
        self.bases = base, np.uint64(pow(int(base), -1, 2**64))
        self.kept: tuple[np.ndarray, np.ndarray] | None = None

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        out = np.ones((2, n), np.uint64)
        with np.errstate(over="ignore"):
            for powers, base in zip(out, self.bases):
                powers[1:] = base
                np.cumprod(powers, out=powers)
        return out[0], out[1]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.KEPT:
            return self._powers(n)
        self.kept = self.kept or self._powers(self.KEPT)
        return self.kept[0][:n], self.kept[1][:n]


_BYTE_POWERS, _WORD_POWERS = PowerTable(BYTE_BASE), PowerTable(WORD_BASE)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of a piece stays under ``max_bytes`` (one longer text stands alone)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def short_texts(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Like ``slices``, but a text over ``max_bytes`` comes in parts, cut before white space.

    Each part is a batch of one row, with the row's other columns; the flag tells if the row ends there. A word
    longer than ``max_bytes`` stays whole.
    """
    for batch in slices(batches, column, max_bytes):
        data = text_buffer(batch[column])[0] if batch.num_rows == 1 else b""
        while len(data) > max_bytes:
            stop = max_bytes
            while stop < len(data) and not SPACE[data[stop:stop + 4096]].any():
                stop += 4096
            stop += int(np.argmax(SPACE[data[stop:stop + 4096]])) if stop < len(data) else 0
            if stop >= len(data):
                break
            yield _with_text(batch, column, data[:stop]), False
            data = data[stop:]
            batch = _with_text(batch, column, data)
        yield batch, True


def _with_text(row: pa.RecordBatch, column: str, data: np.ndarray) -> pa.RecordBatch:
    at = row.schema.get_field_index(column)
    offsets = pa.py_buffer(np.array([0, len(data)], np.int64))
    text = pa.LargeStringArray.from_buffers(1, offsets, pa.py_buffer(np.ascontiguousarray(data)))
    return row.set_column(at, pa.field(column, pa.large_string()), text)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of several texts: ``start`` and ``end`` in ``data``; text i has words ``first[i]:first[i+1]``."""

    def __init__(self, column: pa.Array, lower: bool = False):
        raw, self.offsets = text_buffer(column)
        self.data = LOWER[raw] if lower else raw
        inside = ~SPACE[raw]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        if len(raw):
            cuts = self.offsets[:-1][np.diff(self.offsets) > 0]
            before[cuts] = False
            after[cuts[1:] - 1] = after[-1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text's index for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for equal words."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        with np.errstate(over="ignore"):
            up, down = _BYTE_POWERS.upto(len(self.data) + 1)
            total = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_CODES[self.data] * up[:-1], out=total[1:])
            return mix((total[self.end] - total[self.start]) * down[self.start])

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        text = self.text_of()
        at = np.flatnonzero(text[:n] == text[size - 1:])
        with np.errstate(over="ignore"):
            up, down = _WORD_POWERS.upto(len(hashes) + 1)
            total = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(hashes * up[:-1], out=total[1:])
            return mix((total[at + size] - total[at]) * down[at]), at


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))
