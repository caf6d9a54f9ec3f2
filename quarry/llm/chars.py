"""Text columns as character codes, and hashed character n-grams over them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from quarry.llm.words import text_buffer

_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)
ALL_CODES = 0x110000


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code and letter flag of every character code; white space becomes a space."""
    lower, letter = np.arange(ALL_CODES, dtype=np.uint32), np.zeros(ALL_CODES, bool)
    for code in range(0x20000):
        char = chr(code)
        letter[code] = char.isalpha()
        if len(low := char.lower()) == 1:
            lower[code] = ord(low)
        if char.isspace():
            lower[code] = 32
    letter[0x20000:0x32000] = True
    return lower, letter


class Characters:
    """Lower-cased codes of several texts; text i is ``codes[first[i]:first[i+1]]`` with a space on each side."""

    def __init__(self, column: pa.Array):
        lower, letter = _tables()
        raw, offsets = text_buffer(column)
        codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), "<u4")
        first = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[offsets]
        self.letters = np.diff(np.append(0, np.cumsum(letter[codes]))[first])
        texts = len(offsets) - 1
        self.codes = np.full(len(codes) + 2 * texts, 32, np.uint32)
        self.codes[np.arange(len(codes)) + np.repeat(1 + 2 * np.arange(texts), np.diff(first))] = lower[codes]
        self.first = first + 2 * np.arange(texts + 1)

    def ngrams(self, size: int, bits: int) -> np.ndarray:
        """A hash of ``bits`` bits for the run of ``size`` codes that starts at each position."""
        n = len(self.codes) - size + 1
        with np.errstate(over="ignore"):
            out = np.full(max(n, 0), size, np.uint32)
            for i in range(size):
                out = (out ^ self.codes[i:i + max(n, 0)]) * _FACTORS[i % len(_FACTORS)]
                out ^= out >> np.uint32(15)
        return (out >> np.uint32(32 - bits)).astype(np.int32)
