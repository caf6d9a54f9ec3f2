"""Packing of tokenized documents into fixed-length training sequences.

Documents are tokenized where they lie and cut into pieces of at most one sequence. The pieces, a few
numbers each, are dealt at random into groups of bounded size, and every group is packed by first-fit
decreasing: a tournament tree over the room left in each sequence finds the first one that a piece fits.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.words import Words, short_texts, text_buffer
from quarry.session import materialize

GROUP_PIECES = 16_384
#: What the words that a worker remembers may take; beyond it, the memory starts anew.
MEMORY_BYTES = 48 << 20
#: A special token that no plain word holds.
BORDER = "<|startoftext|>"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _at(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several runs of an array, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class WordMemory:
    """Words with their token ids in flat arrays, found by the words' hashes."""

    def __init__(self):
        self.hashes, self.rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.text, self.ids = np.empty(0, np.uint8), np.empty(0, np.uint32)
        self.text_at = self.text_size = self.ids_at = self.ids_size = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(x.nbytes for x in vars(self).values())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's row, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return np.where(self.hashes[at] == hashes, self.rows[at], -1)

    def add(self, hashes: np.ndarray, text: bytes, text_size: np.ndarray, ids: np.ndarray, ids_size: np.ndarray) -> None:
        """Add words whose ``hashes`` rise and are not there yet."""
        at = np.searchsorted(self.hashes, hashes)
        self.rows = np.insert(self.rows, at, np.arange(len(hashes)) + len(self.rows))
        self.hashes = np.insert(self.hashes, at, hashes)
        for name, size in (("text", text_size), ("ids", ids_size)):
            starts = len(getattr(self, name)) + np.cumsum(size) - size
            setattr(self, f"{name}_at", np.append(getattr(self, f"{name}_at"), starts.astype(np.int32)))
            setattr(self, f"{name}_size", np.append(getattr(self, f"{name}_size"), size.astype(np.int32)))
        self.text, self.ids = np.append(self.text, np.frombuffer(text, np.uint8)), np.append(self.ids, ids)


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins across white space.

    The ids of a text are then those of its words, one after the other, so each distinct word is
    tokenized once and remembered, until the memory takes ``MEMORY_BYTES``. The tokenizer must ignore case,
    but for its special tokens, which start with ``<|``; ``<|startoftext|>`` must be one of them.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.border = self.tokenizer.token_to_id(BORDER)
        self.known = WordMemory()

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Tokenize plain words, many at a time with a special token before each, and remember them."""
        texts = [BORDER + BORDER.join(w.decode() for w in words[i:i + 64]) for i in range(0, len(words), 64)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        borders = np.flatnonzero(ids == self.border)
        sizes = np.array([len(w) for w in words])
        self.known.add(hashes, b"".join(words), sizes, ids[ids != self.border], np.diff(np.append(borders, len(ids))) - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        special = b"<|" in text_buffer(texts)[0].tobytes()
        words = Words(texts, lower=not special)
        hashes, size = words.hashes(), words.end - words.start
        if self.known.nbytes > MEMORY_BYTES:
            self.known = WordMemory()
        row = self.known.find(hashes)
        new = np.flatnonzero(row < 0)
        if len(new):
            kinds, first = np.unique(hashes[new], return_index=True)
            data = words.data.tobytes()
            spelled = [data[words.start[i]:words.end[i]] for i in new[first].tolist()]
            plain = [i for i, w in enumerate(spelled) if b"<|" not in w] if special else range(len(spelled))
            if len(plain):
                self.learn(kinds[plain], [spelled[i] for i in plain])
            row[new] = self.known.find(hashes[new])
        # Words with a special token are not remembered, and different words may share a hash: compare the
        # spelling too, and tokenize the few that differ on their own.
        other = (row < 0) | (self.known.text_size[row] != size) if len(self.known.rows) else np.ones(len(row), bool)
        alike = np.flatnonzero(~other)
        same = words.data[_at(words.start[alike], size[alike])] == self.known.text[_at(self.known.text_at[row[alike]], size[alike])]
        if not same.all():
            other[np.repeat(alike, size[alike])[~same]] = True
        starts, counts, ids = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64), [self.known.ids]
        starts[~other], counts[~other] = self.known.ids_at[row[~other]], self.known.ids_size[row[~other]]
        end = len(ids[0])
        for i in np.flatnonzero(other).tolist():
            word = words.data[words.start[i]:words.end[i]].tobytes().decode()
            own = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
            starts[i], counts[i], end = end, len(own), end + len(own)
            ids.append(own)
        return np.concatenate(ids)[_at(starts, counts)], np.diff(np.append(0, np.cumsum(counts))[words.first])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` ids of every document, ``end_id`` included as each one's last id."""
    end = np.array([end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        started: list[np.ndarray] = []
        for batch, last in short_texts(batches, "text"):
            ids, counts = encoder.encode(batch["text"])
            if not last:
                started.append(ids)
                continue
            rows = []
            for doc_id, own in zip(batch["doc_id"].to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
                own = np.concatenate([*started, own, end])
                started = []
                for start in range(0, len(own), length):
                    piece = own[start:start + length]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(own),
                                 *([piece.astype(np.int32)] if with_ids else [])))
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


class RoomTree:
    """Room left in each sequence; every node of the tree holds the most room below it."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first sequence with room for it and return that sequence."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        most[node] -= size
        sequence = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return sequence


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence, and its offset there."""
    tree = RoomTree(len(lengths), room)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used: dict[int, int] = {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = tree.place(size)
        sequence[i], offset[i] = at, used.get(at, 0)
        used[at] = used.get(at, 0) + size
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Each piece of each document with its sequence and the offset in it.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, and with ``with_ids``
    the ids themselves. A document's pieces join to its ids followed by ``end_id``; a null or empty text is
    that one id. Repeated rows are packed like any others; a null ``doc_id`` stays null. Only ``doc_id``
    and ``text`` are read.
    """
    cut = materialize(pieces(docs, tokenizer, length, end_id, with_ids), "pieces")
    groups = max(1, -(-cut.count() // GROUP_PIECES))

    def run(group: pa.Table) -> pa.Table:
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), length)
        ids = (group["part"].to_numpy() << 32) + sequence
        return group.drop(["part"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    kind = PIECES + ", ids array<int>" * with_ids + ", sequence_id long, offset long"
    return cut.withColumn("part", part).groupBy("part").applyInArrow(run, kind)
