"""Near-duplicate groups by SimHash fingerprints, compared at the anchor points of a covering code.

The anchors are pairs of codewords of the binary Golay code, which is perfect: every 23-bit block
lies within 3 bits of exactly one codeword. A fingerprint's first 46 bits thus have one home anchor,
and the fingerprint is copied to every anchor that lies within the covering radius plus the allowed
distance. Two fingerprints that differ in few enough bits always meet at the home anchor of either,
where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components
from quarry.llm.names import unused
from quarry.llm.repeats import text_key
from quarry.llm.words import Words, slices
from quarry.session import materialize

BLOCK_BITS, RADIUS = 23, 3
GOLAY_POLYNOMIAL = 0xC75
BLOCK_MASK = np.uint64((1 << BLOCK_BITS) - 1)
#: Visitors of an anchor are dealt to this many tasks, and its home fingerprints are copied to each.
ANCHOR_SPLITS = 4
MAX_PAIRS = 1 << 22


def _shingle_digests(words: Words, size: int) -> tuple[bytes, np.ndarray]:
    """XXH64 (seed 42) of every run of ``size`` words joined by spaces, and each text's run count.

    A text of fewer words has one run, the whole of it.
    """
    lengths, counts = words.end - words.start, words.counts
    joined = np.full(int(lengths.sum()) + len(words), 32, np.uint8)
    spread = np.repeat(np.arange(len(words)), lengths)
    inside = np.arange(len(spread)) + spread
    joined[inside] = words.data[np.arange(len(spread)) + np.repeat(words.start - np.cumsum(lengths) + lengths, lengths)]
    stop = np.cumsum(lengths + 1) - 1
    start = stop - lengths
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.repeat(words.first[:-1], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    last = np.minimum(first + size, np.repeat(words.first[1:], runs)) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_digest
    return b"".join([digest(text[a:b], 42) for a, b in zip(start[first].tolist(), stop[last].tolist())]), runs


def simhash(column: pa.Array, shingle: int) -> np.ndarray:
    """64-bit fingerprints: a bit is set if more than half of the text's shingle hashes have it."""
    digests, runs = _shingle_digests(Words(column, lower=True), shingle)
    out = np.zeros((len(runs), 64), bool)
    if filled := np.flatnonzero(runs).tolist():
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(runs) - runs)[filled]
        out[filled] = 2 * np.add.reduceat(bits, starts, axis=0, dtype=np.int32) > runs[filled, None]
    return np.packbits(out, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` per row; a null or empty text has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            prints = simhash(batch["text"], shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints)], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "id long, fingerprint long")


@lru_cache(maxsize=4)
def _patterns(extra: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By excess 0 to ``extra`` over the covering radius: error patterns sorted by syndrome, with their ranges."""
    weights: list[list[int]] = [[] for _ in range(extra + 1)]
    for ones in range(RADIUS + extra + 1):
        weights[max(0, ones - RADIUS)] += [sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), ones)]
    out = []
    for level in weights:
        patterns = np.array(level, np.uint64)
        syndromes = _syndrome(patterns)
        order = np.argsort(syndromes, kind="stable")
        size = np.bincount(syndromes, minlength=2048)
        out.append((patterns[order], np.cumsum(size) - size, size))
    return out


def _syndrome(block: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial by the generator of the Golay code."""
    rest = block.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest ^= ((rest >> np.uint64(bit)) & np.uint64(1)) * np.uint64(GOLAY_POLYNOMIAL << (bit - 11))
    return rest.astype(np.int64)


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(index, anchor, home)`` for every anchor that a fingerprint must visit."""
    low, high = prints & BLOCK_MASK, (prints >> np.uint64(BLOCK_BITS)) & BLOCK_MASK
    low_s, high_s = _syndrome(low), _syndrome(high)
    levels = _patterns(distance)
    found = []
    for i, (pattern_i, from_i, size_i) in enumerate(levels):
        for j, (pattern_j, from_j, size_j) in enumerate(levels[:distance - i + 1]):
            n, m = size_i[low_s], size_j[high_s]
            row = np.repeat(np.arange(len(prints)), n * m)
            k = np.arange(len(row)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
            a = low[row] ^ pattern_i[from_i[low_s[row]] + k // m[row]]
            b = high[row] ^ pattern_j[from_j[high_s[row]] + k % m[row]]
            found.append((row, a | b << np.uint64(BLOCK_BITS), np.full(len(row), i + j == 0)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _visit(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                prints = batch["fingerprint"][start:start + 4096].to_numpy().view(np.uint64)
                row, anchor, home = anchors(prints, distance)
                split = np.where(home, 0, prints[row] % np.uint64(ANCHOR_SPLITS))
                copies = np.repeat(np.flatnonzero(home), ANCHOR_SPLITS - 1)
                row = np.concatenate([row, row[copies]])
                split = np.concatenate([split, np.tile(np.arange(1, ANCHOR_SPLITS), len(copies) // max(1, ANCHOR_SPLITS - 1))])
                anchor, home = np.concatenate([anchor, anchor[copies]]), np.concatenate([home, home[copies]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchor * np.uint64(ANCHOR_SPLITS) + split.astype(np.uint64)).view(np.int64)),
                     pa.array(home), pa.array(prints[row].view(np.int64))], ["anchor", "home", "fingerprint"])
    return run


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the smallest value that it reaches: the same components with fewer links."""
    values, index = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = index[:len(u)], index[len(u):]
    label = np.arange(len(values))
    while True:
        least = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, least)
        np.minimum.at(new, v, least)
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(label))
            return values[linked], values[label[linked]]
        label = new


def _close_pairs(anchor: np.ndarray, home: np.ndarray, prints: np.ndarray, distance: int):
    """Links between each anchor's home fingerprints and all that came there, in blocks of bounded size."""
    edge = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1))
    size = np.diff(np.append(edge, len(anchor)))
    start, size = np.repeat(edge, size), np.repeat(size, size)
    homes = np.flatnonzero(home & (size > 1))
    total = np.cumsum(size[homes])
    at = 0
    while at < len(homes):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + MAX_PAIRS, "right")))
        own = homes[at:stop]
        n = size[own]
        left = np.repeat(own, n)
        right = np.repeat(start[own], n) + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        differ = np.bitwise_count(prints[left] ^ prints[right])
        close = (differ > 0) & (differ <= distance)
        if close.any():
            yield _forest(prints[left[close]], prints[right[close]])
        at = stop


def _compare(distance: int):
    """Walk rows sorted by anchor; only the last, still open anchor is carried over to the next batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def links(parts):
            if parts:
                columns = [np.concatenate(x) for x in zip(*parts)]
                for u, v in _close_pairs(*columns, distance) if len(columns[0]) else ():
                    yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

        for batch in batches:
            now = (batch["anchor"].to_numpy(), batch["home"].to_numpy(zero_copy_only=False),
                   batch["fingerprint"].to_numpy().view(np.uint64))
            if not len(now[0]):
                continue
            cut = int(np.searchsorted(now[0], now[0][-1]))
            if cut or (held and held[-1][0][-1] != now[0][0]):
                yield from links([*held, tuple(x[:cut] for x in now)])
                held = []
            held.append(tuple(x[cut:] for x in now))
        yield from links(held)
    return run


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct fingerprints at most ``distance`` bits apart.

    The links of one anchor are reduced to a forest, so a large group of near copies yields about as
    many links as it has fingerprints, and every chain of close fingerprints stays connected.
    """
    visits = prints.mapInArrow(_visit(distance), "anchor long, home boolean, fingerprint long")
    return (visits.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare(distance), "u long, v long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component)`` per row of ``docs``.

    ``component`` is the smallest id in the row's group: the rows that chains of fingerprints at most
    ``distance`` bits apart connect, itself included. Null and empty texts have fingerprint zero and
    group like any other text. Repeated rows and ids keep one result row each; a null id never names a
    group unless all ids in it are null. Other columns of ``docs`` are not read.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    names = grouped.groupBy("group").agg(F.min("least").alias("component"))
    named = grouped.join(names, "group").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``, null ids last.

    Groups are told apart by their texts, so different texts that share a ``doc_id`` are judged each on its own.
    """
    # A missing id becomes an empty one, so that rows can be joined on it.
    text, name = unused(docs, "text_key"), unused(docs, "id_key")
    keyed = docs.withColumn(text, text_key("text")).withColumn(name, F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    groups = near_duplicates(keyed, text, "text", shingle, distance).select(F.col("id").alias(text), "component").distinct()
    least = keyed.groupBy(text).agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", name)).alias("least"))
    kept = (least.join(groups, text).groupBy("component").agg(F.min(F.struct("least", text)).alias("first"))
            .select(f"first.{text}", f"first.least.{name}"))
    return keyed.dropDuplicates([text, name]).join(kept, [text, name], "left_semi").select(docs.columns)
