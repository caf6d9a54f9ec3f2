"""Removal of long passages that repeat anywhere in a corpus, word for word.

Fixed blocks are the anchors: each text is cut into consecutive, non-overlapping blocks, short enough
that every window of the wanted length holds a whole one. The blocks are indexed by hash and probed
with the windows of block length that start at any word of any text. A block that is hit is extended
to the windows around it, and a word goes if a window that covers it has a second occurrence.

Texts are keyed by a 64-bit hash of their content. Exact copies are folded before anything else, on
the map side, so a text that fills a third of the corpus is indexed and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.names import unused
from quarry.llm.words import Words, slices
from quarry.session import shuffle_partitions

#: Hash buckets for each shuffle partition, so that partitions get about equal numbers of them.
BUCKETS_PER_PARTITION = 4
SLICE_BYTES = 1 << 20
#: Bytes of an anchor's hash that are kept beside its bucket; a false hit only costs a later comparison.
ANCHOR_BYTES = 5


def _runs(bucket: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order by bucket, and ``(bucket, from, to)`` for each bucket in it."""
    order = np.argsort(bucket, kind="stable")
    ranked = bucket[order]
    edge = np.flatnonzero(np.diff(ranked, prepend=-1))
    return order, list(zip(ranked[edge].tolist(), edge.tolist(), [*edge[1:].tolist(), len(ranked)]))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(8 * ANCHOR_BYTES)) % np.uint64(buckets)).astype(np.int32)


def _at_most_two(hashes: np.ndarray) -> np.ndarray:
    """Indexes that keep two of any equal hashes: enough to tell that a hash has company."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    more = np.append([False, False], ranked[2:] == ranked[:-2])[:len(ranked)]
    return np.sort(order[~more])


def _short(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :ANCHOR_BYTES]).tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // ANCHOR_BYTES, 8), np.uint8)
    out[:, :ANCHOR_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, ANCHOR_BYTES)
    return out.view("<u8").ravel()


def _index_and_probe(block: int, buckets: int):
    """Per slice of texts and bucket: hashes of all windows of block length, and the blocks among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = Words(batch["text"])
            hashes, at = words.windows(words.hashes(), block)
            if not len(hashes):
                continue
            text = words.text_of()[at]
            place = at - words.first[text]
            order, runs = _runs(_bucket(hashes, buckets))
            hashes, text, place = hashes[order], text[order], place[order]
            aligned = np.flatnonzero(place % block == 0)
            keys = batch["key"].to_numpy()[text[aligned]]
            numbers = (place[aligned] // block).astype(np.int32)
            cut = np.searchsorted(aligned, [b for _, _, b in runs]).tolist()
            rows, last = [], 0
            for (bucket, a, b), stop in zip(runs, cut):
                own = slice(last, stop)
                rows.append((bucket, _short(hashes[a:b]), _short(hashes[aligned[own]]), keys[own].tobytes(), numbers[own].tobytes()))
                last = stop
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
                                             ["bucket", "probes", "blocks", "keys", "numbers"])
    return run


def _hit_blocks(table: pa.Table) -> pa.Table:
    """Blocks of a bucket whose words start at two or more places."""
    column = lambda name: b"".join(table[name].to_pylist())
    probes, blocks = np.sort(_long(column("probes"))), _long(column("blocks"))
    hit = np.searchsorted(probes, blocks, "right") - np.searchsorted(probes, blocks, "left") > 1
    return pa.table({"key": np.frombuffer(column("keys"), np.int64)[hit], "number": np.frombuffer(column("numbers"), np.int32)[hit]})


def _around_blocks(words: Words, numbers: pa.Array, block: int, window: int) -> np.ndarray:
    """For each word, whether a window that starts there holds a hit block of its text."""
    counts = words.counts
    starts = np.zeros(len(words) + 1, np.int32)
    lists = numbers.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.array([len(x) if x is not None else 0 for x in numbers.to_pylist()], np.int64)
    text = np.repeat(np.arange(len(counts)), sizes)
    low = np.maximum(lists * block - (window - block), 0)
    high = np.minimum(lists * block, counts[text] - window) + 1
    fits = high > low
    np.add.at(starts, (words.first[text] + low)[fits], 1)
    np.add.at(starts, (words.first[text] + high)[fits], -1)
    return np.cumsum(starts[:-1]) > 0


def _extend(block: int, window: int, buckets: int):
    """Per slice and bucket: hash, text and place of each window around a hit block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = Words(batch["text"])
            hashes, at = words.windows(words.hashes(), window)
            near = _around_blocks(words, batch["hits"], block, window)[at]
            hashes, at = hashes[near], at[near]
            if not len(hashes):
                continue
            few = _at_most_two(hashes)
            hashes, at = hashes[few], at[few]
            text = words.text_of()[at]
            keys, place = batch["key"].to_numpy()[text], (at - words.first[text]).astype(np.int32)
            order, runs = _runs(_bucket(hashes, buckets))
            hashes, keys, place = hashes[order], keys[order], place[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in runs], pa.int32()),
                 *(pa.array([x[a:b].tobytes() for _, a, b in runs], pa.binary()) for x in (hashes, keys, place))],
                ["bucket", "windows", "keys", "places"])
    return run


def _lone_windows(table: pa.Table) -> pa.Table:
    """Windows of a bucket that have no second occurrence."""
    column = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    hashes = column("windows", np.uint64)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    lone = order[new & np.append(new[1:], True)]
    return pa.table({"key": column("keys", np.int64)[lone], "place": column("places", np.int32)[lone]})


def _cut(block: int, window: int):
    """Texts without the words that repeated windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            words = Words(batch["text"])
            counts = words.counts
            repeated = _around_blocks(words, batch["hits"], block, window)
            sizes = np.array([len(x) if x is not None else 0 for x in batch["lone"].to_pylist()], np.int64)
            lone = batch["lone"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            repeated[np.repeat(words.first[:-1], sizes) + lone] = False
            copied = (batch["copies"].to_numpy() > 1) & (counts >= window)
            spans = np.zeros(len(words) + window + 1, np.int32)
            starts = np.flatnonzero(repeated)
            spans[starts] += 1
            spans[starts + window] -= 1
            gone = (np.cumsum(spans)[:len(words)] > 0) | np.repeat(copied, counts)
            text = words.text_of()
            # A word goes with the white space that follows it.
            stop = np.append(words.start[1:], len(words.data))
            stop = np.minimum(stop, words.offsets[1:][text]) if len(words) else stop[:0]
            edges = np.zeros(len(words.data) + 1, np.int32)
            np.add.at(edges, words.start[gone], 1)
            np.add.at(edges, stop[gone], -1)
            kept = np.cumsum(edges[:-1]) == 0
            offsets = np.append(0, np.cumsum(kept))[words.offsets].astype(np.int64)
            texts = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(words.data[kept]))
            removed = np.bincount(text[gone], minlength=len(counts))
            yield pa.RecordBatch.from_arrays([batch["key"], texts.cast(pa.string()), pa.array(counts), pa.array(removed.astype(np.int64))],
                                             ["key", "kept", "n_words", "n_removed"])
    return run


def text_key(text_col: str):
    """The key of a text's content; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def without_repeats(docs: DataFrame, text_col: str = "text", window: int = 35) -> DataFrame:
    """``(key, kept, n_words, n_removed)`` for each distinct text of ``docs``.

    A word is removed if it lies in a run of ``window`` words that also starts anywhere else, in the
    same text or another; runs are judged on the input. ``kept`` is the rest of the text with its white
    space. Null and empty texts have no words. ``text_key`` gives the key for a row of ``docs``.
    """
    block = (window + 1) // 2
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    texts = (docs.select(text_key(text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies")))
    hits = (texts.mapInArrow(_index_and_probe(block, buckets), "bucket int, probes binary, blocks binary, keys binary, numbers binary")
            .groupBy("bucket").applyInArrow(_hit_blocks, "key long, number int")
            .groupBy("key").agg(F.collect_list("number").alias("hits")))
    lone = (texts.join(hits, "key").select("key", "text", "copies", "hits")
            .mapInArrow(_extend(block, window, buckets), "bucket int, windows binary, keys binary, places binary")
            .groupBy("bucket").applyInArrow(_lone_windows, "key long, place int")
            .groupBy("key").agg(F.collect_list("place").alias("lone")))
    return (texts.join(hits, "key", "left").join(lone, "key", "left").select("key", "text", "copies", "hits", "lone")
            .mapInArrow(_cut(block, window), "key long, kept string, n_words long, n_removed long"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars``, if there, brought up to date.

    All rows stay, texts that lose every word as empty ones; a null text stays null.
    """
    key, kept, null = (unused(docs, name) for name in ("text_key", "kept_text", "text_is_null"))
    cut = without_repeats(docs, "text", window).select(F.col("key").alias(key), F.col("kept").alias(kept))
    # The new text takes the old one's place, which is not shuffled along.
    rest = docs.withColumn(key, text_key("text")).withColumn(null, F.col("text").isNull()).drop("text")
    out = rest.join(cut, key).withColumn("text", F.when(~F.col(null), F.col(kept)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
