"""Language-model scores of documents by a hashed maximum-entropy model.

A token's probability is that of its class in context times its share of the class. Classes are the most
frequent words, each on its own, and word endings for the rest. The class comes from a softmax over hashed
features: the word before, the two before together, and the second and third before alone (skips).

Three kinds of data stay apart by size. The weights are a table of fixed size, trained by gradient steps in
every task and averaged. Counts of frequent words are bounded in number, as each makes up a fixed share of
the corpus, and go to every task. Counts of all other words grow with the corpus and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, mix, slices
from quarry.session import materialize

CLASSES, LONE_WORDS = 48, 20
BUCKET_BITS, BLOCK = 14, 256
#: A word is frequent if it makes up at least one in so many training tokens; there are no more such words.
FREQUENT = 1 << 20
END_HASH, END_CODE = np.uint64(1), 0
STEP_TOKENS = 8192
DISTINCT_HELD = 500_000
SLICE_BYTES = 1 << 20


@dataclass
class Tokens:
    """Words of several texts, each text closed by an end token: hashes, ending codes and text indexes."""

    hashes: np.ndarray
    endings: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        words = Words(column, lower=True)
        counts = words.counts + 1
        place = np.arange(len(words)) + words.text_of()
        hashes = np.full(int(counts.sum()), END_HASH, np.uint64)
        endings = np.full(len(hashes), END_CODE, np.int32)
        hashes[place] = words.hashes()
        last, long = words.data[words.end - 1].astype(np.int32), words.end - words.start > 1
        endings[place] = last << 8 | np.where(long, words.data[np.maximum(words.end - 2, 0)], 0)
        return cls(hashes, endings, np.repeat(np.arange(len(counts)), counts), counts)

    def features(self) -> np.ndarray:
        """Four buckets per token, from the tokens before it in the same text."""
        before = []
        for back in (1, 2, 3):
            h = np.zeros(len(self.hashes), np.uint64)
            h[back:] = np.where(self.text[back:] == self.text[:-back], self.hashes[:-back], 0)
            before.append(h)
        one, two, three = before
        with np.errstate(over="ignore"):
            mixed = [one + np.uint64(11), one * np.uint64(3) + two * np.uint64(7), two + np.uint64(13), three + np.uint64(17)]
        return np.column_stack([(mix(m) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for m in mixed])


@dataclass
class Vocabulary:
    """What every task knows: totals, classes and the counts of frequent words, sorted by hash."""

    tokens: int
    distinct: int
    lone: np.ndarray
    class_of_ending: np.ndarray
    class_size: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def classes(self, tokens: Tokens) -> np.ndarray:
        out = self.class_of_ending[tokens.endings]
        if len(self.lone):
            at = np.minimum(np.searchsorted(self.lone, tokens.hashes), len(self.lone) - 1)
            out = np.where(self.lone[at] == tokens.hashes, at, out)
        return out


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, ending, count)`` over all texts, by word hash; each task adds up before it sends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            rows = np.concatenate(held)
            _, first, back = np.unique(rows["word"], return_index=True, return_inverse=True)
            counts = np.bincount(back, rows["count"]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(rows["word"][first].view(np.int64)), pa.array(rows["ending"][first]), pa.array(counts)],
                                             ["word", "ending", "count"])

        for batch in slices(batches, "text", SLICE_BYTES):
            tokens = Tokens.of(batch["text"])
            words, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
            rows = np.empty(len(words), [("word", "u8"), ("ending", "i4"), ("count", "i8")])
            rows["word"], rows["ending"], rows["count"] = words, tokens.endings[first], counts
            held.append(rows)
            if sum(map(len, held)) > DISTINCT_HELD:
                yield from flush()
                held = []
        if held:
            yield from flush()

    counted = docs.select("text").mapInArrow(run, "word long, ending int, count long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals, classes and frequent words; all that comes to the driver is bounded."""
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    lone = counts.orderBy(F.desc("count"), "word").limit(LONE_WORDS).toPandas()
    hashes = np.sort(lone["word"].to_numpy(np.int64).view(np.uint64))
    rest = counts.where(~F.col("word").isin(lone["word"].tolist())) if len(lone) else counts
    endings = rest.groupBy("ending").agg(F.sum("count").alias("mass"), F.count("*").alias("kinds")).toPandas()
    endings = endings.sort_values(["mass", "ending"], ascending=[False, True])
    class_of_ending = np.full(1 << 16, CLASSES - 1, np.int64)
    own = endings["ending"].to_numpy(int)[:CLASSES - LONE_WORDS - 1]
    class_of_ending[own] = LONE_WORDS + np.arange(len(own))
    size = np.ones(CLASSES)
    size += np.bincount(class_of_ending[endings["ending"].to_numpy(int)], (endings["mass"] + endings["kinds"]).to_numpy(float), CLASSES)
    frequent = counts.where(F.col("count") * FREQUENT >= total[0]).select("word", "count").toPandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(total[0], total[1], hashes, class_of_ending, size, words[order], frequent["count"].to_numpy(float)[order])


def _log_classes(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log-probabilities of all classes for each token; the last row of ``weights`` is the bias."""
    z = weights[features[:, 0]] + weights[-1]
    for k in range(1, features.shape[1]):
        z += weights[features[:, k]]
    np.clip(z, -40, 40, out=z)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def _gradient_steps(weights: np.ndarray, used: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """Follow the gradient in small batches; a bucket's steps shrink with the root of its use."""
    for a in range(0, len(classes), STEP_TOKENS):
        f, y = features[a:a + STEP_TOKENS], classes[a:a + STEP_TOKENS]
        p = np.exp(_log_classes(weights, f))
        p[np.arange(len(y)), y] -= 1
        place = np.zeros(len(weights), np.int64)
        place[f] = 1
        buckets = np.flatnonzero(place)
        place[buckets] = np.arange(len(buckets))
        columns = place[f].T.copy()
        times = np.bincount(columns.ravel(), minlength=len(buckets))
        used[buckets] += times
        used[-1] += len(y)
        # Class by class, the sums over tokens run along memory.
        gradient = np.empty((p.shape[1], len(buckets)), np.float32)
        for k, share in enumerate(p.T.astype(np.float64)):
            gradient[k] = sum(np.bincount(column, share, len(buckets)) for column in columns)
        weights[buckets] -= gradient.T * (rate / np.sqrt(used[buckets] * times))[:, None].astype(np.float32)
        weights[-1] -= rate / np.sqrt(used[-1] * len(y)) * p.sum(axis=0)


def train(docs: DataFrame, words: Vocabulary, rounds: int = 2, rate: float = 1.0) -> np.ndarray:
    """Class weights, a row per feature bucket and one for the bias.

    Every text is used once, in one of the rounds. In a round each task starts from the common weights and
    takes gradient steps on its texts; a bucket's new weights are the mean over tasks, weighted by its use.
    """
    rows = (1 << BUCKET_BITS) + 1
    weights = np.zeros((rows, CLASSES), np.float32)
    blocks = -(-rows // BLOCK)

    def run_from(start):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, used = start.value.copy(), np.zeros(rows, np.float32)
            for batch in slices(batches, "text", SLICE_BYTES):
                tokens = Tokens.of(batch["text"])
                _gradient_steps(own, used, tokens.features(), words.classes(tokens), rate)
            if used[-1]:
                sums = np.column_stack([own * used[:, None], used]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(
                    [sums[BLOCK * b:BLOCK * (b + 1)].tobytes() for b in range(blocks)], pa.binary())], ["block", "sums"])
        return run

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, np.float32) for x in group["sums"].to_pylist()], axis=0, dtype=np.float64)
        return pa.table({"block": group["block"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    for number in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast(weights)
        own = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        sums = own.mapInArrow(run_from(start), "block int, sums binary").groupBy("block").applyInArrow(add, "block int, sums binary")
        weights = weights.copy()
        for row in sums.collect():
            block = np.frombuffer(row["sums"], np.float32).reshape(-1, CLASSES + 1)
            seen = block[:, -1] > 0
            weights[BLOCK * row["block"] + np.flatnonzero(seen)] = block[seen, :-1] / block[seen, -1:]
    return weights


def score(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs``.

    Tokens are the text's words with A-Z in lower case, then one end. Counts and weights are learned from the
    rows where ``learn_from`` holds, all by default. ``base_score`` is the log10 probability of the text by
    add-one word frequencies, ``score`` that of the model; both treat all words unseen in a class (or, for the
    base, at all) as one. A null or empty text is its end token. Repeated rows are scored alike; without
    training rows, all classes are equally likely. Only ``doc_id`` and ``text`` are read, and what
    ``learn_from`` names.
    """
    learn = (docs if learn_from is None else docs.where(learn_from)).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(count_words(learn), "word-counts")
    words = vocabulary(counts)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((words, train(learn, words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = shared.value
        log_size = np.log10(words.class_size)
        log_size[:len(words.lone)] = 0
        number = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text", SLICE_BYTES):
            tokens = Tokens.of(batch["text"])
            texts = len(tokens.counts)
            classes, features = words.classes(tokens), tokens.features()
            in_context = np.concatenate([_log_classes(weights, features[a:a + STEP_TOKENS])[np.arange(len(classes[a:a + STEP_TOKENS])), classes[a:a + STEP_TOKENS]]
                                         for a in range(0, len(classes), STEP_TOKENS)]) / np.log(10)
            count = np.zeros(len(classes))
            if len(words.frequent):
                at = np.minimum(np.searchsorted(words.frequent, tokens.hashes), len(words.frequent) - 1)
                count = np.where(words.frequent[at] == tokens.hashes, words.frequent_counts[at], 0)
            log_count = np.log10(count + 1)
            lone = classes < len(words.lone)
            model = in_context - log_size[classes] + np.where(lone, 0, log_count)
            rare = np.flatnonzero(count == 0)
            offsets = np.append(0, np.cumsum(np.bincount(tokens.text[rare], minlength=texts))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(number + np.arange(texts)), batch["doc_id"], pa.array(tokens.counts),
                pa.array(np.bincount(tokens.text, count > 0, texts).astype(np.int64)),
                pa.array(np.bincount(tokens.text, log_count, texts)), pa.array(np.bincount(tokens.text, model, texts)),
                pa.ListArray.from_arrays(offsets, pa.array(tokens.hashes[rare].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_known", "log_counts", "model", "rare"])
            number += texts

    kinds = "row long, doc_id long, n_tokens long, n_known long, log_counts double, model double, rare array<long>"
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = materialize(source.mapInArrow(run, kinds), "scored")
    # A word that no training text has adds log10(0 + 1), so an inner join loses nothing.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * float(np.log10(words.tokens + words.distinct + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"))
