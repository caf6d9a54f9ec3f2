"""Toxicity by subword embeddings, averaged over short passages into a linear softmax.

Words are bags of character n-grams, so a misspelling shares vectors with what it stands for. A text is
as toxic as its worst passage: long texts with one abusive remark are not diluted. Embeddings and softmax
are trained jointly, on the passages of labelled documents that the model finds worst at the time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.chars import Characters
from quarry.llm.sample import bounded_sample
from quarry.llm.words import slices

SIZES, BITS = (3, 4, 5), 17
#: Words in a passage.
PASSAGE = 4
TRAINING_ROWS = 1_200


class Passages:
    """n-grams within words (word ends included) of several texts, with the passage that each lies in."""

    def __init__(self, column: pa.Array):
        chars = Characters(column)
        space = chars.codes == 32
        word = np.cumsum(~space[1:] & space[:-1]) if len(space) else np.empty(0, int)
        before = np.append(0, word)[np.minimum(chars.first, len(word))] if len(space) else np.zeros(len(chars.first), int)
        words = np.diff(before)
        self.count = -(-words // PASSAGE)
        self.first = np.append(0, np.cumsum(self.count))
        text = np.repeat(np.arange(len(words)), words)
        passage_of_word = self.first[:-1][text] + (np.arange(len(text)) - before[text]) // PASSAGE
        grams, passages = [], []
        for size in SIZES:
            codes = chars.ngrams(size, BITS)
            inner = np.ones(len(codes), bool)
            for i in range(1, size - 1):
                inner &= ~space[i:i + len(codes)]
            at = np.flatnonzero(inner)
            grams.append(codes[at])
            # The second position of an n-gram is always inside its word.
            passages.append(passage_of_word[word[at] - 1].astype(np.int32))
        self.grams, self.passage = np.concatenate(grams), np.concatenate(passages)

    def averages(self, value: np.ndarray) -> np.ndarray:
        """Mean of ``value`` over each passage's n-grams; a passage of one-letter words may have none."""
        total = int(self.first[-1])
        n = np.bincount(self.passage, minlength=total)
        return np.bincount(self.passage, value[self.grams], total) / np.maximum(n, 1)

    def worst(self, averages: np.ndarray) -> np.ndarray:
        """The highest average in each text, or 0 for a text without words."""
        out = np.zeros(len(self.count))
        filled = np.flatnonzero(self.count)
        if len(filled):
            out[filled] = np.maximum.reduceat(averages, self.first[:-1][filled])
        return out


@dataclass
class ToxicityModel:
    """``value``: each n-gram's embedding times the softmax's weight difference; then slope and offset."""

    value: np.ndarray
    slope: float
    offset: float

    def scores(self, column: pa.Array) -> np.ndarray:
        passages = Passages(column)
        z = self.slope * passages.worst(passages.averages(self.value)) + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _calibrate(worst: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the worst passages' values, by Newton steps."""
    x = np.column_stack([worst, np.ones(len(worst))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - y) + 1e-2 * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.0), float(w[1])


def fit(texts: pa.Array, y: np.ndarray, size: int = 8, rounds: int = 5, epochs: int = 4, rate: float = 0.5, seed: int = 5) -> ToxicityModel:
    """Train embeddings of ``size`` numbers and the softmax; ``y`` is 1 for toxic texts."""
    passages, rng = Passages(texts), np.random.default_rng(seed)
    if len(np.unique(y)) < 2:
        return ToxicityModel(np.zeros(1 << BITS), 0.0, 4.0 * (2 * float(y.mean()) - 1) if len(y) else -4.0)
    text_of = np.repeat(np.arange(len(y)), passages.count)
    in_text = np.unique(text_of[passages.passage].astype(np.int64) << BITS | passages.grams)
    toxic = y[in_text >> BITS] > 0
    df = [np.bincount(in_text[toxic == k] & ((1 << BITS) - 1), minlength=1 << BITS) for k in (False, True)]
    value = np.log((df[1] + 0.5) / (y.sum() + 1)) - np.log((df[0] + 0.5) / ((1 - y).sum() + 1))
    value *= (df[0] + df[1]) / (df[0] + df[1] + 5.0)
    del in_text, toxic
    order = np.argsort(passages.passage, kind="stable")
    grams, bounds = passages.grams[order], np.append(0, np.cumsum(np.bincount(passages.passage, minlength=int(passages.first[-1]))))
    softmax = rng.normal(0, 0.5, (size, 2))
    direction = softmax[:, 1] - softmax[:, 0]
    table = rng.normal(0, 0.01, (1 << BITS, size)) + value[:, None] * direction / (direction @ direction)
    bias = np.zeros(2)
    for _ in range(rounds):
        averages = passages.averages(table @ (softmax[:, 1] - softmax[:, 0]))
        ranked = np.lexsort((-averages, text_of))
        place = np.arange(len(ranked)) - passages.first[:-1][text_of[ranked]]
        chosen = np.concatenate([ranked[place < 1], rng.choice(np.flatnonzero(y[text_of] == 0), len(y))])
        chosen = chosen[bounds[chosen + 1] > bounds[chosen]]
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 128)):
                n = bounds[batch + 1] - bounds[batch]
                own = np.repeat(np.arange(len(batch)), n)
                at = grams[np.repeat(bounds[batch], n) + np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)]
                mean = np.add.reduceat(table[at], np.cumsum(n) - n, axis=0) / n[:, None]
                z = mean @ softmax + bias
                p = np.exp(z - z.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                p[np.arange(len(batch)), y[text_of[batch]].astype(int)] -= 1
                back = (p @ softmax.T) / n[:, None]
                softmax -= rate / len(batch) * (mean.T @ p)
                bias -= rate / len(batch) * p.sum(axis=0)
                np.add.at(table, at, -rate * back[own])
    value = table @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(value, *_calibrate(passages.worst(passages.averages(value)), y))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, half of them toxic if there are enough."""
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    known = texts.select("doc_id").join(marked, "doc_id")
    # The chosen ids are few enough to send to every task, so no text is shuffled to find the labelled ones.
    chosen = [F.broadcast(bounded_sample(known.where(F.col("toxic") == k), "doc_id", max_rows // 2)) for k in (0, 1)]
    halves = [texts.join(ids, "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id") for ids in chosen]
    texts = [t for half in halves for t in half["text"]]
    return fit(pa.array(texts, pa.string()), np.repeat([0.0, 1.0], [len(h) for h in halves]))


def score(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, threshold: float = 0.7,
          max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` per row: the probability of toxicity of the whole text.

    Labels are learned from the documents where ``learn_from`` holds, all by default. Null and empty texts
    have no passage and get the score of a neutral one. If all labels agree, every text scores alike.
    """
    model = train(docs if learn_from is None else docs.where(learn_from), labels, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "score"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
