"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained online with follow-the-regularised-leader and an elastic-net penalty, which leaves
weights of uninformative n-grams at zero, and calibrated by a temperature on held-back documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.chars import Characters
from quarry.llm.sample import sample_per_value
from quarry.llm.words import slices

SIZES, BITS = (1, 2, 3), 16
UNKNOWN = "und"
TRAINING_ROWS = 4_000
#: Term frequencies are shares of a text; this brings them to the size of usual inputs.
SCALE = 20.0


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=-1, keepdims=True))
    return z / z.sum(axis=-1, keepdims=True)


def _term_shares(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct n-grams with their share of all its n-grams."""
    for batch in slices([pa.RecordBatch.from_arrays([column], ["text"])], "text", 1 << 19):
        chars = Characters(batch["text"])
        grams = [chars.ngrams(n, BITS) for n in SIZES]
        for a, b in zip(chars.first, chars.first[1:]):
            index, times = np.unique(np.concatenate([g[a:b - n + 1] for g, n in zip(grams, SIZES)]), return_counts=True)
            yield index.astype(np.int32), (times / max(times.sum(), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    """``weights``: a row per n-gram hash (inverse document frequency included), a column per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language's index, its probability, and the number of letters, per text."""
        chars = Characters(column)
        total = np.zeros((len(chars.first) - 1, len(self.languages)))
        count = np.zeros(len(total))
        for size in SIZES:
            grams = chars.ngrams(size, BITS)
            ends = np.maximum(chars.first[1:] - size + 1, chars.first[:-1])
            for k in range(len(self.languages)):
                sums = np.append(0, np.cumsum(self.weights[grams, k], dtype=np.float64))
                total[:, k] += sums[np.minimum(ends, len(grams))] - sums[np.minimum(chars.first[:-1], len(grams))]
            count += ends - chars.first[:-1]
        p = _softmax((self.bias + total / np.maximum(count, 1)[:, None]) / self.temperature)
        return p.argmax(axis=1), p.max(axis=1), chars.letters


def fit(texts: pa.Array, languages: list[str], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train on the given texts; a tenth of them, but no language's first, sets the temperature only."""
    names = sorted(set(languages)) or [UNKNOWN]
    y = np.array([names.index(x) for x in languages], int)
    rows = list(_term_shares(texts))
    held = np.arange(len(rows)) % 10 == 9
    held[np.unique(y, return_index=True)[1]] = False
    seen = np.zeros(1 << BITS)
    for index, _ in rows:
        seen[index] += 1
    idf = SCALE * np.log((1 + len(rows)) / (1 + seen))
    z, n = np.zeros((1 + (1 << BITS), len(names))), np.zeros((1 + (1 << BITS), len(names)))
    bias = np.array([1 << BITS])

    def leader(at: np.ndarray) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~held)):
            index, share = rows[i]
            at, x = np.append(index, bias), np.append(share * idf[index], 1.0)
            w = leader(at)
            p = _softmax(x @ w)
            p[y[i]] -= 1
            grad = x[:, None] * p
            sigma = (np.sqrt(n[at] + grad**2) - np.sqrt(n[at])) / alpha
            z[at] += grad - sigma * w
            n[at] += grad**2
    weights = leader(np.arange(1 + (1 << BITS)))
    model = LanguageModel(names, (weights[:-1] * idf[:, None]).astype(np.float32), weights[-1], 1.0)
    if held.any():
        logits = np.array([share @ model.weights[index] + model.bias for (index, share), h in zip(rows, held) if h])
        loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(logits)), y[held]], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    return model


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``max_rows`` texts that have a ``lang``, shared out so that every language is among them."""
    rows = sample_per_value(docs.select("text", "lang").dropna(), "text", "lang", max_rows).toPandas().sort_values(["text", "lang"])
    return fit(pa.array(rows["text"], pa.string()), rows["lang"].tolist())


def identify(docs: DataFrame, learn_from: Column | None = None, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (the probability of that language) for each whole text.

    Languages are learned from the rows where ``learn_from`` holds, all by default. A text without a letter,
    or null, is ``und`` with score 0; so is every text if no row has a language. Columns of ``docs`` with
    these two names are replaced.
    """
    return _apply(train(docs if learn_from is None else docs.where(learn_from), max_rows), docs)


def _apply(model: LanguageModel, docs: DataFrame) -> DataFrame:
    docs = docs.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            best, score, letters = model.scores(batch["text"])
            known = (letters > 0) & (model.languages != [UNKNOWN])
            names = pa.array(model.languages).take(pa.array(best))
            yield (batch.append_column("lang_pred", pa.array([n if k else UNKNOWN for n, k in zip(names.to_pylist(), known)], pa.string()))
                   .append_column("lang_score", pa.array(np.where(known, score, 0.0))))

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("lang_pred", "string").add("lang_score", "double"))


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose language cannot be told: no letters, or a best score under ``min_score``.

    If no row has a language to learn from, only the rows without letters go.
    """
    model = train(docs)
    if model.languages == [UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _apply(model, docs).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= min_score)).select(docs.columns)
