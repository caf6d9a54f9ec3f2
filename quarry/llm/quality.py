"""Document quality: plain rules on counts, then boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import boosting
from quarry.llm.sample import bounded_sample
from quarry.llm.words import BYTE_CODES, Words, _BYTE_POWERS, mix, slices
from quarry.session import materialize

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_digits", "n_distinct"]
#: Shares that the trees read, each with the direction in which it may move the score.
FEATURES = {"symbols per word": -1, "repeated words": -1, "repeated lines": -1, "capitals": -1, "marks per word": -1,
            "digits": 0, "distinct words": 0, "word length": 0, "log words": 0}
TRAINING_ROWS = 50_000


def _in_bytes(*ranges: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(b"".join(ranges))] = True
    return table


_SYMBOL, _UPPER = _in_bytes(SYMBOLS), _in_bytes(bytes(range(65, 91)))
_MARK, _DIGIT = _in_bytes(b"!?.,;:"), _in_bytes(b"0123456789")


def _distinct(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One value per hash and text."""
    with np.errstate(over="ignore"):
        return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text, by the names in ``COUNTS``."""
    words = Words(column)
    texts, data = len(words.counts), words.data
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[words.offsets])
    inside = np.zeros(len(data) + 1, np.int32)
    inside[words.start] += 1
    np.add.at(inside, words.end, -1)
    inside = np.cumsum(inside[:-1]) > 0
    hashes, text = words.hashes(), words.text_of()

    triples, at = words.windows(hashes, 3)
    values, back, times = np.unique(_distinct(triples, text[at]), return_inverse=True, return_counts=True)
    cover = np.zeros(len(words) + 3, bool)
    for shift in range(3):
        cover[at[times[back] > 1] + shift] = True

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_text = np.searchsorted(words.offsets[1:], line_start, "right")
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, line_start)]
    line_end = np.minimum(next_break, words.offsets[1:][line_text])
    worded = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    a, b, owner = line_start[worded], line_end[worded], line_text[worded]
    with np.errstate(over="ignore"):
        up, down = _BYTE_POWERS.upto(len(data) + 1)
        total = np.append(np.uint64(0), np.cumsum(BYTE_CODES[data] * up[:-1], dtype=np.uint64))
        lines = _distinct(mix((total[b] - total[a]) * down[a]), owner)
    _, first = np.unique(lines, return_index=True)
    _, first_word = np.unique(_distinct(hashes, text), return_index=True)
    n_lines = np.bincount(owner, minlength=texts)
    return {
        "n_words": words.counts, "word_chars": per_text(inside & ((data & 0xC0) != 0x80)), "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": n_lines - np.bincount(owner[first], minlength=texts),
        "n_repeat_words": np.bincount(text[cover[:len(words)]], minlength=texts), "n_lines": n_lines,
        "n_upper": per_text(_UPPER[data]), "n_marks": per_text(_MARK[data]), "n_digits": per_text(_DIGIT[data]),
        "n_distinct": np.bincount(text[first_word], minlength=texts),
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The columns of ``FEATURES`` for scoring and training."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    return np.column_stack([c["n_symbols"] / words, c["n_repeat_words"] / words, c["n_dup_lines"] / lines, c["n_upper"] / chars,
                            c["n_marks"] / words, c["n_digits"] / chars, c["n_distinct"] / words, c["word_chars"] / words, np.log1p(c["n_words"])])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text; a null text has none of anything."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found = statistics(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def train(counted: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> boosting.Forest:
    """Fit the trees on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label are left out; without both classes, the trees favour what there is.
    """
    marked = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).dropna()
    rows = bounded_sample(counted.join(marked, "doc_id"), "doc_id", max_rows).toPandas().sort_values("doc_id")
    return boosting.fit(features({c: rows[c].to_numpy() for c in COUNTS}), rows["quality"].to_numpy(float), list(FEATURES.values()))


def judge(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeated_percent: int = 50, threshold: float = 0.5) -> DataFrame:
    """Counts and verdict per row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them repeated.
    ``quality``: the trees' probability of a good document. ``kept``: not failed, and at or over ``threshold``.
    Null and empty texts fail. Repeated rows are judged alike.
    """
    counted = materialize(document_statistics(docs), "statistics")
    forest = train(counted, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = forest.probability(features({c: batch[c].to_numpy() for c in COUNTS}))
            yield batch.append_column("quality", pa.array(score))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    scored = counted.mapInArrow(run, f"{', '.join(f'{n} {t}' for n, t in counted.dtypes)}, quality double")
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= threshold))
