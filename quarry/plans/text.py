"""Text jobs over the ``text_lines`` table: tokenizing, word counts, prefix roll-ups, line files.

The word-count jobs read every line, count tokens with one partially aggregated ``groupBy`` and
write ``word: count`` lines; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import tokens as tk
from quarry.functions.formatting import format_pair
from quarry.operators import aggregates as agg
from quarry.session import fresh_path, materialize
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines, sink_text


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def tokenize_ascii(spark: SparkSession, root: str) -> DataFrame:
    """One row per ASCII-letter token: line_id, position, token."""
    return tk.tokenize_ascii(_lines(spark, root).select("line_id", "value"))


def tokenize_unicode(spark: SparkSession, root: str) -> DataFrame:
    """One row per Unicode word token: line_id, position, token."""
    return tk.tokenize_unicode(_lines(spark, root).select("line_id", "value"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every Unicode word token, case-sensitive."""
    return agg.word_count(_lines(spark, root), tk.UNICODE_WORD)


def filter_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Counted words starting with a or b, ignoring case."""
    return agg.filter_prefix(word_count(spark, root))


def prefix_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the counts of words starting with a and with b."""
    return agg.prefix_totals(word_count(spark, root))


def _count_job(spark: SparkSession, root: str, pattern: str, name: str, output: str | None) -> DataFrame:
    counts = agg.word_count(_lines(spark, root), pattern)
    stored = materialize(counts.select("word", "count", format_pair("word", "count").alias("line")), name)
    sink_text(stored.select("line"), output or fresh_path(spark, f"{name}-out"))
    return stored


def word_count_minimal_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """ASCII word counts written as ``word: count`` lines."""
    return _count_job(spark, root, tk.ASCII_WORD, "word-count-minimal", output)


def word_count_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Unicode word counts written as ``word: count`` lines."""
    return _count_job(spark, root, tk.UNICODE_WORD, "word-count", output)


def word_prefix_totals_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Word counts and the a/b prefix totals, written as two text outputs.

    The counts are materialized once and feed both outputs, as one collection feeding two branches.
    """
    out = output or fresh_path(spark, "word-prefix-totals-out")
    counts = word_count_job(spark, root, output=f"{out}/words")
    totals = agg.prefix_totals(counts).select(F.col("label").alias("key"), "total",
                                               format_pair("label", "total").alias("line"))
    stored = materialize(totals, "word-prefix-totals")
    sink_text(stored.select("line"), f"{out}/totals")
    return stored


def sink_text_lines(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every line as ``.txt`` shards under a fresh prefix and read the shards back."""
    path = output or fresh_path(spark, "text-shards")
    sink_text(_lines(spark, root).select("value"), path, ".txt")
    return read_lines(spark, path)


def file_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return agg.distinctive_words(_lines(spark, root), "file_name", tk.UNICODE_WORD)
