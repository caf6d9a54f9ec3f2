"""Line-oriented files: read folders or globs as one row per line, write one line per row.

Reading keeps lines exactly (leading spaces, tabs, empty lines, any Unicode) and records the file
each line came from. Writing produces Spark's usual shards under a folder that plays the role of
the output prefix; the suffix picks the writer (``.txt`` text, ``.csv`` CSV without quoting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line of every file under ``path`` (a folder or a glob): file_path, value."""
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path).select(F.col("_metadata.file_path").alias("file_path"), "value")


def relative_name(file_path: Column | str, root: str) -> Column:
    """The part of a file URI after ``root`` (itself given as a path or a URI)."""
    fp = F.col(file_path) if isinstance(file_path, str) else file_path
    stripped = root.rstrip("/")
    for prefix in ("file://", "file:"):
        if stripped.startswith(prefix):
            stripped = stripped[len(prefix):]
            break
    # The scan reports local files as file:/abs/path or file:///abs/path.
    norm = F.regexp_replace(fp, r"^file:(//)?", "")
    return F.when(norm.startswith(stripped + "/"), F.substring(norm, len(stripped) + 2, 1 << 30))


def sink_text(df: DataFrame, path: str, suffix: str = ".txt", column: str | None = None,
              mode: str = "errorifexists") -> None:
    """Write one line per row of a single string column into shards under ``path``."""
    col = column or df.columns[0]
    lines = df.select(F.col(col).cast("string").alias("value"))
    if suffix in (".txt", ""):
        lines.write.mode(mode).option("lineSep", "\n").text(path)
    elif suffix == ".csv":
        (lines.write.mode(mode)
         .option("quote", "").option("escapeQuotes", "false").option("quoteAll", "false")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("emptyValue", "").option("nullValue", "").option("lineSep", "\n")
         .csv(path))
    else:
        raise ValueError(f"unsupported suffix {suffix!r}; use .txt or .csv")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back shards written by ``sink_text`` (either suffix) as one ``value`` row per line."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
