"""Word tokenizers as regular expressions evaluated in the JVM, one row per token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximal runs of ASCII letters and the apostrophe.
ASCII_WORD = r"[A-Za-z']+"
# Maximal runs of Unicode letters (Lu, Ll, Lt, Lm, Lo), numbers (Nd, Nl, No), underscore and apostrophe.
UNICODE_WORD = r"[\p{L}\p{N}_']+"


def token_array(text: Column | str, pattern: str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def tokenize(df: DataFrame, pattern: str, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, position (0-based in the line), token."""
    return df.select(*keep, F.posexplode(token_array(text, pattern)).alias("position", "token"))


def tokenize_ascii(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return tokenize(df, ASCII_WORD, text, keep)


def tokenize_unicode(df: DataFrame, text: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return tokenize(df, UNICODE_WORD, text, keep)
