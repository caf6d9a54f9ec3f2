"""Topic messages: UTF-8 decoding, redelivery removal and arrival micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000


def decode_utf8(data: Column | str) -> Column:
    """Text of UTF-8 bytes, or null when they are not valid UTF-8 (overlong, surrogates, ...)."""
    b = F.col(data) if isinstance(data, str) else data
    text = b.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def encode_utf8(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.encode(t, "UTF-8")


def decode_messages(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``valid`` and ``text`` (null when invalid); the text keeps any trailing newline."""
    return df.withColumn("text", decode_utf8(data)).withColumn("valid", F.col("text").isNotNull())


def strip_newline(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r"\n$", "")


def minute_batch(ts: Column | str) -> Column:
    """Calendar-minute index of a timestamp: the micro-batch of a message published then."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(MINUTE_MICROS)).cast("bigint")


def distinct_messages(df: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per message id: a redelivery repeats id, time and bytes exactly."""
    return df.dropDuplicates([key])


def message_lines(df: DataFrame) -> DataFrame:
    """Distinct messages as lines: message_id, publish_time, batch (minute), value (null if invalid)."""
    msgs = decode_messages(distinct_messages(df))
    return msgs.select("message_id", "publish_time", minute_batch("publish_time").alias("batch"),
                       strip_newline("text").alias("value"))
