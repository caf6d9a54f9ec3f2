"""Parsers for game lines (CSV) and activity readings (JSON), with their rejects.

Both parsers keep every input row and add a ``reject_reason`` column, null for accepted rows, so
one pass gives the accepted rows, the rejected rows and the per-reason counts. Everything is a
column expression: the parse runs inside whole-stage code generation, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.csv import csv_fields

# An integer field: optional sign and ASCII digits, with surrounding spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"

GAME_COLUMNS = ["user", "team", "score", "event_ms", "event_time"]

# Largest epoch-millisecond magnitude that still fits a microsecond timestamp.
_MAX_EPOCH_MS = 9_223_372_036_854_775


def integer_or_null(text: Column) -> Column:
    """The 64-bit integer written in ``text``, or null when it is not one."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    return F.when(ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ms))


def check_game_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add user, team, score, event_ms, event_time and reject_reason to every row.

    A line is accepted when it splits as CSV (comma, double quotes, doubled quote inside quotes)
    into at least four fields and fields 3 and 4 are integers. Reasons, first that applies:
    ``encoding`` (no text, as for bytes that are not UTF-8), ``empty``, ``fields`` (fewer than
    four), ``score``, ``time``. Fields beyond four are ignored; user and team are kept exactly
    as written after unquoting, empty ones included.
    """
    parsed = df.withColumn("_f", csv_fields(F.col(value)))
    score = integer_or_null(F.get(F.col("_f"), 2))
    event_ms = integer_or_null(F.get(F.col("_f"), 3))
    reason = (F.when(F.col(value).isNull(), F.lit("encoding"))
              .when(F.col(value) == "", F.lit("empty"))
              .when(F.size(F.col("_f")) < 4, F.lit("fields"))
              .when(score.isNull(), F.lit("score"))
              .when(event_ms.isNull(), F.lit("time")))
    return (parsed
            .withColumn("user", F.coalesce(F.get(F.col("_f"), 0), F.lit("")))
            .withColumn("team", F.coalesce(F.get(F.col("_f"), 1), F.lit("")))
            .withColumn("score", score)
            .withColumn("event_ms", event_ms)
            .withColumn("event_time", epoch_ms_to_timestamp(F.col("event_ms")))
            .withColumn("reject_reason", reason)
            .drop("_f"))


def parse_game_events(df: DataFrame, value: str = "value") -> DataFrame:
    """Accepted game lines: the input columns plus user, team, score, event_ms, event_time."""
    return check_game_lines(df, value).where(F.col("reject_reason").isNull()).drop("reject_reason")


def game_rejects(df: DataFrame, value: str = "value") -> DataFrame:
    """Rejected game lines with their reason; the parsed columns are dropped."""
    checked = check_game_lines(df, value)
    return checked.where(F.col("reject_reason").isNotNull()).drop(*GAME_COLUMNS)


ACTIVITY_KEYS = ["Device", "User", "Model", "gt", "Creation_Time"]
ACTIVITY_SCHEMA = "Device string, User string, Model string, gt string, Creation_Time string"
ACTIVITY_COLUMNS = ["device", "user", "model", "activity", "creation_ns", "eventtime"]


def check_activity_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add device, user, model, activity, creation_ns, eventtime and reject_reason to every row.

    A line is accepted when it is a JSON object holding the keys Device, User, Model, gt and
    Creation_Time (exact case) and Creation_Time is a JSON integer or a string holding one.
    Malformed JSON is a reject, never a failure. A JSON null value gives null; the string
    ``"null"`` stays text. Reasons: ``json`` (not a JSON object), ``key`` (a key is missing),
    ``time`` (Creation_Time is not an integer).
    """
    keys = F.json_object_keys(F.col(value))
    has_all = F.forall(F.array(*[F.lit(k) for k in ACTIVITY_KEYS]), lambda k: F.array_contains(keys, k))
    parsed = df.withColumn("_keys", keys).withColumn("_json", F.from_json(F.col(value), ACTIVITY_SCHEMA))
    creation_ns = integer_or_null(F.col("_json.Creation_Time"))
    reason = (F.when(F.col("_keys").isNull(), F.lit("json"))
              .when(~has_all, F.lit("key"))
              .when(creation_ns.isNull(), F.lit("time")))
    return (parsed
            .withColumn("device", F.col("_json.Device"))
            .withColumn("user", F.col("_json.User"))
            .withColumn("model", F.col("_json.Model"))
            .withColumn("activity", F.col("_json.gt"))
            .withColumn("creation_ns", creation_ns)
            .withColumn("eventtime", F.timestamp_micros(F.expr("creation_ns div 1000")))
            .withColumn("reject_reason", reason)
            .drop("_keys", "_json"))


def parse_activity_events(df: DataFrame, value: str = "value") -> DataFrame:
    """Accepted activity lines: the input columns plus the six parsed columns."""
    return (check_activity_lines(df, value)
            .where(F.col("reject_reason").isNull()).drop("reject_reason"))


def activity_rejects(df: DataFrame, value: str = "value") -> DataFrame:
    checked = check_activity_lines(df, value)
    return checked.where(F.col("reject_reason").isNotNull()).drop(*ACTIVITY_COLUMNS)


def filter_null_activity(df: DataFrame, activity: str = "activity") -> DataFrame:
    """Drop readings without a label: a JSON null or exactly the text ``null``."""
    return df.where(F.col(activity).isNotNull() & (F.col(activity) != F.lit("null")))


def parse_counts(checked: DataFrame, source: str) -> DataFrame:
    """One row: source, n_lines, n_accepted, n_rejected, from a checked DataFrame."""
    return checked.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("n_accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"),
    ).select(F.lit(source).alias("source"), "n_lines", "n_accepted", "n_rejected")
