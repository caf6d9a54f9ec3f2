"""Topic jobs over ``game_messages`` and ``activity_messages`` in bounded (replay) form.

A topic delivers byte messages in publish_time order; a redelivery repeats the message exactly and
counts once. Each calendar minute of publish_time is one micro-batch, which fixes the watermark
every row meets. The streaming forms of the same jobs are in ``quarry.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import messages as msg
from quarry.functions.formatting import format_pair, format_timestamp
from quarry.operators import lateness as lt
from quarry.operators import parse as ps
from quarry.operators.running import every_nth
from quarry.plans.game import team_panes
from quarry.session import ensure_utc, fresh_path, materialize
from quarry.sources.catalog import append_to_table, create_table
from quarry.sources.tables import read_table

ARRIVAL = ["batch", "publish_time", "message_id"]


def _messages(spark: SparkSession, root: str, table: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, table).select("message_id", "publish_time", "data")


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every game message, redeliveries included: message_id, valid, text."""
    return msg.decode_messages(_messages(spark, root, "game_messages")).select("message_id", "valid", "text")


MESSAGE_EVENT_COLUMNS = ["message_id", "publish_time", "batch", "user", "team", "score", "event_ms", "event_time"]


def game_message_events(spark: SparkSession, root: str, store: str | None = None):
    """(accepted game events, all distinct message lines) with batch = publish minute.

    With ``store``, the distinct lines and the parsed events are each written once under the
    checkpoint root, so that jobs passing over them several times deduplicate and parse once.
    """
    lines = msg.message_lines(_messages(spark, root, "game_messages"))
    if store is None:
        return ps.parse_game_events(lines), lines
    lines = materialize(lines, f"{store}-lines")
    events = materialize(ps.parse_game_events(lines).select(*MESSAGE_EVENT_COLUMNS), f"{store}-events")
    return events, lines


def _user_branch(events: DataFrame, n: int) -> DataFrame:
    panes = every_nth(events, ["user"], ARRIVAL, n, "score")
    return panes.select(F.lit("user").alias("branch"), F.col("user").alias("key"),
                        F.lit(None).cast("timestamp").alias("window_start"),
                        F.lit(None).cast("timestamp").alias("window_end"),
                        "pane_index", F.col("run_score").cast("bigint").alias("total_score"))


def on_time_window_sums(events: DataFrame, wm: DataFrame, size_ms: int) -> DataFrame:
    """Team sums per window over rows whose micro-batch watermark is before the window end."""
    classified = lt.classify_lateness(events, wm, size_ms, 0, "batch", "event_ms")
    counted = classified.where(F.col("lateness_class") == lt.ON)
    return counted.groupBy("team", "window_start_ms", "window_end_ms").agg(
        F.sum("score").cast("bigint").alias("total_score"))


def leaderboard_topic_job(spark: SparkSession, root: str, window_ms: int = 5_000,
                          user_every: int = 10) -> DataFrame:
    """Team sums per five-second window on time and user totals every ten events, as messages."""
    events, lines = game_message_events(spark, root, store="leaderboard-topic")
    wm = lt.batch_watermarks(lines, events, "batch", "event_ms")
    teams = on_time_window_sums(events, wm, window_ms).select(
        F.lit("team").alias("branch"), F.col("team").alias("key"),
        lt.ms_to_ts("window_start_ms").alias("window_start"), lt.ms_to_ts("window_end_ms").alias("window_end"),
        F.lit(0).cast("bigint").alias("pane_index"), "total_score")
    out = teams.unionByName(_user_branch(events, user_every))
    return out.withColumn("message", format_pair("key", "total_score"))


def leaderboard_tables_job(spark: SparkSession, root: str, name: str | None = None,
                           size_ms: int = 3 * 60_000, lateness_ms: int = 6 * 60_000,
                           user_every: int = 10, location: str | None = None) -> DataFrame:
    """Team panes per three-minute window with lateness, and user totals every ten events.

    Every pane is appended to ``<name>_teams`` (team, total_score, window_start, processing_time)
    or ``<name>_users`` (user, total_score), created with that schema when absent.
    """
    events, lines = game_message_events(spark, root, store="leaderboard-tables")
    wm = lt.batch_watermarks(lines, events, "batch", "event_ms")
    now = format_timestamp(F.current_timestamp())
    teams = team_panes(events, wm, size_ms, lateness_ms, batch="batch", order=ARRIVAL).select(
        F.lit("team").alias("branch"), F.col("team").alias("key"), "window_start", "pane_timing",
        "pane_index", "total_score", format_timestamp("window_start").alias("window_start_text"),
        now.alias("processing_time"))
    users = _user_branch(events, user_every).select(
        "branch", "key", "window_start", F.lit(None).cast("string").alias("pane_timing"), "pane_index",
        "total_score", F.lit(None).cast("string").alias("window_start_text"), now.alias("processing_time"))
    stored = materialize(teams.unionByName(users), "leaderboard-tables")
    base = name or "leaderboard_" + fresh_path(spark, "t").rsplit("-", 1)[-1]
    where = location or fresh_path(spark, "leaderboard-tables")
    create_table(spark, f"{base}_teams", "team STRING, total_score BIGINT, window_start STRING, processing_time STRING",
                 f"{where}/teams")
    create_table(spark, f"{base}_users", "user STRING, total_score BIGINT", f"{where}/users")
    append_to_table(stored.where(F.col("branch") == "team").select(
        F.col("key").alias("team"), "total_score", F.col("window_start_text").alias("window_start"),
        "processing_time"), f"{base}_teams")
    append_to_table(stored.where(F.col("branch") == "user").select(
        F.col("key").alias("user"), "total_score"), f"{base}_users")
    return stored


def activity_message_events(spark: SparkSession, root: str) -> DataFrame:
    lines = msg.message_lines(_messages(spark, root, "activity_messages"))
    return ps.filter_null_activity(ps.parse_activity_events(lines))


def activity_topic_totals_job(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """Running count of each user_activity key after every 100 of its readings, as messages."""
    events = activity_message_events(spark, root).withColumn(
        "user_activity", F.concat(F.col("user"), F.lit("_"), F.col("activity"))).withColumn("one", F.lit(1))
    panes = every_nth(events, ["user_activity"], ARRIVAL, every, "one")
    return panes.select("user_activity", "pane_index", F.col("run_count").alias("activity_count"),
                        format_pair("user_activity", "run_count").alias("message"))
