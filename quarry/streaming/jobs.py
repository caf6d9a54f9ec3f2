"""Streaming jobs: landed files and topics in, panes out to text files, topics and tables.

Each job is one Structured Streaming query with its own checkpoint, run with an available-now
trigger (process what has landed, then stop) or a processing-time trigger for a long-running
service. Restarting a job with the same checkpoint resumes after the last committed micro-batch:
no input file is read twice or skipped, and no output row is lost or written twice.

Topics carry redelivered messages. ``distinct_messages_job`` removes them once, as its own query
that compares with all messages copied before; the leaderboard branches then read its output, so each of them carries
a single event-time watermark, the one its windows are defined by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import format_pair
from quarry.operators import parse as ps
from quarry.sources.text import relative_name
from quarry.streaming import leaderboard, sinks, sources
from quarry.streaming.log import ResultLog

LINE_ORDER = ["batch_id", "line_id"]


def ingest_text_files(spark: SparkSession, folder: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every file landed under ``folder`` since the last run into Parquet under ``output``.

    Returns everything ingested so far: file_name (relative to ``folder``) and value, one row
    per line. The checkpoint lists the files already read.
    """
    lines = sources.stream_text_files(spark, folder, max_files_per_trigger)
    rows = lines.select(relative_name("file_path", folder).alias("file_name"), "value")
    sinks.run_to_end(sinks.sink_stream_files(rows, output, checkpoint))
    return spark.read.parquet(output)


def distinct_messages_job(spark: SparkSession, topic: sources.Topic, output: str, checkpoint_root: str,
                          subscription: str | None = None) -> DataFrame:
    """Copy the topic's messages since the subscription's position to ``output``, each id once.

    The subscription (or, without one, the topic's own reader) names the checkpoint, so a run
    resumes where the last run with the same subscription stopped. Returns all messages copied
    so far: message_id, publish_time, data.
    """
    position = sources.subscription_position(checkpoint_root, topic, subscription)
    sinks.run_to_end(sinks.copy_once(sources.stream_topic(spark, topic), output, position))
    return spark.read.parquet(output)


def game_events_from_lines(lines: DataFrame) -> DataFrame:
    """Accepted game events of a stream of landed line records (batch_id, line_id, value)."""
    return ps.parse_game_events(lines.select(*LINE_ORDER, "value")).select(*LINE_ORDER, *ps.GAME_COLUMNS)


def team_window_sums(events: DataFrame, size: str, slide: str | None = None,
                     delay: str = "0 seconds") -> DataFrame:
    """Team score per event-time window, emitted once when the watermark passes the window end.

    Rows whose window has already closed when they arrive are dropped.
    """
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (events.withWatermark("event_time", delay)
            .groupBy(w.alias("window"), "team")
            .agg(F.sum("score").cast("bigint").alias("total_score"))
            .select("team", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "total_score"))


def _new_user_panes(lines: DataFrame, checkpoint: str, every: int, order: Sequence[str]) -> DataFrame:
    """Each user's total after every ``every`` of their events, as a stream of the panes not yet published.

    Totals are kept under ``checkpoint``. A user with a large share of the rows is spread over many tasks.
    """
    board = ResultLog(lines.sparkSession, f"{checkpoint}/totals")
    leaderboard.user_totals(lines, board, f"{checkpoint}/lines", every, order)
    return board.stream_results()


def user_panes_to_text(spark: SparkSession, lines_folder: str, output: str, checkpoint: str,
                       every: int = 10) -> DataFrame:
    """Write 'user: total' for every user pane of the landed game lines; return all lines so far."""
    panes = _new_user_panes(leaderboard.landed_lines(spark, lines_folder), checkpoint, every, leaderboard.FILE_ORDER)
    lines = panes.select(format_pair("user", "total_score").alias("line"))
    sinks.run_to_end(sinks.sink_stream_text(lines, output, f"{checkpoint}/output"))
    return spark.read.text(output).select(F.col("value").alias("line"))


USER_TABLE_COLUMNS = "user STRING, total_score BIGINT"
TEAM_TABLE_COLUMNS = "team STRING, total_score BIGINT, window_start STRING, processing_time STRING"


def user_panes_to_table(spark: SparkSession, messages_folder: str, table: str, location: str,
                        checkpoint: str, every: int = 10) -> DataFrame:
    """Append every user pane of the distinct messages to ``table``; return the table."""
    panes = _new_user_panes(leaderboard.copied_messages(spark, messages_folder), checkpoint, every,
                            leaderboard.MESSAGE_ORDER).select("user", "total_score")
    sinks.run_to_end(sinks.sink_stream_table(panes, table, USER_TABLE_COLUMNS, location, f"{checkpoint}/output"))
    return spark.table(table)


def leaderboard_stream(spark: SparkSession, lines_folder: str, out_root: str, checkpoint_root: str,
                       team_size: str = "30 seconds", user_every: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Two queries over the landed game lines: team sums per window and user panes, each to text.

    Each branch has its own checkpoint, so one can be restarted or fall behind without the other.
    Returns the lines written by each branch so far.
    """
    events = game_events_from_lines(leaderboard.landed_lines(spark, lines_folder))
    teams = team_window_sums(events, team_size).select(format_pair("team", "total_score").alias("line"))
    sinks.run_to_end(sinks.sink_stream_text(teams, f"{out_root}/teams", f"{checkpoint_root}/teams"))
    users = user_panes_to_text(spark, lines_folder, f"{out_root}/users", f"{checkpoint_root}/users", user_every)
    return spark.read.text(f"{out_root}/teams").select(F.col("value").alias("line")), users
