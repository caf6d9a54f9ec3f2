"""Leaderboard branches over a running stream of game lines, equal to their batch forms.

The input's own micro-batches (landing slots of files, publish minutes of messages) set the watermark, as in
``quarry.operators.lateness``. One Spark micro-batch may hold many of them, but each must arrive whole. Each
window's and each user's current total is kept in the table of a ``ResultLog``, to which a Spark micro-batch
writes only what it changed. Rows are counted by prefix scans, so a team or user with a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import format_pair
from quarry.functions.messages import decode_utf8, encode_utf8, minute_batch, strip_newline
from quarry.operators import lateness as lt
from quarry.operators import parse as ps
from quarry.operators.running import go_on_counting
from quarry.session import materialize
from quarry.streaming.log import ResultLog, Step, run_logged
from quarry.streaming.sinks import run_to_end, sink_stream_files
from quarry.streaming.sources import MESSAGE_SCHEMA

log = logging.getLogger(__name__)

FILE_ORDER = ("batch_id", "line_id")
MESSAGE_ORDER = ("batch", "publish_time", "message_id")
TEAM = ["team"]


@dataclass(frozen=True)
class Windows:
    """Size and allowed lateness of the windows, and how many rows fire a pane before and after their end."""

    size_ms: int = 5 * 60_000
    lateness_ms: int = 10 * 60_000
    early_every: int = 10
    late_every: int = 20


def _parsed(batch: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame, dict]:
    """Lines parsed, unless ``parse_once`` did, and stored: (all, accepted, rejected, counts and greatest values)."""
    rejected = F.col("reject_reason").isNotNull()
    lines = batch if "reject_reason" in batch.columns else ps.check_game_lines(batch)
    checked = materialize(lines.select(
        *order, "user", "team", "score", "event_ms", "reject_reason", F.when(rejected, F.col("value")).alias("value")),
        "stream-lines")
    marks = checked.agg(
        F.max(order[0]).cast("bigint").alias("last_batch"),
        F.max(F.when(~rejected & lt.datable("event_ms"), F.col("event_ms"))).alias("seen_ms"),
        F.count(F.lit(1)).alias("n_lines"), F.count_if(rejected).alias("n_rejected"),
        F.count_if(~rejected & ~lt.datable("event_ms")).alias("n_undated")).first().asDict()
    log.info("%s lines, %s rejected, %s with a time that no timestamp holds", marks["n_lines"], marks["n_rejected"], marks["n_undated"])
    return checked, checked.where(~rejected), checked.where(rejected).select(*order, "value", "reject_reason"), marks


def _message(key: str) -> Column:
    """The bytes published for a total: 'key: total' in UTF-8."""
    return encode_utf8(format_pair(key, "total_score"))


def _still_open(state: DataFrame | None, last: Row | None, windows: Windows) -> DataFrame | None:
    """Windows that the watermark after ``last`` has not passed for good."""
    if state is None or last.reached_ms is None:
        return state
    return state.where(F.col("window_end_ms") > F.lit(last.reached_ms - windows.lateness_ms))


def _team_step(batch: DataFrame, last: Row | None, carried: DataFrame | None, order: Sequence[str],
               windows: Windows, kind: str) -> Step:
    checked, events, rejected, marks = _parsed(batch, order)
    carried = _still_open(carried, last, windows)
    seen, reached = (last.seen_ms, last.reached_ms) if last else (None, None)
    wm = lt.batch_watermarks(checked, events, order[0], before_ms=seen, ended=False)
    classified = lt.classify_lateness(events, wm, windows.size_ms, windows.lateness_ms, order[0])
    counts = materialize(lt.window_counts(classified, TEAM, carried=carried), "open-windows")
    if kind == "totals":
        results = None
    else:
        results = lt.watermark_panes(counts, wm, TEAM, windows.lateness_ms, windows.early_every, windows.late_every,
                                     reached)
        if kind == "messages":
            results = results.withColumn("data", _message("team"))
        else:
            results = results.unionByName(lt.count_panes(
                classified, TEAM, order, order[0], early_every=windows.early_every, late_every=windows.late_every,
                carried=carried))
    marks["seen_ms"] = max((t for t in (seen, marks["seen_ms"]) if t is not None), default=None)
    marks["reached_ms"] = wm.agg(F.max("wm_ms")).first()[0]
    return Step(results, counts.where("changed").drop("changed"), [*TEAM, "window_start_ms", "window_end_ms"], marks, rejected)


def _run_teams(lines: DataFrame, board: ResultLog, checkpoint: str, order: Sequence[str], windows: Windows,
               kind: str) -> None:
    run_logged(lines, board, checkpoint,
               lambda batch, last, carried: _team_step(batch, last, carried, order, windows, kind))


def closing_panes(board: ResultLog, windows: Windows) -> DataFrame:
    """Panes of the windows still open, as they fire if no more input comes; nothing is written."""
    last = board.last()
    end = board.spark.createDataFrame([(last.last_batch + 1, lt.LONG_MAX)], "batch BIGINT, wm_ms BIGINT")
    return lt.watermark_panes(_still_open(board.state(last), last, windows), end, TEAM, windows.lateness_ms, windows.early_every,
                              windows.late_every, last.reached_ms)


def _with_times(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", lt.ms_to_ts("window_start_ms"))
            .withColumn("window_end", lt.ms_to_ts("window_end_ms")))


def team_panes(lines: DataFrame, board: ResultLog, checkpoint: str, windows: Windows = Windows(),
               order: Sequence[str] = FILE_ORDER, ended: bool = False) -> DataFrame:
    """Early, on-time and late panes of each team and window, each emitted in its own micro-batch.

    Returns all panes so far; with ``ended``, also those due once the input has ended.
    """
    _run_teams(lines, board, checkpoint, order, windows, "panes")
    panes = board.results().drop("epoch")
    if ended:
        panes = panes.unionByName(closing_panes(board, windows))
    return _with_times(panes).select("team", "window_start", "window_end", "pane_index", "pane_timing", "total_score",
                                     F.col("emitted_batch").cast("int").alias("emitted_batch"))


def team_messages(lines: DataFrame, board: ResultLog, checkpoint: str, size_ms: int = 5_000,
                  order: Sequence[str] = MESSAGE_ORDER, ended: bool = False) -> DataFrame:
    """One message 'team: total' per team and window, published when the watermark closes the window.

    Rows behind the watermark are dropped. Returns the topic so far: data (UTF-8) and the
    team, window_start, window_end and total_score that it was made from.
    """
    windows = Windows(size_ms, 0)
    _run_teams(lines, board, checkpoint, order, windows, "messages")
    sums = board.results().drop("epoch")
    if ended:
        sums = sums.unionByName(closing_panes(board, windows).withColumn("data", _message("team")))
    return _with_times(sums).select("team", "window_start", "window_end", "total_score", "data")


def team_totals(lines: DataFrame, board: ResultLog, checkpoint: str, windows: Windows = Windows(),
                order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep each team's total per window up to date while late rows arrive; returns ``published_totals``."""
    _run_teams(lines, board, checkpoint, order, windows, "totals")
    return published_totals(board)


def published_totals(board: ResultLog) -> DataFrame:
    """The current total of each team and window, corrections included."""
    group = ["team", "window_start_ms", "window_end_ms"]
    both = board.state(board.last()).select(*group, "total_score").unionByName(_corrections(board))
    return _with_times(both.groupBy(*group).agg(F.sum("total_score").alias("total_score")))


CORRECTION_SCHEMA = "team STRING, window_start_ms BIGINT, window_end_ms BIGINT, total_score BIGINT"


def _corrections(board: ResultLog) -> DataFrame:
    """Amounts added to published totals by earlier corrections."""
    folder = f"{board.path}/corrections"
    board.spark.createDataFrame([], CORRECTION_SCHEMA).write.mode("ignore").parquet(folder)
    return board.spark.read.schema(CORRECTION_SCHEMA).parquet(folder)


def correct_totals(events: DataFrame, board: ResultLog, windows: Windows = Windows()) -> DataFrame:
    """Bring the published team totals to those of all ``events``, however late, and return what was wrong.

    One row per team and window that was missing (``published_total`` null) or differed. Differences are
    added to what the stream has published, so a second run finds nothing and the stream can go on.
    """
    start = F.col("event_ms") - F.pmod("event_ms", F.lit(windows.size_ms))
    correct = events.where(lt.datable("event_ms")).groupBy("team", start.alias("window_start_ms")).agg(F.sum("score").alias("correct_total"))
    published = published_totals(board).select("team", "window_start_ms", F.col("total_score").alias("published_total"))
    difference = F.col("correct_total") - F.coalesce("published_total", F.lit(0))
    wrong = materialize(
        correct.join(published, ["team", "window_start_ms"], "left").withColumn("difference", difference)
        .where(F.col("published_total").isNull() | (F.col("difference") != 0)), "corrections")
    wrong.select("team", "window_start_ms", (F.col("window_start_ms") + F.lit(windows.size_ms)).alias("window_end_ms"),
                 F.col("difference").alias("total_score")).write.mode("append").parquet(f"{board.path}/corrections")
    return wrong.select("team", lt.ms_to_ts("window_start_ms").alias("window_start"), "published_total",
                        "correct_total", "difference")


def user_totals(lines: DataFrame, board: ResultLog, checkpoint: str, every: int = 10,
                order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Each user's all-time total after every ``every`` of their events, published as 'user: total'.

    Returns all panes so far: user, pane_index, total_score, data (the message in UTF-8).
    A Spark micro-batch writes the totals of the users that it holds events of.
    """

    def step(batch: DataFrame, last: Row | None, carried: DataFrame | None) -> Step:
        _, events, rejected, marks = _parsed(batch, order)
        panes, totals = go_on_counting(events, "user", order, every, "score", carried)
        results = panes.select("user", "pane_index", F.col("run_score").cast("bigint").alias("total_score")).withColumn(
            "data", _message("user"))
        return Step(results, totals, ["user"], marks, rejected)

    run_logged(lines, board, checkpoint, step)
    return board.results().drop("epoch")


def both_branches(teams: DataFrame, users: DataFrame) -> DataFrame:
    """Team totals per window and user panes in one table."""
    none = F.lit(None).cast("timestamp")
    return teams.select(
        F.lit("team").alias("branch"), F.col("team").alias("key"), "window_start", "window_end",
        F.lit(0).cast("bigint").alias("pane_index"), "total_score",
    ).unionByName(users.select(
        F.lit("user").alias("branch"), F.col("user").alias("key"), none.alias("window_start"),
        none.alias("window_end"), "pane_index", "total_score"))


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of line records landing as Parquet under ``folder``."""
    return spark.readStream.schema("batch_id INT, file_name STRING, line_id BIGINT, value STRING").parquet(folder)


def parse_once(lines: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Parse the lines landed since the last run into ``folder``; returns the stream that several branches read."""
    checked = ps.check_game_lines(lines).drop("event_time")
    run_to_end(sink_stream_files(checked, folder, checkpoint))
    return lines.sparkSession.readStream.schema(checked.schema).parquet(folder)


def copied_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of distinct messages copied to ``folder``, as lines; a publish minute is a micro-batch."""
    messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)
    return messages.select("message_id", "publish_time", minute_batch("publish_time").alias("batch"),
                           strip_newline(decode_utf8("data")).alias("value"))
