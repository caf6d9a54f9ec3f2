"""Leaderboards with two branches, team panes and user totals, published as text files or appended to tables.

A board keeps everything under one folder: the parsed lines, each branch's results and the reading positions.
Lines are parsed once for both branches. Publishing reads a branch's finished results through a sink with a
checkpoint of its own, so a board that stops anywhere goes on without a lost or repeated pane. Panes that fire
only because the input has ended are returned when asked for, but not published, since more input may still come.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.formatting import format_timestamp
from quarry.operators.lateness import ms_to_ts
from quarry.plans.game import branch_line
from quarry.streaming import leaderboard as lb
from quarry.streaming import sinks
from quarry.streaming.jobs import TEAM_TABLE_COLUMNS, USER_TABLE_COLUMNS
from quarry.streaming.log import ResultLog

BRANCHES = ("team", "user")


@dataclass(frozen=True)
class Rules:
    """The team windows, and after how many of a user's events their total is reported."""

    windows: lb.Windows = lb.Windows()
    user_every: int = 10


def _branch(panes: DataFrame, branch: str) -> DataFrame:
    """A branch's results as branch, key, window_start, window_end, pane_timing, pane_index, total_score."""
    if branch == "team":
        window = [ms_to_ts("window_start_ms"), ms_to_ts("window_end_ms"), F.col("pane_timing")]
    else:
        window = [F.lit(None).cast(t) for t in ("timestamp", "timestamp", "string")]
    start, end, timing = window
    return panes.select(F.lit(branch).alias("branch"), F.col(branch).alias("key"), start.alias("window_start"),
                        end.alias("window_end"), timing.alias("pane_timing"), "pane_index", "total_score")


def _logs(lines: DataFrame, root: str) -> dict[str, ResultLog]:
    return {branch: ResultLog(lines.sparkSession, f"{root}/{branch}") for branch in BRANCHES}


def _run(lines: DataFrame, root: str, rules: Rules, order: Sequence[str]) -> dict[str, ResultLog]:
    logs = _logs(lines, root)
    events = lb.parse_once(lines, f"{root}/events", f"{root}/positions/events")
    lb.team_panes(events, logs["team"], f"{root}/positions/team", rules.windows, order)
    lb.user_totals(events, logs["user"], f"{root}/positions/user", rules.user_every, order)
    return logs


def _panes(logs: dict[str, ResultLog], rules: Rules, ended: bool) -> DataFrame:
    teams = logs["team"].results().drop("epoch")
    if ended:
        teams = teams.unionByName(lb.closing_panes(logs["team"], rules.windows))
    return _branch(teams, "team").unionByName(_branch(logs["user"].results(), "user"))


def board_to_text(lines: DataFrame, root: str, output: str, rules: Rules = Rules(),
                  order: Sequence[str] = lb.FILE_ORDER, ended: bool = False) -> DataFrame:
    """Take up the lines landed since the last run and write each new pane as a line under ``<output>/<branch>``.

    Returns all panes so far; with ``ended``, also those due once the input has ended.
    """
    logs = _run(lines, root, rules, order)
    for branch, log in logs.items():
        text = branch_line(_branch(log.stream_results(), branch)).select("line")
        sinks.run_to_end(sinks.sink_stream_text(text, f"{output}/{branch}", f"{root}/positions/{branch}-text"))
    return _panes(logs, rules, ended)


def board_to_tables(lines: DataFrame, root: str, name: str, location: str, rules: Rules = Rules(),
                    order: Sequence[str] = lb.MESSAGE_ORDER, ended: bool = False) -> DataFrame:
    """As ``board_to_text``, but append the new panes to the tables ``<name>_teams`` and ``<name>_users``.

    The tables are created under ``location`` if they are absent. ``processing_time`` is the time of appending.
    """
    logs = _run(lines, root, rules, order)
    for branch, columns in (("team", TEAM_TABLE_COLUMNS), ("user", USER_TABLE_COLUMNS)):
        panes = _branch(logs[branch].stream_results(), branch)
        rows = panes.select(F.col("key").alias(branch), "total_score", format_timestamp("window_start").alias("window_start"),
                            format_timestamp(F.current_timestamp()).alias("processing_time"))
        sinks.run_to_end(sinks.sink_stream_table(rows, f"{name}_{branch}s", columns, f"{location}/{branch}s",
                                                 f"{root}/positions/{branch}-table"))
    return _panes(logs, rules, ended)
