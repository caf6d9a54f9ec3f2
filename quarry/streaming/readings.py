"""Activity readings as a stream: running counts published to a topic, and a log of the lines that were rejected."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quarry.functions.formatting import format_pair
from quarry.operators import parse as ps
from quarry.operators.running import go_on_counting
from quarry.session import materialize
from quarry.streaming import sinks
from quarry.streaming.leaderboard import FILE_ORDER, MESSAGE_ORDER
from quarry.streaming.log import ResultLog, Step, run_logged


def _checked(batch: DataFrame, check: Callable[[DataFrame], DataFrame], order: Sequence[str],
             keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, dict]:
    """(accepted, rejected, counts) of a micro-batch that is parsed and stored once."""
    rejected = F.col("reject_reason").isNotNull()
    checked = materialize(check(batch).select(
        *order, *keep, "reject_reason", F.when(rejected, F.col("value")).alias("value")), "stream-readings")
    marks = checked.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(rejected).alias("n_rejected")).first().asDict()
    return checked.where(~rejected), checked.where(rejected), marks


def activity_totals(lines: DataFrame, root: str, topic: str, every: int = 100,
                    order: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """Publish 'user_activity: count' to ``topic`` after every ``every`` labelled readings of a user's activity.

    Counting goes on from what is kept under ``root``. Returns the topic so far: user_activity, pane_index,
    activity_count and data, the message in UTF-8.
    """

    def step(batch: DataFrame, last: Row | None, carried: DataFrame | None) -> Step:
        accepted, rejected, marks = _checked(batch, ps.check_activity_lines, order, ["user", "activity"])
        readings = ps.filter_null_activity(accepted).select(
            *order, F.concat("user", F.lit("_"), "activity").alias("user_activity"), F.lit(1).alias("one"))
        panes, totals = go_on_counting(readings, "user_activity", order, every, "one", carried)
        results = panes.select("user_activity", "pane_index", F.col("run_count").alias("activity_count"))
        return Step(results, totals, ["user_activity"], marks, rejected.select(*order, "value", "reject_reason"))

    board = ResultLog(lines.sparkSession, f"{root}/totals")
    run_logged(lines, board, f"{root}/positions/totals", step)
    messages = board.stream_results().withColumn("message", format_pair("user_activity", "activity_count"))
    sinks.run_to_end(sinks.sink_stream_topic(messages, topic, f"{root}/positions/topic", "message",
                                             keep=("user_activity", "pane_index", "activity_count")))
    return lines.sparkSession.read.parquet(topic)


def log_rejects(lines: DataFrame, check: Callable[[DataFrame], DataFrame], board: ResultLog, checkpoint: str,
                order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Keep each line that ``check`` rejects, with its reason, in ``board.rejected()``.

    Returns the counts so far in one row: n_lines, n_accepted, n_rejected. ``board.commits()`` has them for each
    micro-batch.
    """

    def step(batch: DataFrame, last: Row | None, carried: DataFrame | None) -> Step:
        _, rejected, marks = _checked(batch, check, order)
        return Step(None, None, [], marks, rejected.select(*order, "value", "reject_reason"))

    run_logged(lines, board, checkpoint, step)
    n_lines, n_rejected = (F.coalesce(F.sum(c), F.lit(0)) for c in ("n_lines", "n_rejected"))
    return board.commits().agg(n_lines.alias("n_lines"), (n_lines - n_rejected).alias("n_accepted"),
                               n_rejected.alias("n_rejected"))
