"""Player jobs over the landed game lines: play sessions, daily ranks and leaderboards without bots.

All of them count every accepted line, however late it arrived, repeated lines each time. Users and teams are
compared exactly; the empty name is a name of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.parse import epoch_ms_to_timestamp, parse_game_events
from quarry.operators.running import prefix_scan
from quarry.session import ensure_utc, fresh_path, materialize
from quarry.sources.tables import read_table

SESSION_GAP_MS = 5 * 60 * 1000
HOUR_MS = 60 * 60 * 1000


def _events(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return parse_game_events(read_table(spark, root, "game_lines").select("value")).drop("value")


def _slot(size_ms: int) -> Column:
    """Number of the fixed slot of ``size_ms`` that holds the event, counted from the epoch."""
    return F.expr(f"event_ms div {size_ms} - IF(event_ms % {size_ms} < 0, 1, 0)")


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's runs of events that lie less than ``gap_ms`` apart.

    Events in one slot of ``gap_ms`` always share a session, so they are summed before the shuffle. The
    window per user then orders slots, whose number follows the time covered and not the user's events.
    """
    slots = events.groupBy("user", _slot(gap_ms).alias("_slot")).agg(
        F.min("event_ms").alias("_first"), F.max("event_ms").alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_score"))
    by_time = Window.partitionBy("user").orderBy("_slot")
    gap = F.try_subtract("_first", F.lag("_last").over(by_time))
    starts = slots.withColumn("_starts", F.when(gap < gap_ms, 0).otherwise(1))
    numbered = starts.withColumn("_session", F.sum("_starts").over(by_time))
    return numbered.groupBy("user", "_session").agg(
        epoch_ms_to_timestamp(F.min("_first")).alias("session_start"),
        epoch_ms_to_timestamp(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("n_events"), F.sum("_score").alias("total_score")).drop("_session")


def player_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """When each player's sessions began and ended, with their events and score."""
    return sessions(_events(spark, root))


def daily_ranks(events: DataFrame) -> DataFrame:
    """Every user's rank by the score of each day, and their rank of the day before.

    A day's users are never sorted in one task: the distinct totals of a day carry their number of users, and
    a prefix scan over them tells how many users are ahead of each total.
    """
    totals = materialize(events.groupBy(F.to_date("event_time").alias("day"), "user").agg(
        F.sum("score").alias("total_score")), "daily-totals")
    steps = totals.groupBy("day", "total_score").agg(F.count(F.lit(1)).alias("_users"))
    steps = steps.withColumn("_order", -F.col("total_score").cast("decimal(20,0)"))
    ahead = prefix_scan(steps, ["day"], ["_order"], {"_ahead": ("sum", "_users")}, inclusive=False)
    ranked = totals.join(ahead.select("day", "total_score", (F.col("_ahead") + 1).alias("rank")), ["day", "total_score"])
    days = Window.partitionBy("user").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    return ranked.select("day", "user", "total_score", "rank",
                         F.when(follows, F.lag("rank").over(days)).alias("previous_rank"))


def player_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """All players ranked by their score of each day, next to their rank of the day before."""
    return daily_ranks(_events(spark, root))


def fair_team_scores(events: DataFrame, suspects_path: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Team totals per window without users whose total is over 2.5 times the window's mean.

    Events without an ``event_time`` are in no window. The suspicious users of each window are written to ``suspects_path`` with their totals.
    """
    scores = materialize(events.where(F.col("event_time").isNotNull()).groupBy(_slot(size_ms).alias("_slot"), "user", "team").agg(
        F.sum("score").alias("_score")), "window-scores")
    users = scores.groupBy("_slot", "user").agg(F.sum("_score").alias("total_score"))
    # One row per window, written so that Spark knows how small it is.
    windows = materialize(users.groupBy("_slot").agg(
        F.sum("total_score").alias("_sum"), F.count(F.lit(1)).alias("_users")), "window-means")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    start = epoch_ms_to_timestamp(F.col("_slot") * size_ms)
    suspects = users.join(windows, "_slot").where(2 * exact("total_score") * F.col("_users") > 5 * exact("_sum"))
    suspects.select("_slot", start.alias("window_start"), "user", "total_score").write.parquet(suspects_path)
    marked = events.sparkSession.read.parquet(suspects_path).select("_slot", "user", F.lit(True).alias("_suspect"))
    suspect = F.col("_suspect").isNotNull()
    return scores.join(marked, ["_slot", "user"], "left").groupBy("team", "_slot").agg(
        F.sum(F.when(suspect, 0).otherwise(F.col("_score"))).alias("total_score"),
        F.sum(F.when(suspect, F.col("_score")).otherwise(0)).alias("excluded_score"),
        F.count_if(suspect).alias("n_excluded")).select(
        "team", start.alias("window_start"), "total_score", "excluded_score", "n_excluded")


def fair_team_scores_job(spark: SparkSession, root: str, suspects: str | None = None) -> DataFrame:
    """Hourly team scores that bots don't decide; the players left out are written beside them."""
    return fair_team_scores(_events(spark, root), suspects or fresh_path(spark, "suspicious-players"))


def _real_day() -> Column:
    """The UTC day of an event, or null outside the years 2000 to 2099 (times sent in seconds, or not real)."""
    return F.when(F.year("event_time").between(2000, 2099), F.to_date("event_time"))


def retention(events: DataFrame) -> DataFrame:
    """How many of the users who first played on a day played again on each later day.

    A user's days are gathered in one row; there are at most as many as the years allow, however much they play.
    """
    users = events.select("user", _real_day().alias("day")).where(F.col("day").isNotNull()).groupBy("user").agg(
        F.min("day").alias("cohort_day"), F.collect_set("day").alias("_days"))
    active = users.select("cohort_day", F.explode("_days").alias("_day")).groupBy(
        "cohort_day", F.date_diff("_day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("n_active"))
    cohort = Window.partitionBy("cohort_day")
    return active.select("cohort_day", "days_later",
                         F.max(F.when(F.col("days_later") == 0, F.col("n_active"))).over(cohort).alias("n_cohort"), "n_active")


def player_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Users who came back, by the day they started and the number of days since."""
    return retention(_events(spark, root))


EVENT = ["user", "team", "score", "event_ms"]


def replayed_events(events: DataFrame, originals_path: str, replays_path: str) -> DataFrame:
    """What events that were delivered more than once add to each team's score.

    Equal user, team, score and time make one event; its first delivery by ``batch_id`` and ``line_id`` is the
    original. Originals are written to ``originals_path`` with their number of deliveries, and the ``line_id`` of
    each replay with that of its original to ``replays_path``.
    """
    first = F.min(F.struct("batch_id", "line_id"))
    events.groupBy(*EVENT).agg(first.alias("_first"), F.count(F.lit(1)).alias("n_deliveries")).select(
        *EVENT, "_first.*", "n_deliveries").write.parquet(originals_path)
    originals = events.sparkSession.read.parquet(originals_path)
    repeated = originals.where(F.col("n_deliveries") > 1).select(*EVENT, F.col("line_id").alias("original_line_id"))
    events.join(repeated, EVENT).where(F.col("line_id") != F.col("original_line_id")).select(
        "line_id", "original_line_id").write.parquet(replays_path)

    score, replays = F.col("score").cast("decimal(19,0)"), F.col("n_deliveries") - 1
    return originals.groupBy("team").agg(
        F.sum(score * F.col("n_deliveries")).cast("bigint").alias("total_score"),
        F.sum(score * replays).cast("bigint").alias("replayed_score"), F.sum(replays).alias("n_replayed"))


def replayed_events_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each team's score and the part of it that comes from repeated deliveries."""
    ensure_utc(spark)
    lines = read_table(spark, root, "game_lines").select("batch_id", "line_id", "value")
    output = output or fresh_path(spark, "replayed-events")
    return replayed_events(parse_game_events(lines), f"{output}/originals", f"{output}/replays")
