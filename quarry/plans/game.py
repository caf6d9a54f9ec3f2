"""Game-event jobs: parsing, team and user totals, event-time windows, triggers and leaderboards.

Input is the ``game_lines`` table: CSV lines ``user,team,score,timestamp_ms[,readable]`` landed
in five-minute files, with ``batch_id`` the landing slot (the micro-batch when read as a stream)
and ``line_id`` the order within it. Every function takes the session and the folder that holds
the input tables, and returns a DataFrame; jobs also write their text outputs under the session's
checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import format_pair, format_timestamp
from quarry.operators import lateness as lt
from quarry.operators import parse as ps
from quarry.operators import windows as win
from quarry.operators.running import every_nth
from quarry.session import ensure_utc, fresh_path, materialize
from quarry.sources.tables import read_table
from quarry.sources.text import sink_text

log = logging.getLogger(__name__)

ARRIVAL = ["batch_id", "line_id"]
FIVE_MINUTES_MS = 5 * 60 * 1000
TEN_MINUTES_MS = 10 * 60 * 1000

BRANCH_COLUMNS = ["branch", "key", "window_start", "window_end", "pane_timing", "pane_index", "total_score"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "game_lines").select("line_id", "batch_id", "file_name", "value")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return ps.parse_game_events(_lines(spark, root))


EVENT_COLUMNS = ["line_id", "batch_id", "user", "team", "score", "event_ms", "event_time"]


def _stored_events(spark: SparkSession, root: str, name: str, events: DataFrame | None = None) -> DataFrame:
    """Accepted events parsed once and written under the checkpoint root.

    Jobs that pass over the events several times (watermarks, lateness lookups, prefix scans)
    read this copy instead of parsing the raw lines again in every pass.
    """
    source = events if events is not None else _events(spark, root)
    return materialize(source.select(*EVENT_COLUMNS), name)


def parse_game_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted game lines: line_id, user, team, score, event_ms, event_time."""
    return _events(spark, root).select("line_id", *ps.GAME_COLUMNS)


def game_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected game lines with their line_id, file and reason."""
    return ps.game_rejects(_lines(spark, root)).select("line_id", "file_name", "value", "reject_reason")


def parse_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per landed file and reason, next to the file's line count.

    One aggregation per file gives all reason counts at once; the reasons are then unpivoted.
    """
    checked = ps.check_game_lines(_lines(spark, root))
    reasons = ["empty", "fields", "score", "time"]
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("reject_reason") == r).alias(f"n_{r}") for r in reasons])
    stacked = per_file.select(
        "file_name", "n_lines",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"n_{r}").alias("n_rejected"))
                            for r in reasons])).alias("r"))
    return (stacked.select("file_name", F.col("r.reason").alias("reason"),
                           F.col("r.n_rejected").alias("n_rejected"), "n_lines")
            .where(F.col("n_rejected") > 0))


def sum_by_key(spark: SparkSession, root: str, field: str = "team") -> DataFrame:
    """Total score and event count per team (or per user with ``field="user"``)."""
    return win.sum_by_key(_events(spark, root), field)


def user_total_scores(spark: SparkSession, root: str) -> DataFrame:
    """Final all-time total score and event count per user."""
    return win.sum_by_key(_events(spark, root), "user")


def tumbling_sum(spark: SparkSession, root: str, size_seconds: int = 30) -> DataFrame:
    """Team score per fixed event-time window of ``size_seconds``."""
    return win.tumbling_sum(_events(spark, root), "team", "event_time", win.seconds(size_seconds))


def sliding_sum(spark: SparkSession, root: str, size_seconds: int = 30, slide_seconds: int = 5) -> DataFrame:
    """User score and event count per 30-second window starting every five seconds."""
    return win.sliding_sum(_events(spark, root), "user", "event_time", win.seconds(size_seconds),
                           win.seconds(slide_seconds), count="n_events")


def team_scores_entry(spark: SparkSession, root: str) -> DataFrame:
    """Team score per five-minute window, with display text for the window start and run time."""
    sums = win.tumbling_sum(_events(spark, root), "team", "event_time", "5 minutes", count="n_events")
    return sums.select("team", "window_start", "window_end", "total_score", "n_events",
                       format_timestamp("window_start").alias("window_start_text"),
                       format_timestamp(F.current_timestamp()).alias("processing_time"))


def _watermarks(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    return lt.batch_watermarks(_lines(spark, root), events, "batch_id", "event_ms")


def assign_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted line with its event time and the watermark of its micro-batch on arrival."""
    events = _stored_events(spark, root, "game-events")
    wm = _watermarks(spark, root, events)
    return (lt.with_watermark(events, wm, "batch_id")
            .select("line_id", "batch_id", "event_time",
                    F.when(F.col("wm_ms").isNotNull(), F.timestamp_millis(F.col("wm_ms"))).alias("watermark")))


def user_panes(events: DataFrame, n: int, order=ARRIVAL) -> DataFrame:
    """Count-triggered running totals per user: pane at every n-th event, accumulating."""
    panes = every_nth(events, ["user"], order, n, "score")
    return panes.select("user", "pane_index", F.col("run_count").alias("events"),
                        F.col("run_score").cast("bigint").alias("total_score"),
                        F.col(order[0]).alias("emitted_batch"))


def count_triggered_total(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each user's all-time score after every ``n`` of their events, in arrival order."""
    return user_panes(_events(spark, root), n).withColumn("emitted_batch", F.col("emitted_batch").cast("int"))


def team_panes(events: DataFrame, wm: DataFrame, size_ms: int, lateness_ms: int,
               batch: str = "batch_id", order=ARRIVAL) -> DataFrame:
    """Early, on-time and late accumulating panes per team and fixed window."""
    classified = lt.classify_lateness(events, wm, size_ms, lateness_ms, batch, "event_ms")
    panes = lt.early_late_panes(classified, wm, "team", order, lateness_ms, batch)
    return panes.select("team", lt.ms_to_ts("window_start_ms").alias("window_start"),
                        lt.ms_to_ts("window_end_ms").alias("window_end"),
                        "pane_index", "pane_timing", "total_score", "emitted_batch")


def early_late_panes(spark: SparkSession, root: str, size_ms: int = FIVE_MINUTES_MS,
                     lateness_ms: int = TEN_MINUTES_MS) -> DataFrame:
    """Team panes per five-minute window: every 10 on-time rows, at the watermark, every 20 late rows."""
    events = _stored_events(spark, root, "game-events")
    wm = _watermarks(spark, root, events)
    return team_panes(events, wm, size_ms, lateness_ms).withColumn(
        "emitted_batch", F.col("emitted_batch").cast("int"))


def _classified(spark: SparkSession, root: str, size_ms: int, lateness_ms: int) -> DataFrame:
    events = _stored_events(spark, root, "game-events")
    wm = _watermarks(spark, root, events)
    return lt.classify_lateness(events, wm, size_ms, lateness_ms, "batch_id", "event_ms")


def allowed_lateness_sum(spark: SparkSession, root: str, size_ms: int = FIVE_MINUTES_MS,
                         lateness_ms: int = TEN_MINUTES_MS) -> DataFrame:
    """Team totals per window over on-time and late rows, with the rows of each class counted."""
    counts = lt.lateness_counts(_classified(spark, root, size_ms, lateness_ms), ["team"])
    return counts.select("team", lt.ms_to_ts("window_start_ms").alias("window_start"),
                         lt.ms_to_ts("window_end_ms").alias("window_end"),
                         "total_score", "n_on_time", "n_late", "n_dropped")


def late_data_report(spark: SparkSession, root: str, size_ms: int = FIVE_MINUTES_MS,
                     lateness_ms: int = TEN_MINUTES_MS) -> DataFrame:
    """On-time, late and dropped events per five-minute window over all teams."""
    counts = lt.lateness_counts(_classified(spark, root, size_ms, lateness_ms), [])
    return counts.select(lt.ms_to_ts("window_start_ms").alias("window_start"),
                         "n_on_time", "n_late", "n_dropped")


def _observed_events(spark: SparkSession, root: str, name: str):
    """Accepted events whose rejected lines are counted in the same pass, as job metrics."""
    obs = Observation(name)
    checked = ps.check_game_lines(_lines(spark, root)).observe(
        obs, F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"))
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason"), obs


def _team_branch(sums: DataFrame) -> DataFrame:
    return sums.select(F.lit("team").alias("branch"), F.col("team").alias("key"), "window_start",
                       "window_end", F.lit(None).cast("string").alias("pane_timing"),
                       F.lit(0).cast("bigint").alias("pane_index"), "total_score")


def _user_branch(panes: DataFrame) -> DataFrame:
    return panes.select(F.lit("user").alias("branch"), F.col("user").alias("key"),
                        F.lit(None).cast("timestamp").alias("window_start"),
                        F.lit(None).cast("timestamp").alias("window_end"),
                        F.lit(None).cast("string").alias("pane_timing"), "pane_index", "total_score")


def branch_line(df: DataFrame) -> DataFrame:
    """Text form of a leaderboard row: ``key: total`` for users, with window bounds for windows."""
    window = F.concat(F.lit(" ["), format_timestamp("window_start"), F.lit(", "),
                      format_timestamp("window_end"), F.lit(")"))
    timing = F.concat(F.lit(" "), F.col("pane_timing"))
    label = F.concat(F.col("key"), F.coalesce(window, F.lit("")), F.coalesce(timing, F.lit("")))
    return df.select("branch", format_pair(label, "total_score").alias("line"))


def write_branches(result: DataFrame, output: str) -> None:
    """One text output per branch: ``<output>/<branch>``."""
    lines = branch_line(result)
    for branch in ("team", "user"):
        sink_text(lines.where(F.col("branch") == branch).select("line"), f"{output}/{branch}")


def _finish(spark: SparkSession, result: DataFrame, obs: Observation, name: str,
            output: str | None) -> DataFrame:
    stored = materialize(result.select(*BRANCH_COLUMNS), name)
    metrics = obs.get
    log.info("%s: %s lines, %s rejected", name, metrics.get("n_lines"), metrics.get("n_rejected"))
    write_branches(stored, output or fresh_path(spark, f"{name}-out"))
    return stored


def leaderboard_plain_job(spark: SparkSession, root: str, output: str | None = None,
                          window_seconds: int = 30, user_every: int = 10_000) -> DataFrame:
    """Team totals per 30-second window and user running totals every 10,000 events."""
    observed, obs = _observed_events(spark, root, "leaderboard_plain")
    events = _stored_events(spark, root, "leaderboard-plain-events", observed)
    teams = _team_branch(win.tumbling_sum(events, "team", "event_time", win.seconds(window_seconds)))
    users = _user_branch(user_panes(events, user_every))
    return _finish(spark, teams.unionByName(users), obs, "leaderboard-plain", output)


def leaderboard_sliding_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Team totals per 30-second window and user totals per 30-second window every five seconds."""
    observed, obs = _observed_events(spark, root, "leaderboard_sliding")
    events = _stored_events(spark, root, "leaderboard-sliding-events", observed)
    teams = _team_branch(win.tumbling_sum(events, "team", "event_time", "30 seconds"))
    users = win.sliding_sum(events, "user", "event_time", "30 seconds", "5 seconds")
    users = users.select(F.lit("user").alias("branch"), F.col("user").alias("key"), "window_start",
                         "window_end", F.lit(None).cast("string").alias("pane_timing"),
                         F.lit(0).cast("bigint").alias("pane_index"), "total_score")
    return _finish(spark, teams.unionByName(users), obs, "leaderboard-sliding", output)


def leaderboard_triggered_job(spark: SparkSession, root: str, output: str | None = None,
                              size_ms: int = FIVE_MINUTES_MS, lateness_ms: int = TEN_MINUTES_MS,
                              user_every: int = 10) -> DataFrame:
    """Team panes per five-minute window with early and late firings; user totals every ten events.

    This is the bounded form of the stream: each landing slot is one micro-batch. The streaming
    form, with state kept across restarts, is in ``quarry.streaming.leaderboard``.
    """
    observed, obs = _observed_events(spark, root, "leaderboard_triggered")
    events = _stored_events(spark, root, "leaderboard-triggered-events", observed)
    wm = lt.batch_watermarks(_lines(spark, root), events, "batch_id", "event_ms")
    teams = team_panes(events, wm, size_ms, lateness_ms).select(
        F.lit("team").alias("branch"), F.col("team").alias("key"), "window_start", "window_end",
        "pane_timing", "pane_index", "total_score")
    users = _user_branch(user_panes(events, user_every))
    return _finish(spark, teams.unionByName(users), obs, "leaderboard-triggered", output)


# Reference SQL (DuckDB) for the queries above, over the input tables registered as views.

# Accepted game lines: CSV fields split by the same rule as the parser, integers checked as text.
ACCEPTED_GAME_EVENTS_SQL = r"""
SELECT line_id, batch_id, file_name,
       coalesce(f[1], '') AS "user", coalesce(f[2], '') AS team,
       score, event_ms, epoch_ms(event_ms) AS event_time
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS score,
         CASE WHEN regexp_full_match(f[4], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS event_ms
  FROM (
    SELECT line_id, batch_id, file_name, value,
           list_transform(regexp_extract_all(',' || value, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                          lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                    THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
    FROM game_lines
  )
)
WHERE value <> '' AND len(f) >= 4 AND score IS NOT NULL AND event_ms IS NOT NULL
"""

PARSE_GAME_EVENTS_SQL = f"""
SELECT line_id, "user", team, score, event_ms, event_time FROM ({ACCEPTED_GAME_EVENTS_SQL})
"""

PARSE_REJECT_REPORT_SQL = r"""
WITH f AS (
  SELECT file_name, value,
         list_transform(regexp_extract_all(',' || value, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM game_lines
), r AS (
  SELECT file_name,
         CASE WHEN value = '' THEN 'empty'
              WHEN len(f) < 4 THEN 'fields'
              WHEN NOT regexp_full_match(f[3], ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(f[3]) AS BIGINT) IS NULL THEN 'score'
              WHEN NOT regexp_full_match(f[4], ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(f[4]) AS BIGINT) IS NULL THEN 'time'
         END AS reason
  FROM f
), n AS (SELECT file_name, count(*) AS n_lines FROM game_lines GROUP BY file_name)
SELECT file_name, reason, count(*) AS n_rejected, any_value(n_lines) AS n_lines
FROM r JOIN n USING (file_name) WHERE reason IS NOT NULL GROUP BY file_name, reason
"""

SUM_BY_TEAM_SQL = f"""
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS n_events
FROM ({ACCEPTED_GAME_EVENTS_SQL}) GROUP BY team
"""

USER_TOTAL_SCORES_SQL = f"""
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score, count(*) AS n_events
FROM ({ACCEPTED_GAME_EVENTS_SQL}) GROUP BY "user"
"""

# Fixed windows by integer arithmetic on epoch milliseconds, floor-aligned to the epoch.
TUMBLING_SUM_30S_SQL = f"""
SELECT team, epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end,
       CAST(sum(score) AS BIGINT) AS total_score
FROM (SELECT *, event_ms - ((event_ms % 30000) + 30000) % 30000 AS ws FROM ({ACCEPTED_GAME_EVENTS_SQL}))
GROUP BY team, ws
"""

SLIDING_SUM_SQL = f"""
SELECT "user", epoch_ms(ws) AS window_start, epoch_ms(ws + 30000) AS window_end,
       CAST(sum(score) AS BIGINT) AS total_score, count(*) AS n_events
FROM (
  SELECT "user", score, event_ms - ((event_ms % 5000) + 5000) % 5000 - k * 5000 AS ws
  FROM ({ACCEPTED_GAME_EVENTS_SQL}), range(6) t(k)
) GROUP BY "user", ws
"""

COUNT_TRIGGERED_TOTAL_SQL = f"""
SELECT "user", rn // 10 - 1 AS pane_index, rn AS events, CAST(run AS BIGINT) AS total_score,
       CAST(batch_id AS INTEGER) AS emitted_batch
FROM (
  SELECT "user", batch_id,
         row_number() OVER (PARTITION BY "user" ORDER BY batch_id, line_id) AS rn,
         sum(score) OVER (PARTITION BY "user" ORDER BY batch_id, line_id ROWS UNBOUNDED PRECEDING) AS run
  FROM ({ACCEPTED_GAME_EVENTS_SQL})
) WHERE rn % 10 = 0
"""

# Watermark per landing slot: greatest event time of accepted rows of strictly earlier slots,
# plus a final slot after the input whose watermark is plus infinity.
_WATERMARKS_CTE = f"""
e AS ({ACCEPTED_GAME_EVENTS_SQL}),
b AS (SELECT DISTINCT batch_id FROM game_lines),
m AS (SELECT batch_id, max(event_ms) AS mx FROM e GROUP BY batch_id),
w AS (SELECT b.batch_id,
             max(m.mx) OVER (ORDER BY b.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM b LEFT JOIN m USING (batch_id)),
wf AS (SELECT batch_id, wm FROM w UNION ALL SELECT max(batch_id) + 1, 9223372036854775807 FROM b)
"""

ASSIGN_EVENT_TIME_SQL = f"""
WITH {_WATERMARKS_CTE}
SELECT line_id, batch_id, event_time, epoch_ms(wm) AS watermark FROM e JOIN wf USING (batch_id)
"""

_CLASSIFIED_5M_CTE = f"""
{_WATERMARKS_CTE},
c AS (
  SELECT e.*, wf.wm, ws, ws + 300000 AS we,
         CASE WHEN wf.wm IS NULL OR wf.wm < ws + 300000 THEN 'on_time'
              WHEN wf.wm < ws + 300000 + 600000 THEN 'late' ELSE 'dropped' END AS cls
  FROM (SELECT *, event_ms - ((event_ms % 300000) + 300000) % 300000 AS ws FROM e) e JOIN wf USING (batch_id)
)
"""

LATE_DATA_REPORT_SQL = f"""
WITH {_CLASSIFIED_5M_CTE}
SELECT epoch_ms(ws) AS window_start,
       count(*) FILTER (WHERE cls = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE cls = 'late') AS n_late,
       count(*) FILTER (WHERE cls = 'dropped') AS n_dropped
FROM c GROUP BY ws
"""

ALLOWED_LATENESS_SUM_SQL = f"""
WITH {_CLASSIFIED_5M_CTE}
SELECT team, epoch_ms(ws) AS window_start, epoch_ms(we) AS window_end,
       CAST(coalesce(sum(score) FILTER (WHERE cls <> 'dropped'), 0) AS BIGINT) AS total_score,
       count(*) FILTER (WHERE cls = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE cls = 'late') AS n_late,
       count(*) FILTER (WHERE cls = 'dropped') AS n_dropped
FROM c GROUP BY team, ws, we
"""

_EARLY_LATE_PANES_CTE = f"""
{_CLASSIFIED_5M_CTE},
k AS (
  SELECT team, ws, we, cls, batch_id,
         row_number() OVER (PARTITION BY team, ws ORDER BY batch_id, line_id) AS rn,
         sum(score) OVER (PARTITION BY team, ws ORDER BY batch_id, line_id ROWS UNBOUNDED PRECEDING) AS run
  FROM c WHERE cls <> 'dropped'
),
g AS (
  SELECT team, ws, we,
         count(*) FILTER (WHERE cls = 'on_time') AS n_on,
         count(*) FILTER (WHERE cls = 'late') AS n_late,
         coalesce(sum(score) FILTER (WHERE cls = 'on_time'), 0) AS s_on,
         sum(score) AS s_all
  FROM c WHERE cls <> 'dropped' GROUP BY team, ws, we
),
panes AS (
  SELECT team, ws, we, rn // 10 - 1 AS pane_index, 'EARLY' AS pane_timing, run AS total, batch_id AS emitted
  FROM k WHERE cls = 'on_time' AND rn % 10 = 0
  UNION ALL
  SELECT k.team, k.ws, k.we, g.n_on // 10 + CAST(g.n_on > 0 AS BIGINT) + (k.rn - g.n_on) // 20 - 1,
         'LATE', k.run, k.batch_id
  FROM k JOIN g USING (team, ws) WHERE k.cls = 'late' AND (k.rn - g.n_on) % 20 = 0
  UNION ALL
  SELECT team, ws, we, n_on // 10, 'ON_TIME', s_on,
         (SELECT min(batch_id) FROM wf WHERE coalesce(wf.wm, -9223372036854775808) >= g.we)
  FROM g WHERE n_on > 0
  UNION ALL
  SELECT team, ws, we, n_on // 10 + CAST(n_on > 0 AS BIGINT) + n_late // 20, 'LATE', s_all,
         (SELECT min(batch_id) FROM wf WHERE coalesce(wf.wm, -9223372036854775808) >= g.we + 600000)
  FROM g WHERE n_late > 0 AND n_late % 20 <> 0
)
"""

EARLY_LATE_PANES_SQL = f"""
WITH {_EARLY_LATE_PANES_CTE}
SELECT team, epoch_ms(ws) AS window_start, epoch_ms(we) AS window_end, CAST(pane_index AS BIGINT) AS pane_index,
       pane_timing, CAST(total AS BIGINT) AS total_score, CAST(emitted AS INTEGER) AS emitted_batch
FROM panes
"""

_USER_PANES_SQL = f"""
SELECT 'user' AS branch, "user" AS key, CAST(NULL AS TIMESTAMP) AS window_start, CAST(NULL AS TIMESTAMP) AS window_end,
       CAST(NULL AS VARCHAR) AS pane_timing, rn // {{n}} - 1 AS pane_index, CAST(run AS BIGINT) AS total_score
FROM (
  SELECT "user",
         row_number() OVER (PARTITION BY "user" ORDER BY batch_id, line_id) AS rn,
         sum(score) OVER (PARTITION BY "user" ORDER BY batch_id, line_id ROWS UNBOUNDED PRECEDING) AS run
  FROM ({ACCEPTED_GAME_EVENTS_SQL})
) WHERE rn % {{n}} = 0
"""

_TEAM_30S_BRANCH_SQL = f"""
SELECT 'team' AS branch, team AS key, window_start, window_end, CAST(NULL AS VARCHAR) AS pane_timing,
       CAST(0 AS BIGINT) AS pane_index, total_score
FROM ({TUMBLING_SUM_30S_SQL})
"""

LEADERBOARD_PLAIN_SQL = _TEAM_30S_BRANCH_SQL + " UNION ALL " + _USER_PANES_SQL.format(n=10000)

LEADERBOARD_SLIDING_SQL = _TEAM_30S_BRANCH_SQL + f"""
UNION ALL
SELECT 'user', "user", window_start, window_end, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), total_score
FROM ({SLIDING_SUM_SQL})
"""

LEADERBOARD_TRIGGERED_SQL = f"""
WITH {_EARLY_LATE_PANES_CTE}
SELECT 'team' AS branch, team AS key, epoch_ms(ws) AS window_start, epoch_ms(we) AS window_end, pane_timing,
       CAST(pane_index AS BIGINT) AS pane_index, CAST(total AS BIGINT) AS total_score
FROM panes
UNION ALL
""" + _USER_PANES_SQL.format(n=10)
