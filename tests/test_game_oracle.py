"""Game queries against DuckDB reference SQL, on the odd tables and the smallest scale."""

from __future__ import annotations

import pytest

import oracle
from quarry.plans import game

CASES = [
    (game.parse_game_events, game.PARSE_GAME_EVENTS_SQL),
    (game.parse_reject_report, game.PARSE_REJECT_REPORT_SQL),
    (game.sum_by_key, game.SUM_BY_TEAM_SQL),
    (game.user_total_scores, game.USER_TOTAL_SCORES_SQL),
    (game.tumbling_sum, game.TUMBLING_SUM_30S_SQL),
    (game.sliding_sum, game.SLIDING_SUM_SQL),
    (game.count_triggered_total, game.COUNT_TRIGGERED_TOTAL_SQL),
    (game.assign_event_time, game.ASSIGN_EVENT_TIME_SQL),
    (game.late_data_report, game.LATE_DATA_REPORT_SQL),
    (game.allowed_lateness_sum, game.ALLOWED_LATENESS_SUM_SQL),
    (game.early_late_panes, game.EARLY_LATE_PANES_SQL),
    (game.leaderboard_plain_job, game.LEADERBOARD_PLAIN_SQL),
    (game.leaderboard_sliding_job, game.LEADERBOARD_SLIDING_SQL),
    (game.leaderboard_triggered_job, game.LEADERBOARD_TRIGGERED_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = data_dir / folder
    oracle.assert_same(query(spark, str(root)), oracle.duck(root), sql)
