"""Player jobs, cross-validation and feature drift against plain Python over the same rows."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from quarry.operators import ml as model
from quarry.plans import game, ml, players

FOLDERS = ["odd", "sf0.001"]
EPOCH = datetime(1970, 1, 1)


def events(spark, root):
    return [(r.user, r.team, r.score, r.event_ms) for r in game.parse_game_events(spark, root).collect()]


def at(ms):
    return EPOCH + timedelta(milliseconds=ms)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_sessions_split_at_five_quiet_minutes(spark, data_dir, folder):
    root = str(data_dir / folder)
    by_user = defaultdict(list)
    for user, _, score, ms in events(spark, root):
        by_user[user].append((ms, score))
    want = Counter()
    for user, seen in by_user.items():
        run = []
        for ms, score in sorted(seen):
            if run and ms - run[-1][0] >= 300_000:
                want[user, at(run[0][0]), at(run[-1][0]), len(run), sum(s for _, s in run)] += 1
                run = []
            run.append((ms, score))
        want[user, at(run[0][0]), at(run[-1][0]), len(run), sum(s for _, s in run)] += 1
    assert rows(players.player_sessions_job(spark, root)) == want


def test_sessions_at_the_exact_gap_and_before_the_epoch(spark):
    seen = spark.createDataFrame([("a", 1, ms) for ms in (-299_999, 0, 299_999, 599_999, -(2**63), 2**63 - 1)],
                                 "user string, score bigint, event_ms bigint")
    assert sorted(r.n_events for r in players.sessions(seen).collect()) == [1, 1, 1, 3]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranks_share_ties_and_look_one_day_back(spark, data_dir, folder):
    root = str(data_dir / folder)
    days = defaultdict(Counter)
    for user, _, score, ms in events(spark, root):
        days[at(ms).date()][user] += score
    rank = {(d, u): 1 + sum(x > t for x in users.values()) for d, users in days.items() for u, t in users.items()}
    want = Counter((d, u, days[d][u], r, rank.get((d - timedelta(days=1), u))) for (d, u), r in rank.items())
    assert rows(players.player_ranking_job(spark, root)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_fair_scores_leave_out_suspicious_players(spark, data_dir, folder):
    root = str(data_dir / folder)
    totals, parts = defaultdict(Counter), defaultdict(Counter)
    for user, team, score, ms in events(spark, root):
        totals[ms // 3_600_000][user] += score
        parts[team, ms // 3_600_000][user] += score
    want = Counter()
    for (team, hour), users in parts.items():
        every = totals[hour]
        out = {u for u in users if 2 * every[u] * len(every) > 5 * sum(every.values())}
        want[team, at(hour * 3_600_000), sum(s for u, s in users.items() if u not in out),
             sum(users[u] for u in out), len(out)] += 1
    assert rows(players.fair_team_scores_job(spark, root)) == want


def test_drift_distance_is_exact(spark, data_dir):
    root = str(data_dir / "sf0.001")
    trained = ml._valid_training(spark, root).select(*model.FEATURES).collect()
    served = ml.cast_numeric(spark, root).select(*model.FEATURES).collect()
    got = {r.feature: r for r in ml.feature_drift_job(spark, root).collect()}
    assert set(got) == set(model.FEATURES)
    for name in model.FEATURES:
        a, b = sorted(r[name] for r in trained), sorted(r[name] for r in served if r[name] is not None)
        distance = max(abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in {*a, *b})
        r = got[name]
        assert (r.n_train, r.n_served, r.n_missing) == (len(a), len(b), len(served) - len(b))
        assert (r.mean_train, r.mean_served, r.distance) == pytest.approx((sum(a) / len(a), sum(b) / len(b), distance))


def test_drift_without_served_values(spark):
    schema = ", ".join(f"{c} double" for c in model.FEATURES)
    got = ml.feature_drift(spark.createDataFrame([(1.0,) * 8], schema), spark.createDataFrame([], schema)).collect()
    assert {(r.n_train, r.n_served, r.mean_train, r.mean_served, r.distance) for r in got} == {(1, 0, 1.0, None, None)}


def test_cross_validation_holds_out_every_line_once(spark, data_dir):
    root = str(data_dir / "sf0.01")
    got = ml.cross_validation_job(spark, root).collect()
    n = sum(r.n_test for r in got)
    assert n == ml._valid_training(spark, root).count() and {r.n_train + r.n_test for r in got} == {n}
    assert sum(r.accuracy * r.n_test for r in got) / n >= 0.70
    assert sum(r.loss * r.n_test for r in got) / n <= 0.60
