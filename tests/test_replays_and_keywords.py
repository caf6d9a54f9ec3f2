"""Retention, replayed events and file keywords against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from quarry.plans import players, text
from quarry.session import fresh_path

EVENT_SCHEMA = "batch_id INT, line_id BIGINT, user STRING, team STRING, score BIGINT, event_ms BIGINT"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_retention_counts_each_user_once_a_day(spark, data_dir, folder):
    root = str(data_dir / folder)
    days = defaultdict(set)
    for r in players._events(spark, root).select("user", "event_ms").collect():
        if 946_684_800_000 <= r.event_ms < 4_102_444_800_000:
            days[r.user].add(date(1970, 1, 1) + timedelta(days=r.event_ms // 86_400_000))
    cohorts = Counter(min(d) for d in days.values())
    active = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    want = Counter((first, later, cohorts[first], n) for (first, later), n in active.items())
    assert want and rows(players.player_retention_job(spark, root)) == want


def test_replays_name_their_original(spark):
    # Made-up deliveries: line 1 arrives in a later micro-batch than line 5, which is therefore the original.
    events = [(1, 1, "u", "t", 2**62, 7), (0, 5, "u", "t", 2**62, 7), (2, 9, "u", "t", -3, 7), (2, 10, "u", "t", -3, 7),
              (2, 11, "u", "t", -3, 7), (0, 2, "U", "t", -3, 7), (0, 3, "", "", 4, 0), (3, 4, "u", "s", -3, 7)]
    originals, replays = fresh_path(spark, "originals"), fresh_path(spark, "replays")
    got = players.replayed_events(spark.createDataFrame(events, EVENT_SCHEMA), originals, replays)
    assert rows(got) == Counter([("t", 2**63 - 12, 2**62 - 6, 3), ("", 4, 0, 0), ("s", -3, 0, 0)])
    assert rows(spark.read.parquet(replays)) == Counter([(1, 5), (10, 9), (11, 9)])
    assert spark.read.parquet(originals).count() == 5


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_keywords_are_rare_elsewhere(spark, data_dir, folder):
    root = str(data_dir / folder)
    lines = {r.line_id: r.file_name for r in text._lines(spark, root).select("line_id", "file_name").collect()}
    counts = defaultdict(Counter)
    for r in text.tokenize_unicode(spark, root).collect():
        counts[lines[r.line_id]][r.token] += 1
    spread = Counter(word for words in counts.values() for word in words)
    want = {}
    for name, words in counts.items():
        scored = sorted((-round(n * math.log(len(counts) / spread[w]), 6), w, n) for w, n in words.items())
        want |= {(name, i): (w, n, -s) for i, (s, w, n) in enumerate(scored[:10], 1)}
    got = {(r.file_name, r["rank"]): (r.word, r["count"], r.score) for r in text.file_keywords_job(spark, root).collect()}
    assert want and got == want
