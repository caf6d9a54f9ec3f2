"""Leaderboard branches run as restarted streams, against a sequential replay of the same lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import simulate
from quarry.operators.parse import parse_game_events
from quarry.plans import players
from quarry.session import fresh_path
from quarry.streaming import leaderboard
from quarry.streaming.keyed import MAX_PARTS, KeyedTable
from quarry.streaming.log import ResultLog

SIZE, LATENESS = 60_000, 120_000
WINDOWS = leaderboard.Windows(SIZE, LATENESS, early_every=3, late_every=4)
LINE_COLUMNS = "batch_id INT, file_name STRING, line_id BIGINT, value STRING"


def made_up_lines(seed: int):
    """Invented lines of 12 landing slots: (parsed rows for the replay, records to land)."""
    rng = random.Random(seed)
    rows, records = [], []
    for n in range(500):
        slot = rng.choice([0, 1, 2, 3, 5, 6, 7, 9, 10, 11])
        late = rng.choice([0, 0, 0, 0, 30_000, 90_000, 200_000, 500_000])
        row = {"batch": slot, "seq": n, "key": rng.choice(["hot", "hot", "é", ""]), "score": rng.randint(-3, 9),
               "event_ms": 1_000_000 + slot * 60_000 + rng.randint(0, 59_999) - late}
        rows.append(row)
        records.append((slot, "f", n, f"u{n % 3},{row['key']},{row['score']},{row['event_ms']},x"))
    records += [(4, "f", 900, "broken"), (8, "f", 901, ""), (8, "f", 902, "a,b,seven,1")]
    return rows, records


def land_in_waves(spark, records):
    folder = fresh_path(spark, "landed")
    for low, high in [(0, 3), (3, 4), (4, 9), (9, 12)]:
        wave = [r for r in records if low <= r[0] < high]
        spark.createDataFrame(wave, LINE_COLUMNS).write.mode("append").parquet(folder)
        yield leaderboard.landed_lines(spark, folder)


@pytest.fixture(scope="module")
def lines():
    return made_up_lines(7)


def test_panes_of_a_restarted_stream_equal_the_replay(spark, lines):
    rows, records = lines
    board, checkpoint = ResultLog(spark, fresh_path(spark, "panes")), fresh_path(spark, "cp")
    emitted = []
    for stream in land_in_waves(spark, records):
        emitted.append({tuple(r) for r in leaderboard.team_panes(stream, board, checkpoint, WINDOWS).collect()})
    assert all(before <= after for before, after in zip(emitted, emitted[1:]))

    got = leaderboard.team_panes(stream, board, checkpoint, WINDOWS, ended=True).select(
        "team", F.unix_millis("window_start"), "pane_index", "pane_timing", "total_score", "emitted_batch")
    want = simulate.early_late_panes([r[0] for r in records], rows, SIZE, LATENESS, 3, 4)
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
    assert board.rejected().count() == 3
    assert board.commits().agg(F.sum("n_rejected"), F.sum("n_lines")).first()[:] == (3, len(records))


def test_a_micro_batch_that_runs_again_changes_nothing(spark, lines):
    _, records = lines
    board = ResultLog(spark, fresh_path(spark, "users"))
    stream = next(land_in_waves(spark, records))
    first = Counter(r[:3] for r in leaderboard.user_totals(stream, board, fresh_path(spark, "cp"), 5).collect())
    # Without the checkpoint's own commit, Spark runs the same micro-batch again.
    again = Counter(r[:3] for r in leaderboard.user_totals(stream, board, fresh_path(spark, "cp"), 5).collect())
    assert first and first == again


def test_user_totals_go_on_after_restarts(spark, lines):
    rows, records = lines
    board, checkpoint = ResultLog(spark, fresh_path(spark, "users")), fresh_path(spark, "cp")
    for stream in land_in_waves(spark, records):
        got = leaderboard.user_totals(stream, board, checkpoint, 5)
    ordered = [{"key": f"u{r['seq'] % 3}", "order": (r["batch"], r["seq"]), "score": r["score"]} for r in rows]
    want = Counter((key, index, total, f"{key}: {total}".encode())
                   for key, index, _, total, _ in simulate.every_nth(ordered, 5))
    assert Counter((*r[:3], bytes(r.data)) for r in got.collect()) == want


def test_corrections_complete_the_totals_once(spark, lines):
    rows, records = lines
    board, checkpoint = ResultLog(spark, fresh_path(spark, "totals")), fresh_path(spark, "cp")
    for stream in land_in_waves(spark, records):
        leaderboard.team_totals(stream, board, checkpoint, WINDOWS)
    events = parse_game_events(spark.createDataFrame(records[:500], LINE_COLUMNS))
    wrong = leaderboard.correct_totals(events, board, WINDOWS).collect()
    assert wrong and all(r.difference == r.correct_total - (r.published_total or 0) for r in wrong)

    want = Counter()
    for r in rows:
        want[r["key"], r["event_ms"] // SIZE * SIZE] += r["score"]
    got = leaderboard.published_totals(board).select("team", "window_start_ms", "total_score").collect()
    assert {(r[0], r[1]): r[2] for r in got} == dict(want)
    assert leaderboard.correct_totals(events, board, WINDOWS).count() == 0


def test_times_that_no_timestamp_holds_stop_nothing(spark, lines):
    _, records = lines
    odd = [(slot, "f", 950 + i, f"u9,odd,5,{time}") for i, (slot, time) in enumerate(
        [(0, 2**63 - 1), (1, 9_500_000_000_000_000), (3, -2**63), (6, 2**63 - 1)])]
    boards = []
    for rows in (records, records + odd):
        board, checkpoint = ResultLog(spark, fresh_path(spark, "totals")), fresh_path(spark, "cp")
        for stream in land_in_waves(spark, rows):
            totals = leaderboard.team_totals(stream, board, checkpoint, WINDOWS)
        boards.append(Counter(map(tuple, totals.collect())))
    assert boards[0] == boards[1]
    assert board.commits().agg(F.sum("n_undated")).first()[0] == len(odd)
    events = parse_game_events(spark.createDataFrame(records + odd, LINE_COLUMNS))
    assert leaderboard.correct_totals(events, board, WINDOWS).where("team = 'odd'").count() == 0
    assert players.fair_team_scores(events, fresh_path(spark, "suspects")).where("team = 'odd'").count() == 0


def test_keyed_table_keeps_the_newest_row_and_few_parts(spark):
    rng = random.Random(3)
    table, parts, want, folded, written = KeyedTable(spark, fresh_path(spark, "keyed"), ["k", "w"]), [], {}, 0, 0
    for epoch in range(14):
        changed = {(f"k{rng.randrange(200 if epoch == 0 else 40)}", 1): rng.random() for _ in range(300 if epoch == 0 else 8)}
        rows = spark.createDataFrame([(*k, v) for k, v in changed.items()], "k STRING, w INT, total DOUBLE")
        table.upsert(parts, rows, epoch, f"{epoch}-lost")  # an attempt whose commit never came
        parts = table.upsert(parts, rows, epoch, f"{epoch}-done")
        want |= changed
        assert {(r.k, r.w): r.total for r in table.rows(parts).collect()} == want and len(parts) <= MAX_PARTS + 1
        written += len(changed) if epoch else 0
        folded += sum(n for name, n in parts if name == f"{epoch}-done-folded")
    assert 0 < folded < 4 * written
