"""Boards that publish to text files, tables and topics, stopped and restarted between landings."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import simulate
from quarry.operators.parse import check_activity_lines
from quarry.session import fresh_path
from quarry.streaming import boards, leaderboard, readings
from quarry.streaming.log import ResultLog
from test_leaderboard_streams import LATENESS, SIZE, WINDOWS, land_in_waves, made_up_lines

RULES = boards.Rules(WINDOWS, user_every=5)


def expected_panes(rows, records):
    teams = simulate.early_late_panes([r[0] for r in records], rows, SIZE, LATENESS, 3, 4)
    ordered = [{"key": f"u{r['seq'] % 3}", "order": (r["batch"], r["seq"]), "score": r["score"]} for r in rows]
    users = simulate.every_nth(ordered, 5)
    return Counter(("team", t[0], t[2], t[4]) for t in teams) + Counter(("user", u[0], u[1], u[3]) for u in users)


def test_each_pane_is_written_once_as_text(spark):
    rows, records = made_up_lines(11)
    root, output = fresh_path(spark, "board"), fresh_path(spark, "text")
    for stream in land_in_waves(spark, records):
        panes = boards.board_to_text(stream, root, output, RULES)
    everything = boards.board_to_text(stream, root, output, RULES, ended=True)
    columns = ["branch", "key", "pane_index", "total_score"]
    assert Counter(map(tuple, everything.select(columns).collect())) == expected_panes(rows, records)

    written = {branch: Counter(r.value for r in spark.read.text(f"{output}/{branch}").collect()) for branch in boards.BRANCHES}
    lines = boards.branch_line(panes).collect()
    assert written == {branch: Counter(r.line for r in lines if r.branch == branch) for branch in boards.BRANCHES}


def test_each_pane_is_appended_once_to_its_table(spark):
    _, records = made_up_lines(12)
    root, location = fresh_path(spark, "board"), fresh_path(spark, "tables")
    name = "board_" + root.rsplit("-", 1)[1]
    for stream in land_in_waves(spark, records):
        panes = boards.board_to_tables(stream, root, name, location, RULES, leaderboard.FILE_ORDER)
    for branch in boards.BRANCHES:
        got = Counter(map(tuple, spark.table(f"{name}_{branch}s").select(branch, "total_score").collect()))
        want = panes.where(F.col("branch") == branch).select("key", "total_score").collect()
        assert got == Counter(map(tuple, want)) and got
    assert spark.table(f"{name}_teams").where("window_start IS NULL OR processing_time IS NULL").count() == 0


def test_activity_counts_go_on_and_rejects_are_logged(spark):
    rng = random.Random(5)  # invented readings; some have no user, no label or no valid time
    records, counts = [], defaultdict(int)
    for n in range(400):
        user, label = rng.choice(["a", "a", "é", None]), rng.choice(["walk", "walk", "null", None])
        time = rng.choice([1, 2, 3, "soon"])
        value = json.dumps({"Device": "d", "User": user, "Model": "m", "gt": label, "Creation_Time": time})
        records.append((n // 34, "f", n, value if n % 50 else "not json"))
        if n % 50 and time != "soon" and label == "walk":
            counts[user and f"{user}_walk"] += 1
    root, topic = fresh_path(spark, "activity"), fresh_path(spark, "topic")
    board, checkpoint = ResultLog(spark, fresh_path(spark, "rejects")), fresh_path(spark, "cp")
    for stream in land_in_waves(spark, records):
        published = readings.activity_totals(stream, root, topic, 7, leaderboard.FILE_ORDER)
        total = readings.log_rejects(stream, check_activity_lines, board, checkpoint)

    got = Counter((r.user_activity, r.pane_index, r.activity_count) for r in published.collect())
    assert got == Counter((key, i, 7 * (i + 1)) for key, n in counts.items() for i in range(n // 7))
    assert {bytes(r.data).decode() for r in published.where("user_activity = 'é_walk'").collect()} == {
        f"é_walk: {7 * (i + 1)}" for i in range(counts["é_walk"] // 7)}
    bad = [r for r in records if r[3] == "not json" or '"soon"' in r[3]]
    assert tuple(total.first()) == (400, 400 - len(bad), len(bad))
    assert Counter(r.line_id for r in board.rejected().collect()) == Counter(r[2] for r in bad)
