"""Edge cases of parsers, number conversion, watermark look-ups, job metrics and topic copies."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from quarry.functions.numeric import cast_numeric_strict
from quarry.operators.parse import check_game_lines
from quarry.plans import game, ml
from quarry.sources.tables import read_table
from quarry.streaming import jobs, sources


def test_extreme_times_and_line_ends(spark):
    lines = ["u,t,5,-9223372036854775808", "u,t,5\r,1000", "u,t,5,1000\r", "u,t, 5 ,1000"]
    found = check_game_lines(spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id int, value string")).orderBy("line_id").collect()
    assert [r["reject_reason"] for r in found][1:] == ["score", "time", None]
    assert found[0]["event_time"] is None


def test_numbers_lose_all_surrounding_white_space(spark):
    rows = spark.createDataFrame([("\t1.5\n",), (" \t",), ("2e1\r",)], "v string")
    assert [r[0] for r in rows.select(cast_numeric_strict("v")).collect()] == [1.5, None, 20.0]


@pytest.mark.parametrize("job", [game.leaderboard_plain_job, game.leaderboard_sliding_job])
def test_reject_metrics_count_each_line_once(spark, data_dir, caplog, job):
    root = str(data_dir / "sf0.001")
    with caplog.at_level(logging.INFO):
        job(spark, root)
    lines = read_table(spark, root, "game_lines").count()
    assert f"{lines} lines" in caplog.text


def test_filters_reach_the_scan(spark, data_dir):
    plan = ml.scan_csv_fields(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(file_name), StringStartsWith(file_name,train/)" in plan


def test_topic_copies_keep_late_first_deliveries_and_drop_repeats(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    message = lambda i, hours: (i, start + dt.timedelta(hours=hours), b"x")
    waves = [[message(1, 0), message(2, 5), message(2, 5)], [message(3, 2), message(1, 0), message(4, 6)]]
    topic = f"{tmp_path}/topic"
    for wave in waves:
        spark.createDataFrame(wave, sources.MESSAGE_SCHEMA).write.mode("append").parquet(topic)
        out = jobs.distinct_messages_job(spark, sources.Topic(topic), f"{tmp_path}/out", f"{tmp_path}/positions")
    assert sorted(r["message_id"] for r in out.collect()) == [1, 2, 3, 4]
