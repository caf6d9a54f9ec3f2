"""Text, supporter and model jobs against brute-force Python, round trips and held-out accuracy."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from quarry.operators import ml as mlops
from quarry.plans import fans, ml, text
from quarry.sources import jsonio
from quarry.sources.catalog import drop_columns, project_to_schema
from quarry.sources.tables import read_table

FOLDERS = ["odd", "sf0.001"]


def lines_of(spark, root):
    return [r.value for r in read_table(spark, root, "text_lines").select("value").collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_count_matches_python_tokenizer(spark, data_dir, folder):
    root = str(data_dir / folder)
    want = Counter(t for line in lines_of(spark, root) if line is not None
                   for t in regex.findall(r"[\p{L}\p{N}_']+", line))
    got = {r.word: r["count"] for r in text.word_count(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ascii_tokens_match_python(spark, data_dir, folder):
    root = str(data_dir / folder)
    want = Counter(t for line in lines_of(spark, root) if line is not None
                   for t in regex.findall(r"[A-Za-z']+", line))
    got = Counter(r.token for r in text.tokenize_ascii(spark, root).select("token").collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_prefix_totals_match_python(spark, data_dir, folder):
    root = str(data_dir / folder)
    counts = {r.word: r["count"] for r in text.word_count(spark, root).collect()}
    want = {"StartwithA_key": sum(n for w, n in counts.items() if w.lower().startswith("a")),
            "StartwithB_key": sum(n for w, n in counts.items() if w.lower().startswith("b"))}
    got = {r.label: r.total for r in text.prefix_totals(spark, root).collect()}
    assert got == {k: v for k, v in want.items() if v}


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_sink_round_trip_keeps_every_line(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = Counter(r.value for r in text.sink_text_lines(spark, root).collect())
    assert got == Counter(lines_of(spark, root))


@pytest.mark.parametrize("folder", FOLDERS)
def test_club_routing_and_name_lists(spark, data_dir, folder):
    root = str(data_dir / folder)
    rows = read_table(spark, root, "fan_rows").select("name", "club").collect()

    def label(club):
        if club is None:
            return None
        c = club.lower()
        return "realmadrid" if c.startswith("realmadrid") else "barcelona" if c.startswith("b") else None

    routed = Counter(label(r.club) for r in rows if label(r.club))
    got = Counter(r.label for r in fans.route_by_prefix(spark, root).collect())
    assert got == routed
    by_club = {r.club: r for r in fans.fans_by_club(read_table(spark, root, "fan_rows")).collect()}
    for club, n in routed.items():
        assert by_club[club].n_names == sum(1 for r in rows if label(r.club) == club and r.name is not None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_records_round_trip(spark, data_dir, folder):
    root = str(data_dir / folder)
    back = fans.sink_json_records_roundtrip(spark, root).drop("n_keys")
    cols = fans.FAN_COLUMNS
    want = read_table(spark, root, "fan_rows").select(
        F.col("row_id").cast("bigint"), *[F.col(c).cast("string") for c in cols[1:]])
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in want.collect())


def test_held_out_accuracy_beats_majority_class(spark, data_dir):
    root = str(data_dir / "sf0.01")
    train, test = ml._train_test(spark, root)
    model = mlops.train_mlp(train)
    metrics = mlops.evaluate(mlops.score(model, test)).first()
    labels = [r.label for r in test.select("label").collect()]
    majority = max(labels.count(0.0), labels.count(1.0)) / len(labels)
    assert metrics.accuracy >= majority - 0.02
    assert metrics.accuracy > 0.6


def test_saved_model_scores_unchanged(spark, data_dir):
    rows = ml.model_save_load(spark, str(data_dir / "sf0.001")).collect()
    assert rows
    assert all(r.class_before == r.class_after for r in rows)
    assert all(abs(r.probability_before - r.probability_after) < 1e-12 for r in rows)


def test_remote_scoring_keeps_first_reply_record(spark):
    # Made-up measurement rows, including one with a missing value.
    df = spark.createDataFrame(
        [(1, 6.0, 148.0, 72.0, 35.0, 0.0, 33.6, 0.627, 50.0),
         (2, 1.0, 85.0, 66.0, 29.0, 0.0, 26.6, 0.351, 31.0),
         (3, 0.0, None, 0.0, 0.0, 0.0, 0.0, 0.0, 21.0)],
        "id INT, " + ", ".join(f"{c} DOUBLE" for c in mlops.FEATURES))
    predictor = mlops.fixed_predictor()

    def make_transport():
        # A stand-in endpoint: answers each request with its score and a second, ignored record.
        def send(bodies):
            out = []
            for body in bodies:
                rec = json.loads(body)[0]
                x = np.array([[rec.get(c) or 0.0 for c in mlops.FEATURES]])
                out.append(json.dumps([{"class": int(predictor(x)[0] > 0.5)}, {"class": -1}]))
            return out
        return send

    got = {r.id: json.loads(r.reply)["class"]
           for r in mlops.predict_remote(df, make_transport, batch_size=2).collect()}
    want = {r.id: r["class"] for r in mlops.predict_batched(df.fillna(0.0), mlops.fixed_predictor).collect()}
    assert got == want


def test_project_to_schema_keeps_declared_columns(spark):
    df = spark.createDataFrame([("u1", 5, "x"), (None, None, "y")], "user STRING, total INT, extra STRING")
    out = project_to_schema(df, "total BIGINT, user STRING")
    assert out.dtypes == [("total", "bigint"), ("user", "string")]
    assert sorted(out.collect(), key=str) == sorted([(5, "u1"), (None, None)], key=str)
    assert drop_columns(df, "extra").columns == ["user", "total"]
    with pytest.raises(ValueError):
        project_to_schema(df, "missing STRING")


def test_request_bodies_are_decoded_a_part_at_a_time(spark, monkeypatch):
    bodies = pd.Series(["x" * n for n in (5, 0, 90, 3, 40, 40, 40, 7)] + [None], index=range(9))
    monkeypatch.setattr(jsonio, "PART_CHARS", 50)
    parts = [list(p) for p in jsonio._parts(bodies)]
    assert [b for p in parts for b in p] == list(bodies) and len(parts) > 3
    assert all(sum(len(b or "") for b in p[1:]) <= 50 for p in parts)


def test_records_of_many_large_bodies_stay_with_their_requests(spark):
    # Made-up requests: together they are several times what is decoded at once.
    requests = spark.range(0, 3000, 1, 1).selectExpr(
        "id as request_id", "if(id % 7 = 0, null, concat('[', array_join(array_repeat(concat('{\"v\": ', id, '.0}'), 40), ','), ']')) as body")
    found = jsonio.scan_json_records(requests, ["v"]).groupBy("request_id", "v").count().collect()
    assert sorted(map(tuple, found)) == [(i, f"{i}.0", 40) for i in range(3000) if i % 7]


def test_request_bodies_are_decoded_once(spark):
    requests = spark.createDataFrame([(1, '[{"v": 1}]'), (2, "[]"), (3, None)], "request_id INT, body STRING")
    records = jsonio.scan_json_records(requests, ["v"])
    assert records._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in records.collect()] == [(1, 0, "1")]
