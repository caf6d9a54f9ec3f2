"""Scoring through a service that fails and refuses, and requests with bad bodies; all rows are made up for the tests."""

from __future__ import annotations

import json

import pytest

from quarry.operators import ml
from quarry.operators.remote import RequestFailed, RequestRefused, score_remotely


def made_up_service():
    """Doubles ``x``; refuses nulls, fails on every first sending of an odd sum, and always for 13."""
    def connect():
        seen = set()

        def send(body):
            values = [r["x"] for r in json.loads(body)]
            if None in values:
                raise RequestRefused
            if 13 in values or (sum(values) % 2 and body not in seen):
                seen.add(body)
                raise RequestFailed
            return json.dumps([{"y": 2 * v} for v in values])
        return send
    return connect


@pytest.mark.parametrize("batch_size", [1, 7, 100])
def test_no_row_is_lost_or_doubled(spark, batch_size):
    rows = [(i, None if i % 9 == 4 else i % 12, "mine") for i in range(200)] + [(0, 0, "mine")]
    frame = spark.createDataFrame(rows, "id INT, x INT, status STRING")
    found = score_remotely(frame, ["x"], made_up_service(), batch_size, attempts=3, pause=0.001).collect()
    assert sorted(r["id"] for r in found) == sorted(r[0] for r in rows)
    for r in found:
        assert (r["status"], r["answer"]) == (("refused", None) if r["x"] is None else ("scored", json.dumps({"y": 2 * r["x"]}, separators=(",", ":"))))
    assert score_remotely(frame.limit(0), ["x"], made_up_service()).count() == 0


def test_rows_without_an_answer_are_set_aside(spark):
    frame = spark.createDataFrame([(13,), (2,)], "x INT")
    found = score_remotely(frame, ["x"], made_up_service(), batch_size=1, attempts=2, pause=0.001).collect()
    assert {r["x"]: r["status"] for r in found} == {13: "failed", 2: "scored"}


def test_bad_requests_are_reported_and_cost_no_other_request(spark):
    bodies = ['[{"ntp": "\\t6 ", "age": 1}, {"bmi": ""}]', '{"ntp": 1}', '[1]', "[{", None, "[]", '[{"ntp": "six"}, {"ntp": 1}]', '[{"ntp": null}]']
    values, rejected = ml.request_values(spark.createDataFrame(list(enumerate(bodies)), "request_id LONG, body STRING"))
    assert {(r["request_id"], r["record_no"], r["ntp"]) for r in values.collect()} == {(0, 0, 6.0), (0, 1, 0.0), (7, 0, 0.0)}
    assert {tuple(r) for r in rejected.collect()} == {(1, "body"), (2, "body"), (3, "body"), (4, "body"), (6, "value")}
