"""Classifiers of many groups, trained together, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import many_models
from quarry.session import fresh_path


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    sizes, x, y = [3, 4, 2, 1], rng.normal(size=(20, 3)), rng.integers(0, 2, 20)
    weights = many_models.first_weights(sizes)

    def loss(w):
        p, _ = many_models.probabilities(w, x, sizes)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean() + 0.1 * (w**2).sum() / 2

    slope = many_models.gradient(weights, x, y, sizes, 0.1)
    for i, step in enumerate(np.eye(len(weights)) * 1e-6):
        assert slope[i] == pytest.approx((loss(weights + step) - loss(weights - step)) / 2e-6, abs=1e-6)


def test_each_group_learns_its_own_rule_in_shared_passes(spark, monkeypatch):
    monkeypatch.setattr(many_models, "SLICE_ROWS", 400)
    rng = np.random.default_rng(2)
    rows = []
    for group, sign, size in (("large", 1, 1500), ("other", -1, 250), ("é/=", 1, 60)):
        a, b = rng.normal(50, 9, size), rng.normal(size=size)
        rows += [(group, float(p), float(q), int(sign * (p - 50) / 9 + q > 0), "x") for p, q in zip(a, b)]
    rows += [("single", 1.0, 1.0, 1, "x")]
    frame = spark.createDataFrame(rows, "name STRING, a DOUBLE, b DOUBLE, won INT, slice STRING")
    classifiers = many_models.GroupedClassifiers(frame, "name", ["a", "b"], "won")
    models = classifiers.fit()
    found = {r["name"]: r for r in classifiers.evaluate(models).collect()}
    assert {k: r["n_rows"] for k, r in found.items()} == {"large": 1500, "other": 250, "é/=": 60, "single": 1}
    assert all(r["accuracy"] > 0.93 and r["loss"] < 0.3 for k, r in found.items() if k != "single")

    path = fresh_path(spark, "models")
    many_models.save_models(models, "name", path)
    many_models.save_models(models.where("name = 'other'").selectExpr("name", "n_rows + 1 AS n_rows", "slices", "means", "scales", "weights"), "name", path)
    saved = {r["name"]: r["n_rows"] for r in spark.read.parquet(path).collect()}
    assert saved == {"large": 1500, "other": 251, "é/=": 60, "single": 1}
    assert many_models.GroupedClassifiers(frame.limit(0), "name", ["a", "b"], "won").fit().count() == 0
