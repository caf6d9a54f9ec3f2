"""One small classifier per group of rows, all trained in the same passes.

A group's rows are dealt into slices of bounded size. In each round every slice goes on from its group's
current weights for some steps of gradient descent, and the group's next weights are the mean of its slices'
weights, counted by their rows. The number of Spark jobs follows the rounds, not the groups, and a group that
holds most of the rows is trained by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.ml import CLIP, HIDDEN_LAYERS
from quarry.session import materialize

SLICE_ROWS = 20_000
ROUNDS, STEPS = 3, 60
RATE = 0.02
#: Weight penalty, shared by a group's rows, so that small groups are not learned by heart.
PENALTY = 8.0


def _layers(weights: np.ndarray, sizes: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix and offsets, as views of one flat array."""
    at = 0
    for before, after in zip(sizes, sizes[1:]):
        stop = at + before * after
        yield weights[at:stop].reshape(before, after), weights[stop:stop + after]
        at = stop + after


def first_weights(sizes: Sequence[int], seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate([np.append(rng.normal(0, a**-0.5, a * b), np.zeros(b)) for a, b in zip(sizes, sizes[1:])])


def probabilities(weights: np.ndarray, x: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Probability of label 1 per row, and the values that enter each layer."""
    inputs = [x]
    for matrix, offset in _layers(weights, sizes):
        inputs.append(np.tanh(inputs[-1] @ matrix + offset))
    return (inputs.pop()[:, 0] + 1) / 2, inputs


def gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray, sizes: Sequence[int], penalty: float) -> np.ndarray:
    """Gradient of the mean cross-entropy plus the penalty."""
    p, inputs = probabilities(weights, x, sizes)
    out = penalty * weights
    # The last tanh, moved to 0..1, is the logistic function of twice its argument.
    error = 2 * (p - y)[:, None] / len(y)
    layers = zip(list(_layers(weights, sizes))[::-1], list(_layers(out, sizes))[::-1], inputs[::-1])
    for (matrix, _), (by_matrix, by_offset), entering in layers:
        by_matrix += entering.T @ error
        by_offset += error.sum(axis=0)
        error = (error @ matrix.T) * (1 - entering**2)
    return out


def descend(weights: np.ndarray, x: np.ndarray, y: np.ndarray, sizes: Sequence[int], penalty: float, steps: int) -> np.ndarray:
    """Gradient steps whose size adapts to each weight (Adam)."""
    weights, mean, spread = weights.copy(), np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = gradient(weights, x, y, sizes, penalty)
        mean += 0.1 * (slope - mean)
        spread += 0.001 * (slope**2 - spread)
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def _matrix(rows: pa.Table, features: Sequence[str], model: pa.Table) -> np.ndarray:
    """Features scaled as the model says."""
    means, scales = (np.array(model[c][0].as_py()) for c in ("means", "scales"))
    return (np.column_stack([rows[c].to_numpy() for c in features]) - means) / scales


class GroupedClassifiers:
    """Training and evaluation over ``rows``: a ``group`` column, numeric ``features`` and ``label`` (0 or 1), none null."""

    def __init__(self, rows: DataFrame, group: str, features: Sequence[str], label: str = "label"):
        self.group, self.features, self.label = group, list(features), label
        self.sizes, self.kind = [len(self.features), *HIDDEN_LAYERS, 1], rows.schema[group].dataType.simpleString()
        data = materialize(rows.select(F.col(group).alias("group"), *(F.col(c).cast("double").alias(c) for c in [*features, label])), "grouped-rows")
        scale = lambda c: F.when(F.stddev_pop(c) > 0, F.stddev_pop(c)).otherwise(1.0)
        #: One row per group: its number of rows and slices, and how its features are scaled.
        self.groups = materialize(data.groupBy("group").agg(
            F.count("*").alias("n_rows"), F.ceil(F.count("*") / SLICE_ROWS).alias("slices"),
            (F.max(label) > F.min(label)).alias("both_labels"),
            F.array(*map(F.avg, self.features)).alias("means"), F.array(*map(scale, self.features)).alias("scales")), "groups")
        self.rows = data.join(self.groups.select("group", "slices"), "group").withColumn(
            "slice", F.pmod(F.xxhash64(F.monotonically_increasing_id()), "slices")).drop("slices")

    def _with_models(self, models: DataFrame, run, kind: str) -> DataFrame:
        """Call ``run(rows, model)`` for each slice, with its group's model as one row."""
        each = models.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
        key = ["group", "slice"]
        return self.rows.groupBy(*key).cogroup(each.groupBy(*key)).applyInArrow(run, kind)

    def fit(self, rounds: int = ROUNDS, steps: int = STEPS) -> DataFrame:
        """One model per group: ``group, n_rows, slices, both_labels, means, scales, weights``."""
        features, label, sizes = self.features, self.label, self.sizes

        def train(rows: pa.Table, model: pa.Table) -> pa.Table:
            weights = np.array(model["weights"][0].as_py())
            if rows.num_rows:
                weights = descend(weights, _matrix(rows, features, model), rows[label].to_numpy(), sizes,
                                  PENALTY / model["n_rows"][0].as_py(), steps)
            count = len(weights)
            return pa.table({"group": pa.repeat(model["group"][0], count), "place": np.arange(count, dtype=np.int32),
                             "sum": weights * rows.num_rows, "n": np.full(count, rows.num_rows)})

        weights = F.array(*map(F.lit, first_weights(sizes).tolist()))
        models = self.groups.withColumn("weights", weights)
        for _ in range(rounds):
            means = (self._with_models(models, train, f"group {self.kind}, place int, sum double, n long")
                     .groupBy("group", "place").agg((F.sum("sum") / F.sum("n")).alias("weight"))
                     .groupBy("group").agg(F.array_sort(F.collect_list(F.struct("place", "weight"))).alias("weights")))
            models = materialize(self.groups.join(means.select("group", F.col("weights.weight").alias("weights")), "group"), "models")
        return models.withColumnRenamed("group", self.group)

    def evaluate(self, models: DataFrame) -> DataFrame:
        """Accuracy and mean clipped cross-entropy of each group's model on the group's rows."""
        features, label, sizes = self.features, self.label, self.sizes

        def judge(rows: pa.Table, model: pa.Table) -> pa.Table:
            y = rows[label].to_numpy()
            p, _ = probabilities(np.array(model["weights"][0].as_py()), _matrix(rows, features, model), sizes)
            q = np.clip(p, CLIP, 1 - CLIP)
            return pa.table({"group": pa.repeat(model["group"][0], 1), "n": [len(y)], "right": [int(((p > 0.5) == y).sum())],
                             "loss": [float(-(y * np.log(q) + (1 - y) * np.log(1 - q)).sum())]})

        found = self._with_models(models.withColumnRenamed(self.group, "group"), judge, f"group {self.kind}, n long, right long, loss double")
        return found.groupBy(F.col("group").alias(self.group)).agg(
            F.sum("n").alias("n_rows"), (F.sum("right") / F.sum("n")).alias("accuracy"), (F.sum("loss") / F.sum("n")).alias("loss"))


def score_groups(rows: DataFrame, models: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """``rows`` with the ``probability`` of label 1 by their group's model, null for groups without one.

    ``rows`` are counted first, so they should be stored.
    """
    features, sizes = list(features), [len(features), *HIDDEN_LAYERS, 1]
    slices = -(-rows.count() // SLICE_ROWS) or 1
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slices)).alias("slice")
    each = models.select(group, "means", "scales", "weights", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))

    def run(rows: pa.Table, model: pa.Table) -> pa.Table:
        found = pa.nulls(rows.num_rows, pa.float64())
        if rows.num_rows and model.num_rows:
            p, _ = probabilities(np.array(model["weights"][0].as_py()), _matrix(rows, features, model), sizes)
            found = pa.array(p)
        return rows.drop(["slice"]).append_column("probability", found)

    return (rows.select("*", part).groupBy(group, "slice").cogroup(each.groupBy(group, "slice"))
            .applyInArrow(run, StructType([*rows.schema.fields]).add("probability", "double")))


def save_models(models: DataFrame, group: str, path: str) -> None:
    """Write each group's model under ``path``, in the place of the group's last one; other groups' models stay."""
    models.write.partitionBy(group).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
