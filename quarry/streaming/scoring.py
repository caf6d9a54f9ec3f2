"""Scoring a running stream of requests with a model that is trained anew for every day.

A day's model learns from the records that were appended to training tables before that day began. It is trained
when the first requests of the day arrive, saved beside the others, and used from that micro-batch on, so the
stream takes up each new model without a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.operators.many_models import GroupedClassifiers, save_models, score_groups
from quarry.operators.ml import FEATURES, LABEL, request_values
from quarry.operators.tables import Replay, appended_records
from quarry.session import materialize
from quarry.streaming.log import ResultLog, Step, run_logged

MODEL_SCHEMA = ("n_rows BIGINT, slices BIGINT, both_labels BOOLEAN, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, "
                "weights ARRAY<DOUBLE>, model_day DATE")


def training_records(requests: DataFrame) -> DataFrame:
    """Complete, labelled records of all successful appends, with the time ``received_at`` of each."""
    appended = appended_records(Replay(requests), [*FEATURES, LABEL]).dropna().where(F.col(LABEL).isin(0.0, 1.0))
    times = requests.select(F.col("request_id").alias("put_id"), "received_at")
    return materialize(appended.join(times, "put_id").drop("put_id", "id"), "training-records")


def landed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of requests landing as Parquet under ``folder``."""
    return spark.readStream.schema("request_id BIGINT, received_at TIMESTAMP, body STRING").parquet(folder)


def saved_models(spark: SparkSession, path: str) -> DataFrame:
    """One model per day; a day without training records has none."""
    spark.createDataFrame([], MODEL_SCHEMA).write.partitionBy("model_day").mode("append").parquet(path)
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def train_missing_days(days: DataFrame, training: DataFrame, path: str) -> DataFrame:
    """Train and save a model for each of ``days`` that has none yet; returns the models of all days."""
    spark = days.sparkSession
    missing = [r[0] for r in days.join(saved_models(spark, path), "model_day", "left_anti").select("model_day").distinct().collect()]
    if missing:
        # A record serves every missing day after its own; there are as many days as the micro-batch spans.
        since = F.explode(F.filter(F.array(*map(F.lit, missing)), lambda day: F.col("received_at") < day.cast("timestamp")))
        rows = training.select(since.alias("model_day"), *FEATURES, LABEL)
        models = GroupedClassifiers(rows, "model_day", FEATURES, LABEL).fit()
        save_models(models, "model_day", path)
    return saved_models(spark, path)


def score_with_daily_models(requests: DataFrame, training: DataFrame, models: str, board: ResultLog, checkpoint: str) -> DataFrame:
    """Score the records of all requests that have landed, each with the model of the UTC day it came in.

    Returns all scores so far: ``request_id, record_no, model_day, n_train, probability, class``. ``class`` is
    null if the day's training records don't hold both labels. ``board.rejected()`` has the requests whose body
    is no array of objects or holds a value that is no number.
    """
    def step(batch: DataFrame, last: Row | None, _: DataFrame | None) -> Step:
        values, rejected = request_values(batch.withColumn("model_day", F.to_date("received_at")), ("request_id", "model_day"))
        stored = materialize(values, "stream-records")
        trained = train_missing_days(stored.select("model_day").distinct(), training, models)
        scored = score_groups(stored, trained.where("both_labels"), "model_day", FEATURES)
        counted = scored.join(F.broadcast(trained.select("model_day", F.col("n_rows").alias("n_train"))), "model_day", "left")
        results = counted.select("request_id", "record_no", "model_day", F.coalesce("n_train", F.lit(0).cast("long")).alias("n_train"),
                                 "probability", (F.col("probability") > 0.5).cast("int").alias("class"))
        return Step(results, None, [], {"n_lines": batch.count(), "n_rejected": rejected.count()}, rejected)

    run_logged(requests, board, checkpoint, step)
    return board.results().drop("epoch")
