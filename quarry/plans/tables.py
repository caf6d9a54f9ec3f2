"""Training-table service jobs over ``db_requests``: replayed create, append, read and drop
requests, and one classifier trained per final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.operators.many_models import GroupedClassifiers, save_models
from quarry.operators.tables import Replay, wide_rows
from quarry.session import fresh_path
from quarry.sources.tables import read_table

TRAINING_COLUMNS = [*ml.FEATURES, ml.LABEL]


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "db_requests").select("request_id", "method", "table_name", "body")


def _report(replay: Replay, output: str | None) -> None:
    if output:
        replay.failures().write.mode("errorifexists").parquet(output)


def table_create(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """Tables created by the POST requests: id at position 0, then one double column per name."""
    replay = Replay(_requests(spark, root), methods=("POST",))
    _report(replay, failures)
    return replay.created_catalog().select("table_name", F.col("position").cast("int"),
                                           "column_name", "data_type")


def table_append(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """Final rows after the POST and PUT requests, ids 1..n per table in append order."""
    replay = Replay(_requests(spark, root), methods=("POST", "PUT"))
    _report(replay, failures)
    return replay.final_rows()


def table_read(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """The rows each GET request returns, numbered from 0 in id order, without the id."""
    replay = Replay(_requests(spark, root))
    _report(replay, failures)
    return replay.reads()


def table_drop(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """Each DELETE request: whether it dropped a table, and how many rows that table held."""
    replay = Replay(_requests(spark, root))
    _report(replay, failures)
    return replay.drops()


def training_table_service_job(spark: SparkSession, root: str, failures: str | None = None) -> DataFrame:
    """Every request applied in order; the final rows of every existing table."""
    replay = Replay(_requests(spark, root))
    _report(replay, failures or fresh_path(spark, "table-service-failures"))
    return replay.final_rows()


def training_service_job(spark: SparkSession, root: str, output: str | None = None, model: str = "mlp") -> DataFrame:
    """One classifier per final table that declares the nine training columns, with its metrics on the table's rows.

    All tables are trained in the same passes. The models are saved in ``output``, one folder per table.
    """
    ml.check_model_name(model)
    replay = Replay(_requests(spark, root))
    cols = replay.final_columns().where(
        F.forall(F.array(*[F.lit(c) for c in TRAINING_COLUMNS]), lambda c: F.array_contains(F.col("columns"), c)))
    rows = wide_rows(replay.final_rows().join(cols.select("table_name"), "table_name", "left_semi"),
                     TRAINING_COLUMNS)
    training = rows.dropna(subset=TRAINING_COLUMNS).where(F.col(ml.LABEL).isin(0.0, 1.0))
    classifiers = GroupedClassifiers(training, "table_name", ml.FEATURES, ml.LABEL)
    models = classifiers.fit()
    save_models(models, "table_name", output or fresh_path(spark, "table-models"))
    return classifiers.evaluate(models)
