"""Measurement jobs: content-hash split, training, evaluation, model files and scoring.

Input is ``measurement_lines``: CSV lines of eight measurements (``train/`` files add the label
``class``), and ``scoring_requests``: JSON bodies posted to a scoring service. A training run saves
its model and metrics under an output folder; scoring runs load a model from such a folder, and
train one first when none is given.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import format_metrics_csv, format_metrics_json
from quarry.functions.hashing import hash_split as hash_split_rows
from quarry.functions.numeric import cast_numeric_strict, decimal_or_null
from quarry.operators import ml
from quarry.operators.remote import SCORED, score_remotely
from quarry.operators.running import prefix_scan
from quarry.session import fresh_path, materialize
from quarry.sources.csv import scan_csv_fields as split_csv_fields
from quarry.sources.jsonio import scan_json_records as json_records, sink_json_records
from quarry.sources.tables import read_table
from quarry.sources.text import sink_text

log = logging.getLogger(__name__)

SPLIT_RATIOS = (8, 2)
TRAIN_PREFIX, PREDICT_PREFIX = "train/", "predict/"


def _measurements(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    df = read_table(spark, root, "measurement_lines").select("line_id", "file_name", "line_no", "value")
    return df if prefix is None else df.where(F.col("file_name").startswith(prefix))


def _split(spark: SparkSession, root: str) -> DataFrame:
    """Training lines with bucket, part and split (train or test), every line as it is."""
    return hash_split_rows(_measurements(spark, root, TRAIN_PREFIX), SPLIT_RATIOS)


def hash_split(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement line with its content-hash bucket, part and split for ratios 8:2."""
    return hash_split_rows(_measurements(spark, root), SPLIT_RATIOS).select("line_id", "bucket", "part", "split")


def write_split_part(df: DataFrame, path: str) -> None:
    """Write line_id and the line itself as CSV text, quoting where needed."""
    df.select("line_id", "value").write.mode("errorifexists").option("escape", '"').csv(path)


def read_split_part(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("line_id bigint, value string").option("escape", '"').csv(path)


def train_test_split_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Split training lines 8:2 by content hash and write each part as CSV text files."""
    out = output or fresh_path(spark, "train-test-split")
    stored = materialize(_split(spark, root).select("line_id", "value", "bucket", "split"), "split")
    for part in ("train", "test"):
        write_split_part(stored.where(F.col("split") == part), f"{out}/{part}")
    return stored


def scan_csv_fields(spark: SparkSession, root: str) -> DataFrame:
    """Training lines split as CSV into the nine named text fields."""
    return split_csv_fields(_measurements(spark, root, TRAIN_PREFIX), [*ml.FEATURES, ml.LABEL])


def _valid_training(spark: SparkSession, root: str) -> DataFrame:
    return ml.valid_training_lines(_measurements(spark, root, TRAIN_PREFIX))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid training lines as line_id, features (the eight named values) and label."""
    return _valid_training(spark, root).select(
        "line_id", ml.assemble_features().alias("features"), "label")


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and mean cross-entropy of the fixed baseline predictor on the valid lines."""
    rows = _valid_training(spark, root)
    p = ml.fixed_probability()
    scored = rows.select("label", p.alias("probability"),
                         F.when(p > 0.5, 1).otherwise(0).alias("class"))
    return ml.evaluate(scored)


def _write_metrics(metrics: DataFrame, path: str) -> None:
    sink_text(metrics.select(format_metrics_json("accuracy", "loss").alias("line")), f"{path}/json")
    sink_text(metrics.select(format_metrics_csv("accuracy", "loss").alias("line")), f"{path}/csv")


def train_evaluate_save_job(spark: SparkSession, root: str, output: str | None = None,
                            model: str = "mlp") -> DataFrame:
    """Train on every valid training line, evaluate on the same rows, save model and metrics."""
    ml.check_model_name(model)
    out = output or fresh_path(spark, "train-evaluate-save")
    rows = materialize(_valid_training(spark, root), "valid-training")
    fitted = ml.train_mlp(rows, model)
    ml.save_model(fitted, f"{out}/model")
    metrics = materialize(ml.evaluate(ml.score(fitted, rows)), "metrics")
    _write_metrics(metrics, f"{out}/metrics")
    return metrics


def run_split_train_evaluate(spark: SparkSession, root: str, output: str, model: str = "mlp") -> DataFrame:
    """Split, write both parts, train on valid train lines, save model and per-part metrics."""
    ml.check_model_name(model)
    split = materialize(_split(spark, root).select("line_id", "value", "split"), "split")
    for part in ("train", "test"):
        write_split_part(split.where(F.col("split") == part), f"{output}/{part}")
    valid = ml.valid_training_lines(split)
    fitted = ml.train_mlp(valid.where(F.col("split") == "train"), model)
    ml.save_model(fitted, f"{output}/model")
    scored = ml.score(fitted, valid)
    metrics = materialize(
        scored.groupBy("split").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg((F.col("class").cast("double") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg(ml.clipped_log_loss(F.col("probability"), F.col("label"))).alias("loss")),
        "split-metrics")
    _write_metrics(metrics.where(F.col("split") == "test"), f"{output}/metrics")
    _write_metrics(metrics.where(F.col("split") == "train"), f"{output}/metrics-train")
    return metrics


def split_train_evaluate_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Hash-split 8:2, write the parts, train on the train part, report metrics for both parts."""
    return run_split_train_evaluate(spark, root, output or fresh_path(spark, "split-train-evaluate"))


def _trained_folder(spark: SparkSession, root: str, model_dir: str | None) -> str:
    if model_dir:
        return model_dir
    folder = fresh_path(spark, "split-train-evaluate")
    run_split_train_evaluate(spark, root, folder)
    return folder


def run_batch_scoring(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Read the written test part back, drop the label, score with the saved model, write JSON."""
    test = read_split_part(spark, f"{folder}/test")
    rows = ml.valid_training_lines(test).drop("label")
    fitted = ml.load_model(f"{folder}/model")
    scored = ml.score(fitted, rows).select("line_id", *ml.FEATURES, "class")
    stored = materialize(scored, "batch-scores")
    sink_json_records(stored, output)
    return stored


def batch_scoring_job(spark: SparkSession, root: str, model_dir: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Score the test part of the split with the saved model; write features and class as JSON."""
    folder = _trained_folder(spark, root, model_dir)
    return run_batch_scoring(spark, folder, output or fresh_path(spark, "batch-scores-out"))


def split_train_score_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The whole flow: split, train, save, then score the written test part with the saved model."""
    folder = output or fresh_path(spark, "split-train-score")
    run_split_train_evaluate(spark, root, folder)
    return run_batch_scoring(spark, folder, f"{folder}/predictions")


def cross_validation_job(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Metrics of the classifier on each fold of the valid lines, fitted on the other folds.

    Folds are parts of the content hash, so equal lines are never on both sides.
    """
    lines = hash_split_rows(_measurements(spark, root, TRAIN_PREFIX), [1] * folds)
    rows = materialize(ml.valid_training_lines(lines).select(F.col("part").cast("int").alias("fold"), *ml.FEATURES, "label"), "folds")
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    results = []
    for fold in sorted(sizes):
        n_train = sum(sizes.values()) - sizes[fold]
        # Nothing to learn from when all lines are in one fold: the fold is counted without metrics.
        metrics = (None, None)
        if n_train:
            fitted = ml.train_mlp(rows.where(F.col("fold") != fold))
            metrics = ml.evaluate(ml.score(fitted, rows.where(F.col("fold") == fold))).select("accuracy", "loss").first()
        results.append((fold, n_train, sizes[fold], *metrics))
    return spark.createDataFrame(results, "fold int, n_train bigint, n_test bigint, accuracy double, loss double")


def _train_test(spark: SparkSession, root: str):
    valid = ml.valid_training_lines(_split(spark, root))
    return valid.where(F.col("split") == "train"), valid.where(F.col("split") == "test")


def train_mlp(spark: SparkSession, root: str, model: str = "mlp") -> DataFrame:
    """Fit on valid train-part lines and return probability and class for the test part."""
    train, test = _train_test(spark, root)
    fitted = ml.train_mlp(train, model)
    return ml.score(fitted, test.drop("label")).select("line_id", "probability", "class")


def predict(spark: SparkSession, root: str) -> DataFrame:
    """Test-part lines as given, with the class predicted by the model fitted on the train part."""
    train, test = _train_test(spark, root)
    fitted = ml.train_mlp(train)
    return ml.score(fitted, test.drop("label")).select("line_id", "value", "class")


def model_save_load(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Save a fitted model over whatever model ``model_dir`` holds, reload it, score with both.

    The reload happens in a new session; both copies score the same stored test rows, so any
    difference in the results comes from the saved model alone.
    """
    train, test = _train_test(spark, root)
    path = model_dir or f"{fresh_path(spark, 'models')}/mlp"
    fitted = ml.train_mlp(train)
    ml.save_model(fitted, path)
    rows_path = fresh_path(spark, "score-rows")
    test.drop("label").write.parquet(rows_path)
    before = ml.score(fitted, spark.read.parquet(rows_path)).select(
        "line_id", F.col("class").alias("class_before"), F.col("probability").alias("probability_before"))
    other = spark.newSession()
    loaded = ml.load_model(path)
    after_path = fresh_path(spark, "scores-after-load")
    ml.score(loaded, other.read.parquet(rows_path)).select(
        "line_id", F.col("class").alias("class_after"), F.col("probability").alias("probability_after")) \
        .write.parquet(after_path)
    after = spark.read.parquet(after_path)
    return before.join(after, "line_id").select("line_id", "class_before", "class_after",
                                                "probability_before", "probability_after")


def _scoring_kept(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    kept, rejected = ml.scoring_lines(_measurements(spark, root, PREDICT_PREFIX))
    if quarantine:
        rejected.select("line_id", "file_name", "value").write.mode("errorifexists").parquet(quarantine)
    return kept


def prediction_job(spark: SparkSession, root: str, model_dir: str | None = None,
                   output: str | None = None) -> DataFrame:
    """Score unlabelled lines (empty fields as 0) with the saved model; write JSON predictions."""
    folder = _trained_folder(spark, root, model_dir)
    out = output or fresh_path(spark, "predictions")
    kept = _scoring_kept(spark, root, quarantine=f"{out}/rejected")
    fitted = ml.load_model(f"{folder}/model")
    stored = materialize(ml.score(fitted, kept).select("line_id", *ml.FEATURES, "class"), "predictions")
    sink_json_records(stored, f"{out}/records")
    return stored


def predict_batched(spark: SparkSession, root: str, batch_size: int = 75) -> DataFrame:
    """Unlabelled lines scored in Arrow batches by the fixed predictor, built once per worker."""
    kept = _scoring_kept(spark, root)
    scored = ml.predict_batched(kept, ml.fixed_predictor, batch_size=batch_size)
    return scored.select("line_id", "probability", "class")


def remote_scoring_job(spark: SparkSession, root: str, make_transport: Callable[[], Callable[[str], str]],
                       output: str | None = None, batch_size: int = 50) -> DataFrame:
    """Score unlabelled lines through a prediction service: line_id, status and class.

    The answers are written as JSON records, and lines without one are set aside with their line_id.
    """
    out = output or fresh_path(spark, "remote-predictions")
    kept, _ = ml.scoring_lines(_measurements(spark, root, PREDICT_PREFIX), missing=None)
    scored = materialize(score_remotely(kept.select("line_id", *ml.FEATURES), ml.FEATURES, make_transport, batch_size), "remote-scores")
    scored.where(F.col("status") == SCORED).select("answer").write.text(f"{out}/records")
    scored.where(F.col("status") != SCORED).select("line_id", "status").write.parquet(f"{out}/set-aside")
    return scored.select("line_id", "status", F.get_json_object("answer", "$.class").cast("int").alias("class"))


def _scan_table_name(spark: SparkSession) -> tuple[str, str]:
    path = fresh_path(spark, "training-table")
    return "training_rows_" + path.rsplit("-", 1)[-1], path


def load_training_table(spark: SparkSession, rows: DataFrame, name: str, location: str) -> None:
    """Create an external catalog table (id plus the nine doubles) and fill it with ``rows``."""
    cols = ", ".join(f"`{c}` DOUBLE" for c in [*ml.FEATURES, ml.LABEL])
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` (id BIGINT, {cols}) USING parquet LOCATION '{location}'")
    rows.select(F.col("line_id").alias("id"), *ml.FEATURES, F.col("label").alias(ml.LABEL)) \
        .write.insertInto(name)


def scan_table_query(spark: SparkSession, root: str, query: str = "SELECT * FROM {table}") -> DataFrame:
    """Valid training lines loaded into a catalog table and read back with a SQL query."""
    name, location = _scan_table_name(spark)
    load_training_table(spark, _valid_training(spark, root), name, location)
    return spark.sql(query.format(table=f"`{name}`"))


def train_from_table_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Train from a catalog table read with SELECT *, binding features by column name."""
    out = output or fresh_path(spark, "train-from-table")
    rows = scan_table_query(spark, root).withColumnRenamed(ml.LABEL, "label")
    fitted = ml.train_mlp(rows)
    ml.save_model(fitted, f"{out}/model")
    metrics = materialize(ml.evaluate(ml.score(fitted, rows)), "table-metrics")
    sink_text(metrics.select(format_metrics_json("accuracy", "loss").alias("line")), f"{out}/metrics")
    return metrics


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_requests").select("request_id", "body")


def scan_json_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per object of each request body's JSON array, values as text."""
    return json_records(_requests(spark, root), ml.FEATURES)


def cast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every feature value of the request records as a double; other text fails the query."""
    recs = json_records(_requests(spark, root), ml.FEATURES)
    return recs.select("request_id", "record_no", *[cast_numeric_strict(c, c).alias(c) for c in ml.FEATURES])


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """The converted records with every missing value set to 0."""
    return cast_numeric(spark, root).na.fill(0.0, subset=ml.FEATURES)


def prediction_service_job(spark: SparkSession, root: str, model_dir: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Score every record of the scoring requests with the saved model; bad requests reported."""
    folder = _trained_folder(spark, root, model_dir)
    out = output or fresh_path(spark, "scoring-service")
    values, bad = ml.request_values(_requests(spark, root))
    bad.write.mode("errorifexists").parquet(f"{out}/rejected")
    fitted = ml.load_model(f"{folder}/model")
    stored = materialize(ml.score(fitted, values).select("request_id", "record_no", *ml.FEATURES, "class"),
                         "service-scores")
    sink_json_records(stored, f"{out}/records")
    return stored


def feature_drift(trained: DataFrame, served: DataFrame) -> DataFrame:
    """Per feature: counts and means of both sides, and the greatest distance of their distributions.

    The distance is exact. Equal values are counted before the shuffle, and a prefix scan over the distinct
    values gives both cumulative counts, so no feature is sorted in one task.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in ml.FEATURES]))
        return df.select(pairs.alias("_p")).select("_p.*", F.lit(side).alias("_served"))

    served_side = F.col("_served") == 1
    counts = materialize(values(trained, 0).unionByName(values(served, 1)).groupBy("feature", "value").agg(
        F.count_if(~served_side).alias("_t"), F.count_if(served_side).alias("_s")), "feature-values")
    present = F.col("value").isNotNull()
    mean = lambda n: F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(F.when(present, F.col(n))))
    totals = counts.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(present, F.col("_t"))), F.lit(0)).alias("n_train"),
        F.coalesce(F.sum(F.when(present, F.col("_s"))), F.lit(0)).alias("n_served"),
        F.coalesce(F.sum(F.when(~present, F.col("_s"))), F.lit(0)).alias("n_missing"),
        mean("_t").alias("mean_train"), mean("_s").alias("mean_served"))
    upto = prefix_scan(counts.where(present), ["feature"], ["value"], {"_ct": ("sum", "_t"), "_cs": ("sum", "_s")})
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    distance = upto.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(F.abs(share("_ct", "n_train") - share("_cs", "n_served"))).alias("distance"))
    names = counts.sparkSession.createDataFrame([(c,) for c in ml.FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(distance, "feature", "left").na.fill(
        0, ["n_train", "n_served", "n_missing"]).select(
        "feature", "n_train", "n_served", "n_missing", "mean_train", "mean_served", "distance")


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Served feature values against those the model was trained on; text that is no number is missing."""
    served = json_records(_requests(spark, root), ml.FEATURES)
    return feature_drift(_valid_training(spark, root), served.select(*[decimal_or_null(c).alias(c) for c in ml.FEATURES]))
