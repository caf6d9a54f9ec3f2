"""Tabular binary classification: feature binding, training, scoring, metrics and persistence.

Training is MLlib's multilayer perceptron (8 inputs, hidden layers of 12 and 8, two outputs)
behind a standard scaler, fitted with distributed gradients: rows stay on the executors and only
gradients and weights reach the driver. Features are always bound by name, never by position.

The perceptron has no weight penalty, so the iteration budget is the regularizer: about 30 L-BFGS
steps reach the best held-out loss on these measurements, and many more overfit.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import DECIMAL_TEXT, WHITE_SPACE, decimal_or_null
from quarry.session import materialize
from quarry.sources.jsonio import records_column

# The eight measurement features, in their documented order, and the label column.
FEATURES = ["ntp", "pgc", "dbp", "tsft", "si", "bmi", "dpf", "age"]
LABEL = "class"
HIDDEN_LAYERS = [12, 8]
MODEL_NAMES = ("mlp",)
CLIP = 1e-7

# The fixed baseline predictor: p = sigmoid(0.03 pgc + 0.08 bmi + 1.0 dpf + 0.02 age - 7.8).
FIXED_WEIGHTS = {"pgc": 0.03, "bmi": 0.08, "dpf": 1.0, "age": 0.02}
FIXED_BIAS = -7.8


def split_fields(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, ",", -1)


def valid_training_lines(df: DataFrame, text: str = "value") -> DataFrame:
    """Lines of exactly nine comma-separated decimal numbers, the ninth 0 or 1.

    Adds the eight features and ``label`` as doubles; other lines, headers included, are dropped.
    """
    fields = split_fields(text)
    ok = (F.size(fields) == 9) & F.forall(fields, lambda f: F.trim(f).rlike(DECIMAL_TEXT))
    named = df.where(ok).select("*", *[decimal_or_null(F.get(fields, i)).alias(n) for i, n in enumerate(FEATURES)],
                                decimal_or_null(F.get(fields, 8)).alias("label"))
    return named.where(F.col("label").isin(0.0, 1.0))


def training_line_rejects(df: DataFrame, text: str = "value") -> DataFrame:
    """The lines ``valid_training_lines`` drops."""
    fields = split_fields(text)
    ok = (F.size(fields) == 9) & F.forall(fields, lambda f: F.trim(f).rlike(DECIMAL_TEXT))
    label = decimal_or_null(F.get(fields, 8))
    return df.where(~(ok & label.isin(0.0, 1.0)))


def scoring_lines(df: DataFrame, text: str = "value", missing: float | None = 0.0) -> tuple[DataFrame, DataFrame]:
    """Unlabelled lines: (kept, rejected). The fixed header is skipped, not rejected.

    A kept line has exactly eight comma-separated fields, each decimal or empty once trimmed; empty
    fields become ``missing`` after the conversion.
    """
    header = ",".join(FEATURES)
    body = df.where(F.col(text) != header)
    fields = split_fields(text)
    ok = (F.size(fields) == 8) & F.forall(
        fields, lambda f: (F.trim(f) == "") | F.trim(f).rlike(DECIMAL_TEXT))
    kept = body.where(ok).select(
        "*", *[F.coalesce(decimal_or_null(F.get(fields, i)), F.lit(missing)).alias(n) for i, n in enumerate(FEATURES)])
    return kept, body.where(~ok)


def request_values(requests: DataFrame, keep: Sequence[str] = ("request_id",)) -> tuple[DataFrame, DataFrame]:
    """(records with their values, rejected requests with the reason) of requests with a JSON ``body``.

    A record has ``keep``, its position ``record_no`` and the features as doubles; missing, null and blank
    values are 0. A request is rejected if its body is no array of objects, or if one of its values is no number.
    """
    decoded = materialize(requests.select(*keep, records_column("body", FEATURES).alias("records")), "request-records")
    blank = lambda text: F.trim(text, F.lit(WHITE_SPACE)) == ""
    numbers = F.forall(F.flatten("records"), lambda t: t.isNull() | blank(t) | decimal_or_null(t).isNotNull())
    judged = decoded.withColumn("reason", F.when(F.col("records").isNull(), "body").when(~numbers, "value"))
    values = judged.where("reason is null").select(*keep, F.posexplode("records").alias("record_no", "record")).select(
        *keep, F.col("record_no").cast("int"),
        *[F.coalesce(decimal_or_null(F.get("record", F.lit(i))), F.lit(0.0)).alias(c) for i, c in enumerate(FEATURES)])
    return values, judged.where("reason is not null").select(*keep, "reason")


def assemble_features(features: Sequence[str] = FEATURES) -> Column:
    """The named features as an array<double>, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in features])


def check_model_name(name: str) -> None:
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; supported: {', '.join(MODEL_NAMES)}")


def mlp_pipeline(features: Sequence[str] = FEATURES, label: str = "label", seed: int = 7,
                 max_iter: int = 30) -> Pipeline:
    """Assembler, scaler and a perceptron with hidden layers 12 and 8 and a two-class output."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    scaler = StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(featuresCol="_scaled", labelCol=label,
                                         layers=[len(features), *HIDDEN_LAYERS, 2],
                                         maxIter=max_iter, seed=seed, solver="l-bfgs")
    return Pipeline(stages=[assembler, scaler, mlp])


def train_mlp(df: DataFrame, model: str = "mlp", features: Sequence[str] = FEATURES,
              label: str = "label", seed: int = 7, max_iter: int = 30) -> PipelineModel:
    """Fit the classifier on labelled rows; any model name but ``mlp`` is rejected.

    The optimizer passes over the rows once per iteration, so the feature rows are written once
    under the checkpoint root first; the iterations read that copy instead of re-deriving the rows
    from their source text each time.
    """
    check_model_name(model)
    data = materialize(df.select(*features, F.col(label).cast("double").alias("label")), "training-rows")
    return mlp_pipeline(features, "label", seed, max_iter).fit(data)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of label 1) and ``class`` (1 when it exceeds 0.5) to every row."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability")).getItem(1)
    keep = [F.col(c) for c in df.columns]
    return scored.select(*keep, p.alias("probability"),
                         F.when(p > 0.5, 1).otherwise(0).cast("int").alias("class"))


def clipped_log_loss(p: Column, y: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def evaluate(scored: DataFrame, label: str = "label", probability: str = "probability",
             predicted: str = "class") -> DataFrame:
    """One row: n_rows, accuracy (share of class == label) and mean clipped cross-entropy."""
    y = F.col(label).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col(predicted).cast("double") == y).cast("double")).alias("accuracy"),
        F.avg(clipped_log_loss(F.col(probability), y)).alias("loss"))


def fixed_probability(features: dict[str, Column] | None = None) -> Column:
    """The fixed baseline predictor as a column expression."""
    cols = features or {n: F.col(n) for n in FIXED_WEIGHTS}
    z = F.lit(FIXED_BIAS)
    for name, w in FIXED_WEIGHTS.items():
        z = z + F.lit(w) * cols[name]
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fixed_predictor() -> Callable[[np.ndarray], np.ndarray]:
    """Loader for the fixed predictor as a NumPy function over a (rows, 8) feature matrix."""
    w = np.array([FIXED_WEIGHTS.get(n, 0.0) for n in FEATURES])

    def predict(x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-(x @ w + FIXED_BIAS)))

    return predict


def predict_batched(df: DataFrame, make_predictor: Callable[[], Callable[[np.ndarray], np.ndarray]],
                    features: Sequence[str] = FEATURES, batch_size: int = 75) -> DataFrame:
    """Score in Arrow batches of up to ``batch_size`` rows with a predictor built once per worker.

    ``make_predictor`` runs once per Python worker (its result is cached there); the predictor
    maps a (rows, n_features) matrix to probabilities of label 1.
    """
    def make_fn():
        predictor = make_predictor()

        def fn(x: np.ndarray) -> np.ndarray:
            return np.asarray(predictor(x), dtype=np.float64).reshape(-1)

        return fn

    udf = predict_batch_udf(make_fn, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(features)]])
    p = udf(F.array(*[F.col(c).cast("double") for c in features]))
    out = df.withColumn("probability", p)
    return out.withColumn("class", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save to a directory or object store, replacing whatever model was there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_remote(df: DataFrame, make_transport: Callable[[], Callable[[list[str]], list[str]]],
                   features: Sequence[str] = FEATURES, batch_size: int = 50) -> DataFrame:
    """Score each row at a remote endpoint: the input with ``reply``, the reply's first record.

    Each row is sent as a JSON array holding its feature record; the endpoint answers each with a
    JSON array of records, and the first of them (as JSON text) is kept, or null for an empty
    reply. ``make_transport`` runs once per task and returns a function that sends a list of
    request bodies and returns their reply bodies in order; requests go out ``batch_size`` at a
    time, so one connection serves a whole partition.
    """
    request = F.concat(F.lit("["), F.to_json(F.struct(*[F.col(c) for c in features])), F.lit("]"))
    keyed = df.withColumn("_request", request)
    schema = T.StructType(keyed.schema.fields + [T.StructField("reply", T.StringType())])

    def first_record(body: str | None) -> str | None:
        if body is None:
            return None
        records = json.loads(body)
        return json.dumps(records[0], separators=(",", ":")) if records else None

    def run(parts):
        send = make_transport()
        for part in parts:
            bodies = part["_request"].tolist()
            replies: list[str | None] = []
            for start in range(0, len(bodies), batch_size):
                replies.extend(send(bodies[start:start + batch_size]))
            yield part.assign(reply=[first_record(r) for r in replies])

    return keyed.mapInPandas(run, schema).drop("_request")
