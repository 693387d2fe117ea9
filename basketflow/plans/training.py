"""Training job: repeat-purchase classifier with MLlib, holdout evaluation, gated registration.

The labelled set is written once (one row per customer) so that the boosting
iterations read a materialised table instead of re-running the feature plan.
The holdout is a hash of seed and customer id, so the split does not depend on
row order, partitioning or cluster size, and adding customers never moves
existing ones.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F, types as T

from basketflow.functions.timecalc import ts_literal
from basketflow.operators import features, profiles, scores
from basketflow.params import AUC_GATE, DECISION_THRESHOLD, TRAINING_WINDOWS, Windows
from basketflow.schemas import MODEL_INPUTS

LOG = logging.getLogger(__name__)

SEED = 42
HOLDOUT_FRACTION = 0.2
TREES, DEPTH, STEP = 200, 3, 0.05
DEFAULT_MODEL_NAME = "repeat_buyer"
ROWS_PER_PARTITION = 50_000

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("f_start", T.IntegerType()),
    T.StructField("f_end", T.IntegerType()),
    T.StructField("t_start", T.IntegerType()),
    T.StructField("t_end", T.IntegerType()),
])


def holdout_flag(seed: int = SEED, fraction: float = HOLDOUT_FRACTION) -> Column:
    """True for held-out customers: the first 32 bits of MD5(seed:customerid) fall below the fraction."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("customerid").cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(int(fraction * 2**32))


def holdout_split(labelled: DataFrame, seed: int = SEED, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """One row per customer with ``is_test``."""
    return labelled.select("customerid", holdout_flag(seed, fraction).alias("is_test"))


def model_inputs(df: DataFrame) -> DataFrame:
    """The six model inputs as unscaled doubles, in the model's order (missing ones raise)."""
    missing = [c for c in MODEL_INPUTS if c not in df.columns]
    if missing:
        raise ValueError(f"scoring input lacks model features: {missing}")
    keep = [c for c in df.columns if c not in MODEL_INPUTS]
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS])


def build_pipeline(seed: int = SEED, trees: int = TREES, depth: int = DEPTH, step: float = STEP) -> Pipeline:
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="error")
    gbt = GBTClassifier(
        featuresCol="features", labelCol="target", maxIter=trees, maxDepth=depth, stepSize=step, seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``probability`` = P(target = 1) as a double."""
    out = model.transform(model_inputs(df))
    return out.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "prediction")


@dataclass
class TrainedModel:
    model: PipelineModel
    labelled_path: str
    roc_auc: float | None
    train_rows: int
    test_rows: int
    positives: int
    windows: Windows


def fit_and_evaluate(spark: SparkSession, labelled: DataFrame, work_dir: str, windows: Windows) -> TrainedModel:
    """Materialise the labelled set, fit on the training part, score the holdout by exact-rank AUC."""
    path = f"{work_dir}/labelled-{uuid.uuid4().hex[:12]}"
    model_inputs(labelled).withColumn("is_test", holdout_flag()).write.mode("errorifexists").parquet(path)
    data = spark.read.parquet(path)
    counts = data.agg(
        F.count_if(~F.col("is_test")).alias("train"), F.count_if(F.col("is_test")).alias("test"),
        F.count_if(F.col("target") == 1).alias("pos"),
    ).first()
    # Boosting runs one distributed pass per tree. The partitions follow from the rows alone: split
    # candidates are sampled per partition, so the same rows give the same model on any cluster.
    parts = max(1, counts["train"] // ROWS_PER_PARTITION)
    train = data.where(~F.col("is_test")).repartition(parts).persist()
    model = build_pipeline().fit(train)
    train.unpersist()
    held = predict(model, data.where(F.col("is_test")))
    auc_row = scores.rank_auc(held, [], score="probability", label="target").first()
    auc = None if auc_row is None or auc_row["auc"] is None else float(round(auc_row["auc"], 4))
    return TrainedModel(model, path, auc, counts["train"], counts["test"], counts["pos"], windows)


def next_version(registry: DataFrame, model_name: str) -> tuple[int, int]:
    """(model_version, model_id) for a new registration of ``model_name``."""
    r = registry.agg(
        F.max(F.when(F.col("model_name") == model_name, F.col("model_version"))).alias("v"),
        F.max("model_id").alias("id"),
    ).first()
    return (r["v"] or 0) + 1, (r["id"] or 0) + 1


def train_repeat_model(
    spark: SparkSession,
    warehouse: DataFrame,
    registry: DataFrame,
    store: str,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    windows: Windows = TRAINING_WINDOWS,
    gate: float = AUC_GATE,
) -> tuple[DataFrame, TrainedModel, dict]:
    """Train, evaluate, save if it passes the gate, and append registry and baseline rows.

    ``registry`` is the current registry; the new row is appended to the
    registry table in ``store`` (seeded with ``registry`` on first use).  The
    baseline profile covers all labelled rows and is stored under the model id.
    Returns the one-row report, the trained model and the registry row.
    """
    labelled = features.training_set(warehouse, windows)
    trained = fit_and_evaluate(spark, labelled, f"{store}/runs/{model_name}", windows)
    version, model_id = next_version(registry, model_name)
    passed = trained.roc_auc is not None and trained.roc_auc >= gate
    path = f"{store}/models/{model_name}/v{version}" if passed else None
    if passed:
        trained.model.write().save(path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = {
        "model_id": model_id, "model_name": model_name, "model_path": path, "model_version": version,
        "threshold": DECISION_THRESHOLD, "roc_auc": trained.roc_auc, "created_at": now,
        "f_start": windows.f_start, "f_end": windows.f_end, "t_start": windows.t_start, "t_end": windows.t_end,
    }
    registry_path = f"{store}/model_registry"
    if not _exists(spark, registry_path):
        registry.select([F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields]).write.parquet(registry_path)
    spark.createDataFrame([entry], REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(registry_path)
    data = spark.read.parquet(trained.labelled_path)
    baseline = profiles.feature_profile(data, MODEL_INPUTS).select(
        F.lit(model_id).cast("bigint").alias("model_id"), "*", ts_literal(now).alias("created_at")
    )
    baseline.coalesce(1).write.mode("append").parquet(f"{store}/feature_baselines")
    balance = features.class_balance(data).select(F.lit(model_id).cast("bigint").alias("model_id"), "*")
    balance.coalesce(1).write.mode("append").parquet(f"{store}/class_balance")
    for row in balance.collect():
        LOG.info("model %s class %s: %s rows (%.1f%%)", model_id, row["target"], row["rows"], 100 * row["share"])
    report = spark.createDataFrame(
        [(model_name, version, trained.roc_auc, passed, trained.train_rows, trained.test_rows, trained.positives)],
        "model_name string, model_version int, roc_auc double, passed boolean, train_rows bigint, "
        "test_rows bigint, positives bigint",
    )
    return report, trained, entry


def newest_saved_model(spark: SparkSession, store: str, model_name: str = DEFAULT_MODEL_NAME) -> Row:
    """Registry row of the latest model that passed the gate and was saved in ``store``; none raises."""
    saved = spark.read.schema(REGISTRY_SCHEMA).parquet(f"{store}/model_registry").where(
        (F.col("model_name") == model_name) & F.startswith("model_path", F.lit(f"{store}/models/")))
    newest = saved.orderBy(F.desc("model_version")).first()
    if newest is None:
        raise LookupError(f"no model {model_name!r} has passed the gate: nothing to score with")
    return newest


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _report_row(label: str, precision: str, recall: str, f1: str) -> Column:
    return F.struct(
        F.lit(label).alias("label"), _zero_if_null(precision).alias("precision"),
        _zero_if_null(recall).alias("recall"), _zero_if_null(f1).alias("f1"),
        F.col("n").cast("bigint").alias("support"),
    )


def holdout_report(spark: SparkSession, trained: TrainedModel, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Per class, macro and weighted averages and accuracy of the model on its holdout."""
    held = predict(trained.model, spark.read.parquet(trained.labelled_path).where("is_test"))
    conf = scores.confusion(held.withColumn("outcome", F.col("target")), [], F.col("probability") >= F.lit(threshold))
    per_class = scores.class_report_rows(conf.withColumn("_k", F.lit(1)), ["_k"]).drop("_k")
    avgs = per_class.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("n"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
    ).crossJoin(conf.select(F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                                         (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).cast("double")).alias("acc")))
    extra = avgs.select(F.inline(F.array(
        _report_row("accuracy", "acc", "acc", "acc"),
        _report_row("macro avg", "mp", "mr", "mf"),
        _report_row("weighted avg", "wp", "wr", "wf"),
    )))
    return per_class.unionByName(extra)


def importance_report(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    """The six inputs with normalised importance and rank (ties by input order)."""
    raw = trained.model.stages[-1].featureImportances.toArray().tolist()
    total = sum(raw)
    values = [(v / total if total > 0 else 0.0) for v in raw]
    order = sorted(range(len(MODEL_INPUTS)), key=lambda i: (-values[i], i))
    rank = {i: k + 1 for k, i in enumerate(order)}
    rows = [(MODEL_INPUTS[i], float(values[i]), rank[i]) for i in range(len(MODEL_INPUTS))]
    return spark.createDataFrame(rows, "feature_name string, importance double, rank int")


def shifted_window_comparison(
    spark: SparkSession, warehouse: DataFrame, store: str, shifts: list[int], base: Windows, gate: float = AUC_GATE
) -> DataFrame:
    """Fit and evaluate the same model on windows shifted back by each offset (no registration)."""
    out = []
    for s in shifts:
        w = base.shifted(s)
        labelled = features.labelled_set(warehouse, w, require_rows=False)
        trained = fit_and_evaluate(spark, labelled, f"{store}/shift-{s}", w)
        passed = trained.roc_auc is not None and trained.roc_auc >= gate
        out.append((s, trained.train_rows + trained.test_rows, trained.positives, trained.roc_auc, passed))
    return spark.createDataFrame(out, "shift_days int, rows bigint, positives bigint, roc_auc double, passed boolean")
