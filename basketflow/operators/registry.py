"""Model registry: active model per family, promotion history and consistency audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketflow.params import AUC_GATE
from basketflow.schemas import MODEL_INPUTS


def passed_gate(gate: float = AUC_GATE):
    """True when the registered AUC reaches the gate; NULL AUC never passes."""
    return F.coalesce(F.col("roc_auc") >= F.lit(gate), F.lit(False))


def active_models(registry: DataFrame, gate: float = AUC_GATE) -> DataFrame:
    """Per family, the passing row with the largest version, even if a lower AUC."""
    passing = registry.where(passed_gate(gate))
    cols = ["model_id", "model_version", "model_path", "threshold", "roc_auc"]
    best = passing.groupBy("model_name").agg(F.max_by(F.struct(*cols), F.col("model_version")).alias("m"))
    return best.select("model_name", *[F.col(f"m.{c}").alias(c) for c in cols])


def model_promotion_replay(registry: DataFrame, gate: float = AUC_GATE) -> DataFrame:
    """Per registry row: did it pass, which version was active after it, is it active now."""
    passed = passed_gate(gate)
    # Registrations per family are few; one window partition per family is bounded.
    history = Window.partitionBy("model_name").orderBy("model_version").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    family = Window.partitionBy("model_name")
    passing_version = F.when(passed, F.col("model_version"))
    return registry.select(
        "model_id", "model_name", "model_version",
        passed.alias("passed"),
        F.max(passing_version).over(history).cast("int").alias("active_version_after"),
        F.coalesce(
            passed & (F.col("model_version") == F.max(passing_version).over(family)), F.lit(False)
        ).alias("is_active_now"),
    )


def registry_consistency_report(registry: DataFrame, baselines: DataFrame, gate: float = AUC_GATE) -> DataFrame:
    """Registry rows with a flag that would break scoring or drift checks."""
    shared = (
        registry.where(F.col("model_path").isNotNull())
        .groupBy("model_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select("model_path", F.lit(True).alias("path_shared"))
    )
    base = baselines.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("baseline_rows"),
        F.count_distinct(F.when(F.col("feature_name").isin(MODEL_INPUTS), F.col("feature_name"))).alias("inputs_present"),
        F.count_distinct("feature_name").alias("distinct_features"),
    )
    joined = registry.join(shared, "model_path", "left").join(base, "model_id", "left")
    t = F.col("threshold")
    flags = joined.select(
        "model_id",
        (t.isNull() | (t < 0) | (t > 1)).alias("threshold_invalid"),
        F.col("roc_auc").isNull().alias("auc_missing"),
        (passed_gate(gate) & F.col("model_path").isNull()).alias("path_missing"),
        F.coalesce("path_shared", F.lit(False)).alias("path_shared"),
        F.col("baseline_rows").isNull().alias("baseline_missing"),
        (F.col("baseline_rows").isNotNull() & (F.col("inputs_present") < len(MODEL_INPUTS))).alias("baseline_incomplete"),
        F.coalesce(F.col("baseline_rows") > F.col("distinct_features"), F.lit(False)).alias("baseline_repeated"),
    )
    names = [c for c in flags.columns if c != "model_id"]
    any_flag = F.greatest(*[F.col(c) for c in names])
    return flags.where(any_flag)
