"""Feature, label and profile reports over the warehouse lines of a full load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.operators import feature_history, features, profiles
from basketflow.params import OUTCOME_HORIZON_DAYS, SCORING_WINDOWS, TRAINING_WINDOWS, Windows
from basketflow.plans import inputs, refresh
from basketflow.schemas import MODEL_INPUTS
from basketflow.session import new_work_dir

BACKTEST_SHIFTS = [0, 30, 60, 90, 120, 150, 180]


def customer_features_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutoff-anchored feature table with the default (60, 30) window, written over the stored table."""
    feats = features.customer_features(inputs.warehouse(spark, data_dir), SCORING_WINDOWS)
    return inputs.stored_tables(spark, data_dir).replace(refresh.FEATURES, feats)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows with the windows shifted back 60 days."""
    return features.training_set(inputs.warehouse(spark, data_dir), TRAINING_WINDOWS)


def stored_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature table plus the label counted forward from the cutoff, written over the stored table."""
    labelled = features.stored_training_set(inputs.warehouse(spark, data_dir), SCORING_WINDOWS)
    return inputs.stored_tables(spark, data_dir).replace(refresh.DATASET, labelled)


def monthly_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows for the start of every month, with features from what had been delivered by then.

    A month counts once the 30 days of its label have passed.
    """
    warehouse = inputs.warehouse(spark, data_dir)
    first, last = warehouse.agg(F.min("invoicedate"), F.max("invoicedate")).first()
    month = dt.timedelta(days=OUTCOME_HORIZON_DAYS)
    periods = [feature_history.Period(n, at - month, at, at) for n, at in enumerate(feature_history.month_starts(first, last and last - month))]
    # Three aggregations read the versions, so they are stored once.
    path = new_work_dir(spark, "line-versions")
    feature_history.line_versions(inputs.lines(spark, data_dir)).write.parquet(path)
    feats = feature_history.features_by_period(spark.read.parquet(path), periods)
    labelled = feature_history.label_by_period(feats, warehouse, periods, OUTCOME_HORIZON_DAYS)
    return labelled.select(F.col("cutoff").alias("anchor"), "customerid", *[c for c in labelled.columns if c not in ("period_id", "cutoff", "customerid")])


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows over the most recent feature window."""
    return features.scoring_set(inputs.warehouse(spark, data_dir), SCORING_WINDOWS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance of the training set."""
    return features.class_balance(training_set(spark, data_dir))


def label_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training customers whose two label rules disagree."""
    return features.label_variant_diff(inputs.warehouse(spark, data_dir), TRAINING_WINDOWS)


def backtest_label_rates_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and positive rate for windows shifted back 0 to 180 days."""
    return features.label_rates_by_shift(inputs.warehouse(spark, data_dir), SCORING_WINDOWS, BACKTEST_SHIFTS)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the six model inputs over the training set."""
    return profiles.feature_profile(training_set(spark, data_dir), MODEL_INPUTS, exact=True)


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile with sketch-based quartiles for very large customer sets."""
    return profiles.feature_profile(training_set(spark, data_dir), MODEL_INPUTS, exact=False)


def drift_check(spark: SparkSession, data_dir: str, windows: Windows = SCORING_WINDOWS) -> DataFrame:
    """Each model's latest baseline against the current scoring population."""
    current = profiles.feature_profile(
        features.scoring_set(inputs.warehouse(spark, data_dir), windows), MODEL_INPUTS, exact=True
    )
    baseline = profiles.latest_baselines(inputs.table(spark, data_dir, "feature_baselines"))
    # The current profile has one row per model input: a proven, tiny broadcast.
    return profiles.compare_profiles(baseline, F.broadcast(current), ["model_id"])


def drift_run_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-level mean and spread drift flags per model."""
    return profiles.drift_run_flags(drift_check(spark, data_dir))
