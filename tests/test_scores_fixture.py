"""Decisions, segments, segment report, rank AUC, promotion and drift rules on known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.operators import registry, scores

# Scores and outcomes made up for the test.
PROBS = [0.1, 0.39, 0.4, 0.5, 0.69, 0.7, 0.9]
TARGETS = [0, 0, 1, 0, 1, 1, 1]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, i + 1, 7, p, dt.datetime(2011, 1, 1), t) for i, (p, t) in enumerate(zip(PROBS, TARGETS))]
    return spark.createDataFrame(
        rows, "run_id bigint, customerid bigint, model_id bigint, probability double, scored_at timestamp_ntz, outcome int"
    )


@pytest.fixture(scope="module")
def assigned(spark, scored):
    reg = spark.createDataFrame([(7, 0.5)], "model_id bigint, threshold double")
    return scores.segment_assignment(scored, reg)


def test_predictions_and_segments(assigned):
    rows = sorted(assigned.collect(), key=lambda r: r["probability"])
    assert [r["prediction"] for r in rows] == [0, 0, 0, 1, 1, 1, 1]
    assert [r["segment"] for r in rows] == ["low", "low", "medium", "medium", "medium", "high", "high"]


def test_segment_report(assigned):
    rep = {r["segment"]: r for r in scores.segment_report(assigned).collect()}
    assert [rep[s]["share_pct"] for s in ("low", "medium", "high")] == [29, 43, 29]
    med = rep["medium"]
    assert (med["mean_probability"], med["pred_0_pct"], med["pred_1_pct"]) == (0.53, 33, 67)


def test_rank_auc(scored):
    row = scores.rank_auc(scored, ["run_id"]).first()
    assert round(row["auc"], 4) == 0.9167


def test_rank_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5, 1), (1, 0.5, 0), (1, 0.2, 0)], "run_id int, probability double, outcome int")
    assert scores.rank_auc(df, ["run_id"]).first()["auc"] == pytest.approx(0.75)
    one_class = spark.createDataFrame([(1, 0.5, 1)], "run_id int, probability double, outcome int")
    assert scores.rank_auc(one_class, ["run_id"]).first()["auc"] is None


def test_invalid_threshold_gives_no_decision(spark, scored):
    reg = spark.createDataFrame([(7, 1.5)], "model_id bigint, threshold double")
    assert scores.segment_assignment(scored, reg).where(F.col("prediction").isNotNull()).count() == 0


def test_promotion_replay(spark):
    reg = spark.createDataFrame(
        [(i + 1, "m", i + 1, auc) for i, auc in enumerate([0.65, 0.90, 0.70, 0.69])],
        "model_id bigint, model_name string, model_version int, roc_auc double",
    )
    rows = sorted(registry.model_promotion_replay(reg).collect(), key=lambda r: r["model_version"])
    assert [r["active_version_after"] for r in rows] == [None, 2, 3, 3]
    assert [r["is_active_now"] for r in rows] == [False, False, True, False]
