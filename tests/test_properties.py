"""Bounds and laws for reports without an exact reference: sketches, holdout, touched-day refresh, model."""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.sql import functions as F

from basketflow.operators import cleaning, marts
from basketflow.plans import feature_reports, lines_reports
from basketflow.plans.load import LoadStore
from basketflow.plans.shared_warehouse import SharedWarehouse, touched_days_refresh
from basketflow.plans.training import build_pipeline, fit_and_evaluate, holdout_flag, holdout_report, importance_report
from basketflow.params import SCORING_WINDOWS
from basketflow.schemas import MODEL_INPUTS
from basketflow.session import checkpoint_root
from basketflow.sources.tables import read_retail_lines


def test_approx_daily_orders_within_bounds(spark, sf_mid):
    approx = {r["order_date"]: r for r in lines_reports.approx_daily_orders(spark, sf_mid).collect()}
    exact = {r["order_date"]: r for r in lines_reports.daily_sales_mart(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    for day, e in exact.items():
        a = approx[day]
        assert abs(a["approx_orders"] - e["total_orders"]) <= max(2, 0.05 * e["total_orders"])
        assert a["total_quantity"] == e["total_quantity"]


def test_monthly_merge_of_daily_sketches_within_bounds(spark, sf_mid):
    from basketflow.plans import inputs

    wh = inputs.warehouse(spark, sf_mid)
    merged = {r["month"]: r["approx_orders"] for r in marts.merge_sketches_by_month(marts.daily_order_sketches(wh)).collect()}
    exact = {r["m"]: r["n"] for r in wh.groupBy(F.trunc(F.to_date("invoicedate"), "month").alias("m"))
             .agg(F.count_distinct("invoiceno").alias("n")).collect()}
    assert merged.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(merged[month] - n) <= max(2, 0.05 * n)


def test_approx_profile_within_rank_bounds(spark, sf_mid):
    approx = {r["feature_name"]: r for r in feature_reports.approx_feature_profile(spark, sf_mid).collect()}
    data = feature_reports.training_set(spark, sf_mid).select(*MODEL_INPUTS).toPandas()
    for name in MODEL_INPUTS:
        values = np.sort(data[name].dropna().astype(float).to_numpy())
        n = len(values)
        row = approx[name]
        assert math.isclose(row["mean_value"], values.mean(), rel_tol=1e-9)
        assert math.isclose(row["std_value"], values.std(ddof=1), rel_tol=1e-9)
        for p, col in ((0.25, "q25_value"), (0.5, "median_value"), (0.75, "q75_value")):
            lo = values[max(0, math.floor((p - 0.01) * (n - 1)))]
            hi = values[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
            assert lo <= row[col] <= hi


def test_holdout_split_is_stable_and_near_one_fifth(spark):
    # Made-up customer ids for the test.
    ids = spark.range(100_000, 105_000).withColumnRenamed("id", "customerid")
    a = {r["customerid"]: r["t"] for r in ids.select("customerid", holdout_flag().alias("t")).collect()}
    b = {r["customerid"]: r["t"] for r in ids.repartition(7).orderBy(F.rand(3)).select("customerid", holdout_flag().alias("t")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.18 <= share <= 0.22
    more = spark.range(100_000, 110_000).withColumnRenamed("id", "customerid")
    c = {r["customerid"]: r["t"] for r in more.select("customerid", holdout_flag().alias("t")).collect()}
    assert all(c[k] == v for k, v in a.items())


def test_touched_day_refresh_law(spark, sf_small):
    lines = read_retail_lines(spark, sf_small)
    n = 40
    store = LoadStore(f"{checkpoint_root(spark)}/law-{uuid.uuid4().hex[:8]}")
    touched = {r["order_date"]: tuple(r) for r in touched_days_refresh(spark, lines, store, n).collect()}
    before = {r["order_date"]: tuple(r) for r in marts.daily_sales(cleaning.warehouse_lines(lines.where(F.col("extract_id") < n))).collect()}
    after = {r["order_date"]: tuple(r) for r in marts.daily_sales(cleaning.warehouse_lines(lines.where(F.col("extract_id") <= n))).collect()}
    assert touched
    assert {**before, **touched} == after
    stored = {r["order_date"]: tuple(r) for r in SharedWarehouse(spark, store).mart().collect()}
    assert stored == after


def test_model_ranks_a_planted_signal(spark):
    # Made-up customers: buyers spend more and ordered more recently.
    rng = np.random.default_rng(42)
    rows = []
    for cid in range(1, 801):
        y = int(rng.random() < 0.4)
        spent = float(rng.normal(300 if y else 150, 60))
        days = int(rng.integers(0, 20) if y else rng.integers(10, 30))
        rows.append((cid, spent, spent / 3, int(rng.integers(1, 20)), days, int(rng.integers(30, 400)),
                     int(rng.integers(1, 10)), y))
    df = spark.createDataFrame(rows, ["customerid", *MODEL_INPUTS, "target"])
    trained = fit_and_evaluate(spark, df, f"{checkpoint_root(spark)}/model-{uuid.uuid4().hex[:8]}", SCORING_WINDOWS)
    assert trained.roc_auc is not None and trained.roc_auc > 0.8
    assert trained.train_rows + trained.test_rows == 800
    report = {r["label"]: r for r in holdout_report(spark, trained).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert report["accuracy"]["support"] == trained.test_rows
    imp = importance_report(spark, trained).collect()
    assert sorted(r["rank"] for r in imp) == [1, 2, 3, 4, 5, 6]
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    assert build_pipeline().getStages()[-1].getMaxIter() == 200
