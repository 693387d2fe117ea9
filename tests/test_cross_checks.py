"""Cross-checks between reports that compute the same quantities by different routes."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from basketflow.operators import cleaning
from basketflow.operators.features import label_rates_by_shift
from basketflow.plans.load import LoadStore, lines_missing_after_replay, replay_deliveries, replayed_warehouse
from basketflow.session import checkpoint_root
from basketflow.sources.tables import read_retail_lines


def test_missing_lines_equal_full_load_minus_sequential_replay(spark, sf_small):
    lines = read_retail_lines(spark, sf_small).where(F.col("extract_id") <= 10)
    store = LoadStore(f"{checkpoint_root(spark)}/missing-{uuid.uuid4().hex[:8]}")
    replay_deliveries(spark, lines, store, "j")
    replayed = replayed_warehouse(spark, store, "j")
    got = {r["row_hash"]: r for r in lines_missing_after_replay(lines, replayed).collect()}
    full = {r["row_hash"]: r for r in cleaning.warehouse_lines(lines).collect()}
    kept = {r["row_hash"] for r in replayed.select("row_hash").collect()}
    assert set(got) == set(full) - kept
    firsts = {r["row_hash"]: r["e"] for r in cleaning.clean_kept_lines(lines, carry=("extract_id",))
              .groupBy("row_hash").agg(F.min("extract_id").alias("e")).collect()}
    for h, r in got.items():
        assert r["invoicedate"] == full[h]["invoicedate"] and r["first_extract"] == firsts[h]
