"""Cohorts and stored files on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from basketflow.operators.orders import cohort_retention
from basketflow.plans.load import LoadStore, compaction_report, replay_deliveries
from basketflow.session import checkpoint_root
from tests.helpers import raw_lines


def test_cohort_rows_also_for_months_without_buyers(spark):
    rows = [(1, "2024-01-05", "2.50"), (1, "2024-03-01", "1.00"), (1, "2024-03-31", "1.00"), (2, "2024-01-31", "4.00"), (3, "2024-03-02", "9.00")]
    lines = spark.createDataFrame([(c, d, Decimal(r)) for c, d, r in rows], "customerid long, day string, revenue decimal(18,2)")
    lines = lines.withColumn("invoicedate", F.col("day").cast("timestamp_ntz"))
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert {tuple(r) for r in cohort_retention(lines).collect()} == {
        (jan, 0, 2, 2, 1.0, Decimal("6.50")), (jan, 1, 2, 0, 0.0, Decimal("0.00")), (jan, 2, 2, 1, 0.5, Decimal("2.00")),
        (mar, 0, 1, 1, 1.0, Decimal("9.00")),
    }


def test_stored_files_by_month_and_delivery(spark):
    first = [("1", "A", "MUG", 1, "2024-01-05 12:00:00", 2.0, 7, "UK"), ("2", "A", "MUG", 1, "2024-02-05 12:00:00", 2.0, 7, "UK")]
    later = [("3", "A", "MUG", 1, "2024-02-06 12:00:00", 2.0, 7, "UK")]
    store = LoadStore(f"{checkpoint_root(spark)}/test-files-{uuid.uuid4().hex[:10]}")
    replay_deliveries(spark, raw_lines(spark, first, 4).unionByName(raw_lines(spark, later, 9)), store, "j")
    got = {tuple(r) for r in compaction_report(spark, store, "j").collect()}
    assert got == {(dt.date(2024, 1, 1), 4, 1, 1), (dt.date(2024, 2, 1), 4, 1, 1), (dt.date(2024, 2, 1), 9, 1, 1)}
    assert compaction_report(spark, store, "other").count() == 0
