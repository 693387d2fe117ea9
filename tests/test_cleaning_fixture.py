"""Cleaning, fingerprints, dedup and the daily mart on hand-made rows with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketflow.operators import cleaning, history, marts, quality
from tests.helpers import raw_lines, ts

NBSP = " "
# Invoice lines made up for the test: one per cleaning, filter and rounding rule.
ROWS = [
    ("1001", "a1", "red  mug", 2, "2011-01-10 09:30:05", 2.5, 17, "uk"),
    ("1001", "A1", "RED MUG", 2, "2011-01-10 09:30:45", 2.5, 17, "UK"),
    ("C1002", "A1", "MUG", 1, "2011-01-10 10:00:00", 2.5, 17, "UK"),
    ("c1003", "A1", "MUG", 1, "2011-01-10 11:00:00", 2.5, 17, "UK"),
    ("1004", "A1", "MUG", -1, "2011-01-10 12:00:00", -2.5, 17, "UK"),
    ("1005", "A1", "MUG", 1, "2011-01-10 13:00:00", 0.0, 17, "UK"),
    ("1006", "A1", "MUG", 1, "2011-01-10 14:00:00", 2.5, None, "UK"),
    (None, "A1", "MUG", 1, "2011-01-10 15:00:00", 2.5, 17, "UK"),
    ("1007", "B2", None, 1, "2011-01-11 09:00:00", 1.005, 18, None),
    ("1007", "B3", "PIN", 1, "2011-01-11 09:00:00", 0.001, 18, "UK"),
    ("12", "3", "BOX", 1, "2011-01-12 09:00:00", 4.0, 19, "UK"),
    ("1", "23", "BOX", 1, "2011-01-12 09:00:00", 4.0, 19, "UK"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return raw_lines(spark, ROWS)


def test_kept_lines_are_cleaned_and_deduplicated(lines):
    staged = cleaning.staging_clean(lines)
    got = sorted((r["invoiceno"], r["stockcode"], r["description"], r["country"]) for r in staged.collect())
    assert got == sorted([
        ("1001", "A1", "RED MUG", "UK"), ("C1003", "A1", "MUG", "UK"), ("1007", "B2", "", ""),
        ("1007", "B3", "PIN", "UK"), ("12", "3", "BOX", "UK"), ("1", "23", "BOX", "UK"),
    ])
    survivor = staged.where(F.col("invoiceno") == "1001").first()
    assert survivor["invoicedate"] == ts("2011-01-10 09:30:05")


def test_warehouse_rounding(lines):
    wh = {r["stockcode"]: r for r in cleaning.warehouse_lines(lines).collect()}
    assert wh["B2"]["revenue"] == Decimal("1.01")
    assert wh["B3"]["revenue"] == Decimal("0.00")
    assert wh["B2"]["unitprice"] == Decimal("1.0050")


def test_daily_mart(lines):
    mart = {r["order_date"].isoformat(): (r["total_orders"], r["total_quantity"], r["total_revenue"])
            for r in marts.daily_sales(cleaning.warehouse_lines(lines)).collect()}
    assert mart == {
        "2011-01-10": (2, 3, Decimal("7.50")),
        "2011-01-11": (1, 2, Decimal("1.01")),
        "2011-01-12": (2, 2, Decimal("8.00")),
    }


def test_separator_free_hash_merges_two_sales(lines):
    legacy = cleaning.staging_clean(lines, separator="")
    wh = cleaning.round_to_warehouse(legacy)
    day = marts.daily_sales(wh).where(F.col("order_date") == "2011-01-12").first()
    assert (day["total_orders"], day["total_quantity"], day["total_revenue"]) == (1, 1, Decimal("4.00"))
    audit = cleaning.hash_collision_audit(lines).collect()
    assert len(audit) == 1 and audit[0]["lines"] == 2


def test_legacy_row_hash_value(lines):
    first = cleaning.clean_kept_lines(lines, separator="").where(F.col("invoiceno") == "1001").first()
    assert first["row_hash"] == "1c65f59382bdf2c37bef7daf0b8ba791"


def test_history_fingerprint_value(lines):
    row = history.history_fingerprint(lines, boundary=ts("2011-01-10 10:00:00"), period_days=30).first()
    assert row["rows_in_window"] == 2
    assert row["fingerprint"] == "4317a2bee2f6257eb8d908b7f4b01045"


def test_fingerprint_ignores_order_and_partitioning(lines):
    a = history.history_fingerprint(lines, boundary=ts("2011-02-01 00:00:00")).first()["fingerprint"]
    b = history.history_fingerprint(lines.repartition(5).orderBy(F.rand(7)), boundary=ts("2011-02-01 00:00:00")).first()
    assert a == b["fingerprint"]


def test_empty_window_fingerprint_is_null(lines):
    row = history.history_fingerprint(lines, boundary=ts("2000-01-01 00:00:00")).first()
    assert row["rows_in_window"] == 0 and row["fingerprint"] is None


def test_unicode_spaces_and_sharp_s(spark):
    odd = raw_lines(spark, [("9", f"x{NBSP}\t y", "straße", 1, "2011-01-10 09:00:00", 1.0, 5, " uk ")])
    row = cleaning.staging_clean(odd).first()
    assert (row["stockcode"], row["description"], row["country"]) == ("X Y", "STRASSE", "UK")


def test_quality_checks_on_uncleaned_rows(lines):
    raw = lines.select(
        "invoiceno", "stockcode", "quantity", "invoicedate", "unitprice", "customerid", "country",
        (F.col("quantity") * F.col("unitprice")).alias("revenue"),
        cleaning.cleaned_columns()[-1],
    )
    checks = {r["check"]: r["violations"] for r in quality.quality_checks(raw).collect()}
    assert checks["null_invoiceno"] == 1 and checks["null_customerid"] == 1 and checks["null_country"] == 1
    assert checks["duplicate_row_hash"] == 1
    assert checks["quantity_nonpositive"] == 1 and checks["revenue_nonpositive"] == 1
    assert checks["unitprice_negative"] == 1
    assert len(checks) == 13
