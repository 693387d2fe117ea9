"""Point-in-time features and labels on hand-made warehouse lines with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketflow.operators import features
from basketflow.params import Windows
from tests.helpers import ts

W = Windows(60, 30, 30, 0)
M = ts("2011-12-31 12:00:00")
# Warehouse lines made up for the test, placed on the window edges.
LINES = [
    (1, "100", "A", "2011-09-01 18:00:00", "20.00"),
    (1, "101", "A", "2011-11-01 12:00:00", "10.00"),
    (1, "101", "B", "2011-11-01 12:00:00", "20.00"),
    (1, "102", "A", "2011-11-24 12:00:00", "60.00"),
    (1, "103", "C", "2011-11-30 11:00:00", "90.00"),
    (1, "104", "A", "2011-12-01 12:00:00", "5.00"),
    (2, "200", "A", "2011-11-10 09:00:00", "40.00"),
    (2, "201", "A", "2011-12-31 12:00:00", "7.00"),
    (3, "300", "A", "2011-11-01 11:00:00", "8.00"),
    (3, "300", "B", "2011-11-01 13:00:00", "12.00"),
    (4, "400", "A", "2011-10-01 10:00:00", "15.00"),
]
# customer: (F1..F7, F8 from M, F8 from C, F9..F15, target)
EXPECTED = {
    1: (3, 2, 180, 60, 3, 3, 2, 31, 1, 30, 14, 90, 4, 200, 50, "0.6667", 1),
    2: (1, 0, 40, 40, 1, 1, 0, 51, 21, 0, 0, 21, 1, 40, 40, "0", 0),
    3: (1, 0, 12, 12, 1, 1, 0, 59, 29, 0, 0, 30, 1, 20, 20, "0", 0),
}


@pytest.fixture(scope="module")
def warehouse(spark):
    rows = [(c, inv, s, ts(t), Decimal(v)) for c, inv, s, t, v in LINES]
    return spark.createDataFrame(
        rows, "customerid bigint, invoiceno string, stockcode string, invoicedate timestamp_ntz, revenue decimal(14,2)"
    )


def test_stored_features_anchor_at_cutoff(warehouse):
    got = {r["customerid"]: r for r in features.stored_training_set(warehouse, W, as_of=M).collect()}
    assert sorted(got) == [1, 2, 3]
    for c, e in EXPECTED.items():
        r = got[c]
        assert (r["orders_count_30"], r["orders_count_7"]) == (e[0], e[1])
        assert r["total_spent_30"] == Decimal(e[2]) and r["avg_order_30"] == Decimal(e[3])
        assert (r["unique_products_30"], r["active_days_30"], r["active_days_7"]) == (e[4], e[5], e[6])
        assert r["days_since_last_order"] == e[8]
        assert r["std_order_value"] == Decimal(e[9]) and r["avg_days_between_orders"] == Decimal(e[10])
        assert (r["customer_lifetime_days"], r["total_orders_count"]) == (e[11], e[12])
        assert r["total_spent_lifetime"] == Decimal(e[13]) and r["avg_order_lifetime"] == Decimal(e[14])
        assert r["order_frequency_ratio"] == Decimal(e[15])
        assert r["target"] == e[16]


def test_training_features_anchor_recency_at_max(warehouse):
    got = {r["customerid"]: r for r in features.training_set(warehouse, W, as_of=M).collect()}
    for c, e in EXPECTED.items():
        assert got[c]["days_since_last_order"] == e[7]
        assert got[c]["target"] == e[16]
        assert abs(got[c]["order_frequency_ratio"] - float(e[15] if c != 1 else 2 / 3)) < 1e-12


def test_lines_at_or_after_cutoff_never_change_features(spark, warehouse):
    extra = spark.createDataFrame(
        [(1, "999", "Z", ts("2011-12-15 00:00:00"), Decimal("1000.00")),
         (3, "998", "Z", ts("2011-12-01 12:00:00"), Decimal("5.00"))],
        warehouse.schema,
    )
    base = features.customer_features(warehouse, W, as_of=M).collect()
    more = features.customer_features(warehouse.unionByName(extra), W, as_of=M).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, more))


def test_empty_training_set_is_an_error(warehouse):
    with pytest.raises(ValueError):
        features.training_set(warehouse, Windows(60, 30, 30, 0), as_of=ts("2030-01-01 00:00:00"))
