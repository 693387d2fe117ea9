"""Net sales and drift by segment on hand-made rows with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketflow.operators.cleaning import cancelled_lines, warehouse_lines
from basketflow.operators.orders import net_sales
from tests.helpers import raw_lines


def test_cancelled_goods_reduce_what_a_customer_spent(spark):
    day = "2024-01-05 12:00:00"
    lines = raw_lines(spark, [
        ("1", "A", "MUG", 4, day, 2.5, 7, "UK"),
        ("C2", "A", "MUG", -1, day, 2.5, 7, "UK"),
        ("C2", "A", "Mug ", -1, day, 2.5, 7, "UK"),  # the same cancellation, delivered again
        (" c3", "A", "MUG", -1, None, 0.125, 7, "UK"),  # half a cent is rounded away from zero
        ("C4", "A", "MUG", -2, day, 3.0, 8, "UK"),  # nothing bought
        ("C5", "A", "MUG", -2, day, 3.0, None, "UK"),
        ("6", "A", "MUG", -2, day, 3.0, 7, "UK"),  # a correction, no cancellation
    ])
    got = {r["customerid"]: tuple(r)[1:] for r in net_sales(warehouse_lines(lines), cancelled_lines(lines)).collect()}
    assert got == {
        7: (Decimal("10.00"), Decimal("2.63"), Decimal("7.37"), pytest.approx(0.263)),
        8: (Decimal("0.00"), Decimal("6.00"), Decimal("-6.00"), None),
    }
