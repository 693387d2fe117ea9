"""Returned goods against a plain walk through every customer's sales and cancellations."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from basketflow.operators.cleaning import cancelled_lines, warehouse_lines
from basketflow.operators.returns import match_returns
from basketflow.plans import inputs, lines_reports
from tests.helpers import raw_lines


def walk(sales, cancellations):
    """Expected (cancelled units, net revenue) by row_hash."""
    gone = dict.fromkeys((s["row_hash"] for s in sales), 0)
    by_product = {}
    for s in sales:
        by_product.setdefault((s["customerid"], s["stockcode"]), []).append(s)
    for c in sorted((c for c in cancellations if c["invoicedate"]), key=lambda c: c["invoicedate"]):
        units = -c["quantity"]
        earlier = [s for s in by_product.get((c["customerid"], c["stockcode"]), []) if s["invoicedate"] < c["invoicedate"]]
        earlier.sort(key=lambda s: s["row_hash"])
        for s in sorted(earlier, key=lambda s: s["invoicedate"], reverse=True):  # keeps the order by hash among equal times
            taken = min(units, s["quantity"] - gone[s["row_hash"]])
            gone[s["row_hash"]] += taken
            units -= taken
    return {s["row_hash"]: (gone[s["row_hash"]], (s["revenue"] * (s["quantity"] - gone[s["row_hash"]]) / s["quantity"]).quantize(Decimal("0.01"), ROUND_HALF_UP)) for s in sales}


def check(sales, cancellations):
    got = {r["row_hash"]: (r["cancelled_quantity"], r["net_revenue"]) for r in match_returns(sales, cancellations).collect()}
    want = walk(sales.collect(), cancellations.collect())
    assert got == want
    return sum(cancelled > 0 for cancelled, _ in got.values())


def test_random_sales_and_returns_over_several_months(spark):
    rng = random.Random(5)
    rows = []
    for n in range(1500):
        back = rng.random() < 0.45
        when = f"2024-{rng.randint(1, 4):02d}-{rng.randint(1, 6):02d} 12:00:{rng.choice((0, 0, 7)):02d}"
        units = rng.randint(1, 9)
        rows.append((f"C{n}" if back else str(n), rng.choice("AB"), "MUG", -units if back else units, when, rng.choice((0.125, 1.11, 3.335)), rng.randint(1, 8), "UK"))
    rows += [("C8000", "A", "MUG", -5, None, 1.0, 1, "UK"), ("C8001", "Z", "MUG", -5, "2024-01-01 00:00:00", 1.0, 1, "UK"), rows[0], rows[1]]
    lines = raw_lines(spark, rows)
    assert check(warehouse_lines(lines), cancelled_lines(lines)) > 200
    assert match_returns(warehouse_lines(lines), cancelled_lines(lines.limit(0))).where("cancelled_quantity <> 0").count() == 0
    assert match_returns(warehouse_lines(lines.limit(0)), cancelled_lines(lines)).count() == 0


def test_returns_of_all_deliveries(spark, sf_small):
    assert check(inputs.warehouse(spark, sf_small), cancelled_lines(inputs.lines(spark, sf_small))) > 0
    assert lines_reports.returns_matched_to_sales(spark, sf_small).columns == ["row_hash", "customerid", "stockcode", "quantity", "cancelled_quantity", "net_revenue"]


def test_every_line_is_moved_once(spark, capsys):
    lines = raw_lines(spark, [("1", "A", "MUG", 2, "2024-01-01 12:00:00", 1.5, 7, "UK"), ("C2", "A", "MUG", -1, "2024-02-01 12:00:00", 1.5, 7, "UK")])
    sales, cancellations = (spark.createDataFrame(df.collect(), df.schema) for df in (warehouse_lines(lines), cancelled_lines(lines)))
    capsys.readouterr()
    match_returns(sales, cancellations).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
