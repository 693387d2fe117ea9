"""Stored tables: refreshes replace them whole, failed ones change nothing, and numbers are claimed once."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from basketflow.operators.quality import QualityGateError
from basketflow.plans import load_reports, refresh
from basketflow.session import checkpoint_root
from basketflow.sources.stored import StoredTables, claim_number
from tests.helpers import raw_lines

# Lines made up for the test.
LINES = [("1", "A", "MUG", 2, "2011-01-20 10:00:00", 2.5, 7, "UK"), ("2", "B", "PEN", 1, "2011-02-10 12:00:00", 1.0, 7, "UK"),
         ("3", "A", "MUG", 1, "2011-03-05 09:00:00", 2.5, 8, "UK")]


@pytest.fixture
def tables(spark) -> StoredTables:
    return StoredTables(spark, f"{checkpoint_root(spark)}/test-tables-{uuid.uuid4().hex[:10]}")


def _totals(tables):
    return {r["table_name"]: (r["rows"], float(r["control_total"])) for r in refresh.stored_table_totals(tables).collect()}


def test_a_refresh_writes_the_warehouse_lines_where_they_lie(spark, tables, monkeypatch):
    lines = raw_lines(spark, LINES)
    monkeypatch.delattr(type(lines), "hint")  # it would deal them to other tasks
    refresh.refresh_stored_tables(lines, tables)
    assert _totals(tables)["orders_clean"] == (3, 8.5)


def test_a_refresh_with_fewer_rows_leaves_no_old_ones(spark, tables):
    refresh.refresh_stored_tables(raw_lines(spark, LINES), tables)
    assert _totals(tables) == {"orders_clean": (3, 8.5), "sales_daily": (3, 8.5), "customer_features": (1, 5.0), "customer_ml_dataset": (1, 5.0)}
    later_job = StoredTables(spark, tables.root)
    refresh.refresh_stored_tables(raw_lines(spark, LINES[:1]), tables)
    assert _totals(later_job)["orders_clean"] == (1, 5.0) and _totals(later_job)["customer_features"] == (0, 0.0)
    refresh.refresh_stored_tables(raw_lines(spark, LINES[:1]), tables)
    assert _totals(later_job)["orders_clean"] == (1, 5.0)


def test_a_refresh_that_fails_changes_nothing(spark, tables, monkeypatch):
    refresh.refresh_stored_tables(raw_lines(spark, LINES), tables)
    before = _totals(tables)
    with pytest.raises(QualityGateError):
        refresh.refresh_stored_tables(raw_lines(spark, [*LINES, ("4", "A", "MUG", 1, None, 2.5, 8, "UK")]), tables)
    monkeypatch.setattr(refresh.features, "attach_label", lambda *_: 1 / 0)  # breaks after three tables are written
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_stored_tables(raw_lines(spark, LINES[:1]), tables)
    assert _totals(tables) == before


def test_empty_lines_and_unknown_tables(spark, tables):
    with pytest.raises(LookupError):
        tables.read("sales_daily")
    refresh.refresh_stored_tables(raw_lines(spark, []), tables)
    assert set(_totals(tables).values()) == {(0, 0.0)}


def test_callers_at_the_same_time_get_different_numbers(spark, tables):
    with ThreadPoolExecutor(8) as pool:
        got = [*pool.map(lambda _: claim_number(spark, f"{tables.root}/runs"), range(40))]
    assert sorted(got) == [*range(1, 41)]


def test_refreshed_tables_agree_with_each_other(spark, sf_small):
    got = {r["table_name"]: (r["rows"], r["control_total"]) for r in load_reports.stored_tables_refresh(spark, sf_small).collect()}
    warehouse = load_reports.warehouse_full_load(spark, sf_small)
    assert got["orders_clean"] == tuple(warehouse.agg(F.count("*"), F.sum("revenue")).first())
    assert got["sales_daily"][1] == got["orders_clean"][1] and got["customer_features"] == got["customer_ml_dataset"]
