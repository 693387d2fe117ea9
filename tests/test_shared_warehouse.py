"""Loads that run at the same time, and the mart they keep up to date."""

from __future__ import annotations

import uuid

from basketflow.operators import cleaning, marts
from basketflow.plans import shared_warehouse
from basketflow.plans.load import LoadStore, read_ledger
from basketflow.plans.shared_warehouse import SharedWarehouse, load_feeds
from basketflow.session import checkpoint_root
from tests.helpers import raw_lines


def _store(spark):
    return LoadStore(f"{checkpoint_root(spark)}/test-shared-{uuid.uuid4().hex[:8]}")


def _sale(n, day=5):
    return (str(n), "A", "MUG", 1, f"2024-01-{day:02d} 12:00:00", 2.5, 7, "UK")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_feeds_loaded_at_once_lose_and_double_nothing(spark):
    feeds = {
        0: raw_lines(spark, [_sale(n) for n in range(0, 60)]),
        1: raw_lines(spark, [_sale(n) for n in range(40, 100)] + [_sale(500, 9)]),
        2: raw_lines(spark, [_sale(900), ("901", "A", "MUG", 1, None, 2.5, 7, "UK")]),  # a sale without a time fails the gate
        3: raw_lines(spark, []),
    }
    store = _store(spark)
    report = {r["feed"]: r for r in load_feeds(spark, feeds, store).collect()}
    assert sorted(r["run_id"] for r in report.values()) == [1, 2, 3, 4]
    assert {f: r["status"] for f, r in report.items()} == {0: "success", 1: "success", 2: "failed", 3: "failed"}
    assert (report[0]["rows_staged"], report[1]["rows_staged"], report[2]["rows_staged"]) == (60, 61, None)
    assert report[0]["rows_inserted"] + report[1]["rows_inserted"] == 101
    warehouse = SharedWarehouse(spark, store)
    wanted = cleaning.warehouse_lines(feeds[0].unionByName(feeds[1]))
    assert _rows(warehouse.lines()) == _rows(wanted)
    assert _rows(warehouse.mart()) == _rows(marts.daily_sales(wanted))
    assert read_ledger(spark, store).groupBy("run_id").count().where("count = 2").count() == 4


def test_a_run_that_commits_second_takes_out_what_the_first_one_brought(spark, monkeypatch):
    warehouse = SharedWarehouse(spark, _store(spark))
    add_entry, waiting = shared_warehouse.add_entry, [[_sale(1), _sale(2)], [_sale(77)]]

    def overtaken(*args):
        if waiting:
            rows = waiting.pop(0)
            monkeypatch.setattr(shared_warehouse, "add_entry", add_entry)
            warehouse.insert(cleaning.staging_clean(raw_lines(spark, rows)), run_id=100 + len(waiting))
            monkeypatch.setattr(shared_warehouse, "add_entry", overtaken)
        return add_entry(*args)

    monkeypatch.setattr(shared_warehouse, "add_entry", overtaken)
    commit = warehouse.insert(cleaning.staging_clean(raw_lines(spark, [_sale(2), _sale(3), _sale(4, 6)])), run_id=1)
    assert (commit.number, commit.rows, commit.days) == (3, 2, {"2024-01-05", "2024-01-06"})
    assert sorted(r["invoiceno"] for r in warehouse.lines().collect()) == ["1", "2", "3", "4", "77"]


def test_the_mart_is_refreshed_from_the_touched_days_alone(spark):
    warehouse = SharedWarehouse(spark, _store(spark))
    assert warehouse.refresh_mart().count() == 0
    for run_id, rows, days in ((1, [_sale(1, 5), _sale(2, 6)], [5, 6]), (2, [_sale(2, 6), _sale(3, 7)], [7]), (3, [_sale(3, 7)], []), (4, [_sale(4, 5)], [5])):
        warehouse.insert(cleaning.staging_clean(raw_lines(spark, rows)), run_id)
        assert sorted(r["order_date"].day for r in warehouse.refresh_mart().collect()) == days
        assert _rows(warehouse.mart()) == _rows(marts.daily_sales(warehouse.lines()))


def test_lines_without_others_on_their_days_are_written_where_they_lie(spark, monkeypatch):
    warehouse = SharedWarehouse(spark, _store(spark))
    runs = [cleaning.staging_clean(raw_lines(spark, [_sale(day, day), _sale(day + 50, day)])) for day in (5, 6)]
    for method in ("join", "hint"):  # both would move the lines
        monkeypatch.delattr(type(runs[0]), method)
    assert [warehouse.insert(staged, n).rows for n, staged in enumerate(runs)] == [2, 2]
    assert warehouse.lines().count() == 4
