"""Load jobs: incremental scenarios on a four-line snapshot, and the bulk replay against the per-delivery job."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from basketflow.operators.cleaning import warehouse_lines
from basketflow.plans.load import LoadStore, load_state, read_ledger, read_mart, read_warehouse, replay_deliveries, run_load
from basketflow.plans.replay import replay_in_bulk
from basketflow.session import checkpoint_root
from basketflow.sources.tables import read_retail_lines
from tests.helpers import raw_lines

# A four-line snapshot made up for the test; scenarios edit copies of it.
BASE = [
    ("1", "A", "MUG", 1, "2011-01-01 12:00:00", 2.0, 7, "UK"),
    ("2", "A", "MUG", 1, "2011-03-10 12:00:00", 2.0, 7, "UK"),
    ("3", "A", "MUG", 1, "2011-03-20 12:00:00", 2.0, 7, "UK"),
    ("4", "A", "MUG", 1, "2011-03-31 12:00:00", 2.0, 7, "UK"),
]


def _edit(rows, index, **changes):
    out = list(rows)
    r = list(out[index])
    fields = ["inv", "stock", "desc", "qty", "when", "price", "cust", "country"]
    for k, v in changes.items():
        r[fields.index(k)] = v
    out[index] = tuple(r)
    return out


SCENARIOS = {
    "unchanged": (BASE, "incremental", 1, 0, 1, 4),
    "new_line": (BASE + [("5", "A", "MUG", 1, "2011-04-02 12:00:00", 2.0, 7, "UK")], "incremental", 2, 1, 1, 5),
    "at_watermark": (BASE + [("5", "B", "PEN", 1, "2011-03-31 12:00:00", 1.0, 7, "UK")], "incremental", 2, 1, 1, 5),
    "restated_price": (_edit(BASE, 1, price=2.5), "full", 4, 4, 0, 4),
    "late_line": (BASE + [("6", "A", "MUG", 1, "2011-03-15 12:00:00", 2.0, 7, "UK")], "full", 5, 5, 0, 5),
    "deleted_line": ([BASE[0], BASE[1], BASE[3]], "full", 3, 3, 0, 3),
    "old_edit_unseen": (_edit(BASE, 0, price=9.0), "incremental", 1, 0, 1, 4),
    "latest_edit_kept": (_edit(BASE, 3, price=3.0), "incremental", 1, 1, 0, 5),
}


def _store(spark) -> LoadStore:
    return LoadStore(f"{checkpoint_root(spark)}/test-load-{uuid.uuid4().hex[:10]}")


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_second_load(spark, name):
    rows, mode, staged, inserted, skipped, total = SCENARIOS[name]
    store = _store(spark)
    first, _ = run_load(spark, raw_lines(spark, BASE), store)
    assert (first.mode, first.rows_staged, first.rows_inserted, first.warehouse_rows) == ("full", 4, 4, 4)
    second, _ = run_load(spark, raw_lines(spark, rows, extract_id=2), store)
    assert (second.mode, second.rows_staged, second.rows_inserted, second.rows_skipped, second.warehouse_rows) == (
        mode, staged, inserted, skipped, total)
    state, _ = load_state(spark, store, "retail_lines_load")
    assert read_warehouse(spark, store, state).count() == total
    mart_revenue = read_mart(spark, store, state).agg(F.sum("total_revenue")).first()[0]
    wh_revenue = read_warehouse(spark, store, state).agg(F.sum("revenue")).first()[0]
    assert mart_revenue == wh_revenue


def test_gate_failure_keeps_the_warehouse(spark):
    store = _store(spark)
    run_load(spark, raw_lines(spark, BASE), store)
    bad = _edit(BASE, 1, price=2.5) + [("9", "Z", "BAD", 1, None, 1.0, 7, "UK")]
    result, _ = run_load(spark, raw_lines(spark, bad, extract_id=2), store)
    assert result.mode == "failed"
    state, _ = load_state(spark, store, "retail_lines_load")
    assert read_warehouse(spark, store, state).count() == 4
    statuses = [r["status"] for r in spark.read.parquet(store.ledger).where("finished_at IS NOT NULL").orderBy("run_id").collect()]
    assert statuses == ["success", "failed"]


def test_bulk_replay_equals_per_delivery_runs(spark, sf_small):
    lines = read_retail_lines(spark, sf_small).where(F.col("extract_id") <= 12)
    seq_store, bulk_store = _store(spark), _store(spark)
    seq = replay_deliveries(spark, lines, seq_store, "j").orderBy("extract_id").collect()
    bulk = replay_in_bulk(spark, lines, bulk_store, "j").orderBy("extract_id").collect()
    assert [tuple(r) for r in seq] == [tuple(r) for r in bulk]
    assert {r["mode"] for r in seq} == {"full", "incremental"}
    s_state, _ = load_state(spark, seq_store, "j")
    b_state, _ = load_state(spark, bulk_store, "j")
    s_mart = sorted(map(tuple, read_mart(spark, seq_store, s_state).collect()))
    assert s_mart == sorted(map(tuple, read_mart(spark, bulk_store, b_state).collect()))
    cols = ["row_hash", "invoicedate", "revenue"]
    s_rows = sorted(map(tuple, read_warehouse(spark, seq_store, s_state).select(cols).collect()))
    b_rows = sorted(map(tuple, read_warehouse(spark, bulk_store, b_state).select(cols).collect()))
    assert s_rows == b_rows


def test_replay_resume_changes_nothing(spark, sf_small):
    lines = read_retail_lines(spark, sf_small).where(F.col("extract_id") <= 6)
    store = _store(spark)
    first = replay_in_bulk(spark, lines, store, "j").orderBy("extract_id").collect()
    again = replay_in_bulk(spark, lines, store, "j").orderBy("extract_id").collect()
    assert first == again
    assert os.path.basename(store.root).startswith("test-load-")


def test_later_deliveries_continue_a_replay(spark, sf_small):
    lines = read_retail_lines(spark, sf_small)
    some, more = lines.where(F.col("extract_id") <= 3), lines.where(F.col("extract_id") <= 5)
    once, twice = _store(spark), _store(spark)
    want = replay_in_bulk(spark, more, once, "j").orderBy("extract_id").collect()
    replay_in_bulk(spark, some, twice, "j")
    got = replay_in_bulk(spark, more, twice, "j").orderBy("extract_id").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    rows = [sorted(map(tuple, read_warehouse(spark, s, load_state(spark, s, "j")[0]).select("row_hash", "revenue").collect()))
            for s in (once, twice)]
    assert rows[0] == rows[1]


def test_stopped_run_leaves_no_line_behind(spark, monkeypatch):
    store = _store(spark)

    def stop(*args):
        raise RuntimeError("stopped after the warehouse write")

    with monkeypatch.context() as patch:
        patch.setattr("basketflow.plans.load._write_mart", stop)
        with pytest.raises(RuntimeError):
            run_load(spark, raw_lines(spark, BASE), store)
    run_load(spark, raw_lines(spark, BASE[1:]), store)  # the first line was withdrawn between the attempts
    state, _ = load_state(spark, store, "retail_lines_load")
    assert read_warehouse(spark, store, state).count() == 3
    ledger = spark.read.parquet(store.ledger).orderBy("run_id", "finished_at").collect()
    assert [(r["run_id"], r["status"]) for r in ledger] == [(1, "running"), (1, "failed"), (2, "running"), (2, "success")]
    assert "stopped after" in ledger[1]["error_message"]


def test_session_zone_does_not_change_lines(spark):
    # Both sales fall on the day when London's clocks go forward, an hour that doesn't exist there.
    rows = [("1", "A", "MUG", 1, f"2024-03-31 {h}:30:00", 2.0, 7, "UK") for h in ("01", "02")]
    hashes = {}
    try:
        for zone in ("Europe/London", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            hashes[zone] = {r["row_hash"] for r in warehouse_lines(raw_lines(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(hashes["UTC"]) == 2 and hashes["UTC"] == hashes["Europe/London"]


def test_a_source_that_breaks_at_once_leaves_a_failed_run(spark):
    store = _store(spark)
    broken = raw_lines(spark, BASE).withColumn("invoicedate", F.raise_error(F.lit("source is gone")).cast("timestamp_ntz"))
    with pytest.raises(Exception, match="source is gone"):
        run_load(spark, broken, store)
    run_load(spark, raw_lines(spark, BASE), store)
    rows = {(r["run_id"], r["status"]) for r in read_ledger(spark, store).collect()}
    assert rows == {(1, "running"), (1, "failed"), (2, "running"), (2, "success")}
