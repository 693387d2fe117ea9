"""Bulk replay of the incremental load over every delivery.

The per-delivery job (:func:`basketflow.plans.load.run_load`) re-reads each
snapshot and pays several Spark jobs per run.  Replaying a long delivery
history that way is quadratic, so this module derives the same outcome of every
run from two facts:

* a run is full exactly when its delivery adds raw rows to the previous
  snapshot's history window (snapshots only grow), when there is no state, or
  after a failed run; only full runs can fail (a kept line with a NULL time),
  and once one fails every later run fails too;
* all raw copies of one clean line share its minute, so everything a run at
  watermark ``w`` stages, and whether those lines were already loaded, can be
  read from kept lines at or after ``w``'s minute.

Which runs are full follows from the deliveries alone, and so do nearly all
watermarks: a run's watermark lies in the latest minute with a kept line.  Kept
lines are brought together by minute once and written with their copies, one row
for each line.  That table is read a fixed number of times, however many deliveries
there are, and no line moves again: its first copy gives what every full run loads,
and its copies tell which incremental runs stage it and what the warehouse holds.
The warehouse, mart and ledger are written at the end, the ledger last, so an
interrupted replay simply runs again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basketflow.functions.timecalc import time_text, ts_literal
from basketflow.operators import cleaning, marts
from basketflow.operators.history import delivery_boundaries, restatement_check
from basketflow.params import HISTORY_PERIOD_DAYS
from basketflow.plans.load import (
    LEDGER_SCHEMA, LoadStore, _now, _window_hashes, _write_mart, _write_warehouse, append_ledger, judged_deliveries, replay_deliveries, replay_report,
)


def _delivery_facts(lines: DataFrame, period_days: int) -> list[dict]:
    """One row per delivery: boundary, restatement flag and kept NULL-time lines (bounded)."""
    bounds = delivery_boundaries(lines)
    rs = restatement_check(lines, period_days, bounds).select("extract_id", "window_rows_added")
    rows = bounds.join(rs, "extract_id", "left").orderBy("extract_id").collect()
    out, null_seen = [], False
    for r in rows:
        null_seen = null_seen or r["kept_null"] > 0
        out.append({
            "extract_id": r["extract_id"], "boundary": r["boundary"],
            "added_to_window": (r["window_rows_added"] or 0) > 0, "null_in_snapshot": null_seen,
        })
    return out


# Stands for "no watermark": an incremental run without one stages every kept line.
NO_WATERMARK = dt.datetime(1, 1, 1)


@dataclass
class Run:
    """One delivery's run: what it works with and what came out."""

    extract_id: int
    boundary: dt.datetime | None
    full: bool
    failed: bool
    epoch: int | None  # delivery of the last successful full run, this one included
    used: dt.datetime | None = None  # watermark that it starts from
    watermark: dt.datetime | None = None
    staged: int = 0
    inserted: int = 0


def _planned_runs(facts: list[dict]) -> list[Run]:
    """Which deliveries are loaded in full and which runs fail, in order."""
    runs: list[Run] = []
    for f in facts:
        last = runs[-1] if runs else None
        full = last is None or last.failed or (last.boundary is not None and f["added_to_window"])
        failed = full and f["null_in_snapshot"]
        epoch = f["extract_id"] if full else last.epoch
        runs.append(Run(f["extract_id"], f["boundary"], full, failed, None if failed else epoch))
    return runs


def _minute(w: dt.datetime | None) -> str:
    return "" if w is None else w.isoformat(sep=" ")[:16]


def _gathered(kept: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row for each clean line, with its different ``copies``: delivery and time."""
    copies = F.collect_set(F.struct("extract_id", "invoicedate")).alias("copies")
    return cleaning.deduplicate_lines(kept, extra_aggs=(copies,), dealt_by=dealt_by)


def _earliest(wanted: Callable[[Column, Column], Column]) -> Column:
    """Earliest time among a line's copies whose delivery and time are ``wanted``; NULL if there is none."""
    return F.array_min(F.transform(F.filter("copies", lambda c: wanted(c["extract_id"], c["invoicedate"])), lambda c: c["invoicedate"]))


def _set_watermarks(kept: DataFrame, runs: list[Run]) -> None:
    """The latest line time after each run: of every line in the latest minute its earliest copy that was staged.

    Copies of a line share their minute. Only when a run starts in the minute that it also ends in does
    it matter which of them reach its watermark; such runs are looked up one by one.
    """
    carried = kept.select("minute", F.explode("copies.extract_id").alias("extract_id"))
    newest = {r["extract_id"]: r["minute"] for r in carried.groupBy("extract_id").agg(F.max("minute").alias("minute")).collect()}
    top, tops = "", []
    for run in runs:
        top = max(top, newest.get(run.extract_id, ""))
        tops.append((run.extract_id, top))
    spark = kept.sparkSession
    wanted = F.broadcast(spark.createDataFrame(tops, "run bigint, minute string"))  # one row for each delivery
    ends = (
        kept.join(wanted, "minute").select("run", _earliest(lambda e, ts: e <= F.col("run")).alias("earliest"))
        .groupBy("run").agg(F.max("earliest").alias("watermark"))
    )
    closed = {r["run"]: r["watermark"] for r in ends.collect()}
    watermark = None
    for run, (_, minute) in zip(runs, tops):
        run.used = None if run.full else watermark
        if run.used is not None and _minute(run.used) == minute:
            in_minute = kept.where((F.col("invoice_month") == minute[:7]) & (F.col("minute") == minute))
            reached = _earliest(lambda e, ts, run=run: (e <= run.extract_id) & (ts >= ts_literal(run.used)))
            watermark = in_minute.agg(F.max(reached)).first()[0]
        else:
            watermark = closed.get(run.extract_id)
        run.watermark = watermark


def _count_full_runs(kept: DataFrame, runs: list[Run]) -> None:
    """A full run loads every line that it or an earlier delivery was the first to carry."""
    first = kept.groupBy(F.array_min("copies.extract_id").alias("first")).count()
    lines_of = {r["first"]: r["count"] for r in first.collect()}
    total = 0
    for run in runs:
        total += lines_of.get(run.extract_id, 0)
        if run.full:
            run.staged = run.inserted = total


def _count_incremental_runs(kept: DataFrame, runs: list[Run]) -> None:
    """What each incremental run stages, and how much of it the warehouse lacks.

    A line takes part in the runs from its first delivery on whose watermark lies in its minute or before:
    as watermarks move on with the deliveries, that is mostly one.
    """
    incremental = [r for r in runs if not r.full]
    if not incremental:
        return
    choices = F.array(*[
        F.struct(F.lit(r.extract_id).cast("bigint").alias("run"), F.lit(r.epoch).cast("bigint").alias("epoch"),
                 F.lit(_minute(r.used)).alias("minute"), ts_literal(r.used or NO_WATERMARK).alias("used"))
        for r in incremental
    ])
    own = {r.extract_id: r.used or NO_WATERMARK for r in incremental}
    first = F.array_min("copies.extract_id")
    pairs = kept.select("minute", "copies", first.alias("first")).select("copies", F.explode(
        F.filter(choices, lambda x: (x["run"] >= F.col("first")) & (x["minute"] <= F.col("minute")))).alias("r"))
    staged = _earliest(lambda e, ts: (e <= F.col("r.run")) & (ts >= F.col("r.used"))).isNotNull()
    loaded = _earliest(lambda e, ts: (e <= F.col("r.epoch")) | ((e < F.col("r.run")) & (ts >= _wm_lookup(own, e)))).isNotNull()
    counts = pairs.where(staged).groupBy("r.run").agg(F.count("*").alias("staged"), F.count_if(~loaded).alias("inserted"))
    found = {r["run"]: r for r in counts.collect()}
    for run in incremental:
        if run.extract_id in found:
            run.staged, run.inserted = found[run.extract_id]["staged"], found[run.extract_id]["inserted"]


def _wm_lookup(used: dict[int, dt.datetime], extract_id: Column) -> Column:
    """Watermark that the incremental run of a delivery used."""
    return F.element_at(_map(used), extract_id)


def replay_in_bulk(
    spark: SparkSession,
    lines: DataFrame,
    store: LoadStore,
    job_name: str = "retail_lines_replay",
    period_days: int = HISTORY_PERIOD_DAYS,
) -> DataFrame:
    """Outcome of loading every delivery in order, as the per-delivery job would; returns the report."""
    if judged_deliveries(spark, store, job_name):
        # Go on from the saved state: only deliveries that came since are loaded, one by one.
        return replay_deliveries(spark, lines, store, job_name)

    started = _now()
    runs = _planned_runs(_delivery_facts(lines, period_days))
    kept_path = f"{store.root}/kept_lines-{uuid.uuid4().hex[:12]}"
    kept = _gathered(cleaning.clean_lines_by_minute(lines.where(F.col("invoicedate").isNotNull()), carry=("extract_id",)), dealt_by=("_minute",))
    (kept.drop("_minute").withColumn("invoice_month", time_text(F.col("invoicedate"), 7)).withColumn("minute", time_text(F.col("invoicedate"), 16))
     .write.mode("errorifexists").option("compression", "zstd").partitionBy("invoice_month").parquet(kept_path))
    good = [r for r in runs if not r.failed]
    if good:
        kept = spark.read.parquet(kept_path)
        _set_watermarks(kept, good)
        _count_full_runs(kept, good)
        _count_incremental_runs(kept, good)

    run_of = {r.extract_id: i + 1 for i, r in enumerate(runs)}
    ledger_rows, stored = [], 0
    for run in runs:
        row = {**dict.fromkeys(LEDGER_SCHEMA.names), "run_id": run_of[run.extract_id], "job_name": job_name, "extract_id": run.extract_id,
               "started_at": started, "finished_at": _now(), "mode": "full" if run.full else "incremental"}
        if run.failed:
            ledger_rows.append({**row, "status": "failed", "error_message": "quality gate failed: null_invoicedate"})
            continue
        stored = run.inserted if run.full else stored + run.inserted
        ledger_rows.append({**row, "status": "success", "watermark_value": run.watermark, "boundary_date": run.boundary,
                            "rows_in_stg": run.staged, "rows_loaded_to_dwh": run.inserted, "rows_skipped_in_dwh": run.staged - run.inserted,
                            "warehouse_version": run_of[run.epoch], "warehouse_rows": stored, "watermark_used": run.used})

    if good:
        last = good[-1]
        used = {r.extract_id: r.used or NO_WATERMARK for r in good if r.epoch == last.epoch and not r.full}
        final = _final_warehouse(kept, last.epoch, last.extract_id, used, run_of)
        path = store.warehouse(run_of[last.epoch])
        _write_warehouse(final, path, run_id=None, in_time_order=True)
        _write_mart(marts.daily_sales(spark.read.parquet(path)), store.mart, run_of[last.epoch])
        snapshot = lines.where(F.col("extract_id") <= last.extract_id)
        ledger_rows[len(good) - 1]["historical_hash"] = _window_hashes(snapshot, None, last.boundary, period_days)[1]
    append_ledger(spark, store, *ledger_rows)
    return replay_report(spark, store, job_name)


def _final_warehouse(kept: DataFrame, epoch: int, last: int, used: dict[int, dt.datetime], run_of: dict[int, int]) -> DataFrame:
    """Warehouse lines after the last successful run, each with the run that inserted it.

    A line present at the last full run entered then, with its earliest time up
    to that delivery; a later line entered at the first incremental run whose
    watermark one of its copies reached, with its earliest time at or after it.
    """
    first = F.array_min(F.filter("copies.extract_id", lambda e: e <= last))
    arrival = F.array_min(F.transform(
        F.filter("copies", lambda c: (c["extract_id"] > epoch) & (c["extract_id"] <= last) & (c["invoicedate"] >= _wm_lookup(used, c["extract_id"]))),
        lambda c: c["extract_id"]))
    entered = kept.withColumn("_entry", F.when(first <= epoch, F.lit(epoch).cast("bigint")).otherwise(arrival)).where(F.col("_entry").isNotNull())
    since = F.when(F.col("_entry") != epoch, _wm_lookup(used, F.col("_entry")))
    at_entry = entered.withColumn("_since", since).withColumn(
        "invoicedate", _earliest(lambda e, ts: (e <= F.col("_entry")) & ((F.col("_entry") == epoch) | (ts >= F.col("_since")))))
    run_ids = _map({k: v for k, v in run_of.items()}, value_type="bigint")
    return cleaning.round_to_warehouse(at_entry.withColumn("load_run", F.element_at(run_ids, F.col("_entry"))), keep=("load_run",))


def _map(values: dict, value_type: str = "timestamp_ntz") -> Column:
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k).cast("bigint"), ts_literal(v) if value_type == "timestamp_ntz" else F.lit(v).cast(value_type)]
    if not pairs:
        pairs = [F.lit(-1).cast("bigint"), F.lit(None).cast(value_type)]
    return F.create_map(*pairs)
