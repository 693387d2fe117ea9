"""Load jobs: full and incremental loads of invoice-line snapshots into the warehouse.

Storage layout below one store folder (on the shared file system):

* ``run_ids/<job>``                the run ids taken so far, one empty file each
* ``warehouse/version=<v>``        warehouse lines, partitioned by ``load_run`` and ``invoice_month``;
                                   a full load starts a new version, incremental loads add ``load_run``
                                   partitions to it; only runs recorded as successful are read
* ``sales_daily``                  the mart, partitioned by ``order_date``
* ``load_runs``                    the ledger: a row when a run starts, another when it ends

Every attempt has a run id of its own, taken from the ledger before anything is
written. Readers only see partitions of runs recorded as successful, so what an
interrupted attempt left behind never counts and the load can simply run again.
The restatement check compares an order-free digest of the history window
(rows and exact sums of two digest slices), which merges across tasks, instead
of sorting the window into one fingerprint string.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from pyspark import StorageLevel

from basketflow.functions.fingerprints import hex_slice_value, raw_row_digest
from basketflow.functions.timecalc import time_text, ts_literal
from basketflow.operators import cleaning, marts, quality
from basketflow.operators.history import cumulative_boundaries, per_delivery_summary
from basketflow.params import HISTORY_PERIOD_DAYS
from basketflow.schemas import WAREHOUSE_COLUMNS
from basketflow.sources.stored import claim_number

GATE_FAILED = "quality gate failed"

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("watermark_value", T.TimestampNTZType()),
    T.StructField("boundary_date", T.TimestampNTZType()),
    T.StructField("historical_hash", T.StringType()),
    T.StructField("rows_in_stg", T.LongType()),
    T.StructField("rows_loaded_to_dwh", T.LongType()),
    T.StructField("rows_skipped_in_dwh", T.LongType()),
    T.StructField("warehouse_version", T.LongType()),
    T.StructField("warehouse_rows", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("watermark_used", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class LoadStore:
    """Paths of one load job's tables below ``root``."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/load_runs"

    @property
    def mart(self) -> str:
        return f"{self.root}/sales_daily"

    def warehouse(self, version: int) -> str:
        return f"{self.root}/warehouse/version={version}"


@dataclass(frozen=True)
class LoadState:
    """What the last successful run saved: the restart point of the next one."""

    run_id: int
    boundary: dt.datetime | None
    watermark: dt.datetime | None
    window_hash: str | None
    version: int
    warehouse_rows: int
    success_runs: tuple[int, ...]


@dataclass(frozen=True)
class RunResult:
    run_id: int
    extract_id: int | None
    mode: str
    rows_staged: int
    rows_inserted: int
    rows_skipped: int
    warehouse_rows: int
    watermark: dt.datetime | None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def read_ledger(spark: SparkSession, store: LoadStore) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(store.ledger).select(*LEDGER_SCHEMA.names)
    except Exception as exc:  # a store without runs yet has no ledger folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def load_state(spark: SparkSession, store: LoadStore, job_name: str) -> tuple[LoadState | None, int]:
    """Latest successful state of ``job_name`` and the next run id (ledger rows are few)."""
    ledger = read_ledger(spark, store)
    if ledger is None:
        return None, 1
    rows = ledger.where(F.col("job_name") == job_name).orderBy("run_id").collect()
    next_id = (max(r["run_id"] for r in rows) + 1) if rows else 1
    ok = [r for r in rows if r["status"] == "success"]
    if not ok:
        return None, next_id
    last = ok[-1]
    version = last["warehouse_version"]
    runs = tuple(r["run_id"] for r in ok if r["warehouse_version"] == version)
    state = LoadState(
        run_id=last["run_id"], boundary=last["boundary_date"], watermark=last["watermark_value"],
        window_hash=last["historical_hash"], version=version, warehouse_rows=last["warehouse_rows"],
        success_runs=runs,
    )
    return state, next_id


def read_warehouse(spark: SparkSession, store: LoadStore, state: LoadState | None) -> DataFrame | None:
    """Committed warehouse lines of the state's version (uncommitted retries are ignored)."""
    if state is None:
        return None
    df = spark.read.parquet(store.warehouse(state.version))
    return df.where(F.col("load_run").isin(list(state.success_runs)))


def _digest_text(rows, slice_a, slice_b) -> str:
    return hashlib.md5(f"{rows}|{slice_a}|{slice_b}".encode("ascii")).hexdigest()


def _window_hashes(
    snapshot: DataFrame, old: dt.datetime | None, new: dt.datetime | None, period_days: int
) -> tuple[str | None, str | None]:
    """Digests of the history windows before ``old`` and before ``new`` in one pass."""
    ts = F.col("invoicedate")
    d = raw_row_digest()
    a, b = hex_slice_value(d, 1), hex_slice_value(d, 16)
    aggs = []
    for tag, edge in (("o", old), ("n", new)):
        if edge is None:
            continue
        inside = (ts >= ts_literal(edge - dt.timedelta(days=period_days))) & (ts < ts_literal(edge))
        aggs += [
            F.count_if(inside).alias(f"{tag}_rows"),
            F.coalesce(F.sum(F.when(inside, a)), F.lit(0)).cast("decimal(38,0)").alias(f"{tag}_a"),
            F.coalesce(F.sum(F.when(inside, b)), F.lit(0)).cast("decimal(38,0)").alias(f"{tag}_b"),
        ]
    if not aggs:
        return None, None
    lo = min(e for e in (old, new) if e is not None) - dt.timedelta(days=period_days)
    hi = max(e for e in (old, new) if e is not None)
    row = snapshot.where((ts >= ts_literal(lo)) & (ts < ts_literal(hi))).agg(*aggs).first()
    out = []
    for tag, edge in (("o", old), ("n", new)):
        out.append(None if edge is None else _digest_text(row[f"{tag}_rows"], row[f"{tag}_a"], row[f"{tag}_b"]))
    return out[0], out[1]


def append_ledger(spark: SparkSession, store: LoadStore, *rows: dict) -> None:
    """Add rows to the ledger in a folder of their own: runs that append to one folder at once can lose each other's files."""
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(f"{store.ledger}/entry=e{uuid.uuid4().hex}")


def _write_warehouse(lines: DataFrame, path: str, run_id: int | None, in_time_order: bool = False) -> None:
    """Write warehouse lines under ``load_run`` (``run_id``, or the lines' own column) and month.

    Lines in time order are written as they lie: each task holds few months.
    """
    load_run = F.col("load_run") if run_id is None else F.lit(run_id)
    out = lines.select(
        *WAREHOUSE_COLUMNS,
        load_run.cast("bigint").alias("load_run"),
        time_text(F.col("invoicedate"), 7).alias("invoice_month"),
    )
    if not in_time_order:
        out = out.hint("rebalance", "invoice_month")  # one file for a small month, several for a large one
    (
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")  # the fingerprints are most of a line, and this halves them
        .partitionBy("load_run", "invoice_month").parquet(path)
    )


def _write_mart(mart: DataFrame, path: str, run_id: int) -> None:
    """Add mart rows under ``mart_run=<run_id>``, by month; nothing older is removed.

    A refresh writes complete months.  Rewriting happens only when a run with the
    same id is retried, and then only to its own partitions.
    """
    out = mart.withColumn("order_month", F.date_format("order_date", "yyyy-MM")).withColumn(
        "mart_run", F.lit(run_id).cast("bigint")
    )
    (
        out.repartition("order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("mart_run", "order_month").parquet(path)
    )


def read_mart(spark: SparkSession, store: LoadStore, state: LoadState | None) -> DataFrame | None:
    """The current mart: each month from the newest committed run since the last full load."""
    if state is None:
        return None
    stored = spark.read.parquet(store.mart).where(F.col("mart_run").isin(list(state.success_runs)))
    latest = stored.groupBy("order_month").agg(F.max("mart_run").alias("mart_run"))
    return stored.join(F.broadcast(latest), ["order_month", "mart_run"]).select(
        "order_date", "total_orders", "total_quantity", "total_revenue"
    )


def _gate_and_stats(staged: DataFrame) -> tuple[list[tuple[str, int]], int, dt.datetime | None]:
    """Quality checks plus staged row count and latest time, in one job."""
    checks = quality.quality_checks(staged, dealt_by=("_minute",))
    stats = staged.agg(F.count(F.lit(1)).alias("rows"), F.max("invoicedate").alias("latest"))
    wide = checks.crossJoin(stats).collect()
    failed = [(r["check"], r["violations"]) for r in wide if not r["passed"]]
    return failed, wide[0]["rows"], wide[0]["latest"]


def run_load(
    spark: SparkSession,
    snapshot: DataFrame,
    store: LoadStore,
    job_name: str = "retail_lines_load",
    *,
    extract_id: int | None = None,
    force_full: bool = False,
    period_days: int = HISTORY_PERIOD_DAYS,
    state: LoadState | None = None,
    next_run_id: int | None = None,
    boundary: dt.datetime | None = None,
) -> tuple[RunResult, LoadState | None]:
    """One load run of a full source snapshot (all lines delivered so far).

    Full when there is no state, when forced, or when the snapshot's history
    window before the saved boundary differs from the saved one; otherwise
    incremental from the saved watermark (inclusive).  The quality gate runs on
    the staged lines before any warehouse or mart write; a full run replaces the
    warehouse (as a new version) only after it passes.  The run claims its id and
    records its start before it reads anything of the source, so every failure
    leaves a row; the row with the new state is last.

    ``state``/``next_run_id`` may be passed by a caller that already holds the
    ledger state, and ``boundary`` (the snapshot's latest line time) by one that
    knows it; otherwise both are read.  Returns the run report and the new state.
    """
    if next_run_id is None:
        state, next_run_id = load_state(spark, store, job_name)
    run_id = claim_number(spark, f"{store.root}/run_ids/{job_name}", above=next_run_id - 1)
    base = {**dict.fromkeys(LEDGER_SCHEMA.names), "run_id": run_id, "job_name": job_name, "extract_id": extract_id, "started_at": _now()}
    append_ledger(spark, store, {**base, "status": "running"})
    staged = None
    try:
        if boundary is None:
            boundary = snapshot.agg(F.max("invoicedate").alias("b")).first()["b"]
        old_edge = None if (force_full or state is None) else state.boundary
        old_hash, new_hash = _window_hashes(snapshot, old_edge, boundary, period_days)
        full = force_full or state is None or old_hash != state.window_hash
        watermark = None if full else state.watermark
        mode = base["mode"] = "full" if full else "incremental"
        # Kept on disk: in memory, the lines of a large load would leave the checks and the write too little of it.
        staged = cleaning.staging_clean(snapshot, watermark, keep=("_minute",)).persist(StorageLevel.DISK_ONLY)
        failed, rows_staged, latest = _gate_and_stats(staged)
        if failed:
            detail = ", ".join(f"{name}={count}" for name, count in failed)
            append_ledger(spark, store, {
                **base, "status": "failed", "finished_at": _now(), "error_message": f"{GATE_FAILED}: {detail}", "watermark_used": watermark,
            })
            result = RunResult(run_id, extract_id, "failed", 0, 0, 0,
                               state.warehouse_rows if state else 0, state.watermark if state else None)
            return result, state

        new_lines = cleaning.round_to_warehouse(staged)
        if full:
            version = run_id
            _write_warehouse(new_lines, store.warehouse(version), run_id, in_time_order=True)
            inserted, success_runs = rows_staged, (run_id,)
        else:
            version = state.version
            current = read_warehouse(spark, store, state)
            # A staged line's hash includes its minute, so it can only match warehouse
            # lines of the same month: the anti join reads months at or after the watermark.
            if watermark is not None:
                current = current.where(F.col("invoice_month") >= watermark.strftime("%Y-%m"))
            fresh = new_lines.join(current.select("row_hash"), "row_hash", "left_anti")
            _write_warehouse(fresh, store.warehouse(version), run_id)
            # Counted from the written partition (Parquet footers), not by re-running the plan.
            inserted = spark.read.parquet(store.warehouse(version)).where(F.col("load_run") == run_id).count()
            success_runs = state.success_runs + (run_id,)
        warehouse_rows = inserted if full else state.warehouse_rows + inserted
        new_watermark = latest if latest is not None else watermark
        new_state = LoadState(run_id, boundary, new_watermark, new_hash, version, warehouse_rows, success_runs)

        warehouse = read_warehouse(spark, store, new_state)
        if full:
            _write_mart(marts.daily_sales(warehouse), store.mart, run_id)
        elif inserted:
            # Months of the lines this run inserted (bounded by the calendar) are recomputed.
            this_run = warehouse.where(F.col("load_run") == run_id)
            months = [r["invoice_month"] for r in this_run.select("invoice_month").distinct().collect()]
            _write_mart(marts.daily_sales(warehouse.where(F.col("invoice_month").isin(months))), store.mart, run_id)

        append_ledger(spark, store, {
            **base, "status": "success", "finished_at": _now(),
            "watermark_value": new_watermark, "boundary_date": boundary, "historical_hash": new_hash,
            "rows_in_stg": rows_staged, "rows_loaded_to_dwh": inserted, "rows_skipped_in_dwh": rows_staged - inserted,
            "warehouse_version": version, "warehouse_rows": warehouse_rows, "error_message": None,
            "watermark_used": watermark,
        })
        result = RunResult(run_id, extract_id, mode, rows_staged, inserted, rows_staged - inserted,
                           warehouse_rows, new_watermark)
        return result, new_state
    except Exception as exc:
        append_ledger(spark, store, {**base, "status": "failed", "finished_at": _now(), "error_message": f"{type(exc).__name__}: {exc}"[:2000]})
        raise
    finally:
        if staged is not None:
            staged.unpersist()


def full_load(spark: SparkSession, lines: DataFrame, store: LoadStore, job_name: str = "retail_lines_full_load") -> DataFrame:
    """First full load of every delivered line; returns the written warehouse lines.

    Raises :class:`~basketflow.operators.quality.QualityGateError` (after
    recording the failed run) when the gate fails; nothing is written then.
    """
    result, _ = run_load(spark, lines, store, job_name, force_full=True)
    if result.mode == "failed":
        raise quality.QualityGateError("full load failed its quality gate; see the load ledger")
    state, _ = load_state(spark, store, job_name)
    return read_warehouse(spark, store, state).select(*WAREHOUSE_COLUMNS)


def replay_deliveries(
    spark: SparkSession, lines: DataFrame, store: LoadStore, job_name: str = "retail_lines_replay"
) -> DataFrame:
    """Run the incremental load once per delivery, in ``extract_id`` order, resuming after a stop.

    Run n sees snapshot n (deliveries 1..n).  Deliveries already in the ledger
    are skipped, so calling this again after an interruption continues where
    it stopped.  Returns one report row per delivery from the ledger.
    """
    extracts = [r["extract_id"] for r in lines.select("extract_id").distinct().orderBy("extract_id").collect()]
    done = judged_deliveries(spark, store, job_name)
    todo = [n for n in extracts if n not in done]
    if todo:
        # Snapshot boundaries of all deliveries in one pass (one row per delivery).
        bounds = {
            r["extract_id"]: r["boundary"]
            for r in cumulative_boundaries(per_delivery_summary(lines)).select("extract_id", "boundary").collect()
        }
        state, next_id = load_state(spark, store, job_name)
        for n in todo:
            _, state = run_load(
                spark, lines.where(F.col("extract_id") <= n), store, job_name, extract_id=n,
                state=state, next_run_id=next_id, boundary=bounds[n],
            )
            next_id += 1
    return replay_report(spark, store, job_name)


def _judged() -> Column:
    """Ledger rows that settle a delivery: it was loaded, or the quality gate refused it."""
    return (F.col("status") == "success") | F.coalesce(F.col("error_message").startswith(GATE_FAILED), F.lit(False))


def judged_deliveries(spark: SparkSession, store: LoadStore, job_name: str) -> set[int]:
    """Deliveries that a run has settled; those whose runs broke off are still to be loaded."""
    ledger = read_ledger(spark, store)
    if ledger is None:
        return set()
    return {r["extract_id"] for r in ledger.where((F.col("job_name") == job_name) & _judged()).select("extract_id").collect()}


def replay_report(spark: SparkSession, store: LoadStore, job_name: str) -> DataFrame:
    """Per delivery: mode, staged, inserted and skipped rows, warehouse size and watermark after the run."""
    ledger = read_ledger(spark, store).where((F.col("job_name") == job_name) & _judged())
    ok = F.col("status") == "success"
    # Failed runs keep the previous run's warehouse size and watermark.
    upto = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = ledger.select(
        "extract_id", "run_id",
        F.when(ok, F.col("mode")).otherwise(F.lit("failed")).alias("mode"),
        F.when(ok, F.col("rows_in_stg")).otherwise(F.lit(0)).cast("bigint").alias("rows_staged"),
        F.when(ok, F.col("rows_loaded_to_dwh")).otherwise(F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.when(ok, F.col("rows_skipped_in_dwh")).otherwise(F.lit(0)).cast("bigint").alias("rows_skipped"),
        F.coalesce(F.last(F.when(ok, F.col("warehouse_rows")), ignorenulls=True).over(upto), F.lit(0))
        .cast("bigint").alias("warehouse_rows"),
        F.last(F.when(ok, F.col("watermark_value")), ignorenulls=True).over(upto).alias("watermark"),
    )
    return carried.drop("run_id")


def replayed_warehouse(spark: SparkSession, store: LoadStore, job_name: str) -> DataFrame:
    """The warehouse as the last successful run of ``job_name`` left it."""
    state, _ = load_state(spark, store, job_name)
    return read_warehouse(spark, store, state)


def lines_missing_after_replay(lines: DataFrame, replayed: DataFrame | None) -> DataFrame:
    """Clean lines of a load of everything that the delivery-by-delivery warehouse lacks.

    ``replayed`` is None when no replayed run succeeded (every line is missing).
    Like the full load, a kept line without a time fails the job.
    """
    ts = F.col("invoicedate")
    checked = F.when(ts.isNull(), F.raise_error(F.lit("quality gate: kept line with NULL invoicedate"))).otherwise(ts)
    # Fingerprints travel as 16 bytes instead of 32 digits, and lines without their texts.
    found = cleaning.clean_kept_lines(lines, carry=("extract_id",)).select(
        F.unhex("row_hash").alias("key"), checked.alias("invoicedate"), "customerid", "extract_id")
    if replayed is not None:
        found = found.unionByName(replayed.select(F.unhex("row_hash").alias("key")), allowMissingColumns=True)
    merged = found.repartition("key").groupBy("key").agg(
        F.min("invoicedate").alias("invoicedate"), F.max("customerid").alias("customerid"), F.min("extract_id").alias("first_extract"),
        F.bool_or(F.col("extract_id").isNull()).alias("replayed"),  # only replayed lines come without a delivery
    )
    return merged.where(~F.col("replayed")).select(F.lower(F.hex("key")).alias("row_hash"), "invoicedate", "customerid", "first_extract")


def compaction_report(spark: SparkSession, store: LoadStore, job_name: str) -> DataFrame:
    """Rows and data files of the current warehouse by month and by the delivery whose run inserted them."""
    state, _ = load_state(spark, store, job_name)
    if state is None:
        return spark.createDataFrame([], "warehouse_month date, extract_id bigint, rows bigint, files bigint")
    deliveries = read_ledger(spark, store).where((F.col("job_name") == job_name) & (F.col("status") == "success"))
    stored = read_warehouse(spark, store, state).groupBy(
        F.trunc("invoicedate", "month").alias("warehouse_month"), F.col("load_run").cast("bigint").alias("run_id")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_metadata.file_path").alias("files"))
    return stored.join(deliveries.select("run_id", "extract_id"), "run_id").select("warehouse_month", "extract_id", "rows", "files")
