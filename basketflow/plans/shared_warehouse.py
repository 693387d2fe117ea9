"""A warehouse that several load runs write to at the same time, and its daily sales mart.

A run writes its lines into a folder of its own and then adds an entry to the commit log. Only one run
can create the entry with the next number. A run that comes second takes out what the other one has
brought and tries again, so every line is stored exactly once without a lock, and a run that dies
holds up nobody. Readers see the lines of the log's entries and nothing else.

An entry also lists the days of its lines. A new run is compared only with entries that share a day
with it, and the mart is refreshed by reading only the days that came in since the last refresh.

Layout below the store's folder: ``run_ids``, ``load_runs`` (the ledger), ``staged`` (while a run lasts),
``lines/part=<run>-<try>/invoice_month=<month>``, ``commits`` and ``tables`` (the mart).
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.functions.timecalc import time_text, ts_literal
from basketflow.operators import cleaning, marts, quality
from basketflow.operators.lookup import small_lookup
from basketflow.plans.load import LEDGER_SCHEMA, LoadStore, append_ledger
from basketflow.schemas import WAREHOUSE_COLUMNS
from basketflow.sources.stored import StoredTables, add_entry, claim_number, marked_numbers, read_text, remove_own

STORED_LINES = (
    "row_hash string, invoiceno string, stockcode string, description string, quantity int, invoicedate timestamp_ntz, "
    "unitprice decimal(12,4), customerid bigint, country string, revenue decimal(14,2), part string, invoice_month string"
)
MART = "sales_daily"
MART_ROWS = "order_date date, total_orders bigint, total_quantity bigint, total_revenue decimal(18,2), upto bigint"
FEED_REPORT = "feed int, run_id bigint, status string, rows_staged bigint, rows_inserted bigint, rows_skipped bigint"


@dataclass(frozen=True)
class Commit:
    """An entry of the log: the folder of a run's new lines, their number, and their days in ISO form."""

    number: int
    part: str
    rows: int
    days: frozenset[str]


class SharedWarehouse:
    def __init__(self, spark: SparkSession, store: LoadStore):
        self.spark, self.store = spark, store
        self.tables = StoredTables(spark, f"{store.root}/tables")

    def commits(self, after: int = 0) -> list[Commit]:
        """Entries of the log with a number over ``after``, in order."""
        folder = f"{self.store.root}/commits"
        found = []
        for number in marked_numbers(self.spark, folder):
            if number > after:
                entry = json.loads(read_text(self.spark, f"{folder}/{number:012d}"))
                found.append(Commit(number, entry["part"], entry["rows"], frozenset(entry["days"])))
        return found

    def lines(self) -> DataFrame:
        """All warehouse lines."""
        return self._parts([c.part for c in self.commits() if c.rows]).select(*WAREHOUSE_COLUMNS)

    def mart(self) -> DataFrame:
        """Daily sales as of the last refresh."""
        return self._stored_mart().drop("upto")

    def new_run(self) -> int:
        return claim_number(self.spark, f"{self.store.root}/run_ids/shared")

    def stage(self, lines: DataFrame, run_id: int) -> DataFrame:
        """Clean the raw lines of a run into its staging folder, so that they outlive any executor."""
        path = self._staging(run_id)
        cleaning.staging_clean(lines).write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def drop_staged(self, run_id: int) -> None:
        remove_own(self.spark, self._staging(run_id))

    def insert(self, staged: DataFrame, run_id: int) -> Commit:
        """Store those staged lines whose ``row_hash`` the warehouse lacks, whoever else is loading."""
        own = cleaning.round_to_warehouse(staged).withColumn("invoice_month", time_text(F.col("invoicedate"), 7))
        days, part, tries, seen = _days(own), None, 0, 0
        while True:
            new = self.commits(after=seen)
            seen = new[-1].number if new else seen
            met = [c for c in new if c.rows and c.days & days.keys()]
            # Few lines come in several feeds: only fingerprints move to find these, as 16 bytes instead of 32 digits.
            key = F.unhex("row_hash").alias("key")
            stored = own.select(key).join(self._on_days(met, days).select(key), "key", "left_semi").persist(StorageLevel.DISK_ONLY) if met else None
            if part is None or (met and not stored.isEmpty()):
                earlier, tries = part, tries + 1
                part = f"{run_id}-{tries}"
                # The others are written as they lie: in time order, few months to a task.
                fresh = own.join(small_lookup(stored), F.unhex("row_hash") == F.col("key"), "left_anti") if met else own
                fresh.write.option("compression", "zstd").partitionBy("invoice_month").parquet(self._part(part))
                own = self._parts([part]).select(*WAREHOUSE_COLUMNS, "invoice_month")
                days = _days(own)
                if earlier is not None:
                    remove_own(self.spark, self._part(earlier))
            if stored is not None:
                stored.unpersist()
            rows = sum(days.values())
            if add_entry(self.spark, f"{self.store.root}/commits", seen + 1, json.dumps({"part": part, "rows": rows, "days": sorted(days)})):
                return Commit(seen + 1, part, rows, frozenset(days))

    def refresh_mart(self) -> DataFrame:
        """Compute the days again that got lines since the last refresh, put them into the mart and return them.

        Two refreshes at once may leave the older state in place; the next one makes up for it.
        """
        stored = self._stored_mart()
        done = stored.agg(F.max("upto")).first()[0] or 0
        commits = self.commits()
        days = {day: 0 for c in commits if c.number > done for day in c.days}
        upto = commits[-1].number if commits else 0
        touched = marts.daily_sales(self._on_days([c for c in commits if c.days & days.keys()], days)).withColumn("upto", F.lit(upto).cast("bigint"))
        version = self.tables.write(MART, stored.where(~_among(F.col("order_date"), days)).unionByName(touched).coalesce(1))
        self.tables.publish(MART, version)
        return self.mart().where(_among(F.col("order_date"), days))

    def _on_days(self, commits: list[Commit], days: dict[str, int]) -> DataFrame:
        """Lines of some commits on some days. Months select folders, and the range of times row groups within them."""
        lines = self._parts([c.part for c in commits if c.rows])
        if not days:
            return lines.limit(0)
        after = dt.date.fromisoformat(max(days)) + dt.timedelta(days=1)
        return lines.where(
            F.col("invoice_month").isin(sorted({day[:7] for day in days}))
            & (F.col("invoicedate") >= ts_literal(min(days))) & (F.col("invoicedate") < ts_literal(after.isoformat()))
            & _among(F.to_date("invoicedate"), days)
        )

    def _stored_mart(self) -> DataFrame:
        try:
            return self.tables.read(MART)
        except LookupError:
            return self.spark.createDataFrame([], MART_ROWS)

    def _parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], STORED_LINES)
        return self.spark.read.schema(STORED_LINES).option("basePath", f"{self.store.root}/lines").parquet(*map(self._part, parts))

    def _part(self, part: str) -> str:
        return f"{self.store.root}/lines/part={part}"

    def _staging(self, run_id: int) -> str:
        return f"{self.store.root}/staged/run={run_id}"


def _days(lines: DataFrame) -> dict[str, int]:
    """Lines per calendar day; the calendar bounds what comes to the driver."""
    return {r["day"]: r["count"] for r in lines.groupBy(time_text(F.col("invoicedate"), 10).alias("day")).count().collect()}


def _among(day, days: dict[str, int]):
    return day.isin([dt.date.fromisoformat(d) for d in sorted(days)])


def load_feed(warehouse: SharedWarehouse, lines: DataFrame, feed: int) -> dict:
    """Load one feed's raw lines; returns the ledger row that ends the run.

    The run is in the ledger before it reads anything. A feed without lines, or one that fails the
    quality gate, inserts nothing and ends as a failed run. Other errors are recorded and raised.
    """
    spark, store = warehouse.spark, warehouse.store
    run_id = warehouse.new_run()
    row = {**dict.fromkeys(LEDGER_SCHEMA.names), "run_id": run_id, "job_name": f"feed {feed}", "started_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}
    append_ledger(spark, store, {**row, "status": "running"})
    try:
        staged = warehouse.stage(lines, run_id)
        rows = staged.count()
        if not rows and lines.isEmpty():
            raise quality.QualityGateError("the feed has no lines")
        quality.enforce_gate(quality.quality_checks(staged))
        inserted = warehouse.insert(staged, run_id).rows
        row |= {"status": "success", "rows_in_stg": rows, "rows_loaded_to_dwh": inserted, "rows_skipped_in_dwh": rows - inserted}
    except Exception as exc:
        row |= {"status": "failed", "error_message": f"{type(exc).__name__}: {exc}"[:2000]}
        if not isinstance(exc, quality.QualityGateError):
            raise
    finally:
        row["finished_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_ledger(spark, store, row)
        warehouse.drop_staged(run_id)
    return row


def load_feeds(spark: SparkSession, feeds: dict[int, DataFrame], store: LoadStore) -> DataFrame:
    """Load several feeds at the same time into one warehouse, then refresh its mart; one row per feed."""
    warehouse = SharedWarehouse(spark, store)
    with ThreadPoolExecutor(max(1, len(feeds))) as pool:
        runs = {feed: pool.submit(inheritable_thread_target(spark)(load_feed), warehouse, lines, feed) for feed, lines in feeds.items()}
    ended = {feed: run.result() for feed, run in runs.items()}
    warehouse.refresh_mart()
    return spark.createDataFrame(
        [(feed, *(row[c] for c in ("run_id", "status", "rows_in_stg", "rows_loaded_to_dwh", "rows_skipped_in_dwh"))) for feed, row in ended.items()],
        FEED_REPORT,
    )


def touched_days_refresh(spark: SparkSession, lines: DataFrame, store: LoadStore, extract_id: int | None = None) -> DataFrame:
    """Load all deliveries before ``extract_id`` (the last one if None), then that one; returns the mart's days that it changed."""
    if extract_id is None:
        extract_id = lines.agg(F.max("extract_id")).first()[0]
    warehouse = SharedWarehouse(spark, store)
    changed = warehouse.mart()
    for delivery in (F.col("extract_id") < F.lit(extract_id), F.col("extract_id") == F.lit(extract_id)):
        run_id = warehouse.new_run()
        warehouse.insert(warehouse.stage(lines.where(delivery), run_id), run_id)
        warehouse.drop_staged(run_id)
        changed = warehouse.refresh_mart()
    return changed
