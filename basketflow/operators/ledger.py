"""Load ledger: restart state of every load job and an operations summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

STATE_COLUMNS = ["run_id", "finished_at", "watermark_value", "boundary_date", "historical_hash"]


def latest_load_state(runs: DataFrame) -> DataFrame:
    """Per job: the state saved by its latest successful, finished run (NULLs if none).

    ``max_by`` over ``(finished_at, run_id)`` picks the newest success in one
    aggregation, ties going to the larger run id.
    """
    jobs = runs.select("job_name").distinct()
    ok = runs.where((F.col("status") == "success") & F.col("finished_at").isNotNull())
    order = F.struct("finished_at", "run_id")
    best = ok.groupBy("job_name").agg(
        F.max_by(F.struct(*STATE_COLUMNS), order).alias("s")
    )
    return jobs.join(best, "job_name", "left").select("job_name", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])


def load_run_summary(runs: DataFrame) -> DataFrame:
    """Per job: run outcomes, rows loaded and skipped by successes, mean duration."""
    status = F.col("status")
    ok = status == "success"
    duration = F.when(
        F.col("started_at").isNotNull() & F.col("finished_at").isNotNull(),
        F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1_000_000.0),
    )
    return runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("successes"),
        F.count_if(status == "failed").alias("failures"),
        F.count_if(status == "running").alias("running"),
        F.max(F.when(ok, F.col("finished_at"))).alias("last_success_at"),
        F.coalesce(F.sum(F.when(ok, F.coalesce("rows_loaded_to_dwh", F.lit(0)))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(ok, F.coalesce("rows_skipped_in_dwh", F.lit(0)))), F.lit(0)).cast("bigint").alias("rows_skipped"),
        F.avg(duration).alias("mean_duration_s"),
    )
