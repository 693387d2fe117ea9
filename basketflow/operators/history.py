"""Delivery history: fingerprints, per-day digests, boundaries, restatements and late lines."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from basketflow.functions.fingerprints import hex_slice_value, raw_row_digest
from basketflow.functions.timecalc import days_before, ts_literal, whole_days
from basketflow.operators.cleaning import business_rule, staging_clean
from basketflow.operators.lookup import small_lookup
from basketflow.params import HISTORY_PERIOD_DAYS


def latest_time(lines: DataFrame, column: str = "invoicedate") -> dt.datetime | None:
    """Latest non-NULL time of ``lines`` as a driver-side scalar."""
    return lines.agg(F.max(column).alias("m")).first()["m"]


def _md5_of_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = hashlib.md5()
    rows = 0
    for batch in batches:
        rows += len(batch)
        hasher.update("".join(batch["digest"].tolist()).encode("ascii"))
    yield pd.DataFrame({"rows_in_window": [rows], "fingerprint": [hasher.hexdigest() if rows else None]})


def history_fingerprint(
    lines: DataFrame, boundary: dt.datetime | None = None, period_days: int = HISTORY_PERIOD_DAYS
) -> DataFrame:
    """Exact order-free fingerprint of raw lines in ``[boundary - period, boundary)``.

    MD5 over the sorted, concatenated raw-row digests; NULL without rows.  The
    digests are sorted by an external (spilling) sort and streamed through one
    hasher, so memory stays bounded; the cost is one sequential task for the
    window, which is why the load job uses :func:`window_digest_by_day` instead.
    """
    if boundary is None:
        boundary = latest_time(lines)
    b = ts_literal(boundary)
    ts = F.col("invoicedate")
    digests = lines.where((ts >= days_before(b, period_days)) & (ts < b)).select(raw_row_digest().alias("digest"))
    hashed = digests.repartition(1).sortWithinPartitions("digest").mapInPandas(
        _md5_of_sorted, "rows_in_window long, fingerprint string"
    )
    totals = hashed.groupBy().agg(
        F.sum("rows_in_window").cast("bigint").alias("rows_in_window"),
        F.max("fingerprint").alias("fingerprint"),
    )
    return totals.select(
        b.alias("boundary"),
        F.coalesce(F.col("rows_in_window"), F.lit(0).cast("bigint")).alias("rows_in_window"),
        "fingerprint",
    )


def window_digest_by_day(lines: DataFrame) -> DataFrame:
    """Order-free digest of raw rows per day: row count and exact sums of two digest slices.

    Two snapshots agree on a day exactly when their multisets of row texts agree
    (up to digest collisions); the sums merge across files, partitions and days.
    """
    dated = lines.where(F.col("invoicedate").isNotNull()).select(
        F.to_date("invoicedate").alias("day"), raw_row_digest().alias("digest")
    )
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(hex_slice_value("digest", 1)).cast("decimal(38,0)").alias("slice_a"),
        F.sum(hex_slice_value("digest", 16)).cast("decimal(38,0)").alias("slice_b"),
    )


def window_digest(lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One-row digest (rows, slice sums) of raw rows in ``[start, end)``."""
    ts = F.col("invoicedate")
    inside = lines.where((ts >= ts_literal(start)) & (ts < ts_literal(end)))
    return inside.select(raw_row_digest().alias("digest")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(hex_slice_value("digest", 1)), F.lit(0)).cast("decimal(38,0)").alias("slice_a"),
        F.coalesce(F.sum(hex_slice_value("digest", 16)), F.lit(0)).cast("decimal(38,0)").alias("slice_b"),
    )


def per_delivery_summary(lines: DataFrame) -> DataFrame:
    """Per extract: raw rows, latest raw time, latest time of a kept line, kept lines without a time."""
    return lines.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("invoicedate").alias("max_time"),
        F.max(F.when(business_rule(), F.col("invoicedate"))).alias("max_clean_time"),
        F.count_if(business_rule() & F.col("invoicedate").isNull()).alias("kept_null"),
    )


def cumulative_boundaries(summary: DataFrame) -> DataFrame:
    # One row per delivery: a single-partition window over it is bounded by the delivery count.
    upto = Window.orderBy("extract_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("extract_id").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        "extract_id", "rows", "max_time", "max_clean_time", "kept_null",
        F.sum("rows").over(upto).alias("snapshot_rows"),
        F.max("max_time").over(upto).alias("boundary"),
        F.max("max_clean_time").over(upto).alias("clean_watermark"),
        F.max("max_time").over(before).alias("prev_boundary"),
        F.count(F.lit(1)).over(before).alias("earlier_extracts"),
    )


def delivery_boundaries(lines: DataFrame) -> DataFrame:
    """Cumulative high-water marks per delivery, materialised as a small broadcast lookup."""
    return small_lookup(cumulative_boundaries(per_delivery_summary(lines)))


def snapshot_boundaries(lines: DataFrame) -> DataFrame:
    """Per delivery n: rows, latest raw time and latest clean time of snapshot 1..n."""
    return delivery_boundaries(lines).select(
        "extract_id", F.col("snapshot_rows").cast("bigint").alias("snapshot_rows"),
        "boundary", "clean_watermark",
    )


def restatement_check(
    lines: DataFrame, period_days: int = HISTORY_PERIOD_DAYS, boundaries: DataFrame | None = None
) -> DataFrame:
    """Per delivery after the first: does it add raw rows to the previous snapshot's history window?

    ``boundaries`` may pass the already computed :func:`delivery_boundaries` lookup.
    """
    boundaries = delivery_boundaries(lines) if boundaries is None else boundaries
    bounds = boundaries.where(F.col("earlier_extracts") > 0).select("extract_id", "prev_boundary")
    ts, prev = F.col("invoicedate"), F.col("prev_boundary")
    in_window = (ts >= days_before(prev, period_days)) & (ts < prev)
    added = (
        lines.select("extract_id", "invoicedate")
        .join(bounds, "extract_id")
        .groupBy("extract_id")
        .agg(F.count_if(in_window).alias("window_rows_added"))
    )
    return (
        bounds.join(added, "extract_id", "left")
        .select(
            "extract_id", "prev_boundary",
            F.coalesce("window_rows_added", F.lit(0)).cast("bigint").alias("window_rows_added"),
        )
        .withColumn("restated", (F.col("window_rows_added") > 0) | F.col("prev_boundary").isNull())
    )


def late_arrival_report(lines: DataFrame, period_days: int = HISTORY_PERIOD_DAYS) -> DataFrame:
    """Per delivery: lines older than earlier deliveries' latest time, split by the history window."""
    bounds = delivery_boundaries(lines).select("extract_id", "prev_boundary")
    ts, prev = F.col("invoicedate"), F.col("prev_boundary")
    late = ts < prev
    stats = (
        lines.select("extract_id", "invoicedate")
        .join(bounds, "extract_id")
        .groupBy("extract_id", "prev_boundary")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.count_if(late & (ts >= days_before(prev, period_days))).alias("late_in_window"),
            F.count_if(late & (ts < days_before(prev, period_days))).alias("late_before_window"),
            F.min(F.when(late, ts)).alias("earliest_late"),
        )
    )
    return stats.select(
        "extract_id", F.col("rows").cast("bigint").alias("rows"), "prev_boundary",
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("late_in_window").cast("bigint").alias("late_in_window"),
        F.col("late_before_window").cast("bigint").alias("late_before_window"),
        whole_days(F.col("earliest_late"), prev).cast("bigint").alias("max_late_days"),
    )


def load_funnel(lines: DataFrame, watermark: dt.datetime | None = None, period_days: int = 30) -> DataFrame:
    """Row funnel of one load against ``watermark`` (default: latest time minus ``period_days``)."""
    if watermark is None:
        latest = latest_time(lines)
        watermark = None if latest is None else latest - dt.timedelta(days=period_days)
    w = ts_literal(watermark)
    ts = F.col("invoicedate")
    counts = lines.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ts >= w).alias("rows_after_watermark"),
        F.count_if(ts.isNull()).alias("null_date_rows"),
    )
    staged = staging_clean(lines, watermark).agg(F.count(F.lit(1)).alias("rows_staged"))
    return counts.crossJoin(staged).select(
        w.alias("watermark"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("rows_after_watermark").cast("bigint").alias("rows_after_watermark"),
        (F.col("raw_rows") - F.col("rows_after_watermark")).cast("bigint").alias("rows_cut"),
        F.col("null_date_rows").cast("bigint").alias("null_date_rows"),
        F.col("rows_staged").cast("bigint").alias("rows_staged"),
        (F.col("rows_after_watermark") - F.col("rows_staged")).cast("bigint").alias("rows_skipped"),
    )
