"""Reports over raw deliveries and staged lines (read-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.operators import cleaning, history, marts, orders, quality, returns
from basketflow.plans import inputs, refresh


def staging_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines of a full load: cleaned, fingerprinted, deduplicated, prices unrounded."""
    return cleaning.staging_clean(inputs.lines(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen checks over the staged lines of a full load."""
    return quality.quality_checks(cleaning.staging_clean(inputs.lines(spark, data_dir)))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen checks per raw delivery, before cleaning."""
    return quality.raw_quality_report(inputs.lines(spark, data_dir))


def rejected_lines_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the business rule drops, with the first rule broken, written to a quarantine table."""
    rejected = cleaning.rejected_lines(inputs.lines(spark, data_dir))
    return inputs.stored_tables(spark, data_dir).replace("rejected_lines", rejected, ("extract_id",))


def customer_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer really spent: warehouse revenue less cancelled goods."""
    return orders.net_sales(inputs.warehouse(spark, data_dir), cleaning.cancelled_lines(inputs.lines(spark, data_dir)))


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the units that came back and the revenue that is left."""
    return returns.match_returns(inputs.warehouse(spark, data_dir), cleaning.cancelled_lines(inputs.lines(spark, data_dir)))


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines delivered as more than one raw copy."""
    return cleaning.duplicate_line_groups(inputs.lines(spark, data_dir))


def edited_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines re-delivered with another quantity or price."""
    return cleaning.edited_line_versions(inputs.lines(spark, data_dir))


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines the separator-free legacy fingerprint would merge."""
    return cleaning.hash_collision_audit(inputs.lines(spark, data_dir))


def history_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fingerprint of the 30 days before the latest raw line time."""
    return history.history_fingerprint(inputs.lines(spark, data_dir))


def window_digest_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free per-day digests of raw lines."""
    return history.window_digest_by_day(inputs.lines(spark, data_dir))


def snapshot_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean high-water marks of every cumulative snapshot."""
    return history.snapshot_boundaries(inputs.lines(spark, data_dir))


def restatement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: does it restate the previous snapshot's history window?"""
    return history.restatement_check(inputs.lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: late lines inside and before the history window."""
    return history.late_arrival_report(inputs.lines(spark, data_dir))


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row funnel of a load with the watermark 30 days before the latest line."""
    return history.load_funnel(inputs.lines(spark, data_dir))


def daily_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales from the warehouse lines of a full load, written over the mart, ordered by date."""
    mart = marts.daily_sales(inputs.warehouse(spark, data_dir))
    return inputs.stored_tables(spark, data_dir).replace(refresh.MART, mart).orderBy("order_date")


def approx_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct invoices from mergeable sketches, exact units."""
    return marts.approx_daily_orders(inputs.warehouse(spark, data_dir))


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse lines rolled up to customer invoices."""
    return orders.order_rollup(inputs.warehouse(spark, data_dir))


def inter_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day gaps between consecutive orders of each customer."""
    return orders.inter_order_gaps(inputs.warehouse(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts: returning customers and their revenue in each month after the first purchase."""
    return orders.cohort_retention(inputs.warehouse(spark, data_dir))
