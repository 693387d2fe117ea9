"""Full refresh of the stored warehouse, sales mart, feature table and labelled dataset."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.functions.timecalc import time_text
from basketflow.operators import cleaning, features, marts, quality
from basketflow.operators.history import latest_time
from basketflow.params import SCORING_WINDOWS, Windows
from basketflow.schemas import WAREHOUSE_COLUMNS
from basketflow.sources.stored import StoredTables

WAREHOUSE, MART, FEATURES, DATASET = "orders_clean", "sales_daily", "customer_features", "customer_ml_dataset"
#: The amount that is added up to compare a table with others.
CONTROL_COLUMNS = {WAREHOUSE: "revenue", MART: "total_revenue", FEATURES: "total_spent_30", DATASET: "total_spent_30"}


def refresh_stored_tables(lines: DataFrame, tables: StoredTables, windows: Windows = SCORING_WINDOWS) -> None:
    """Replace the content of the four stored tables by what follows from ``lines``.

    The other tables are built from the new warehouse as it is stored. All four are written before
    any is published, so readers keep the earlier versions if the quality gate or a later step
    fails. Without lines the tables are empty.
    """
    staged = cleaning.staging_clean(lines, keep=("_minute",)).persist(StorageLevel.DISK_ONLY)
    try:
        quality.enforce_gate(quality.quality_checks(staged, dealt_by=("_minute",)))
        rounded = cleaning.round_to_warehouse(staged).withColumn("invoice_month", time_text(F.col("invoicedate"), 7))
        written = {WAREHOUSE: tables.write(WAREHOUSE, rounded, ("invoice_month",), in_order=True)}
    finally:
        staged.unpersist()
    warehouse = tables.read(WAREHOUSE, written[WAREHOUSE]).select(*WAREHOUSE_COLUMNS)
    latest = latest_time(warehouse) or dt.datetime(1970, 1, 1)
    written[MART] = tables.write(MART, marts.daily_sales(warehouse))
    written[FEATURES] = tables.write(FEATURES, features.customer_features(warehouse, windows, as_of=latest))
    start, end = features.label_range(latest, windows, "cutoff")
    labelled = features.attach_label(tables.read(FEATURES, written[FEATURES]), features.buyers_between(warehouse, start, end))
    written[DATASET] = tables.write(DATASET, labelled)
    for name, version in written.items():
        tables.publish(name, version)


def stored_table_totals(tables: StoredTables) -> DataFrame:
    """Rows and control total of each stored table, as a reader finds them by name."""
    totals = None
    for name, amount in CONTROL_COLUMNS.items():
        one = tables.read(name).agg(F.count("*").alias("rows"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("control_total"))
        one = one.select(F.lit(name).alias("table_name"), "rows", "control_total")
        totals = one if totals is None else totals.unionByName(one)
    return totals


def replay_refreshes(spark: SparkSession, lines: DataFrame, tables: StoredTables) -> DataFrame:
    """Refresh the stored tables as before the latest delivery and again with it; returns what readers find then."""
    last = lines.agg(F.max("extract_id")).first()[0]
    earlier = lines.where(F.col("extract_id") < F.lit(last))
    if not earlier.isEmpty():
        refresh_stored_tables(earlier, tables)
    refresh_stored_tables(lines, tables)
    return stored_table_totals(tables)
