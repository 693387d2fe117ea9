"""Entry points of the load jobs: each runs the job into a fresh store and reports what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.plans import inputs
from basketflow.plans.load import (
    LoadStore, compaction_report, lines_missing_after_replay as missing_lines, replayed_warehouse,
)
from basketflow.plans.refresh import replay_refreshes
from basketflow.plans.replay import replay_in_bulk
from basketflow.plans.shared_warehouse import touched_days_refresh
from basketflow.session import new_work_dir

REPLAY_JOB = "retail_lines_replay"


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of every delivered line: gate, warehouse by month, mart, ledger row.

    The load runs once per version of the source table; the other reports read
    the warehouse it wrote.
    """
    return inputs.warehouse(spark, data_dir)


def incremental_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery through the incremental load with restatement detection."""
    store = LoadStore(new_work_dir(spark, "replay"))
    return replay_in_bulk(spark, inputs.lines(spark, data_dir), store, REPLAY_JOB)


def lines_missing_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines a delivery-by-delivery load never holds, against loading everything at once."""
    store = LoadStore(new_work_dir(spark, "replay"))
    lines = inputs.lines(spark, data_dir)
    replay_in_bulk(spark, lines, store, REPLAY_JOB)
    return missing_lines(lines, replayed_warehouse(spark, store, REPLAY_JOB))


def mart_touched_days_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart days touched by the latest delivery, replaced in the stored mart."""
    store = LoadStore(new_work_dir(spark, "mart-refresh"))
    return touched_days_refresh(spark, inputs.lines(spark, data_dir), store)


def warehouse_compaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows per month and delivery after replaying all deliveries, to plan compaction."""
    store = LoadStore(new_work_dir(spark, "replay"))
    replay_in_bulk(spark, inputs.lines(spark, data_dir), store, REPLAY_JOB)
    return compaction_report(spark, store, REPLAY_JOB)


def stored_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh warehouse, mart, features and labelled dataset twice in their places; what a later job finds by name."""
    return replay_refreshes(spark, inputs.lines(spark, data_dir), inputs.stored_tables(spark, data_dir))
