"""Staging moves every raw line once, without its fingerprint, and its checks read it once."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketflow.operators import cleaning, quality
from basketflow.plans import replay
from basketflow.plans.load import lines_missing_after_replay
from basketflow.sources.tables import read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lines_are_dealt_once_before_they_get_fingerprints(spark, sf_small, capsys):
    plan = _plan(cleaning.staging_clean(read_table(spark, sf_small, "retail_lines")), capsys)
    assert plan.count("Exchange") == 1
    assert "md5" not in plan[plan.index("Exchange"):]


def test_quality_checks_read_the_staged_lines_once(spark, sf_small, capsys):
    plan = _plan(quality.quality_checks(cleaning.staging_clean(read_table(spark, sf_small, "retail_lines"))), capsys)
    assert plan.count("FileScan") == 1


def test_more_lines_take_more_tasks_instead_of_larger_ones(spark, sf_small, monkeypatch):
    lines = read_table(spark, sf_small, "retail_lines")
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 200)
    sizes = cleaning.staging_clean(lines).groupBy(F.spark_partition_id()).count().agg(F.count("*"), F.max("count")).first()
    assert sizes[0] > lines.count() / 400 and sizes[1] < 600


def test_the_gate_of_a_load_moves_no_line(spark, sf_small, capsys):
    staged = cleaning.staging_clean(read_table(spark, sf_small, "retail_lines"), keep=("_minute",))
    plan = _plan(quality.quality_checks(staged, dealt_by=("_minute",)), capsys)
    assert plan.count("Exchange SinglePartition") == 1 and plan.count("Exchange") == 2


def test_replayed_lines_are_joined_once(spark, sf_small, capsys):
    kept = replay._gathered(cleaning.clean_lines_by_minute(read_table(spark, sf_small, "retail_lines"), carry=("extract_id",)), dealt_by=("_minute",))
    final = replay._final_warehouse(kept, 1, 3, {2: replay.NO_WATERMARK, 3: replay.NO_WATERMARK}, {1: 1, 2: 2, 3: 3})
    plan = _plan(final, capsys)
    # Copies lie with their line, so not even one join is left, and lines move only when they are brought together.
    assert plan.count("Join ") == 0 and plan.count("Exchange") == 1 and "load_run" in final.columns


def test_rounding_can_keep_further_columns(spark, sf_small):
    lines = cleaning.clean_kept_lines(read_table(spark, sf_small, "retail_lines"), carry=("extract_id",))
    assert cleaning.round_to_warehouse(lines, keep=("extract_id",)).columns[-1] == "extract_id"


def test_missing_lines_are_found_with_one_move(spark, sf_small, capsys):
    lines = read_table(spark, sf_small, "retail_lines")
    plan = _plan(lines_missing_after_replay(lines, cleaning.warehouse_lines(lines.where("extract_id < 5")).localCheckpoint()), capsys)
    assert plan.count("Join ") == 0 and plan.count("Exchange") == 1
