"""Keyed merges into a stored table."""

from __future__ import annotations

from basketflow.plans import sinks


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_many_batches_merge_at_once_as_one_after_the_other(spark, tmp_path):
    kept = spark.createDataFrame([(1, 0, "old"), (9, 0, "old")], "id long, batch long, value string")
    batches = spark.createDataFrame(
        [(1, 1, "a"), (2, 1, "b"), (2, 3, None), (3, 3, "c"), (1, 2, "d"), (3, 2, "e")], "id long, batch long, value string")
    one_by_one = kept
    for n in (1, 2, 3):
        one_by_one = sinks.merge_by_key(one_by_one, batches.where(f"batch = {n}"), "id", f"{tmp_path}/v{n}")
    at_once = sinks.merge_by_key(kept, batches, "id", f"{tmp_path}/all", in_order_of=("batch",))
    assert _rows(at_once) == _rows(one_by_one) == [(1, 2, "d"), (2, 3, None), (3, 3, "c"), (9, 0, "old")]
    assert _rows(sinks.merge_by_key(None, batches.limit(0), "id", f"{tmp_path}/none", in_order_of=("batch",))) == []
