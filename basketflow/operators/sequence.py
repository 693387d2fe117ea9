"""Ordered-sequence helpers that never put a whole hot key into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def previous_time(df: DataFrame, keys: list[str], ts: str, bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<ts>``: the previous ``ts`` of the same key in time order (NULL for the first).

    A plain ``lag`` over ``partitionBy(keys)`` sorts all rows of one key in one
    task, so a wholesale account holding a tenth of the data becomes one huge
    task.  Instead rows are split into time buckets (calendar days by default):
    ``lag`` runs within (key, bucket), and the first row of a bucket takes the
    latest time of the nearest earlier bucket, found by a window over per-bucket
    summaries whose size is bounded by the calendar, not by the data.  Equal
    times get a zero gap whichever order they take.
    """
    bucket = F.to_date(F.col(ts)) if bucket is None else bucket
    prev = f"prev_{ts}"
    with_bucket = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    within = with_bucket.withColumn("_prev_in", F.lag(ts).over(inner))
    summary = with_bucket.groupBy(*keys, "_bucket").agg(F.max(ts).alias("_bucket_max"))
    outer = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", F.lag("_bucket_max").over(outer).alias("_prev_bucket_max"))
    joined = within.join(summary, [*keys, "_bucket"])
    return joined.withColumn(prev, F.coalesce("_prev_in", "_prev_bucket_max")).drop(
        "_bucket", "_prev_in", "_prev_bucket_max"
    )
