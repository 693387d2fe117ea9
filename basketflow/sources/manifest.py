"""Snapshot-file manifest: change detection per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def classify_landed_files(landed: DataFrame) -> DataFrame:
    """Each file against the previous file of its source: 'new', 'changed' or 'unchanged'.

    Files of one source are ordered by landing time, then id; a digest equal to
    an older (not the previous) file still counts as changed.  Digests compare
    case-insensitively.  The per-source window is bounded by that source's files.
    """
    order = Window.partitionBy("source_name").orderBy("landed_at", "file_id")
    digest = F.lower("sha256")
    prev = landed.select(
        "file_id", "source_name",
        F.lag("file_id").over(order).alias("previous_file_id"),
        digest.alias("_d"),
        F.lag(digest).over(order).alias("_prev_d"),
    )
    status = (
        F.when(F.col("previous_file_id").isNull(), F.lit("new"))
        .when(F.col("_d") == F.col("_prev_d"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return prev.select("file_id", "source_name", "previous_file_id", status.alias("status")).withColumn(
        "keep", F.col("status") != "unchanged"
    )


def record_kept_files(classified: DataFrame, landed: DataFrame, manifest_path: str) -> DataFrame:
    """Append the kept files' manifest rows to the manifest table at ``manifest_path``."""
    kept = landed.join(classified.where("keep").select("file_id", "status"), "file_id")
    kept.write.mode("append").parquet(manifest_path)
    return kept
