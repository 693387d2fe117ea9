"""Table writes shared by the jobs: per-partition overwrite and keyed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _read_back(df: DataFrame, path: str) -> DataFrame:
    """The written table with the source column order and types (partition columns re-typed)."""
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Replace only the partitions ``df`` holds (a retried run rewrites its own rows)."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return _read_back(df, path)


def merge_by_key(
    current: DataFrame | None, updates: DataFrame, key: str, path: str, in_order_of: tuple[str, ...] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key`` (replace on match, insert otherwise).

    With ``in_order_of``, ``updates`` may hold many batches: the table becomes what merging them one after
    the other in that order gives, but is written only once.
    The result is written as a new table at ``path`` (never over the table being
    read) and returned from storage, which also cuts the lineage between merges.
    """
    if in_order_of:
        last = updates.groupBy(key).agg(F.max_by(F.struct(*updates.columns), F.struct(*in_order_of)).alias("last"))
        updates = last.select("last.*")
    merged = updates if current is None else current.join(updates.select(key), key, "left_anti").unionByName(updates)
    merged.write.mode("errorifexists").parquet(path)
    return _read_back(merged, path)
