"""Bounded samples of labelled texts for models that are fitted on the submitting machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F


def labelled_sample(rows: DataFrame, labels: list[str], limit: int) -> list[Row]:
    """Different texts with their ``labels``, from ``limit`` texts at most, in the order of their hashes.

    Texts with the smallest hashes are taken, so neither row order nor partitions matter. First
    only hashes are compared; then just the chosen texts travel. Rows with a null don't count.
    """
    hashed = rows.dropna().withColumn("hash", F.xxhash64("text"))
    lowest = hashed.select("hash").distinct().orderBy("hash").limit(limit).agg(F.max("hash")).first()[0]
    if lowest is None:
        return []
    chosen = hashed.where(F.col("hash") <= lowest).groupBy("hash", *labels).agg(F.first("text").alias("text"))
    return sorted(chosen.select("hash", "text", *labels).collect(), key=lambda r: tuple(r)[:1] + tuple(r)[2:])


def attach_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text`` and labels of at most ``limit`` different labelled texts, the ones with the smallest hashes.

    Both tables have ``doc_id``; all other columns of ``labels`` are labels. Only ids and hashes
    are shuffled. The chosen ids, no more than ``limit``, are then broadcast to fetch their texts.
    """
    names = [c for c in labels.columns if c != "doc_id"]
    keys = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(labels, "doc_id")
    chosen = keys.groupBy("hash", *names).agg(F.min("doc_id").alias("doc_id")).orderBy("hash", *names).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.drop("hash")), "doc_id").select("text", *names)
