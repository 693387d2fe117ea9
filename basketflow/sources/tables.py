"""Parquet tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.schemas import RETAIL_LINES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns by name with its types; missing columns become NULL."""
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer splits.

    A large input already has more splits than cores and is returned as is;
    a small file with a couple of row groups would otherwise run the
    CPU-heavy text cleaning on a couple of cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines of every delivery, conformed to the fixed raw schema."""
    return spread(conform(read_table(spark, data_dir, "retail_lines"), RETAIL_LINES_SCHEMA))
