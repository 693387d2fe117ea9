"""Shared inputs of the report entry points."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketflow.operators.scores import dedup_scores
from basketflow.schemas import WAREHOUSE_COLUMNS
from basketflow.session import checkpoint_root, new_work_dir
from basketflow.sources.stored import StoredTables
from basketflow.sources.tables import read_retail_lines, read_table, table_path

# Warehouse tables this process has loaded, by source table identity.
_LOADED: dict[tuple, str] = {}


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines of all deliveries."""
    return read_retail_lines(spark, data_dir)


def identity(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file of a table (from the file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    files = fs.listFiles(root, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse lines of a full load over all deliveries.

    The full-load job writes them once per source table version (month-partitioned
    Parquet below the shared folder); reports then read that table, so filters on
    the line time skip files and row groups instead of re-cleaning every delivery.
    """
    from basketflow.plans.load import LoadStore, full_load

    key = (spark.sparkContext.applicationId, identity(spark, table_path(data_dir, "retail_lines")))
    if key not in _LOADED:
        store = LoadStore(new_work_dir(spark, "warehouse"))
        full_load(spark, lines(spark, data_dir), store, job_name="retail_lines_full_load")
        _LOADED[key] = store.warehouse(1)
    return spark.read.parquet(_LOADED[key]).select(*WAREHOUSE_COLUMNS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def scores(spark: SparkSession, data_dir: str, by_customer: bool = False) -> DataFrame:
    """Score history with retried writes collapsed to one score per run and customer."""
    return dedup_scores(read_table(spark, data_dir, "score_history"), by_customer)


def stored_tables(spark: SparkSession, data_dir: str) -> StoredTables:
    """The stored tables kept for one source folder, always in the same place of the shared folder."""
    return StoredTables(spark, f"{checkpoint_root(spark)}/basketflow/tables/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()}")
