"""Intake of delivered snapshot files: skip what hasn't changed, keep and land the rest, remember every file.

Below one root folder per source:

* ``raw/intake=<n>``      byte-for-byte copies of the files that intake ``n`` kept, named after their file ids
* ``landed/intake=<n>``   their rows
* ``file_manifest``       every file taken in so far (a stored table with published versions)

The manifest is published last, and readers only see intakes it names. An intake that stops midway thus
leaves nothing that counts, and the next one takes the same files again. Intakes of one source run one after the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketflow.schemas import RETAIL_LINES_SCHEMA
from basketflow.sources.files import copy_files, list_files, with_digests
from basketflow.sources.stored import StoredTables, claim_number

MANIFEST = "file_manifest"
MANIFEST_SCHEMA = ("file_id bigint, path string, modified_at timestamp_ntz, byte_size bigint, sha256 string, "
                   "status string, intake bigint, rows_landed bigint")


def parquet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of snapshot files in Parquet format."""
    return spark.read.schema(RETAIL_LINES_SCHEMA).parquet(folder)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per file taken in; none before the first intake."""
    try:
        return StoredTables(spark, root).read(MANIFEST)
    except LookupError:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all kept files, with the ``file_id`` each came from; raises if no file was ever kept."""
    intakes = [r["intake"] for r in read_manifest(spark, root).where("status <> 'unchanged'").select("intake").distinct().collect()]
    if not intakes:
        raise LookupError(f"no snapshot was landed below {root}")
    return spark.read.parquet(f"{root}/landed").where(F.col("intake").isin(intakes)).drop("intake")


def take_in_snapshots(
    spark: SparkSession, incoming: str, root: str, read: Callable[[SparkSession, str], DataFrame] = parquet_lines,
) -> DataFrame:
    """Take in the files below ``incoming`` that the manifest doesn't name yet; returns the whole manifest.

    Files count as delivered in the order of their paths, after all earlier intakes. A file is ``new`` if none was kept before,
    ``unchanged`` if its bytes equal those of the latest kept file, else ``changed``. ``read`` turns a
    folder of kept files into rows without shuffling them.
    """
    manifest = read_manifest(spark, root)
    fresh = list_files(spark, incoming).join(manifest.select("path"), "path", "left_anti")
    intake = claim_number(spark, f"{root}/intakes")
    # Stored once, as digests are costly: one small row per file.
    found = f"{root}/found/intake={intake}"
    with_digests(fresh).write.parquet(found)
    last = manifest.orderBy(F.desc("file_id")).first()
    in_order = Window.orderBy("path")
    # An unchanged file has the digest of the latest kept one, so comparing with the file just before is enough.
    before = F.coalesce(F.lag("sha256").over(in_order), F.lit(last and last["sha256"]))
    files = spark.read.parquet(found).select(
        (F.row_number().over(in_order) + F.lit(last["file_id"] if last else 0)).cast("bigint").alias("file_id"), "*",
        F.when(before.isNull(), "new").when(before == F.col("sha256"), "unchanged").otherwise("changed").alias("status"),
        F.lit(intake).cast("bigint").alias("intake"),
    )
    if files.isEmpty():
        return manifest
    raw, landed = f"{root}/raw/intake={intake}", f"{root}/landed/intake={intake}"
    ending = F.regexp_extract("path", r"(\.[^./]*)?$", 0)
    targets = files.where("status <> 'unchanged'").select("path", F.concat(F.lit(f"{raw}/"), F.lpad(F.col("file_id").cast("string"), 12, "0"), ending).alias("target"))
    counts = spark.createDataFrame([], "file_id bigint, rows_landed bigint")
    if copy_files(targets.repartition("path")):
        number = F.regexp_extract(F.input_file_name(), r"(\d+)(\.[^./]*)?$", 1).cast("bigint")
        read(spark, raw).withColumn("file_id", number).write.parquet(landed)
        counts = spark.read.parquet(landed).groupBy("file_id").agg(F.count("*").alias("rows_landed"))
    taken = files.join(counts, "file_id", "left").withColumn("rows_landed", F.coalesce("rows_landed", F.lit(0)).cast("bigint"))
    return StoredTables(spark, root).replace(MANIFEST, manifest.unionByName(taken.select(manifest.columns)))
