"""Named tables with a current version, and numbers that jobs claim for themselves.

A table is refreshed by writing a whole new version beside the old one and then publishing it: an
empty marker file named after the version is created last. Readers ask for a table by name and get the
newest published version, so a refresh that stops midway changes nothing, and queries that
are still reading the old version can finish.

Markers rely on a file system that lets only one caller create a file, as HDFS and local or mounted disks do.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def marked_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers whose markers lie in ``folder``, ascending."""
    files, place = _files(spark, folder), _path(spark, folder)
    return sorted(int(f.getPath().getName()) for f in files.listStatus(place)) if files.exists(place) else []


def mark(spark: SparkSession, folder: str, number: int) -> bool:
    """Create the marker of ``number``; False if someone else has done so before."""
    marker = f"{folder}/{number:012d}"
    files = _files(spark, marker)
    files.mkdirs(_path(spark, folder))
    if files.getUri().getScheme() == "file":  # Hadoop's own call looks first and creates then, so two callers could succeed
        return spark.sparkContext._jvm.java.io.File(_path(spark, marker).toUri().getPath()).createNewFile()
    try:
        files.create(_path(spark, marker), False).close()
        return True
    except Exception as exc:
        if "FileAlreadyExists" in str(exc):
            return False
        raise


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    stream = _files(spark, path).open(_path(spark, path))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that may not exist yet."""
    stream = _files(spark, path).create(_path(spark, path), False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()


def add_entry(spark: SparkSession, folder: str, number: int, text: str) -> bool:
    """Create the entry of ``number`` in a log, complete with its text; False if someone else has done so before.

    The text is written to a draft first, so that no reader finds an entry without it.
    """
    entry, draft = f"{folder}/{number:012d}", f"{folder}.drafts/{uuid.uuid4().hex}"
    files = _files(spark, entry)
    files.mkdirs(_path(spark, folder))
    write_text(spark, draft, text)
    if files.getUri().getScheme() != "file":  # a rename that finds the name taken changes nothing
        done = files.rename(_path(spark, draft), _path(spark, entry))
    else:  # there a rename would replace the other entry, but a link does not
        jvm = spark.sparkContext._jvm
        here, there = (jvm.java.io.File(_path(spark, p).toUri().getPath()).toPath() for p in (draft, entry))
        try:
            jvm.java.nio.file.Files.createLink(there, here)
            done = True
        except Exception as exc:
            if "FileAlreadyExists" not in str(exc):
                raise
            done = False
    files.delete(_path(spark, draft), False)
    return done


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself and no longer needs."""
    _files(spark, path).delete(_path(spark, path), True)


def claim_number(spark: SparkSession, folder: str, above: int = 0) -> int:
    """A number over ``above`` that no other caller gets, however many ask at once: the next free one."""
    number = max([above, *marked_numbers(spark, folder)]) + 1
    while not mark(spark, folder, number):
        number += 1
    return number


class StoredTables:
    """The tables below one folder, found by their names."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def write(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = (), in_order: bool = False) -> int:
        """Write ``rows`` as a new version of a table, which readers don't see yet; returns its number.

        Rows that lie in the order of ``partition_by`` already (``in_order``) are written where they are.
        """
        version = claim_number(self.spark, f"{self.root}/{name}/claimed")
        if partition_by and not in_order:
            rows = rows.hint("rebalance", *partition_by)
        write_text(self.spark, f"{self._version(name, version)}.schema", rows.schema.json())
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(self._version(name, version))
        return version

    def publish(self, name: str, version: int) -> None:
        """Make a written version the one that readers find, unless a newer one is published."""
        mark(self.spark, f"{self.root}/{name}/published", version)

    def replace(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write and publish a new version that takes the place of the whole table; returns the stored rows."""
        self.publish(name, self.write(name, rows, partition_by))
        return self.read(name).select(rows.columns)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The current rows of a table, or those of one version; a table that was never published raises."""
        if version is None:
            published = marked_numbers(self.spark, f"{self.root}/{name}/published")
            if not published:
                raise LookupError(f"no version of table {name!r} is published below {self.root}")
            version = published[-1]
        # An empty version may have no Parquet file that tells the columns.
        columns = json.loads(read_text(self.spark, f"{self._version(name, version)}.schema"))
        return self.spark.read.schema(StructType.fromJson(columns)).parquet(self._version(name, version))

    def _version(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version:012d}"
