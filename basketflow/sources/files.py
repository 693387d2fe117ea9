"""Whole files of any size, read and copied piece by piece inside tasks."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Bytes of a file that a task holds at a time.
PIECE = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and place of a path as Spark writes it (``file:``, ``hdfs:``, ``s3:`` or ``gs:``, or none)."""
    scheme, colon, rest = path.partition(":/")
    return fs.FileSystem.from_uri(f"{scheme}:///{quote(rest.lstrip('/'))}" if scheme == "file" else quote(path, safe=":/@") if colon else f"file://{quote(path)}")


def open_file(path: str) -> NativeFile:
    """The file at ``path``, to read from any place in it."""
    system, place = _open(path)
    return system.open_input_file(place)


def _pieces(path: str) -> Iterator[bytes]:
    system, place = _open(path)
    with system.open_input_stream(place, compression=None) as source:
        while piece := source.read(PIECE):
            yield piece


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``modified_at`` and ``byte_size`` of every file below ``folder``; no content is read.

    Files of zero bytes are left out: they hold no snapshot.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), F.col("length").alias("byte_size"))


def with_digests(files: DataFrame) -> DataFrame:
    """Add ``sha256``, the lower-case hex digest of the bytes that lie at ``path``."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                state = hashlib.sha256()
                for piece in _pieces(path):
                    state.update(piece)
                found.append(state.hexdigest())
            yield batch.assign(sha256=found)

    columns = ", ".join(f"`{name}` {kind}" for name, kind in files.dtypes)
    return files.mapInPandas(digest, f"{columns}, sha256 string")


def copy_files(files: DataFrame) -> int:
    """Copy each ``path`` to its ``target``, byte for byte; returns how many.

    A copy gets its name when it is whole, so a task that is lost or runs twice does no harm.
    """

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, target in zip(batch["path"], batch["target"]):
                system, place = _open(target)
                folder, _, name = place.rpartition("/")
                system.create_dir(folder, recursive=True)
                part = f"{folder}/_{name}.{uuid.uuid4().hex}"  # readers pass over names that begin so
                with system.open_output_stream(part, compression=None) as out:
                    for piece in _pieces(path):
                        out.write(piece)
                system.move(part, place)
            yield batch[["target"]]

    return files.select("path", "target").mapInPandas(copy, "target string").count()
