"""Snapshot files are taken in once: unchanged ones are skipped, the others kept as they are and landed."""

from __future__ import annotations

import hashlib
import shutil

import pytest

from basketflow.plans import intake
from basketflow.sources import files
from tests.helpers import raw_lines


@pytest.fixture
def incoming(spark, tmp_path):
    """Three files with rows made up for the test; the second is a copy of the first."""
    folder = tmp_path / "from till"
    folder.mkdir()
    for name, quantity in (("1 jan.parquet", 1), ("3 mar.parquet", 3)):
        rows = raw_lines(spark, [("1", "A", "CUP", quantity, "2011-01-10 10:00:00", "5", 7, "UK")] * 2)
        rows.coalesce(1).write.parquet(str(tmp_path / f"made-{quantity}"))
        shutil.copy(next((tmp_path / f"made-{quantity}").glob("part-*")), folder / name)
    shutil.copy(folder / "1 jan.parquet", folder / "2 feb.parquet")
    return folder


def test_unchanged_files_are_skipped_and_nothing_is_taken_twice(spark, incoming, tmp_path):
    root = str(tmp_path / "store")
    rows = intake.take_in_snapshots(spark, str(incoming), root).orderBy("file_id").collect()
    assert [(r["status"], r["rows_landed"]) for r in rows] == [("new", 2), ("unchanged", 0), ("changed", 2)]
    assert [r["sha256"] for r in rows] == [hashlib.sha256(p.read_bytes()).hexdigest() for p in sorted(incoming.iterdir())]
    kept = sorted((tmp_path / "store/raw/intake=1").glob("*.parquet"))
    assert [hashlib.sha256(p.read_bytes()).hexdigest() for p in kept] == [rows[0]["sha256"], rows[2]["sha256"]]

    again = intake.take_in_snapshots(spark, str(incoming), root).orderBy("file_id").collect()
    assert again == rows and intake.landed_rows(spark, root).count() == 4

    shutil.copy(incoming / "3 mar.parquet", incoming / "4 apr.parquet")
    shutil.copy(incoming / "1 jan.parquet", incoming / "5 may.parquet")
    later = intake.take_in_snapshots(spark, str(incoming), root).orderBy("file_id").collect()
    assert [r["status"] for r in later[3:]] == ["unchanged", "changed"]
    assert intake.landed_rows(spark, root).count() == 6


def test_a_broken_intake_leaves_nothing_that_counts(spark, incoming, tmp_path):
    root = str(tmp_path / "store")

    def broken(spark, folder):
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        intake.take_in_snapshots(spark, str(incoming), root, broken)
    assert intake.read_manifest(spark, root).count() == 0
    assert intake.take_in_snapshots(spark, str(incoming), root).count() == 3
    assert intake.landed_rows(spark, root).count() == 4


def test_files_are_read_in_pieces(spark, tmp_path):
    content = b"0123456789" * (files.PIECE // 4)
    (tmp_path / "long.gz").write_bytes(content)  # the ending must not make a reader unpack it
    (tmp_path / "empty.csv").write_bytes(b"")
    found = {r["byte_size"]: r["sha256"] for r in files.with_digests(files.list_files(spark, str(tmp_path))).collect()}
    assert found == {len(content): hashlib.sha256(content).hexdigest()}  # a file of zero bytes holds no snapshot
