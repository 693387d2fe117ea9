"""Spreadsheet workbooks (``.xlsx``): first sheet read inside tasks, one task per file.

No Excel library is needed: a workbook is a zip of XML parts.  The task reads
the workbook part list, the shared strings and the first sheet as a stream, and
returns the cells of every row as text keyed by the header row, so the driver
only sees file paths.
"""

from __future__ import annotations

import datetime as dt
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree as ET

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.sources.delimited import Conformed, conform_text_columns
from basketflow.sources.files import list_files, open_file

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
CELL, VALUE, INLINE, TEXT = (f"{{{NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
#: Rows of a sheet that a task hands on together.
BATCH_ROWS = 10_000


@lru_cache(maxsize=20_000)
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join([t.text or "" for t in node.iter(TEXT)])


def _elements(part: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """The elements called ``tag`` one by one; each is dropped before the next is read."""
    wanted = f"{{{NS['m']}}}{tag}"
    above: list[ET.Element] = []
    for event, element in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == wanted:
            yield element
            above[-1].clear()


def first_sheet_rows(workbook: BinaryIO) -> Iterator[list[str | None]]:
    """Cell texts of the first worksheet, row by row (missing cells are None).

    The sheet is read as a stream; only the workbook's table of shared texts is held.
    """
    with zipfile.ZipFile(workbook) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", NS)
        rid = first.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        with z.open(sheet_path) as part:
            for row in _elements(part, "row"):
                yield _cell_texts(row, shared)


def _cell_texts(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for c in row.findall(CELL):
        kind = c.get("t")
        if kind == "inlineStr":
            value = _text(c.find(INLINE))
        else:
            v = c.find(VALUE)
            value = shared[int(v.text)] if kind == "s" else None if v is None else v.text
        cells[_col_index(c.get("r").rstrip("0123456789"))] = value
    return [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def _header(rows: Iterator[list[str | None]]) -> list[str]:
    return [h if h is not None else f"column_{i}" for i, h in enumerate(next(rows, []))]


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as workbook:
            rows = first_sheet_rows(workbook)
            header = _header(rows)
            start = 2
            while part := [row[:len(header)] for row in islice(rows, BATCH_ROWS)]:
                ends = np.cumsum([0, *map(len, part)], dtype=np.int32)
                names = pa.array([name for row in part for name in header[:len(row)]], pa.string())
                texts = pa.array([text for row in part for text in row], pa.string())
                cells = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([names, texts], ["k", "v"]))
                numbers = pa.array(range(start, start + len(part)), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(part), pa.string()), numbers, cells], ["path", "row_number", "cells"])
                start += len(part)
            if start == 2:
                raise ValueError(f"workbook without data lines: {path}")


def _workbook_files(spark: SparkSession, path: str) -> DataFrame:
    return list_files(spark, path).where(F.lower("path").endswith(".xlsx")).select("path")


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every workbook under ``path`` as rows of header -> cell text (one task per file, a batch of rows at a time)."""
    files = _workbook_files(spark, path)
    parsed = files.repartition(max(1, files.count())).mapInArrow(
        _parse_files, "path string, row_number int, cells array<struct<k:string, v:string>>"
    )
    return parsed.select("path", "row_number", F.map_from_entries("cells").alias("cells"))


def serial_or_text_time(text):
    """Cell text of a time: an Excel serial day number or ISO text."""
    serial = text.try_cast("double")
    days = F.floor(serial)
    seconds = F.round((serial - days) * 86400, 6).cast("decimal(18,6)")
    from_serial = (F.lit(EXCEL_EPOCH.isoformat(sep=" ")).cast("timestamp_ntz")
                   + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds))
    return F.when(serial.isNotNull(), from_serial.cast("string")).otherwise(text)


def conform_workbooks(cells: DataFrame, headers: list[str]) -> Conformed:
    """Conform parsed workbook rows to the raw schema by normalised header name."""
    wide = cells.select(
        "path", *[F.col("cells")[h].alias(h) for h in headers],
    )
    date_cols = [h for h in headers if h.strip().lower().replace(" ", "_") == "invoicedate"]
    for h in date_cols:
        wide = wide.withColumn(h, serial_or_text_time(F.col(f"`{h}`")))
    extract = F.regexp_extract("path", r"extract_id=(\d+)", 1)
    wide = wide.withColumn("extract_id", F.when(extract != "", extract.cast("bigint"))).drop("path")
    return conform_text_columns(wide, keep=("extract_id",))


def workbook_headers(cells: DataFrame) -> list[str]:
    """Distinct header names across workbooks (bounded by the layout, not the data)."""
    return [r["k"] for r in cells.select(F.explode(F.map_keys("cells")).alias("k")).distinct().collect()]


def delivered_headers(spark: SparkSession, path: str) -> list[str]:
    """Distinct header names of the workbooks under ``path``; only the first row of each sheet is read."""

    def first_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            with open_file(path) as workbook:
                yield pd.DataFrame({"k": _header(first_sheet_rows(workbook))}, dtype=object)

    return [r["k"] for r in _workbook_files(spark, path).mapInPandas(first_rows, "k string").distinct().collect()]
