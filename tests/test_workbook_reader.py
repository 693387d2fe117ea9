"""Workbook reader on a sheet with shared strings, numeric cells and a serial date."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal

from basketflow.sources.workbook import conform_workbooks, first_sheet_rows, read_workbooks, workbook_headers

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PR = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(more_rows: int = 0) -> bytes:
    # A workbook made up for the test: header and one line, texts in the shared-string table.
    shared = ["InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "Country", "536365", "United Kingdom"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    sheet = (
        f'<worksheet xmlns="{M}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>5</v></c><c r="B2"><v>6</v></c><c r="C2"><v>40513.5</v></c>'
        '<c r="D2"><v>2.55</v></c><c r="E2" t="s"><v>6</v></c></row>'
        + "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in range(3, 3 + more_rows))
        + "</sheetData></worksheet>"
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PR}"><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{M}">{sst}</sst>',
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in parts.items():
            z.writestr(name, body)
    return buf.getvalue()


def test_first_sheet_rows_reads_shared_strings_and_numbers():
    rows = list(first_sheet_rows(io.BytesIO(_workbook())))
    assert rows == [["InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "Country"],
                    ["536365", "6", "40513.5", "2.55", "United Kingdom"]]


def test_serial_dates_and_missing_columns(spark, tmp_path):
    folder = tmp_path / "extract_id=3"
    folder.mkdir()
    (folder / "snapshot.xlsx").write_bytes(_workbook())
    cells = read_workbooks(spark, str(tmp_path))
    conformed = conform_workbooks(cells, workbook_headers(cells))
    row = conformed.lines.first()
    assert row["invoicedate"] == dt.datetime(2010, 12, 1, 12, 0)
    assert (row["quantity"], row["unitprice"], row["extract_id"]) == (6, Decimal("2.550000"), 3)
    assert set(conformed.missing) == {"stockcode", "description", "customerid"}
    assert row["stockcode"] is None


def _peak(rows: int) -> int:
    workbook = io.BytesIO(_workbook(rows))
    tracemalloc.start()
    try:
        assert sum(1 for _ in first_sheet_rows(workbook)) == rows + 2
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_stays_level_however_long_the_sheet():
    assert _peak(100_000) < 2 * _peak(1_000)


def test_long_sheets_keep_every_row_over_several_batches(spark, tmp_path):
    (tmp_path / "long.XLSX").write_bytes(_workbook(25_000))
    numbers = [r["row_number"] for r in read_workbooks(spark, str(tmp_path)).select("row_number").collect()]
    assert sorted(numbers) == list(range(2, 25_003))
