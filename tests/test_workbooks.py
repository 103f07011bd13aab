"""Workbook ingest: workbooks written here with the standard library read back as typed rows."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import types as T

from shopscope.sources.workbooks import read_workbooks, sheet_rows

SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("ExitRates", T.DoubleType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Weekend", T.BooleanType()),
    ]
)


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path, rows):
    """A minimal workbook: shared strings for text, numbers and booleans inline."""
    strings, sidx = [], {}
    sheet_rows_xml = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                if v not in sidx:
                    sidx[v] = len(strings)
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{sidx[v]}</v></c>')
        sheet_rows_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(sheet_rows_xml)}</sheetData></worksheet>")


def test_reads_typed_rows_from_many_workbooks(spark, tmp_path):
    header = ["session_id", "Month", "ExitRates", "Weekend", "extra"]
    a = [header, [1, "Feb", 0.25, True, "x"], [2, "June", None, False, "y"], [3, None, 0.5, None, None]]
    b = [header, [4, "Nov ", 0.125, True, "<&>"]]
    write_xlsx(tmp_path / "a.xlsx", a)
    write_xlsx(tmp_path / "b.xlsx", b)
    (tmp_path / "notes.txt").write_text("not a workbook")
    got = sorted(tuple(r) for r in read_workbooks(spark, str(tmp_path), SCHEMA).collect())
    assert got == [(1, 0.25, "Feb", True), (2, None, "June", False), (3, 0.5, None, None), (4, 0.125, "Nov ", True)]


def test_sheet_rows_keep_gaps(tmp_path):
    write_xlsx(tmp_path / "g.xlsx", [["a", "b", "c"], [1, None, "z"]])
    rows = sheet_rows((tmp_path / "g.xlsx").read_bytes())
    assert rows == [["a", "b", "c"], [1.0, None, "z"]]
