"""Bulk ingest of spreadsheet workbooks (.xlsx) into a typed DataFrame.

Session exports sometimes arrive as workbooks.  Spark has no workbook source,
so the files are listed with the ``binaryFile`` source and each one is read
inside a task by a small reader built on the standard library (a workbook is
a zip archive of XML parts): the first sheet, first row as header, values
converted to the declared schema.  Parallelism is across files; one workbook
is never split.

Supported cells: shared strings, inline strings, formula strings, numbers and
booleans; missing cells are NULL.  Styles and formulas themselves are ignored
(cached values are read).
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(_REL) if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def sheet_rows(content: bytes) -> list[list]:
    """Rows of the first sheet as lists of raw cell values (str, float, bool or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", _NS):
            m = _CELL.match(c.get("r", ""))
            idx = _col_index(m.group(1)) if m else len(cells)
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = strings[int(v.text)]
            elif kind == "b":
                value = v.text.strip() == "1"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = float(v.text)
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(value) if not isinstance(value, str) else int(float(value))
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, str):
            return value.strip().lower() in ("true", "1")
        return bool(value)
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    return value


def workbook_frame(content: bytes, schema: T.StructType) -> pd.DataFrame:
    """The first sheet of one workbook as a pandas frame with the schema's columns."""
    rows = sheet_rows(content)
    if not rows:
        return pd.DataFrame({f.name: pd.Series([], dtype=object) for f in schema.fields})
    header = [str(h) if h is not None else "" for h in rows[0]]
    pos = {name: i for i, name in enumerate(header)}
    missing = [f.name for f in schema.fields if f.name not in pos]
    if missing:
        raise ValueError(f"workbook lacks declared columns {missing}")
    data = {}
    for f in schema.fields:
        i = pos[f.name]
        data[f.name] = [_convert(r[i] if i < len(r) else None, f.dataType) for r in rows[1:]]
    return pd.DataFrame(data, dtype=object)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All workbooks matching ``path`` (a folder or glob) as one DataFrame with ``schema``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("content")

    def read(batches):
        for pdf in batches:
            for content in pdf["content"]:
                frame = workbook_frame(bytes(content), schema)
                if len(frame):
                    yield frame

    return files.mapInPandas(read, schema)
