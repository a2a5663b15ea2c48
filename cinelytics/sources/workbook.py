"""Spreadsheet workbooks (.xlsx) as a table: (file, row_no, values) from each first sheet.

A workbook is a zip archive of XML parts. Files are listed and read with Spark's
``binaryFile`` source; each file is parsed inside a task with the standard library
(``zipfile`` and ``xml.etree``), so a folder of many workbooks is read in parallel and
no file passes through the driver.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
WORKBOOK_SCHEMA = "file string, row_no long, values array<double>"
_COLUMN = re.compile(r"^([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _COLUMN.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", NS)
    rid = first.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def _number(text: str | None) -> float | None:
    try:
        return float(text) if text not in (None, "") else None
    except ValueError:
        return None


def parse_first_sheet(content: bytes, skip_header: bool = True) -> list[tuple[int, list[float | None]]]:
    """(row number, values) of the first sheet; cells that are not numbers become null."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        r = int(row.get("r"))
        cells: dict[int, float | None] = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = _number(strings[int(v.text)])
            elif kind == "inlineStr":
                value = _number("".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t")))
            else:
                value = _number(v.text if v is not None else None)
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append((r, [cells.get(i) for i in range(width)]))
    rows.sort()
    return rows[1:] if skip_header and rows else rows


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for r, values in parse_first_sheet(bytes(content)):
                out.append((path, r, values))
        yield pd.DataFrame(out, columns=["file", "row_no", "values"])


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every .xlsx file under ``folder``: one row per data row of its first sheet."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(_parse_files, WORKBOOK_SCHEMA).withColumn(
        "file", F.element_at(F.split("file", "/"), -1)
    )
