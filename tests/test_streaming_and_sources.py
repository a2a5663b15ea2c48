"""Streams stopped and resumed over a landing folder, and the workbook reader."""

import os
import re
import tempfile
import zipfile

import pytest

from cinelytics.plans import text
from cinelytics.sources.text_folder import numbered_lines
from cinelytics.sources.workbook import read_workbooks
from cinelytics.streaming import lines as streaming
from oracle import assert_same
from cinelytics.plans.streams import CURRENT_LINES_SQL, HOURLY_SOURCE_ACTIVITY_SQL


def _landing(spark, root, parts=6):
    """Copies article_lines into a folder of files in table order, one file per arrival."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{root}/article_lines.parquet").collect()
    step = (len(rows) + parts - 1) // parts
    schema = spark.read.parquet(f"{root}/article_lines.parquet").schema
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/landing/arrival{i:03d}")
    return f"{folder}/landing", folder


def test_line_ingest_and_word_counts_survive_stop_and_resume(spark, sf001):
    landing, work = _landing(spark, sf001)
    target, ck = f"{work}/target", f"{work}/ck"
    stops = text.stopwords(spark, sf001)
    streaming.run_line_ingest(spark, landing, target, ck, stopwords=stops, max_files_per_trigger=1, max_batches=2)
    partial = streaming.line_table(spark, target).read().count()
    streaming.run_line_ingest(spark, landing, target, ck, stopwords=stops, max_files_per_trigger=1)
    full = streaming.line_table(spark, target).read()
    assert 0 < partial < full.count() == full.select("doc_id", "line_no").distinct().count()
    assert_same(full, CURRENT_LINES_SQL, sf001)
    assert_same(streaming.word_count_table(spark, target).read(), text.NORMALIZED_WORD_COUNTS_SQL, sf001)


def test_hourly_activity_counts_late_rows_once(spark, sf001):
    landing, work = _landing(spark, sf001, parts=4)
    target, ck = f"{work}/t", f"{work}/c"
    streaming.run_hourly_activity(spark, landing, target, ck, max_files_per_trigger=1, max_batches=1)
    streaming.run_hourly_activity(spark, landing, target, ck, max_files_per_trigger=1)
    got = streaming.hourly_activity_from_batches(spark, target)
    assert_same(got, HOURLY_SOURCE_ACTIVITY_SQL, sf001)


@pytest.mark.parametrize("block_bytes", ["29", "1m"])
def test_text_files_are_numbered_alike_in_blocks_of_any_size(spark, block_bytes):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    contents = {"a 1.txt": "one\r\ntwo\r three \n\n" * 9, "a+2.txt": "", "b.txt": "é\n" * 30 + "no end", "c.txt": "\n", "é.txt": "last\r"}
    for name, content in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        found = numbered_lines(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [line for name in sorted(contents) for line in re.sub("\r\n|\r", "\n", contents[name]).split("\n")[:None if name == "b.txt" else -1]]
    assert [r["line"] for r in found] == expected and [r["line_no"] for r in found] == list(range(1, len(expected) + 1))
    assert {r["folder"] for r in found} == {os.path.basename(folder)}


def test_staff_and_car_files_in_two_folders(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("staff", "cars"):
        spark.createDataFrame([(f"{name} {i}",) for i in range(3)], "line string").coalesce(1).write.text(f"{root}/{name}")
    found = {(r["folder"], r["line_no"], r["line"]) for r in numbered_lines(spark, f"{root}/staff", f"{root}/cars").collect()}
    assert found == {(name, i + 1, f"{name} {i}") for name in ("staff", "cars") for i in range(3)}


def _xlsx(path):
    """A small workbook written here: a header, numbers, a shared string and a text cell; a second sheet."""
    sheet1 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>y</t></is></c></row>'
              '<row r="2"><c r="A2"><v>1.5</v></c><c r="B2"><v>2</v></c></row>'
              '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="C4"><v>-3e2</v></c></row>'
              '<row r="3"><c r="B3" t="inlineStr"><is><t>n/a</t></is></c></row>'
              '</sheetData></worksheet>')
    sheet2 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
              '<row r="1"><c r="A1"><v>99</v></c></row><row r="2"><c r="A2"><v>98</v></c></row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="b" sheetId="2" r:id="rId2"/><sheet name="a" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>x</t></si><si><r><t>4</t></r><r><t>.5</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)


def test_workbook_reader_takes_the_first_sheet_and_skips_the_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _xlsx(os.path.join(folder, "one.xlsx"))
    _xlsx(os.path.join(folder, "two.xlsx"))
    rows = sorted((r.file, r.row_no, tuple(r["values"])) for r in read_workbooks(spark, folder).collect())
    assert rows == [("one.xlsx", 2, (98.0,)), ("two.xlsx", 2, (98.0,))]


def test_workbook_first_sheet_follows_workbook_order():
    from cinelytics.sources.workbook import parse_first_sheet
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "w.xlsx")
    _xlsx(path)
    content = open(path, "rb").read()
    # Sheet order in the workbook decides which sheet is first: here the sheet named "b".
    assert parse_first_sheet(content) == [(2, [98.0])]
    assert parse_first_sheet(content, skip_header=False) == [(1, [99.0]), (2, [98.0])]
