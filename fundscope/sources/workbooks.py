"""Stored XLSX workbooks read as rows of cells, one row per sheet row.

Spark has no Excel reader, so each task decodes its own workbooks with the
standard library (``zipfile`` and ``xml.etree``) inside ``mapInArrow``:
shared strings, inline strings, numbers and booleans are read as text, and
skipped cells become nulls so every cell keeps its column position. Only the
first sheet is read, as the dashboard exports have one. The output has the
shape of ``dashboard_rows`` and feeds
:func:`fundscope.operators.dashboard.read_crosstabs`. Workbooks are whole
files (a zip archive cannot be split), so the unit of parallelism is the
workbook; exports are small.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from fundscope.operators.pages import spread
from fundscope.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = StructType([
    StructField("workbook", StringType()),
    StructField("sheet_row", IntegerType()),
    StructField("cells", ArrayType(StringType())),
])


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    # Plain text or rich-text runs; phonetic hints beside them aren't part of the text.
    return "".join(t.text or "" for path in (f"{_MAIN}t", f"{_MAIN}r/{_MAIN}t") for t in node.findall(path))


def _first_sheet(zf: zipfile.ZipFile) -> str:
    try:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
        rid = sheet.get(f"{_REL}id")
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else \
                    posixpath.normpath(posixpath.join("xl", target))
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def workbook_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """``(sheet_row, cells)`` of the first sheet of one workbook; row 0 is the first row."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in
                      ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        sheet = ET.fromstring(zf.read(_first_sheet(zf)))
    out = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(f"{_MAIN}c")):
            ref = c.get("r")
            col = _column_index(ref) if ref else pos
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_node = c.find(f"{_MAIN}is")
                value = _text(is_node) if is_node is not None else None
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        spans = row.get("spans")
        if spans and ":" in spans:
            # The declared column span keeps trailing empty cells in place.
            width = max(width, int(spans.split(":")[1]))
        number = int(row.get("r")) - 1 if row.get("r") else len(out)
        out.append((number, [cells.get(i) for i in range(width)]))
    return out


def _decode_batches(batches, strip_prefix: str):
    schema = pa.schema([("workbook", pa.string()), ("sheet_row", pa.int32()),
                        ("cells", pa.list_(pa.string()))])
    for batch in batches:
        cols = batch.to_pydict()
        out = {"workbook": [], "sheet_row": [], "cells": []}
        for path, content in zip(cols["path"], cols["content"]):
            name = path[len(strip_prefix):] if strip_prefix and path.startswith(strip_prefix) \
                else path
            for number, cells in workbook_rows(content):
                out["workbook"].append(name)
                out["sheet_row"].append(number)
                out["cells"].append(cells)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def read_workbook_rows(spark: SparkSession, path: str, strip_prefix: str = "") -> DataFrame:
    """Rows of every ``.xlsx`` workbook under ``path`` (searched recursively).

    ``workbook`` is the file's path with ``strip_prefix`` removed, so stored
    paths can match the names used elsewhere (such as ``exports/...``).
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    prefix = strip_prefix
    return spread(files).mapInArrow(lambda it: _decode_batches(it, prefix), ROW_SCHEMA) \
        .withColumn("row_id", F.monotonically_increasing_id()) \
        .select("row_id", "workbook", "sheet_row", "cells")
