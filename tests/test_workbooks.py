"""Reading XLSX workbooks written here with the standard library.

The sheet content below is made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from fundscope.operators.dashboard import read_crosstabs
from fundscope.sources.workbooks import read_workbook_rows, workbook_rows

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(path: str, shared: list[str], rows_xml: str) -> None:
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook {_NS} {_R}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                    'Type="x"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{sst}</sst>")
        zf.writestr("xl/worksheets/sheet1.xml",
                    f"<worksheet {_NS}><sheetData>{rows_xml}</sheetData></worksheet>")


ROWS = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>12</v></c>'
        '<c r="C2" t="inlineStr"><is><t>$1,500</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>4</v></c><c r="C3"><v>900</v></c></row>')
SHARED = ["Campus", "Number of awards", "Selected Dollar Amount", "North Field", "Grand Total"]


def test_workbook_rows_keep_positions():
    base = tempfile.mkdtemp(prefix="fs-xlsx-")
    path = os.path.join(base, "book.xlsx")
    _xlsx(path, SHARED, ROWS)
    with open(path, "rb") as f:
        rows = workbook_rows(f.read())
    assert rows == [(0, ["Campus", "Number of awards", "Selected Dollar Amount"]),
                    (1, ["North Field", "12", "$1,500"]),
                    (2, ["Grand Total", None, "900"])]


def test_workbooks_feed_crosstabs(spark):
    base = tempfile.mkdtemp(prefix="fs-xlsx-")
    folder = os.path.join(base, "exports", "2025-01-06", "run-1")
    os.makedirs(folder)
    _xlsx(os.path.join(folder, "Campus_Totals_2012-13.xlsx"), SHARED, ROWS)
    rows = read_workbook_rows(spark, base, strip_prefix="file:" + base + "/")
    named = read_crosstabs(rows).collect()
    got = sorted((r.campus, r.award_count, r.dollar_amount, r.fiscal_year, r.kind)
                 for r in named)
    assert got == [("Grand Total", None, 900, "2012-13", "campus_totals"),
                   ("North Field", 12, 1500, "2012-13", "campus_totals")]


def test_row_spans_keep_trailing_empty_cells():
    base = tempfile.mkdtemp(prefix="fs-xlsx-")
    path = os.path.join(base, "book.xlsx")
    rows = ('<row r="1" spans="1:4"><c r="A1" t="inlineStr"><is><t>a</t></is></c>'
            '<c r="C1" t="inlineStr"><is><t></t></is></c></row>')
    _xlsx(path, [], rows)
    with open(path, "rb") as f:
        assert workbook_rows(f.read()) == [(0, ["a", None, "", None])]
