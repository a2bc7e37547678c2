"""Grants from whole JSON files, sponsors from downloaded workbooks, and money spread over years."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

from fundscope.operators import downloads, funding, grant_files

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def test_grant_files_in_both_layouts(spark):
    # Made-up files, some of them deliberately broken.
    current = {"7": {"title": "A/b", "investigator": "to X", "funding_amount": 1200.0, "start_year": 2021.0,
                     "end_year": None, "SDG_goals_kwy": ["g"], "key_highlights": []}}
    old = [{"title": "Old", "funding_amount_usd": "2019", "start_year": "-", "end_year": "2020", "SDG_goals": ["h"]}]
    texts = [json.dumps(current, indent=4), json.dumps(old, indent=2), json.dumps(current)[:-9], "[]", "{}", "3",
             json.dumps(current["7"]), "", None, '{"1": {"title": NaN}}', json.dumps(old) + "]"]
    files = spark.createDataFrame([(i, f"runs/2025-01-01/r/c{i}_grants_scraped.json", t) for i, t in enumerate(texts)],
                                  "file_id bigint, path string, content string")
    entries = grant_files.read_entries(files)
    assert sorted(r.file_id for r in entries.where("reason IS NOT NULL").collect()) == [2, 5, 6, 7, 8, 9, 10]
    new, legacy = sorted(grant_files.typed_entries(entries).collect(), key=lambda r: r.file_id)
    assert (new.record_key, new.campus, new.title, new.investigator) == ("7", "c0", "A/b", "X")
    assert (new.funding_amount, new.start_year, new.end_year) == (1200, 2021, None)
    assert (new.sdg_goals, new.key_highlights, new.top_keywords) == (["g"], [], None)
    assert (legacy.record_key, legacy.campus, legacy.funding_amount) == ("0", "c1", None)
    assert (legacy.start_year, legacy.end_year, legacy.sdg_goals) == (2019, 2020, ["h"])


def workbook(*rows: list[str]) -> bytes:
    cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) + "</row>"
                    for row in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{cells}</sheetData></worksheet>")
    return out.getvalue()


def test_latest_readable_download_counts(spark):
    # Made-up downloads; the newest one is deliberately broken.
    head, label = ["Sponsor Name"], "Location Name: North Field, Number of awards: 2"
    name, day = "Sponsor Table.xlsx", dt.datetime(2025, 1, 1)
    books = [workbook(head, ["Old"]), workbook(head, [" New ", "", "Firm", "1,200", "$3,000"], ["", "x"],
                                               ["Grand Total"], ["New", "", "Firm", "n/a"], ["New", "", "Firm", "5d", "1.2E3"]), b"broken"]
    table = spark.createDataFrame([(i, day + dt.timedelta(i), "2024-25", label, name, b) for i, b in enumerate(books)],
                                  "download_id bigint, downloaded_at timestamp, fiscal_year string, "
                                  "filter_label string, file_name string, content binary")
    sheets = downloads.read_sheets(table)
    assert [r.download_id for r in sheets.where("reason IS NOT NULL").collect()] == [2]
    got = sorted(tuple(r) for r in downloads.sponsor_table(sheets, table).collect())
    assert got == [(1, 1, "New", None, "Firm", 1200, 3000, "North Field", "2024-25"),
                   (1, 4, "New", None, "Firm", None, None, "North Field", "2024-25"),
                   (1, 5, "New", None, "Firm", None, 1200, "North Field", "2024-25")]


def test_cells_are_not_broadcast(spark, tmp_path):
    """Equal cells take next to no room in a file, and much more in memory."""
    sheets = spark.range(1000).selectExpr("id AS download_id", "1 AS sheet_row", "array(repeat('made up', 50)) AS cells")
    sheets.write.parquet(f"{tmp_path}/sheets")
    table = spark.range(1000).selectExpr("id AS download_id", "timestamp_seconds(id) AS downloaded_at", "'2024' AS fiscal_year",
                                         "'Location Name: A' AS filter_label", "'Sponsor Table.xlsx' AS file_name")
    plan = downloads.sponsor_table(spark.read.parquet(f"{tmp_path}/sheets"), table)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert "SortMergeJoin" in joins[0]


def test_dollars_spread_over_active_years(spark):
    grants = spark.createDataFrame([("a", 2020, 2022, 300), ("a", 2020, 2022, None), ("a", 2021, 2019, 50),
                                    ("a", 2021, None, None), ("a", None, 2021, 7), ("b", 2020, 2020, None)],
                                   "campus string, start_year int, end_year int, funding_amount bigint")
    got = {(r.campus, r.year): (r.active_grants, r.dollars) for r in funding.active_funding_by_year(grants).collect()}
    assert got == {("a", 2020): (2, 100.0), ("a", 2021): (4, 150.0), ("a", 2022): (2, 100.0), ("a", None): (1, 7.0),
                   ("b", 2020): (1, 0.0)}
