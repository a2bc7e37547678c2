"""Tables out of dashboard workbooks as they were downloaded, told apart by the filter chosen then."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.dashboard import extract_campus_labels
from fundscope.session import ship_package
from fundscope.sources.workbooks import workbook_rows

SHEET_SCHEMA = "download_id bigint, sheet_row int, cells array<string>, reason string"


def _sheets_of_batches(batches):
    schema = pa.schema([("download_id", pa.int64()), ("sheet_row", pa.int32()),
                        ("cells", pa.list_(pa.string())), ("reason", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):
            key = batch.column(0)[i].as_py()
            try:
                rows = workbook_rows(batch.column(1)[i].as_py()) or [(0, [])]
                found = [{"download_id": key, "sheet_row": number - rows[0][0],
                          "cells": [(c or "").strip() or None for c in cells]} for number, cells in rows]
            except Exception as error:   # a broken archive can fail in any of its layers
                found = [{"download_id": key, "reason": f"{type(error).__name__}: {error}"}]
            yield pa.RecordBatch.from_pylist(found, schema=schema)


def read_sheets(downloads: DataFrame) -> DataFrame:
    """Trimmed cells of each workbook's first sheet, header row 0 included; a reason for unreadable ones."""
    ship_package(downloads.sparkSession)
    return downloads.select("download_id", "content").mapInArrow(_sheets_of_batches, SHEET_SCHEMA)


#: Numeric cells may hold an exponent. A cast alone would also take text such as '5d' or 'NaN'.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _latest(sheets: DataFrame, downloads: DataFrame, keys: list[str]) -> DataFrame:
    """Rows below the header of the latest readable download of each ``keys``."""
    readable = downloads.join(sheets.where("sheet_row = 0").select("download_id"), "download_id")
    newest = (readable.groupBy(*keys).agg(F.max(F.struct("downloaded_at", "download_id")).alias("d"))
              .select(F.col("d.download_id").alias("download_id"), *keys))
    # Stored cells are compressed well, so Spark would take them for small and broadcast them without the hint.
    return sheets.where("sheet_row > 0").hint("merge").join(newest, "download_id")


def _cell(position: int, name: str, number: bool = False) -> F.Column:
    text = F.get("cells", F.lit(position))
    if number:
        plain = F.regexp_replace(text, r"[$,\s]", "")
        text = F.when(plain.rlike(NUMBER), plain.try_cast("double").try_cast("bigint"))
    return text.alias(name)


def _named(table: DataFrame, name: str) -> DataFrame:
    return table.where(F.col(name).isNotNull() & (F.col(name) != "Grand Total"))


def sponsor_table(sheets: DataFrame, downloads: DataFrame) -> DataFrame:
    """Sponsors of each campus and fiscal year, from the sponsor workbooks."""
    chosen = extract_campus_labels(downloads.where("file_name = 'Sponsor Table.xlsx'"), "filter_label")
    return _named(_latest(sheets, chosen, ["campus", "fiscal_year"]).select(
        "download_id", "sheet_row", _cell(0, "sponsor_name"), _cell(1, "sponsor_location"), _cell(2, "sponsor_type"),
        _cell(3, "award_count", True), _cell(4, "dollar_amount", True), "campus", "fiscal_year"), "sponsor_name")


def campus_table(sheets: DataFrame, downloads: DataFrame) -> DataFrame:
    """Totals of each campus and fiscal year, from the campus workbooks."""
    return _named(_latest(sheets, downloads.where("file_name = 'Campus.xlsx'"), ["fiscal_year"]).select(
        _cell(0, "campus"), _cell(1, "award_count", True), _cell(2, "dollar_amount", True), "fiscal_year"), "campus")
