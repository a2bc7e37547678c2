"""Dashboard exports: naming sheet cells, picking the latest snapshot, stacking.

A workbook arrives as rows of cells (``dashboard_rows``). Its header is the
row numbered 0; every other row is named by a join with the header table,
which has one row per workbook and so stays far smaller than the cells.
Workbook kind, snapshot, run, fiscal year and (for sponsor sheets) campus are
read from the workbook path with string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.operators.awards import leading_year
from fundscope.operators.ordering import number_rows

CAMPUS_SHEET = "campus_totals"
SPONSOR_SHEET = "sponsors"
GRAND_TOTAL = "Grand Total"

CROSSTAB_COLUMNS = ["row_id", "workbook", "kind", "snapshot", "campus", "sponsor_name",
                    "sponsor_location", "sponsor_type", "award_count", "dollar_amount", "run",
                    "fiscal_year"]


def file_name(path: Column) -> Column:
    """The last part of a path."""
    return F.substring_index(path, "/", -1)


def workbook_tags(path: Column) -> dict[str, Column]:
    """Kind, snapshot date, run and fiscal-year label read from a workbook path."""
    name = file_name(path)
    kind = (F.when(name.startswith("Campus_Totals_"), F.lit(CAMPUS_SHEET))
            .when(name.startswith("Sponsors_"), F.lit(SPONSOR_SHEET)))
    snapshot = F.try_to_date(F.regexp_extract(path, r"exports/([^/]+)/", 1), "yyyy-MM-dd")
    run = F.regexp_extract(path, r"exports/[^/]+/([^/]+)/", 1)
    fiscal_year = F.regexp_extract(name, r"_([^_]+)\.xlsx$", 1)
    sheet_campus = F.regexp_replace(
        F.regexp_extract(name, r"^Sponsors_(.+)_[^_]+\.xlsx$", 1), "_", " ")
    return {"kind": kind, "snapshot": snapshot, "run": F.when(run != "", run),
            "fiscal_year": F.when(fiscal_year != "", fiscal_year),
            "sheet_campus": F.when(sheet_campus != "", sheet_campus)}


def count_text(c: Column) -> Column:
    """A whole number from export text: '$' and commas dropped; blanks or other text give null."""
    t = F.trim(F.regexp_replace(c, r"[$,]", ""))
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def read_crosstabs(rows: DataFrame) -> DataFrame:
    """Name every data row of every export sheet by its header and tag it.

    Keeps rows numbered above 0 that have some cell neither null nor empty. Cells are
    looked up by header name (trimmed): campus, sponsor name, location and
    type are trimmed text, counts and dollars whole numbers. ``campus`` is
    the campus named in a sponsor sheet's file name, the first cell on a
    campus sheet, and the first cell of a ``Grand Total`` row.
    """
    headers = (rows.where(F.col("sheet_row") == 0)
               .select(F.col("workbook").alias("_wb"),
                       F.transform("cells", lambda c: F.trim(c)).alias("_header")))
    data = rows.where((F.col("sheet_row") > 0)
                      & F.exists("cells", lambda c: F.coalesce(c != "", F.lit(False))))
    named = data.join(headers, F.col("workbook") == F.col("_wb"), "left")

    def cell(header_name: str) -> Column:
        pos = F.array_position(F.col("_header"), header_name)
        return F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))

    tags = workbook_tags(F.col("workbook"))
    first = F.trim(F.get(F.col("cells"), 0))
    campus_cell = F.coalesce(F.trim(cell("Campus")), first)
    campus = (F.when(first == GRAND_TOTAL, first)
              .when(tags["kind"] == SPONSOR_SHEET, tags["sheet_campus"])
              .otherwise(campus_cell))
    return named.select(
        "row_id", "workbook", tags["kind"].alias("kind"), tags["snapshot"].alias("snapshot"),
        campus.alias("campus"),
        F.trim(cell("Sponsor Name")).alias("sponsor_name"),
        F.trim(cell("Sponsor Location")).alias("sponsor_location"),
        F.trim(cell("Sponsor Type")).alias("sponsor_type"),
        count_text(cell("Number of awards")).alias("award_count"),
        count_text(cell("Selected Dollar Amount")).alias("dollar_amount"),
        tags["run"].alias("run"), tags["fiscal_year"].alias("fiscal_year"))


def stack_dashboard_exports(crosstabs: DataFrame) -> DataFrame:
    """All export sheets appended by column name; campus sheets lack sponsor fields.

    The sheets already share one table, so the gaps are filled in one pass over it: a sheet that
    isn't a sponsor sheet has no sponsor name. Every row is kept.
    """
    return crosstabs.select(
        "row_id", "kind", "snapshot", "fiscal_year", "campus",
        F.when(F.col("kind") == SPONSOR_SHEET, F.col("sponsor_name")).alias("sponsor_name"),
        "award_count", "dollar_amount")


def latest_exports(crosstabs: DataFrame, kind: str) -> DataFrame:
    """Rows of ``kind`` sheets from the latest export of each workbook file name.

    Latest is the greatest snapshot, then the greatest run. The choice is
    made on a table with one row per file name and applied with a join.
    """
    sheets = crosstabs.where(F.col("kind") == kind).withColumn("_file",
                                                               file_name(F.col("workbook")))
    latest = (sheets.groupBy("_file").agg(F.max(F.struct("snapshot", "run")).alias("_l"))
              .select(F.col("_file").alias("_lf"), F.col("_l.snapshot").alias("_ls"),
                      F.col("_l.run").alias("_lr")))
    cond = ((F.col("_file") == F.col("_lf")) & F.col("snapshot").eqNullSafe(F.col("_ls"))
            & F.col("run").eqNullSafe(F.col("_lr")))
    return sheets.join(latest, cond, "left_semi").drop("_file")


def _in_years(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.where(leading_year(F.col("fiscal_year")).between(first, last))


def collect_campus_totals(crosstabs: DataFrame, first: int = 2005, last: int = 2024,
                          numbered: bool = True) -> DataFrame:
    """Campus-by-year totals of the latest snapshot, one long table with a 0-based index.

    No cap on campuses per year; a year without an export has no rows.
    ``Grand Total`` rows, rows without campus and ``(All)`` sheets are dropped.
    """
    rows = _in_years(latest_exports(crosstabs, CAMPUS_SHEET), first, last)
    rows = rows.where(F.col("campus").isNotNull() & (F.col("campus") != GRAND_TOTAL)).select(
        "campus", "award_count", "dollar_amount", "fiscal_year", "snapshot")
    if not numbered:
        return rows
    return number_rows(rows, ["fiscal_year", F.col("dollar_amount").desc(), "campus"])


def collect_sponsor_totals(crosstabs: DataFrame, first: int = 2005, last: int = 2024,
                           numbered: bool = True) -> DataFrame:
    """Per-campus sponsor totals of the latest snapshot, one long table with a 0-based index."""
    rows = _in_years(latest_exports(crosstabs, SPONSOR_SHEET), first, last)
    rows = rows.where(F.col("sponsor_name").isNotNull()
                      & (F.col("sponsor_name") != GRAND_TOTAL)
                      & F.coalesce(F.col("campus") != GRAND_TOTAL, F.lit(True))).select(
        "sponsor_name", "sponsor_location", "sponsor_type", "campus", "fiscal_year",
        "award_count", "dollar_amount")
    if not numbered:
        return rows
    return number_rows(rows, ["fiscal_year", "campus", F.col("dollar_amount").desc(),
                              "sponsor_name", "sponsor_location", "sponsor_type"])


def extract_campus_labels(labels: DataFrame, col: str = "label") -> DataFrame:
    """Campus names from dashboard filter labels of the form 'Location Name: X, ...'.

    Keeps labels containing ``Location Name``; ``label_head`` is the text
    before the first comma and ``campus`` that text without the
    ``Location Name:`` prefix, trimmed.
    """
    head = F.substring_index(F.col(col), ",", 1)
    campus = F.trim(F.regexp_replace(head, r"^\s*Location Name\s*:?", ""))
    return (labels.where(F.col(col).contains("Location Name"))
            .select("*", head.alias("label_head"), campus.alias("campus")))


def reconcile_dashboard_totals(exported: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Exported campus totals next to totals recomputed from records, per campus and year.

    Campuses are matched trimmed and ignoring case, and spellings of one campus are added up
    first. ``status`` is ``match``,
    ``differs``, ``only_export`` or ``only_records``.
    """
    e = exported.select(F.lower(F.trim("campus")).alias("_c"), F.col("fiscal_year").alias("_y"),
                        F.col("campus").alias("_ecampus"),
                        F.col("award_count").alias("export_count"),
                        F.col("dollar_amount").alias("export_dollars"), F.lit(True).alias("_e"))
    r = (recomputed.groupBy(F.lower(F.trim("campus")).alias("_c"), F.col("fiscal_year").alias("_y"))
         .agg(F.min("campus").alias("_rcampus"), F.sum("award_count").alias("record_count"),
              F.sum("dollar_amount").alias("record_dollars"), F.lit(True).alias("_r")))
    j = e.join(r, ["_c", "_y"], "full_outer")
    count_diff = F.col("export_count") - F.col("record_count")
    dollar_diff = F.col("export_dollars") - F.col("record_dollars")
    status = (F.when(F.col("_r").isNull(), "only_export")
              .when(F.col("_e").isNull(), "only_records")
              .when(F.coalesce((count_diff == 0) & (dollar_diff == 0), F.lit(False)), "match")
              .otherwise("differs"))
    return j.select(F.coalesce("_ecampus", "_rcampus").alias("campus"),
                    F.col("_y").alias("fiscal_year"), "export_count", "record_count",
                    "export_dollars", "record_dollars", count_diff.alias("count_diff"),
                    dollar_diff.alias("dollar_diff"), status.alias("status"))


def label_crosstab(df: DataFrame, names: list[str], tags: dict[str, Column | str] | None = None
                   ) -> DataFrame:
    """Rename the leading columns by position and add tag columns.

    ``names`` replace the first ``len(names)`` column names; ``tags`` adds
    columns such as a campus or fiscal year, given as literals or column
    expressions (for instance values read from the file path).
    """
    renamed = df.toDF(*names, *df.columns[len(names):])
    if not tags:
        return renamed
    return renamed.withColumns({k: (v if isinstance(v, Column) else F.lit(v))
                                for k, v in tags.items()})
