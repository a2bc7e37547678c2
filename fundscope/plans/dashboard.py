"""Dashboard export jobs over a folder of tables.

Every function takes ``(spark, root)`` and returns a DataFrame over the
whole ``dashboard_rows`` table (and ``campus_awards`` for reconciliation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import dashboard as dash
from fundscope.plans.awards import CAMPUS_YEAR_TOTALS_SQL, TOTAL_COLUMNS, award_records
from fundscope.operators import awards
from fundscope.session import work_dir
from fundscope.sources import grant_store
from fundscope.sources.tables import read_table


def crosstabs(spark: SparkSession, root: str) -> DataFrame:
    return dash.read_crosstabs(read_table(spark, root, "dashboard_rows"))


def read_crosstabs(spark: SparkSession, root: str) -> DataFrame:
    """Every data row of every export sheet, named and tagged."""
    return crosstabs(spark, root).select(*dash.CROSSTAB_COLUMNS)


def extract_campus_labels(spark: SparkSession, root: str) -> DataFrame:
    """Campus names in the filter labels under which dashboard workbooks were downloaded, one row per label."""
    labels = read_table(spark, root, "dashboard_downloads").select(F.col("filter_label").alias("label")).distinct()
    return dash.extract_campus_labels(labels, "label")


def stack_dashboard_exports(spark: SparkSession, root: str) -> DataFrame:
    """All export sheets appended by column name."""
    return dash.stack_dashboard_exports(crosstabs(spark, root))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, single_file: bool):
    path = work_dir(spark, name)
    grant_store.write_csv_table(df.coalesce(1) if single_file else df, path)
    return grant_store.read_csv_table(spark, path, df.schema)


def collect_campus_totals(spark: SparkSession, root: str, first: int = 2005,
                          last: int = 2024) -> DataFrame:
    """Latest campus-by-year exports as one numbered table, written as one CSV.

    The table has one row per campus and year, so a single output file is
    bounded by the campus list, not by the data volume.
    """
    table = dash.collect_campus_totals(crosstabs(spark, root), first, last)
    return _write_and_read(spark, table, "campus_totals_csv", single_file=True)


def collect_sponsor_totals(spark: SparkSession, root: str, first: int = 2005,
                           last: int = 2024) -> DataFrame:
    """Latest per-campus sponsor exports as one numbered table, written as CSV."""
    table = dash.collect_sponsor_totals(crosstabs(spark, root), first, last)
    return _write_and_read(spark, table, "sponsor_totals_csv", single_file=False)


def reconcile_dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exported campus totals against totals recomputed from award records."""
    exported = dash.collect_campus_totals(crosstabs(spark, root), 2005, 2024, numbered=False)
    recomputed = awards.campus_totals(award_records(spark, root, TOTAL_COLUMNS), rank=False)
    return dash.reconcile_dashboard_totals(exported, recomputed)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job above with its statement. DuckDB lists count
# from 1.

NAMED_CROSSTAB_ROWS_SQL = r"""
hdr AS (SELECT workbook AS wb, list_transform(cells, lambda c: trim(c)) AS h
        FROM dashboard_rows WHERE sheet_row = 0),
d AS (SELECT r.*, hdr.h,
             regexp_extract(r.workbook, '[^/]+$') AS fname,
             trim(r.cells[1]) AS first_cell
      FROM dashboard_rows r LEFT JOIN hdr ON r.workbook = hdr.wb
      WHERE r.sheet_row > 0
        AND len(list_filter(r.cells, lambda c: c IS NOT NULL AND c <> '')) > 0),
x AS (
  SELECT row_id, workbook,
         CASE WHEN starts_with(fname, 'Campus_Totals_') THEN 'campus_totals'
              WHEN starts_with(fname, 'Sponsors_') THEN 'sponsors' END AS kind,
         TRY_CAST(regexp_extract(workbook, 'exports/([^/]+)/', 1) AS DATE) AS snapshot,
         CASE WHEN first_cell = 'Grand Total' THEN first_cell
              WHEN starts_with(fname, 'Sponsors_')
                THEN replace(regexp_extract(fname, '^Sponsors_(.+)_[^_]+\.xlsx$', 1), '_', ' ')
              ELSE coalesce(trim(cells[nullif(list_position(h, 'Campus'), 0)]), first_cell)
         END AS campus,
         trim(cells[nullif(list_position(h, 'Sponsor Name'), 0)]) AS sponsor_name,
         trim(cells[nullif(list_position(h, 'Sponsor Location'), 0)]) AS sponsor_location,
         trim(cells[nullif(list_position(h, 'Sponsor Type'), 0)]) AS sponsor_type,
         trim(regexp_replace(cells[nullif(list_position(h, 'Number of awards'), 0)],
                             '[$,]', '', 'g')) AS n_text,
         trim(regexp_replace(cells[nullif(list_position(h, 'Selected Dollar Amount'), 0)],
                             '[$,]', '', 'g')) AS d_text,
         nullif(regexp_extract(workbook, 'exports/[^/]+/([^/]+)/', 1), '') AS run,
         nullif(regexp_extract(fname, '_([^_]+)\.xlsx$', 1), '') AS fiscal_year,
         fname
  FROM d),
crosstabs AS (
  SELECT row_id, workbook, kind, snapshot, campus, sponsor_name, sponsor_location, sponsor_type,
         CASE WHEN regexp_full_match(n_text, '-?[0-9]+') THEN TRY_CAST(n_text AS BIGINT) END
           AS award_count,
         CASE WHEN regexp_full_match(d_text, '-?[0-9]+') THEN TRY_CAST(d_text AS BIGINT) END
           AS dollar_amount,
         run, fiscal_year, fname,
         CASE WHEN strpos(fiscal_year, '-') > 0
                   AND regexp_full_match(trim(split_part(fiscal_year, '-', 1)), '[0-9]+')
              THEN CAST(trim(split_part(fiscal_year, '-', 1)) AS INTEGER) END AS fy
  FROM x),
latest AS (
  SELECT c.* FROM crosstabs c
  JOIN (SELECT fname, kind, max(snapshot) AS s FROM crosstabs GROUP BY fname, kind) m
    ON c.fname = m.fname AND c.kind = m.kind AND c.snapshot = m.s
  JOIN (SELECT fname, kind, snapshot, max(run) AS r FROM crosstabs
        GROUP BY fname, kind, snapshot) mr
    ON c.fname = mr.fname AND c.kind = mr.kind AND c.snapshot = mr.snapshot AND c.run = mr.r)"""

CROSSTAB_ROWS_SQL = f"""
WITH {NAMED_CROSSTAB_ROWS_SQL}
SELECT row_id, workbook, kind, snapshot, campus, sponsor_name, sponsor_location, sponsor_type,
       award_count, dollar_amount, run, fiscal_year
FROM crosstabs"""

STACKED_EXPORT_ROWS_SQL = f"""
WITH {NAMED_CROSSTAB_ROWS_SQL}
SELECT row_id, kind, snapshot, fiscal_year, campus,
       CASE WHEN kind = 'sponsors' THEN sponsor_name END AS sponsor_name,
       award_count, dollar_amount
FROM crosstabs WHERE kind IS NOT NULL"""

LATEST_CAMPUS_TOTALS_SQL = f"""
WITH {NAMED_CROSSTAB_ROWS_SQL}
SELECT row_number() OVER (ORDER BY fiscal_year, dollar_amount DESC NULLS LAST, campus,
                                   award_count NULLS FIRST, snapshot) - 1 AS index,
       campus, award_count, dollar_amount, fiscal_year, snapshot
FROM latest
WHERE kind = 'campus_totals' AND fy BETWEEN 2005 AND 2024
  AND campus IS NOT NULL AND campus <> 'Grand Total'"""

LATEST_SPONSOR_TOTALS_SQL = f"""
WITH {NAMED_CROSSTAB_ROWS_SQL}
SELECT row_number() OVER (ORDER BY fiscal_year, campus, dollar_amount DESC NULLS LAST,
                                   sponsor_name, sponsor_location NULLS FIRST,
                                   sponsor_type NULLS FIRST, award_count NULLS FIRST) - 1 AS index,
       sponsor_name, sponsor_location, sponsor_type, campus, fiscal_year, award_count,
       dollar_amount
FROM latest
WHERE kind = 'sponsors' AND fy BETWEEN 2005 AND 2024
  AND sponsor_name IS NOT NULL AND sponsor_name <> 'Grand Total'
  AND coalesce(campus <> 'Grand Total', true)"""


EXPORT_VS_RECORD_TOTALS_SQL = f"""
WITH {NAMED_CROSSTAB_ROWS_SQL},
e AS (SELECT campus, fiscal_year, award_count, dollar_amount FROM latest
      WHERE kind = 'campus_totals' AND fy BETWEEN 2005 AND 2024
        AND campus IS NOT NULL AND campus <> 'Grand Total'),
r AS (SELECT min(campus) AS campus, fiscal_year, CAST(sum(award_count) AS BIGINT) AS award_count,
             CAST(sum(dollar_amount) AS BIGINT) AS dollar_amount
      FROM ({CAMPUS_YEAR_TOTALS_SQL}) GROUP BY lower(trim(campus)), fiscal_year)
SELECT coalesce(e.campus, r.campus) AS campus, coalesce(e.fiscal_year, r.fiscal_year) AS fiscal_year,
       e.award_count AS export_count, r.award_count AS record_count,
       e.dollar_amount AS export_dollars, r.dollar_amount AS record_dollars,
       e.award_count - r.award_count AS count_diff,
       e.dollar_amount - r.dollar_amount AS dollar_diff,
       CASE WHEN r.campus IS NULL THEN 'only_export'
            WHEN e.campus IS NULL THEN 'only_records'
            WHEN e.award_count = r.award_count AND e.dollar_amount = r.dollar_amount THEN 'match'
            ELSE 'differs' END AS status
FROM e FULL OUTER JOIN r
  ON lower(trim(e.campus)) = lower(trim(r.campus)) AND e.fiscal_year = r.fiscal_year"""


CAMPUSES_OF_FILTER_LABELS_SQL = r"""
SELECT DISTINCT filter_label AS label, split_part(filter_label, ',', 1) AS label_head,
       trim(regexp_replace(split_part(filter_label, ',', 1), '^\s*Location Name\s*:?', '')) AS campus
FROM dashboard_downloads WHERE contains(filter_label, 'Location Name')"""
