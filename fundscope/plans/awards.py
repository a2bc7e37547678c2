"""Award-record jobs over a folder of tables: de-duplication, totals and reports.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import awards
from fundscope.operators.ordering import number_rows
from fundscope.session import work_dir
from fundscope.sources.tables import read_table


def award_records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct award records with the trimmed campus; ``columns`` limits what is read."""
    return awards.distinct_records(read_table(spark, root, "campus_awards"), columns)


TOTAL_COLUMNS = ["campus_label", "fiscal_year", "award_amount"]


def dedupe_campus_awards(spark: SparkSession, root: str) -> DataFrame:
    """One row per award id with its copy count, stored and read back."""
    deduped = awards.dedupe_awards(read_table(spark, root, "campus_awards"), [
        "campus_label", "sponsor_name", "fiscal_year", "award_amount"]).select(
        "award_id", "campus_label", "sponsor_name", "fiscal_year", "award_amount", "copies")
    path = work_dir(spark, "campus_awards_deduped")
    deduped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def campus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Award count and dollars per campus and fiscal year, ranked within the year."""
    return awards.campus_totals(award_records(spark, root, TOTAL_COLUMNS)).select(
        "campus", "fiscal_year", "award_count", "dollar_amount", "rank_in_year")


def sponsor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Award count and dollars per sponsor, location, type, campus and fiscal year."""
    return awards.sponsor_totals(award_records(spark, root, [
        "sponsor_name", "sponsor_location", "sponsor_type", *TOTAL_COLUMNS]))


def select_fiscal_years(spark: SparkSession, root: str, first: int = 2005,
                        last: int = 2022) -> DataFrame:
    """Award records in an inclusive range of fiscal years."""
    return (awards.select_fiscal_years(read_table(spark, root, "campus_awards"),
                                       first=first, last=last)
            .select("award_id", "fiscal_year", "fy_start", "campus_label", "award_amount"))


def number_award_rows(spark: SparkSession, root: str,
                      partition_by: tuple[str, ...] = (),
                      order_by: tuple[str, ...] = ("fiscal_year", "campus_label",
                                                   "award_id")) -> DataFrame:
    """The stable 0-based index of award records written into output files."""
    numbered = number_rows(read_table(spark, root, "campus_awards"), list(order_by),
                           partition_by=partition_by)
    return numbered.select("index", "award_id", "fiscal_year", "campus_label",
                           *[c for c in partition_by
                             if c not in ("award_id", "fiscal_year", "campus_label")])


def campus_funding_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in award dollars per campus."""
    return awards.campus_funding_growth(
        awards.campus_totals(award_records(spark, root, TOTAL_COLUMNS), rank=False))


def sponsor_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each campus's yearly dollars by sponsor type."""
    return awards.sponsor_type_share(award_records(spark, root, ["sponsor_type", *TOTAL_COLUMNS]))


def late_award_records(spark: SparkSession, root: str) -> DataFrame:
    """Records entered over a year after their fiscal year ended, per campus and year."""
    return awards.late_award_records(award_records(spark, root, ["recorded_at", *TOTAL_COLUMNS]))


def approx_distinct_sponsors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sponsors per campus and fiscal year."""
    records = read_table(spark, root, "campus_awards").withColumn(
        "campus", F.trim("campus_label"))
    return awards.approx_distinct_sponsors(records)


def award_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile award per sponsor type and year."""
    return awards.award_amount_quantiles(award_records(spark, root,
                                                       ["sponsor_type", *TOTAL_COLUMNS]))


def top_sponsors_per_campus(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each campus's ``k`` largest sponsors over all years."""
    return awards.top_sponsors_per_campus(award_records(spark, root,
                                                        ["sponsor_name", *TOTAL_COLUMNS]), k)


def sponsor_type_trend(spark: SparkSession, root: str) -> DataFrame:
    """Dollars, counts and share of each year's dollars per sponsor type, all campuses."""
    return awards.sponsor_type_trend(award_records(spark, root, ["sponsor_type", *TOTAL_COLUMNS]))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job above with its statement.

DISTINCT_AWARDS_SQL = """
distinct_awards AS (
  SELECT award_id, any_value(campus_label) AS campus_label,
         trim(any_value(campus_label)) AS campus, any_value(sponsor_name) AS sponsor_name,
         any_value(sponsor_location) AS sponsor_location,
         any_value(sponsor_type) AS sponsor_type, any_value(fiscal_year) AS fiscal_year,
         any_value(award_amount) AS award_amount, any_value(recorded_at) AS recorded_at,
         count(*) AS copies
  FROM campus_awards GROUP BY award_id)"""

DEDUPED_AWARDS_SQL = f"""
WITH {DISTINCT_AWARDS_SQL}
SELECT award_id, campus_label, sponsor_name, fiscal_year, award_amount, copies
FROM distinct_awards"""

CAMPUS_YEAR_TOTALS_SQL = f"""
WITH {DISTINCT_AWARDS_SQL},
t AS (SELECT campus, fiscal_year, count(*) AS award_count,
             CAST(coalesce(sum(award_amount), 0) AS BIGINT) AS dollar_amount
      FROM distinct_awards GROUP BY campus, fiscal_year)
SELECT campus, fiscal_year, award_count, dollar_amount,
       CAST(row_number() OVER (PARTITION BY fiscal_year
                               ORDER BY dollar_amount DESC, campus) AS INTEGER) AS rank_in_year
FROM t"""

SPONSOR_CAMPUS_YEAR_TOTALS_SQL = f"""
WITH {DISTINCT_AWARDS_SQL}
SELECT sponsor_name, sponsor_location, sponsor_type, campus, fiscal_year,
       count(*) AS award_count, CAST(coalesce(sum(award_amount), 0) AS BIGINT) AS dollar_amount
FROM distinct_awards
GROUP BY sponsor_name, sponsor_location, sponsor_type, campus, fiscal_year"""

AWARDS_IN_FISCAL_YEARS_SQL = """
WITH y AS (
  SELECT *, CASE WHEN strpos(fiscal_year, '-') > 0
                  AND regexp_full_match(trim(split_part(fiscal_year, '-', 1)), '[0-9]+')
                 THEN TRY_CAST(trim(split_part(fiscal_year, '-', 1)) AS INTEGER) END AS fy_start
  FROM campus_awards)
SELECT award_id, fiscal_year, fy_start, campus_label, award_amount
FROM y WHERE fy_start BETWEEN 2005 AND 2022"""

AWARD_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY fiscal_year, campus_label, award_id) - 1 AS index,
       award_id, fiscal_year, campus_label
FROM campus_awards"""

CAMPUS_FUNDING_GROWTH_SQL = f"""
WITH {DISTINCT_AWARDS_SQL},
t AS (SELECT campus, fiscal_year, CAST(coalesce(sum(award_amount), 0) AS BIGINT) AS dollar_amount,
             TRY_CAST(split_part(fiscal_year, '-', 1) AS INTEGER) AS fy
      FROM distinct_awards GROUP BY campus, fiscal_year)
SELECT a.campus, a.fiscal_year, a.dollar_amount, p.dollar_amount AS prev_dollars,
       a.dollar_amount - p.dollar_amount AS change,
       CASE WHEN p.dollar_amount <> 0
            THEN (a.dollar_amount - p.dollar_amount) / p.dollar_amount END AS growth,
       CAST((SELECT sum(c.dollar_amount) FROM t c
             WHERE c.campus = a.campus AND c.fy <= a.fy) AS BIGINT) AS cumulative_dollars
FROM t a LEFT JOIN t p ON p.campus = a.campus AND p.fy = a.fy - 1"""

SPONSOR_TYPE_SHARE_SQL = f"""
WITH {DISTINCT_AWARDS_SQL},
t AS (SELECT campus, fiscal_year, sponsor_type,
             CAST(coalesce(sum(award_amount), 0) AS BIGINT) AS dollar_amount
      FROM distinct_awards GROUP BY campus, fiscal_year, sponsor_type)
SELECT campus, fiscal_year, sponsor_type, dollar_amount,
       CASE WHEN sum(dollar_amount) OVER (PARTITION BY campus, fiscal_year) <> 0
            THEN dollar_amount / sum(dollar_amount) OVER (PARTITION BY campus, fiscal_year)
       END AS share
FROM t"""

LATE_AWARD_RECORDS_SQL = f"""
WITH {DISTINCT_AWARDS_SQL},
l AS (SELECT *, epoch_us(recorded_at)
                - date_diff('day', DATE '1970-01-01',
                            make_date(CAST(split_part(fiscal_year, '-', 1) AS INTEGER) + 1, 7, 1))
                  * CAST(86400000000 AS BIGINT) AS lateness
      FROM distinct_awards)
SELECT campus, fiscal_year, count(*) AS late_count,
       CAST(coalesce(sum(award_amount), 0) AS BIGINT) AS late_dollars
FROM l WHERE lateness > 365 * CAST(86400000000 AS BIGINT)
GROUP BY campus, fiscal_year"""

TOP_SPONSORS_PER_CAMPUS_SQL = f"""
WITH {DISTINCT_AWARDS_SQL},
s AS (SELECT campus, sponsor_name, CAST(coalesce(sum(award_amount), 0) AS BIGINT) AS dollar_amount,
             count(*) AS award_count
      FROM distinct_awards WHERE sponsor_name IS NOT NULL GROUP BY campus, sponsor_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY campus
                                        ORDER BY dollar_amount DESC, sponsor_name) AS INTEGER)
                AS position,
             sum(dollar_amount) OVER (PARTITION BY campus) AS campus_total
      FROM s)
SELECT campus, position, sponsor_name, dollar_amount, award_count,
       CASE WHEN campus_total <> 0 THEN dollar_amount / campus_total END AS share
FROM r WHERE position <= 10"""

CAMPUS_YEAR_TOTALS_NO_RANK_SQL = f"""
SELECT campus, fiscal_year, award_count, dollar_amount FROM ({CAMPUS_YEAR_TOTALS_SQL})"""

SPONSOR_TYPE_TREND_SQL = f"""
WITH {DISTINCT_AWARDS_SQL},
t AS (SELECT sponsor_type, fiscal_year, count(*) AS award_count,
             CAST(coalesce(sum(award_amount), 0) AS BIGINT) AS dollar_amount
      FROM distinct_awards GROUP BY sponsor_type, fiscal_year)
SELECT sponsor_type, fiscal_year, award_count, dollar_amount,
       CASE WHEN sum(dollar_amount) OVER (PARTITION BY fiscal_year) <> 0
            THEN dollar_amount / sum(dollar_amount) OVER (PARTITION BY fiscal_year)
       END AS share_of_year
FROM t"""
