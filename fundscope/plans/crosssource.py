"""Jobs that join the university's award records, the federal extract and scraped grants.

Every function takes ``(spark, root)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import awards, exports, subawards as sub
from fundscope.operators.prime_awards import campus_slug_by_uei
from fundscope.plans.awards import CAMPUS_YEAR_TOTALS_SQL, TOTAL_COLUMNS, award_records
from fundscope.plans.exports import CURRENT_EXPORT_RECORDS_SQL
from fundscope.plans.grants import export_grants
from fundscope.plans.subawards import (FEDERAL_FY_SQL, SUBAWARDS_BY_CAMPUS_YEAR_SQL,
                                       TYPED_SUBAWARDS_SQL, crosswalk, current_lines)
from fundscope.sources.tables import read_table


def cross_source_campus_funding(spark: SparkSession, root: str) -> DataFrame:
    """Per registry campus: university-reported award dollars and federal subaward dollars.

    Award dollars are matched to a campus by its dashboard label, subaward
    dollars by its recipient label, both ignoring case. The two fiscal-year
    systems are not aligned; both sides are summed over all years.
    """
    registry = read_table(spark, root, "campus_registry")
    award_side = (awards.campus_totals(award_records(spark, root, TOTAL_COLUMNS), rank=False)
                  .groupBy(F.lower("campus").alias("_a"))
                  .agg(F.sum("dollar_amount").cast("bigint").alias("award_dollars")))
    attributed = sub.attribute_to_campus(current_lines(spark, root), crosswalk(spark, root))
    sub_side = (sub.subawards_by_campus_year(attributed)
                .groupBy(F.lower("campus").alias("_s"))
                .agg(F.sum("subaward_dollars").cast(sub.SUM_TYPE).alias("subaward_dollars")))
    return (registry
            .join(award_side, F.lower(F.trim("dashboard_label")) == F.col("_a"), "left")
            .join(sub_side, F.lower(F.trim("recipient_label")) == F.col("_s"), "left")
            .select("campus_slug", "award_dollars", "subaward_dollars"))


def match_grants_to_subawards(spark: SparkSession, root: str, agency: str = "097") -> DataFrame:
    """Every current scraped grant with the defence subawards to its campus of the same amount."""
    campuses = campus_slug_by_uei(crosswalk(spark, root), read_table(spark, root, "campus_registry"))
    lines = (current_lines(spark, root).where(F.col("agency_code") == agency)
             .join(campuses, F.col("subawardee_uei") == F.col("uei")))
    return sub.match_by_amount(exports.merge_grant_exports(export_grants(spark, root)), lines)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the tables registered as views under their names.

CAMPUS_FUNDING_BY_SOURCE_SQL = f"""
WITH a AS (SELECT lower(campus) AS k, CAST(sum(dollar_amount) AS BIGINT) AS award_dollars
           FROM ({CAMPUS_YEAR_TOTALS_SQL}) GROUP BY lower(campus)),
s AS (SELECT lower(campus) AS k, CAST(sum(subaward_dollars) AS DECIMAL(28,2)) AS subaward_dollars
      FROM ({SUBAWARDS_BY_CAMPUS_YEAR_SQL}) GROUP BY lower(campus))
SELECT r.campus_slug, a.award_dollars, s.subaward_dollars
FROM campus_registry r
LEFT JOIN a ON lower(trim(r.dashboard_label)) = a.k
LEFT JOIN s ON lower(trim(r.recipient_label)) = s.k"""

GRANTS_AND_SUBAWARDS_BY_AMOUNT_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL},
slugs AS (SELECT uei, min(campus_slug) AS campus
          FROM recipient_ueis JOIN campus_registry ON upper(trim(campus_label)) = upper(trim(recipient_label))
          GROUP BY uei HAVING count(DISTINCT campus_slug) = 1),
amounts AS (SELECT campus, subaward_amount, CAST({FEDERAL_FY_SQL} AS INTEGER) AS year,
                   unnest(list_distinct([CAST(round(subaward_amount) AS BIGINT),
                                         CAST(round(prime_award_amount) AS BIGINT)])) AS amount
            FROM current JOIN slugs ON subawardee_uei = uei WHERE agency_code = '097'),
found AS (SELECT campus, amount, count(*) AS n, CAST(sum(subaward_amount) AS DECIMAL(28,2)) AS dollars,
                 min(year) AS first_year, max(year) AS last_year
          FROM amounts GROUP BY campus, amount)
SELECT g.campus, href, title, funder, funding_amount,
       CASE WHEN funding_amount IS NULL THEN 'no_amount' WHEN n IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
       coalesce(n, 0) AS subaward_lines, dollars AS subaward_dollars, first_year, last_year
FROM ({CURRENT_EXPORT_RECORDS_SQL}) g LEFT JOIN found ON g.campus = found.campus AND funding_amount = amount"""
