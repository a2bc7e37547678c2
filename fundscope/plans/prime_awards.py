"""Jobs over federal prime awards.

Every function takes ``(spark, root)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import award_extracts, awards as award_totals, exports, prime_awards, register, subawards as sub
from fundscope.plans.awards import CAMPUS_YEAR_TOTALS_SQL, TOTAL_COLUMNS, award_records
from fundscope.plans.exports import CURRENT_EXPORT_RECORDS_SQL, import_grant_files
from fundscope.plans.grants import export_grants, grant_table
from fundscope.plans.subawards import (SUBAWARDS_BY_CAMPUS_YEAR_SQL, TYPED_SUBAWARDS_SQL, crosswalk, current_lines,
                                       subawards_by_campus_year)
from fundscope.session import work_dir
from fundscope.sources.tables import read_table


def match_grants_to_prime_awards(spark: SparkSession, root: str) -> DataFrame:
    """Scraped defence grants checked against federal awards to the same campus, by project title."""
    campuses = prime_awards.campus_slug_by_uei(crosswalk(spark, root), read_table(spark, root, "campus_registry"))
    return prime_awards.match_by_title(exports.merge_grant_exports(export_grants(spark, root)),
                                       prime_awards.current_awards(read_table(spark, root, "prime_awards")), campuses)


def defence_money_by_campus(spark: SparkSession, root: str) -> DataFrame:
    """Defence money per campus and federal fiscal year: direct awards next to subawards."""
    awards = sub.attribute_to_campus(prime_awards.current_awards(read_table(spark, root, "prime_awards")),
                                     crosswalk(spark, root), key="recipient_uei")
    return prime_awards.defence_money_by_campus(awards, subawards_by_campus_year(spark, root))


def defence_share_of_funding(spark: SparkSession, root: str) -> DataFrame:
    """Defence money per campus and university fiscal year, and its share in all the campus's award money."""
    direct = sub.attribute_to_campus(prime_awards.current_awards(read_table(spark, root, "prime_awards")),
                                     crosswalk(spark, root), key="recipient_uei")
    passed_on = sub.attribute_to_campus(current_lines(spark, root), crosswalk(spark, root))
    totals = award_totals.campus_totals(award_records(spark, root, TOTAL_COLUMNS), rank=False)
    return prime_awards.defence_share_of_funding(direct, passed_on, totals, read_table(spark, root, "campus_registry"))


def grant_register(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One row per defence grant over scraped pages, exports, scraper files and federal awards.

    The sources' records are stored first, since pages are slow to parse and the register reads them several times.
    """
    path = output or work_dir(spark, "grant_register")
    campuses = prime_awards.campus_slug_by_uei(crosswalk(spark, root), read_table(spark, root, "campus_registry"))
    records = register.award_records(prime_awards.current_awards(read_table(spark, root, "prime_awards")), campuses)
    scraped = grant_table(spark, root, columns=["campus", "href", "title", "funding_amount", "start_year"])
    for grants in (scraped, export_grants(spark, root).distinct(), import_grant_files(spark, root)):
        records = records.unionByName(register.scraped_records(grants))
    records.write.parquet(f"{path}/records")
    register.grant_register(spark.read.parquet(f"{path}/records")).write.parquet(f"{path}/grants")
    return spark.read.parquet(f"{path}/grants")


def collect_award_extracts(spark: SparkSession, downloads: str, output: str | None = None) -> DataFrame:
    """All downloaded award extracts below the folder ``downloads`` as one stored table, each record once."""
    path = output or work_dir(spark, "award_extracts")
    award_extracts.latest_records(award_extracts.read_extracts(spark, downloads)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

CURRENT_AWARDS_SQL = """
newest AS (
  SELECT *, TRY_CAST(trim(total_obligated_amount) AS DECIMAL(18,2)) AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY assistance_award_unique_key
                                     ORDER BY last_modified_date DESC) AS pick FROM prime_awards)
  WHERE pick = 1 AND awarding_agency_code = '097')"""

GRANTS_AND_AWARDS_BY_TITLE_SQL = rf"""
WITH {CURRENT_AWARDS_SQL},
slugs AS (SELECT uei, min(campus_slug) AS campus
          FROM recipient_ueis JOIN campus_registry
            ON upper(trim(campus_label)) = upper(trim(recipient_label))
          GROUP BY uei HAVING count(DISTINCT campus_slug) = 1),
g AS (SELECT campus, nullif(regexp_replace(lower(title), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '') AS title_key,
             count(*) AS grants, sum(funding_amount) AS dollars
      FROM ({CURRENT_EXPORT_RECORDS_SQL}) GROUP BY ALL),
a AS (SELECT campus, nullif(regexp_replace(lower(prime_award_base_transaction_description),
                                           '[^\p{{L}}\p{{Nd}}]', '', 'g'), '') AS title_key,
             count(*) AS awards, sum(amount) AS dollars
      FROM newest LEFT JOIN slugs ON recipient_uei = uei GROUP BY ALL)
SELECT coalesce(g.campus, a.campus) AS campus, coalesce(g.title_key, a.title_key) AS title_key,
       CASE WHEN awards IS NULL THEN 'only_grants' WHEN grants IS NULL THEN 'only_awards'
            ELSE 'both' END AS status,
       coalesce(grants, 0) AS grants, coalesce(awards, 0) AS awards,
       CAST(coalesce(g.dollars, 0) AS BIGINT) AS grant_dollars,
       CAST(coalesce(a.dollars, 0) AS DECIMAL(28,2)) AS award_dollars
FROM g FULL JOIN a ON g.campus = a.campus AND g.title_key = a.title_key"""

DEFENCE_MONEY_SQL = f"""
WITH {CURRENT_AWARDS_SQL},
labels AS (SELECT uei, min(upper(trim(campus_label))) AS campus FROM recipient_ueis
           GROUP BY uei HAVING count(DISTINCT upper(trim(campus_label))) = 1),
d AS (SELECT campus, CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
             count(*) AS awards, sum(amount) AS dollars
      FROM (SELECT *, CAST(TRY_STRPTIME(award_base_action_date, '%Y-%m-%d') AS DATE) AS day FROM newest)
      JOIN labels ON recipient_uei = uei WHERE day IS NOT NULL GROUP BY ALL),
s AS (SELECT * FROM ({SUBAWARDS_BY_CAMPUS_YEAR_SQL}) WHERE agency_code = '097')
SELECT campus, fiscal_year, coalesce(awards, 0) AS direct_awards,
       CAST(coalesce(dollars, 0) AS DECIMAL(28,2)) AS direct_dollars,
       coalesce(subaward_count, 0) AS subaward_count,
       CAST(coalesce(subaward_dollars, 0) AS DECIMAL(28,2)) AS subaward_dollars
FROM d FULL JOIN s USING (campus, fiscal_year)"""


DEFENCE_SHARE_SQL = f"""
WITH {CURRENT_AWARDS_SQL},
{TYPED_SUBAWARDS_SQL},
defence AS (
  SELECT campus, CAST(TRY_STRPTIME(award_base_action_date, '%Y-%m-%d') AS DATE) AS day, amount AS direct, NULL AS passed_on
  FROM newest JOIN walk ON recipient_uei = uei
  UNION ALL
  SELECT campus, action_date, NULL, subaward_amount FROM current JOIN walk ON subawardee_uei = uei
  WHERE agency_code = '097'),
recipients AS (SELECT upper(trim(recipient_label)) AS label, min(campus_slug) AS campus_slug FROM campus_registry
               GROUP BY ALL HAVING count(*) = 1),
dashboards AS (SELECT upper(trim(dashboard_label)) AS label, min(campus_slug) AS campus_slug FROM campus_registry
               GROUP BY ALL HAVING count(*) = 1),
sides AS (
  SELECT campus_slug, (year(day - INTERVAL 6 MONTH)) || '-' || right(CAST(year(day + INTERVAL 6 MONTH) AS VARCHAR), 2)
           AS fiscal_year, direct, passed_on, NULL AS total
  FROM defence JOIN recipients ON campus = label WHERE day IS NOT NULL
  UNION ALL
  SELECT campus_slug, fiscal_year, NULL, NULL, dollar_amount
  FROM ({CAMPUS_YEAR_TOTALS_SQL}) JOIN dashboards ON upper(trim(campus)) = label),
sums AS (SELECT campus_slug, fiscal_year, CAST(coalesce(sum(direct), 0) AS DECIMAL(28,2)) AS direct_dollars,
                CAST(coalesce(sum(passed_on), 0) AS DECIMAL(28,2)) AS subaward_dollars,
                CAST(sum(total) AS BIGINT) AS total_dollars
         FROM sides GROUP BY ALL)
SELECT *, CAST(direct_dollars + subaward_dollars AS DOUBLE) / nullif(total_dollars, 0) AS share FROM sums"""
