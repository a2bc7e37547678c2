"""Federal subaward jobs over a folder of tables.

Every function takes ``(spark, root)`` and returns a DataFrame over the
whole extract. Jobs that keep a table (the typed extract and its
quarantine, the current-version store) write it under the session's shared
folder and return what they stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import subawards as sub
from fundscope.session import work_dir
from fundscope.sources.tables import read_table
from fundscope.sources.versions import renew

CURRENT_COLUMNS = ["subaward_report_id", "last_modified", "subaward_amount", "subawardee_uei",
                   "action_date"]


def typed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The typed extract (lines that parse)."""
    return sub.type_subawards(read_table(spark, root, "subawards"))[0]


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every report, all typed columns."""
    return sub.current_reports(typed_lines(spark, root))


def crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recipient_ueis")


def read_subawards(spark: SparkSession, root: str) -> DataFrame:
    """Type the extract; store the typed lines and a quarantine with reasons."""
    checked = sub.check_lines(read_table(spark, root, "subawards")).persist(
        StorageLevel.DISK_ONLY)
    good, bad = sub.split_checked(checked)
    base = work_dir(spark, "subawards")
    # Both writes read the persisted checks: the extract is validated once.
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    good.write.mode("overwrite").parquet(f"{base}/typed")
    checked.unpersist()
    return spark.read.parquet(f"{base}/typed")


def latest_subaward_reports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The current version of each report over all extracts loaded into ``output``.

    A load replaces the stored version of a report by a later one and doesn't read earlier extracts; the order of loads
    doesn't matter, and a repeated one changes nothing.
    """
    lines = sub.report_states(typed_lines(spark, root).select(*CURRENT_COLUMNS))
    stored = renew(spark, output or work_dir(spark, "subaward_versions"), lines.schema,
                   lambda table: sub.join_report_states(table.unionByName(lines)))
    return stored.select(*CURRENT_COLUMNS, F.size("times").cast("bigint").alias("versions"))


def filter_awards(spark: SparkSession, root: str, campus_label: str | None = None,
                  agency: str = "097", fiscal_year: int | None = None) -> DataFrame:
    """Current subawards of one agency to one campus's identifiers, optionally one year.

    Without ``campus_label`` the registry's first campus (by slug) is used.
    """
    if campus_label is None:
        first = (read_table(spark, root, "campus_registry")
                 .orderBy("campus_slug").select("recipient_label").first())
        campus_label = first[0]
    return sub.filter_awards(current_lines(spark, root), crosswalk(spark, root), campus_label,
                             agency=agency, fiscal_year=fiscal_year)


def attribute_to_campus(spark: SparkSession, root: str) -> DataFrame:
    """Every typed subaward line labelled with its recipient's campus.

    Identifiers listed under several campuses are stored as a report.
    """
    (crosswalk_conflicts(spark, root).where("problem = 'uei_many_campuses'")
     .write.parquet(work_dir(spark, "crosswalk_conflicts")))
    return (sub.attribute_to_campus(typed_lines(spark, root), crosswalk(spark, root))
            .select("subaward_report_id", "last_modified", "subawardee_uei", "campus",
                    "ambiguous"))


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers under several campuses and campuses without identifiers."""
    return sub.crosswalk_conflicts(crosswalk(spark, root),
                                   read_table(spark, root, "campus_registry"))


def subawards_by_campus_year(spark: SparkSession, root: str) -> DataFrame:
    """Subaward dollars and counts per campus, agency and federal fiscal year."""
    attributed = sub.attribute_to_campus(current_lines(spark, root), crosswalk(spark, root))
    return sub.subawards_by_campus_year(attributed)


def fiscal_year_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose stated federal fiscal year disagrees with the action date."""
    return sub.fiscal_year_check(typed_lines(spark, root))


def prime_award_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per prime award: subawards, dollars and reported prime amounts."""
    return sub.prime_award_summary(current_lines(spark, root))


def late_subaward_reports(spark: SparkSession, root: str) -> DataFrame:
    """Lines reported or amended more than a year after their action date."""
    return sub.late_subaward_reports(typed_lines(spark, root))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job above with its statement.

TYPED_SUBAWARDS_SQL = r"""
typed AS (
  SELECT subaward_report_id, prime_award_unique_key,
         prime_award_awarding_agency_code AS agency_code,
         prime_award_awarding_agency_name AS agency_name,
         prime_award_awarding_sub_agency_name AS sub_agency_name,
         CASE WHEN trim(prime_awardee_uei) <> '' THEN prime_awardee_uei END AS prime_awardee_uei,
         TRY_CAST(trim(prime_award_amount) AS DECIMAL(18,2)) AS prime_award_amount,
         CASE WHEN trim(subawardee_uei) <> '' THEN subawardee_uei END AS subawardee_uei,
         subawardee_name,
         TRY_CAST(trim(subaward_amount) AS DECIMAL(18,2)) AS subaward_amount,
         CAST(TRY_STRPTIME(subaward_action_date, '%Y-%m-%d') AS DATE) AS action_date,
         TRY_CAST(trim(subaward_action_date_fiscal_year) AS INTEGER) AS stated_fiscal_year,
         subaward_place_of_performance_zip AS place_zip,
         TRY_STRPTIME(substr(subaward_fsrs_report_last_modified_date, 1, 19),
                      '%Y-%m-%d %H:%M:%S') AS last_modified
  FROM subawards
  WHERE regexp_full_match(subaward_action_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_STRPTIME(subaward_action_date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(subaward_fsrs_report_last_modified_date,
                          '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\+00)?')
    AND TRY_STRPTIME(substr(subaward_fsrs_report_last_modified_date, 1, 19),
                     '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND (prime_award_amount IS NULL
         OR TRY_CAST(trim(prime_award_amount) AS DECIMAL(18,2)) IS NOT NULL)
    AND (subaward_amount IS NULL
         OR TRY_CAST(trim(subaward_amount) AS DECIMAL(18,2)) IS NOT NULL)),
current AS (
  SELECT t.*, v.versions FROM (
    SELECT subaward_report_id, max(last_modified) AS lm,
           count(DISTINCT last_modified) AS versions
    FROM typed GROUP BY subaward_report_id) v
  JOIN (SELECT DISTINCT * FROM typed) t
    ON t.subaward_report_id = v.subaward_report_id AND t.last_modified = v.lm),
walk AS (
  SELECT uei, CASE WHEN count(DISTINCT upper(trim(campus_label))) = 1
                   THEN min(upper(trim(campus_label))) END AS campus,
         count(DISTINCT upper(trim(campus_label))) > 1 AS ambiguous,
         string_agg(DISTINCT upper(trim(campus_label)), ','
                    ORDER BY upper(trim(campus_label))) AS campuses
  FROM recipient_ueis GROUP BY uei)"""

TYPED_SUBAWARD_LINES_SQL = f"WITH {TYPED_SUBAWARDS_SQL} SELECT * FROM typed"

CURRENT_SUBAWARD_REPORTS_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL}
SELECT subaward_report_id, last_modified, subaward_amount, subawardee_uei, action_date, versions
FROM current"""

CURRENT_SUBAWARDS_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL}
SELECT subaward_report_id, last_modified, subaward_amount, subawardee_uei, action_date
FROM current"""

FEDERAL_FY_SQL = "(year(action_date) + CASE WHEN month(action_date) >= 10 THEN 1 ELSE 0 END)"

AGENCY_AWARDS_TO_CAMPUS_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL},
chosen AS (SELECT recipient_label FROM campus_registry ORDER BY campus_slug LIMIT 1)
SELECT subaward_report_id, subawardee_uei, agency_code, action_date,
       CAST({FEDERAL_FY_SQL} AS INTEGER) AS fiscal_year, subaward_amount
FROM current
WHERE agency_code = '097'
  AND subawardee_uei IN (SELECT uei FROM recipient_ueis, chosen
                         WHERE upper(trim(campus_label)) = upper(trim(chosen.recipient_label)))"""

SUBAWARD_CAMPUS_LABELS_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL}
SELECT t.subaward_report_id, t.last_modified, t.subawardee_uei, w.campus,
       coalesce(w.ambiguous, false) AS ambiguous
FROM typed t LEFT JOIN walk w ON t.subawardee_uei = w.uei"""

CROSSWALK_CONFLICTS_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL}
SELECT 'uei_many_campuses' AS problem, uei, campuses FROM walk WHERE ambiguous
UNION ALL
SELECT 'campus_without_uei', NULL, recipient_label FROM campus_registry
WHERE upper(trim(recipient_label)) NOT IN (SELECT upper(trim(campus_label)) FROM recipient_ueis)"""

SUBAWARDS_BY_CAMPUS_YEAR_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL}
SELECT w.campus, c.agency_code, CAST({FEDERAL_FY_SQL} AS INTEGER) AS fiscal_year,
       count(*) AS subaward_count,
       CAST(coalesce(sum(c.subaward_amount), 0) AS DECIMAL(28,2)) AS subaward_dollars,
       count(DISTINCT c.prime_award_unique_key) AS prime_awards
FROM current c JOIN walk w ON c.subawardee_uei = w.uei
WHERE w.campus IS NOT NULL
GROUP BY w.campus, c.agency_code, fiscal_year"""

FISCAL_YEAR_MISMATCHES_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL}
SELECT subaward_report_id, action_date, stated_fiscal_year,
       CAST({FEDERAL_FY_SQL} AS INTEGER) AS derived_fiscal_year
FROM typed
WHERE stated_fiscal_year IS NULL OR stated_fiscal_year <> {FEDERAL_FY_SQL}"""

PRIME_AWARD_SUMMARY_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL}
SELECT prime_award_unique_key, count(*) AS subaward_count,
       CAST(coalesce(sum(subaward_amount), 0) AS DECIMAL(28,2)) AS subaward_dollars,
       min(prime_award_amount) AS min_prime_amount, max(prime_award_amount) AS max_prime_amount,
       count(DISTINCT prime_award_amount) AS distinct_prime_amounts,
       count(DISTINCT subawardee_uei) AS recipients
FROM current GROUP BY prime_award_unique_key"""

LATE_SUBAWARD_LINES_SQL = f"""
WITH {TYPED_SUBAWARDS_SQL},
g AS (SELECT *, epoch_us(last_modified)
                - date_diff('day', DATE '1970-01-01', action_date)
                  * CAST(86400000000 AS BIGINT) AS gap
      FROM typed)
SELECT subaward_report_id, action_date, last_modified,
       CAST(floor(gap / 86400000000) AS INTEGER) AS days_late
FROM g WHERE gap > 365 * CAST(86400000000 AS BIGINT)"""
