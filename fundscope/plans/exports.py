"""Jobs over exported scraper records and across sources.

Every function takes ``(spark, root)`` and returns a DataFrame over whole
tables. Round-trip jobs write under the session's shared folder, read the
files back and return what was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundscope.functions.text import digits_long
from fundscope.operators import downloads, exports, grant_files, grants, pages, profiling, research_fields, topics
from fundscope.operators.ordering import number_rows
from fundscope.plans.grants import EXPORT_AMOUNTS_SQL, export_grants, grant_table
from fundscope.session import work_dir
from fundscope.sources import grant_store, versions
from fundscope.sources.tables import read_table


def clean_integers(spark: SparkSession, root: str) -> DataFrame:
    """Amounts and years of the exports read by joining all their digits."""
    ex = read_table(spark, root, "grant_exports")
    return ex.select("source_file", "record_key", "funding_amount_usd",
                     digits_long("funding_amount_usd").alias("amount_digits"),
                     digits_long("start_year").alias("start_digits"),
                     digits_long("end_year").alias("end_digits"))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of the exports: the numeric type all its values fit."""
    return profiling.coerce_numeric_plan(read_table(spark, root, "grant_exports"))


def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Column profiles of the grant exports and the subaward extract side by side."""
    return profiling.profile_sources({
        "grant_exports": read_table(spark, root, "grant_exports"),
        "subawards": read_table(spark, root, "subawards")})


def unify_campus_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw campus name of pages, awards and the crosswalk mapped to a registry slug."""
    return profiling.unify_campus_names(read_table(spark, root, "campus_registry"), {
        "listing_pages.campus_slug": read_table(spark, root, "listing_pages")
        .select("campus_slug"),
        "campus_awards.campus_label": read_table(spark, root, "campus_awards")
        .select("campus_label"),
        "recipient_ueis.campus_label": read_table(spark, root, "recipient_ueis")
        .select("campus_label")})


def read_campus_files(spark: SparkSession, root: str,
                      campuses: list[str] | None = None) -> DataFrame:
    """Exports of chosen campuses (all registered by default), stored by campus.

    The table is written partitioned by campus, then read back with the
    campus choice as a partition filter, so only the chosen folders are
    opened. Rows of unregistered campus files are written to a report folder.
    """
    tagged = exports.tag_campus_files(read_table(spark, root, "grant_exports")).select(
        "campus", "run_date", "source_file", "record_key", "title")
    known, unknown = exports.select_campus_files(
        tagged, read_table(spark, root, "campus_registry"))
    base = work_dir(spark, "campus_files")
    unknown.write.mode("overwrite").parquet(f"{base}/unregistered")
    grant_store.write_by_campus(known, f"{base}/by_campus")
    return grant_store.read_by_campus(spark, f"{base}/by_campus", schema=known.schema,
                                      campuses=campuses)


def normalize_grant_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exported records, legacy and current, in the canonical typed columns."""
    return export_grants(spark, root)


def filter_grants(spark: SparkSession, root: str, campuses: list[str] | None = None,
                  exclude_funders: list[str] | None = None) -> DataFrame:
    """Exported grants of chosen campuses (default: the registry's) without chosen funders."""
    chosen = campuses if campuses is not None else \
        read_table(spark, root, "campus_registry").select("campus_slug")
    return (grants.filter_grants(export_grants(spark, root), chosen, exclude_funders)
            .select("campus", "source_file", "record_key", "title", "funder",
                    "funding_amount"))


def enrich_grants(spark: SparkSession, root: str) -> DataFrame:
    """Exported grants with the latest detail page's fields, matched by link."""
    sections = pages.extract_detail_sections(read_table(spark, root, "detail_pages"))
    details = grants.latest_details(sections)
    return (grants.enrich_grants(export_grants(spark, root), details)
            .select("source_file", "record_key", "href", "funding_amount", "start_year",
                    "end_year", "tldr", "matched"))


def combine_grant_sources(spark: SparkSession, root: str) -> DataFrame:
    """Built grants and exported grants stacked by column name."""
    return (exports.combine_grant_sources(grant_table(spark, root), export_grants(spark, root))
            .select("source", "campus", "href", "title", "funder", "funding_amount",
                    "start_year", "end_year", "record_key"))


def merge_grant_exports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One current record per grant link over all runs, stored by campus.

    ``output`` keeps the table merged from all runs loaded so far. A load joins its own runs to that table and
    doesn't read earlier ones; the order of loads doesn't matter, and a repeated one changes nothing.
    """
    states = exports.export_states(export_grants(spark, root))
    return exports.current_exports(versions.renew(
        spark, output or work_dir(spark, "merged_exports"), states.schema,
        lambda stored: exports.join_states(stored.unionByName(states)), partition_by=["campus"]))


def grant_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every version of each grant over the runs loaded into ``output`` and those of ``root``.

    Only the grants that the runs of ``root`` hold are worked out again; all others keep their stored versions.
    """
    sightings = exports.export_sightings(export_grants(spark, root))
    return exports.version_spans(versions.renew(
        spark, output or work_dir(spark, "grant_history"), exports.grant_versions(sightings).schema,
        lambda stored: exports.add_sightings(stored, sightings), partition_by=["campus"]))


def import_grant_files(spark: SparkSession, root: str) -> DataFrame:
    """Grants of all scraper files, stored by campus; unreadable files are stored with a reason."""
    path = work_dir(spark, "imported_grants")
    grant_files.read_entries(read_table(spark, root, "grant_files")).write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    entries.where("reason IS NOT NULL").select("file_id", "path", "reason").write.parquet(f"{path}/quarantine")
    imported = grant_files.typed_entries(entries)
    grant_store.write_by_campus(imported, f"{path}/grants")
    return grant_store.read_by_campus(spark, f"{path}/grants", schema=imported.schema)


def grant_topics(spark: SparkSession, root: str, k: int = topics.TOPICS) -> DataFrame:
    """A research topic for each grant of the scraper files, by its abstract's wording.

    The files are read once; different abstracts and their words are stored, since clustering
    reads them several times.
    """
    imported = import_grant_files(spark, root).select(
        "file_id", "record_key", "campus", "title", "abstract", topics.wording_key(F.col("abstract")).alias("key"))
    path = work_dir(spark, "grant_topics")
    (imported.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("abstract").alias("abstract"))
     .select("key", topics.distinct_words(F.col("abstract")).alias("words")).write.parquet(f"{path}/abstracts"))
    abstracts = spark.read.parquet(f"{path}/abstracts")
    if abstracts.isEmpty():
        clustered = abstracts.withColumn("topic", F.lit(0))
    else:
        topics.cluster_abstracts(abstracts, k).write.parquet(f"{path}/topics")
        clustered = spark.read.parquet(f"{path}/topics")
    return topics.with_topics(imported.drop("abstract"), clustered).select(
        "file_id", "record_key", "campus", "title", "topic", "topic_words")


def suggest_research_fields(spark: SparkSession, root: str) -> DataFrame:
    """A field of research for each grant of the scraper files, as other grants with similar abstracts have it.

    How often the suggestions agree with known fields is stored beside them.
    """
    path = work_dir(spark, "research_fields")
    research_fields.abstract_features(import_grant_files(spark, root)).write.parquet(f"{path}/features")
    research_fields.suggest_fields(spark.read.parquet(f"{path}/features")).write.parquet(f"{path}/suggested")
    suggested = spark.read.parquet(f"{path}/suggested")
    research_fields.agreement(suggested).write.parquet(f"{path}/agreement")
    return suggested


def collect_dashboard_downloads(spark: SparkSession, root: str) -> DataFrame:
    """The sponsor table of all downloaded workbooks.

    Also written as CSV, like the campus totals; unreadable workbooks are stored with a reason.
    """
    path, table = work_dir(spark, "dashboard_downloads"), read_table(spark, root, "dashboard_downloads")
    downloads.read_sheets(table).write.parquet(f"{path}/sheets")
    sheets = spark.read.parquet(f"{path}/sheets")
    (sheets.where("reason IS NOT NULL").select("download_id", "reason")
     .join(table.select("download_id", "file_name"), "download_id").write.parquet(f"{path}/quarantine"))
    sponsors = downloads.sponsor_table(sheets, table)
    grant_store.write_csv_table(sponsors, f"{path}/sponsors")
    grant_store.write_csv_table(downloads.campus_table(sheets, table), f"{path}/campuses")
    return sponsors


GRANT_JSON_COLUMNS = ["campus", "index", "source_file", "record_key", "title", "funding_amount",
                      "key_highlights"]


def grants_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Canonical grants written per campus as JSON Lines and index-keyed objects, read back.

    Returns the rows read back from the keyed layout, after comparing both
    layouts with what was written.
    """
    canonical = number_rows(export_grants(spark, root), ["source_file", "record_key"],
                            partition_by=["campus"])
    base = work_dir(spark, "grants_json")
    grant_store.write_json_lines(canonical, f"{base}/lines")
    grant_store.write_keyed_json(canonical, f"{base}/keyed")
    keyed_schema = StructType([canonical.schema[c] for c in canonical.columns])
    back = grant_store.read_keyed_json(spark, f"{base}/keyed", keyed_schema)
    lines = grant_store.read_json_lines(spark, f"{base}/lines", keyed_schema)
    for copy in (lines, back):
        grant_store.require_same_rows(canonical, copy, canonical.columns)
    return back.select(*GRANT_JSON_COLUMNS)


LEGACY_COLUMNS = ["index", "source_file", "record_key", "title", "funder", "abstract",
                  "funding_amount_usd"]


def legacy_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Exports written as CSV per campus with a header and index column, and read back."""
    ex = read_table(spark, root, "grant_exports")
    numbered = number_rows(ex, ["source_file", "record_key"])
    with_campus = numbered.withColumn("campus", grants.campus_of_file(F.col("source_file")))
    path = work_dir(spark, "legacy_csv")
    grant_store.write_csv_table(with_campus, path, partition_by="campus")
    back = grant_store.read_csv_table(spark, path, with_campus.schema, partition_by="campus")
    grant_store.require_same_rows(with_campus, back, LEGACY_COLUMNS, null_is_empty=True)
    return back.select(*LEGACY_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job above with its statement.

EXPORT_DIGITS_SQL = """
SELECT source_file, record_key, funding_amount_usd,
       TRY_CAST(nullif(regexp_replace(funding_amount_usd, '[^0-9]', '', 'g'), '') AS BIGINT)
         AS amount_digits,
       TRY_CAST(nullif(regexp_replace(start_year, '[^0-9]', '', 'g'), '') AS BIGINT)
         AS start_digits,
       TRY_CAST(nullif(regexp_replace(end_year, '[^0-9]', '', 'g'), '') AS BIGINT) AS end_digits
FROM grant_exports"""

REGISTERED_CAMPUS_FILES_SQL = r"""
SELECT regexp_extract(source_file, '([^/]+)_grants_scraped\.json$', 1) AS campus,
       TRY_CAST(regexp_extract(source_file, 'exports/([^/]+)/', 1) AS DATE) AS run_date,
       source_file, record_key, title
FROM grant_exports
WHERE regexp_extract(source_file, '([^/]+)_grants_scraped\.json$', 1)
      IN (SELECT campus_slug FROM campus_registry)"""

LEGACY_EXPORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY source_file, record_key, title NULLS FIRST,
                                   funder NULLS FIRST, investigator NULLS FIRST,
                                   abstract NULLS FIRST, href NULLS FIRST,
                                   funding_amount_usd NULLS FIRST) - 1 AS index,
       source_file, record_key, title, funder, abstract, funding_amount_usd
FROM grant_exports"""

CAMPUS_NAME_MATCHES_SQL = """
WITH keys AS (
  SELECT lower(trim(n)) AS k, min(campus_slug) AS campus_slug FROM (
    SELECT campus_slug, campus_slug AS n FROM campus_registry
    UNION ALL SELECT campus_slug, dashboard_label FROM campus_registry
    UNION ALL SELECT campus_slug, recipient_label FROM campus_registry) WHERE n IS NOT NULL
  GROUP BY lower(trim(n))),
names AS (
  SELECT 'listing_pages.campus_slug' AS source, campus_slug AS raw_name, count(*) AS rows
  FROM listing_pages GROUP BY campus_slug
  UNION ALL
  SELECT 'campus_awards.campus_label', campus_label, count(*) FROM campus_awards
  GROUP BY campus_label
  UNION ALL
  SELECT 'recipient_ueis.campus_label', campus_label, count(*) FROM recipient_ueis
  GROUP BY campus_label)
SELECT source, raw_name, keys.campus_slug, rows
FROM names LEFT JOIN keys ON lower(trim(raw_name)) = keys.k"""


CHOSEN_CAMPUS_GRANTS_SQL = f"""
WITH {EXPORT_AMOUNTS_SQL}
SELECT campus, source_file, record_key, title, funder, funding_amount
FROM export_amounts WHERE campus IN (SELECT campus_slug FROM campus_registry)"""

CURRENT_EXPORT_RECORDS_SQL = rf"""
WITH {EXPORT_AMOUNTS_SQL},
t AS (SELECT *, TRY_CAST(regexp_extract(source_file, 'exports/([^/]+)/', 1) AS DATE) AS run_date,
             nullif(regexp_extract(source_file, 'exports/[^/]+/([^/]+)/', 1), '') AS run,
             TRY_CAST(record_key AS BIGINT) AS k
      FROM export_amounts),
linked AS (
  SELECT campus, href, run_date, title, funder, funding_amount,
         count(DISTINCT run_date) OVER (PARTITION BY campus, href) AS run_count,
         row_number() OVER (PARTITION BY campus, href
                            ORDER BY run_date DESC NULLS LAST, run DESC NULLS LAST,
                                     k DESC NULLS LAST, title DESC NULLS LAST,
                                     funder DESC NULLS LAST,
                                     funding_amount DESC NULLS LAST) AS pick
  FROM t WHERE href IS NOT NULL)
SELECT campus, href, run_date, title, funder, funding_amount, run_count FROM linked WHERE pick = 1
UNION ALL
SELECT campus, href, run_date, title, funder, funding_amount, 1
FROM (SELECT DISTINCT * FROM t WHERE href IS NULL)"""


GRANT_VERSIONS_SQL = rf"""
WITH {EXPORT_AMOUNTS_SQL},
t AS (SELECT campus, href, title, funder, funding_amount,
             TRY_CAST(regexp_extract(CASE WHEN ascii(start_year) IN (45, 8208, 8209, 8210, 8211, 8212, 8213)
                                          THEN funding_amount_usd ELSE start_year END, '^([0-9]+)(\.0+)?$', 1)
                      AS INTEGER) AS start_year,
             TRY_CAST(regexp_extract(end_year, '^([0-9]+)(\.0+)?$', 1) AS INTEGER) AS end_year,
             TRY_CAST(regexp_extract(source_file, 'exports/([^/]+)/', 1) AS DATE) AS run_date,
             regexp_extract(source_file, 'exports/[^/]+/([^/]+)/', 1) AS run,
             TRY_CAST(record_key AS BIGINT) AS k
      FROM export_amounts WHERE href IS NOT NULL),
seen AS (SELECT *, row(title, funder, funding_amount, start_year, end_year) AS v FROM t
         QUALIFY row_number() OVER (PARTITION BY campus, href, run_date
                                    ORDER BY run DESC, k DESC NULLS LAST, title DESC NULLS LAST,
                                             funder DESC NULLS LAST, funding_amount DESC NULLS LAST,
                                             start_year DESC NULLS LAST, end_year DESC NULLS LAST) = 1),
marked AS (SELECT *, lag(v) OVER w IS DISTINCT FROM v AS changed FROM seen
           WINDOW w AS (PARTITION BY campus, href ORDER BY run_date)),
numbered AS (SELECT *, CAST(sum(changed::INT) OVER (PARTITION BY campus, href ORDER BY run_date) AS INTEGER)
                         AS version FROM marked)
SELECT campus, href, version, valid_from,
       lead(valid_from) OVER (PARTITION BY campus, href ORDER BY version) AS valid_to, runs,
       title, funder, funding_amount, start_year, end_year
FROM (SELECT campus, href, version, min(run_date) AS valid_from, count(*) AS runs,
             title, funder, funding_amount, start_year, end_year
      FROM numbered GROUP BY ALL)"""


# Text columns of the grant exports, in table order.
EXPORT_TEXT_COLUMNS = ["source_file", "record_key", "title", "funder", "investigator",
                       "abstract", "href", "funding_amount_usd", "start_year", "end_year",
                       "section_details", "tldr"]

NUMERIC_TYPE_PER_COLUMN_SQL = "\nUNION ALL\n".join(
    rf"""SELECT '{c}' AS column_name, count({c}) AS non_null,
       CASE WHEN count({c}) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(trim({c}), '[+-]?[0-9]+')
                          AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(trim({c}),
                                            '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
              THEN 'double'
            ELSE 'string' END AS chosen_type
FROM grant_exports""" for c in EXPORT_TEXT_COLUMNS)

# Columns of the two profiled sources with their Spark type names, in table order.
PROFILED_COLUMNS = {
    "grant_exports": [(c, "string") for c in EXPORT_TEXT_COLUMNS]
    + [(c, "array<string>") for c in ["key_highlights", "top_keywords", "research_categories",
                                      "units_of_assessment", "sdg_goals"]],
    "subawards": [(c, "string") for c in [
        "subaward_report_id", "prime_award_unique_key", "prime_award_awarding_agency_code",
        "prime_award_awarding_agency_name", "prime_award_awarding_sub_agency_name",
        "prime_awardee_uei", "prime_award_amount", "subawardee_uei", "subaward_amount",
        "subaward_action_date", "subaward_action_date_fiscal_year", "subaward_description",
        "subaward_place_of_performance_zip", "subaward_fsrs_report_last_modified_date",
        "subawardee_name"]],
}


def _profile_sql() -> str:
    parts = []
    for source, cols in PROFILED_COLUMNS.items():
        other = {c for s, cs in PROFILED_COLUMNS.items() if s != source for c, _ in cs}
        for pos, (c, t) in enumerate(cols):
            parts.append(f"""SELECT '{source}' AS source, '{c}' AS column_name,
       CAST({pos} AS INTEGER) AS position, '{t}' AS data_type, count({c}) AS non_null,
       count(DISTINCT {c}) AS distinct_values, {str(c in other).lower()} AS in_other
FROM {source}""")
    return "\nUNION ALL\n".join(parts)


SOURCE_COLUMN_PROFILES_SQL = _profile_sql()
