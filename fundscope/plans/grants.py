"""Grant jobs over a folder of tables: pages to grants, exports to grants, reports.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, reads whole tables and returns a DataFrame. Jobs whose
purpose includes storing a table write it under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import funding, grants, pages, quality, records
from fundscope.session import work_dir
from fundscope.sources import grant_store
from fundscope.sources.tables import read_table


# ---------------------------------------------------------------- shared inputs

def listing_cards(spark: SparkSession, root: str, keep_fetched_at: bool = False) -> DataFrame:
    return pages.extract_cards(read_table(spark, root, "listing_pages"), keep_fetched_at)


def detail_sections(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_detail_sections(read_table(spark, root, "detail_pages"))


def grant_table(spark: SparkSession, root: str, with_details: bool = True,
                columns: list[str] | None = None) -> DataFrame:
    """The typed grant table from stored listing pages and, optionally, detail pages.

    Reports name the ``columns`` they use, so that no others are shuffled.
    """
    cards = grants.distinct_cards(listing_cards(spark, root, keep_fetched_at=True), columns)
    details = grants.latest_details(detail_sections(spark, root), columns) if with_details else None
    return grants.build_grants(cards, details, columns)


def export_grants(spark: SparkSession, root: str) -> DataFrame:
    """Exported scraper records in the canonical grant columns."""
    return grants.normalize_grant_exports(read_table(spark, root, "grant_exports"))


# ---------------------------------------------------------------- pages

def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every grant card of every stored listing page, with its text and link."""
    return listing_cards(spark, root)


def extract_detail_sections(spark: SparkSession, root: str) -> DataFrame:
    """The five section texts of every successful detail fetch."""
    return detail_sections(spark, root)


def parse_cards(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every card."""
    return records.parse_cards(listing_cards(spark, root))


def split_cards_raw(spark: SparkSession, root: str) -> DataFrame:
    """Cards in the legacy positional layout, written as one CSV per campus and read back."""
    raw = records.split_cards_raw(listing_cards(spark, root))
    path = work_dir(spark, "legacy_cards")
    grant_store.write_csv_table(raw, path, partition_by="campus_slug")
    return grant_store.read_csv_table(spark, path, raw.schema, partition_by="campus_slug")


def parse_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Summary text, highlights and keywords of every successful detail fetch."""
    return records.parse_summaries(detail_sections(spark, root))


def parse_categories(spark: SparkSession, root: str) -> DataFrame:
    """The five research-category lists of every successful detail fetch."""
    return records.parse_categories(detail_sections(spark, root))


def parse_funding_details(spark: SparkSession, root: str) -> DataFrame:
    """Amount, dates and publication count of every successful detail fetch."""
    return records.parse_funding_details(detail_sections(spark, root))


def normalize_months(spark: SparkSession, root: str) -> DataFrame:
    """Month numbers of the dates on detail pages."""
    return records.normalize_months(detail_sections(spark, root))


def compact_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Map of only the funding attributes each detail fetch has."""
    return records.compact_attributes(parse_funding_details(spark, root))


def latest_detail_per_link(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful fetch of each detail link."""
    return grants.latest_detail_per_link(read_table(spark, root, "detail_pages"))


# ---------------------------------------------------------------- the grant table

def build_grants(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The full grant table, stored partitioned by campus and read back.

    ``output`` names the stored table; a run replaces only the campuses it
    contains there. Without it a fresh folder under the shared folder is used.
    """
    table = grant_table(spark, root)
    path = output or work_dir(spark, "grants")
    grant_store.write_by_campus(table, path)
    return grant_store.read_by_campus(spark, path, schema=table.schema)


def build_grant_listing(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The listing-only grant table (no detail pages), stored by campus and read back."""
    table = grant_table(spark, root, with_details=False).select(
        "campus", "href", "title", "funder", "investigator", "abstract", "funding_amount",
        "start_year", "end_year")
    path = output or work_dir(spark, "grant_listing")
    grant_store.write_by_campus(table, path)
    return grant_store.read_by_campus(spark, path, schema=table.schema)


def top_grants(spark: SparkSession, root: str, k: int | None = 10) -> DataFrame:
    """Each campus's ``k`` largest grants, or all of them in order."""
    return funding.top_grants(grant_table(
        spark, root, columns=["campus", "href", "title", "funder", "funding_amount"]), k)


def funding_by_start_year(spark: SparkSession, root: str) -> DataFrame:
    """Grant dollars per campus and start year."""
    return funding.funding_by_start_year(grant_table(
        spark, root, columns=["campus", "start_year", "funding_amount"]))


def campus_funder_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Campus-by-funder dollars with subtotals and a grand total."""
    return funding.campus_funder_matrix(grant_table(
        spark, root, columns=["campus", "funder", "funding_amount"]))


def research_field_funding(spark: SparkSession, root: str) -> DataFrame:
    """Grant dollars and counts per field of research."""
    return funding.research_field_funding(grant_table(
        spark, root, columns=["campus", "funding_amount", "fields_of_research"]))


def keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Keyword counts per funder."""
    return funding.keyword_frequency(grant_table(spark, root, columns=["funder", "top_keywords"]))


def approx_investigators_per_funder(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct investigators per funder, listing pages only."""
    return funding.approx_investigators_per_funder(grant_table(
        spark, root, with_details=False, columns=["funder", "investigator"]))


def grant_duration_by_funder(spark: SparkSession, root: str) -> DataFrame:
    """Grant lengths in years per funder, over the built grant table."""
    return funding.grant_duration_by_funder(grant_table(
        spark, root, columns=["funder", "start_year", "end_year", "funding_amount"]))


def repeated_grant_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by different grants."""
    return funding.repeated_grant_titles(grant_table(
        spark, root, with_details=False, columns=["campus", "href", "title"]))


def active_funding_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Active grants per campus and calendar year, their dollars spread over the years they run."""
    return funding.active_funding_by_year(grant_table(
        spark, root, columns=["campus", "start_year", "end_year", "funding_amount"]))


def unbroken_defence_funding(spark: SparkSession, root: str) -> DataFrame:
    """How long investigators live on grants without a break, follow-on grants included."""
    return funding.unbroken_funding(grant_table(
        spark, root, columns=["campus", "investigator", "funder", "start_year", "end_year", "funding_amount"]))


# ---------------------------------------------------------------- exports

def funding_by_funder(spark: SparkSession, root: str) -> DataFrame:
    """Total dollars per funder over all exported grants."""
    return funding.funding_by_funder(export_grants(spark, root))


def funding_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Funders ranked by total dollars with their chart labels."""
    return funding.funding_breakdown(funding_by_funder(spark, root))


def funding_by_campus_funder(spark: SparkSession, root: str) -> DataFrame:
    """Total dollars per campus and funder."""
    return funding.funding_by_funder(export_grants(spark, root), by=["campus"])


# ---------------------------------------------------------------- fetch quality

def page_fetch_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per campus: how complete the stored listing and detail fetches are."""
    # Stored first, so that the three counts over the cards parse each page once.
    path = work_dir(spark, "card_links")
    listing_cards(spark, root).select("page_id", "campus_slug", "href").write.parquet(path)
    return quality.page_fetch_quality(read_table(spark, root, "listing_pages"), spark.read.parquet(path),
                                      read_table(spark, root, "detail_pages"))


def grants_without_details(spark: SparkSession, root: str) -> DataFrame:
    """Listed links never fetched successfully, with their latest status."""
    return quality.grants_without_details(listing_cards(spark, root),
                                          read_table(spark, root, "detail_pages"))


def orphan_details(spark: SparkSession, root: str) -> DataFrame:
    """Detail fetches whose link is on no stored listing page."""
    return quality.orphan_details(listing_cards(spark, root),
                                  read_table(spark, root, "detail_pages"))


def detail_amount_changes(spark: SparkSession, root: str) -> DataFrame:
    """Links whose amount changed between successive successful fetches."""
    sections = detail_sections(spark, root)
    funding_rows = sections.select(
        "href", "fetched_at", "detail_id",
        records.funding_columns(records.text_lines(F.col("details_text")))["funding_amount"])
    return quality.detail_amount_changes(funding_rows)


def validate_grants(spark: SparkSession, root: str) -> DataFrame:
    """Built grants checked against the grant rules; valid rows and quarantine stored.

    Returns the quarantine: one row per grant breaking a rule, with the rule
    names.
    """
    checked = quality.grant_problems(grant_table(spark, root)).persist(StorageLevel.DISK_ONLY)
    valid = checked.where(F.col("problems").isNull()).drop("problems")
    bad = checked.where(F.col("problems").isNotNull())
    base = work_dir(spark, "validated_grants")
    # Both writes read the persisted checks, so pages are parsed once; a lost
    # executor's blocks are recomputed from the lineage.
    grant_store.write_by_campus(valid, f"{base}/grants")
    grant_store.write_by_campus(bad, f"{base}/quarantine")
    checked.unpersist()
    back = grant_store.read_by_campus(spark, f"{base}/quarantine", schema=bad.schema)
    return back.select("campus", "href", "problems")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job above with its statement. Dash characters are
# ASCII hyphen-minus and U+2010 to U+2015.

EXPORT_AMOUNTS_SQL = r"""
export_amounts AS (
  SELECT *,
         nullif(regexp_extract(source_file, '([^/]+)_grants_scraped\.json$', 1), '') AS campus,
         CASE WHEN start_year IN ('-', chr(8208), chr(8209), chr(8210), chr(8211), chr(8212),
                                  chr(8213))
              THEN NULL
              ELSE TRY_CAST(nullif(regexp_replace(funding_amount_usd, '[^0-9]', '', 'g'), '')
                            AS BIGINT) END AS funding_amount
  FROM grant_exports)"""

FUNDER_TOTALS_SQL = f"""
WITH {EXPORT_AMOUNTS_SQL}
SELECT funder, CAST(coalesce(sum(funding_amount), 0) AS BIGINT) AS total_amount,
       count(*) AS grant_count
FROM export_amounts WHERE funder IS NOT NULL GROUP BY funder"""

RANKED_FUNDERS_SQL = f"""
WITH t AS ({FUNDER_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, funder) AS INTEGER) AS rank,
       funder, total_amount, replace(funder, ' ', chr(10)) AS label
FROM t"""

CAMPUS_FUNDER_TOTALS_SQL = f"""
WITH {EXPORT_AMOUNTS_SQL}
SELECT campus, funder, CAST(coalesce(sum(funding_amount), 0) AS BIGINT) AS total_amount,
       count(*) AS grant_count
FROM export_amounts WHERE funder IS NOT NULL GROUP BY campus, funder"""

LATEST_SUCCESSFUL_FETCH_SQL = """
WITH ok AS (
  SELECT href, detail_id, fetched_at,
         count(*) OVER (PARTITION BY href) AS fetch_count,
         row_number() OVER (PARTITION BY href ORDER BY fetched_at DESC, detail_id DESC) AS pick
  FROM detail_pages WHERE http_status = 200 AND html IS NOT NULL)
SELECT href, detail_id, fetched_at, fetch_count FROM ok WHERE pick = 1"""
