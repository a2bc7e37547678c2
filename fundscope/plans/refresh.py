"""Refresh every report from stored intermediate tables.

Each report job can rebuild its inputs from the raw tables, which is right
when it runs alone. A scheduled refresh instead builds the two expensive
intermediates once, stores them, and reads them back for every report:

* the grant table (HTML parsing of all pages, card and detail reduction, the
  listing-to-detail join), stored partitioned by campus;
* the award records with repeats collapsed (one shuffle on the award id).

Each report then reads only the columns it needs from those Parquet tables
and is written under ``output/<report>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import awards, funding, quality
from fundscope.plans.awards import award_records
from fundscope.plans.grants import grant_table
from fundscope.sources import grant_store


def _write(df: DataFrame, path: str) -> None:
    # A refresh writes into a new output folder; an existing report is an error.
    df.write.mode("errorifexists").parquet(path)


def refresh_reports(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Build the grant table and the distinct award records once, then every report.

    ``output`` should be a new folder per refresh (for example dated); the
    job does not replace reports that already exist there. Returns one row
    per written table: its name, row count and path.
    """
    out = output.rstrip("/")
    table = grant_table(spark, root)
    grant_store.write_by_campus(table, f"{out}/grants")
    grants = grant_store.read_by_campus(spark, f"{out}/grants", schema=table.schema)
    _write(award_records(spark, root), f"{out}/award_records")
    records = spark.read.parquet(f"{out}/award_records")

    reports = {
        "top_grants": funding.top_grants(grants, 10),
        "funding_by_start_year": funding.funding_by_start_year(grants),
        "campus_funder_matrix": funding.campus_funder_matrix(grants),
        "research_field_funding": funding.research_field_funding(grants),
        "keyword_frequency": funding.keyword_frequency(grants),
        "grant_duration_by_funder": funding.grant_duration_by_funder(grants),
        "grant_problems": quality.grant_problems(grants)
        .where(F.col("problems").isNotNull()).select("campus", "href", "problems"),
        "campus_totals": awards.campus_totals(records),
        "sponsor_totals": awards.sponsor_totals(records),
        "sponsor_type_share": awards.sponsor_type_share(records),
        "sponsor_type_trend": awards.sponsor_type_trend(records),
        "late_award_records": awards.late_award_records(records),
        "top_sponsors_per_campus": awards.top_sponsors_per_campus(records),
        "campus_funding_growth": awards.campus_funding_growth(
            awards.campus_totals(records, rank=False)),
    }
    for name, df in reports.items():
        _write(df, f"{out}/{name}")
    written = ["grants", "award_records", *reports]
    counts = [spark.read.parquet(f"{out}/{name}").select(
        F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"),
        F.lit(f"{out}/{name}").alias("path")) for name in written]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary
