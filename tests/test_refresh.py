"""The refresh job writes every report from stored intermediates, equal to the single jobs."""

from __future__ import annotations

import tempfile

from fundscope.plans import awards as award_jobs
from fundscope.plans import grants as grant_jobs
from fundscope.plans.refresh import refresh_reports

from helpers import spark_rows


def test_refresh_matches_single_jobs(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="fs-refresh-")
    summary = {r.report: r.rows for r in refresh_reports(spark, root, out).collect()}
    assert summary["grants"] == grant_jobs.grant_table(spark, root).count()
    checks = {
        "top_grants": grant_jobs.top_grants(spark, root),
        "campus_funder_matrix": grant_jobs.campus_funder_matrix(spark, root),
        "keyword_frequency": grant_jobs.keyword_frequency(spark, root),
        "campus_totals": award_jobs.campus_totals(spark, root),
        "sponsor_totals": award_jobs.sponsor_totals(spark, root),
        "campus_funding_growth": award_jobs.campus_funding_growth(spark, root),
        "top_sponsors_per_campus": award_jobs.top_sponsors_per_campus(spark, root),
    }
    for name, want in checks.items():
        got = spark.read.parquet(f"{out}/{name}").select(*want.columns)
        assert spark_rows(got) == spark_rows(want), name
