"""Properties of the jobs: independence from partitioning, row counts, and where Python runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundscope.operators import awards, funding, grants, subawards
from fundscope.plans import awards as award_jobs
from fundscope.plans import crosssource, dashboard, exports
from fundscope.plans import grants as grant_jobs
from fundscope.plans import subawards as subaward_jobs
from fundscope.sources.tables import read_table

from helpers import spark_rows


@pytest.mark.parametrize("slices", [1, 7, 23])
def test_results_do_not_depend_on_partitioning(spark, data_dir, slices):
    root = f"{data_dir}/odd"
    records = read_table(spark, root, "campus_awards").repartition(slices)
    base = read_table(spark, root, "campus_awards")
    assert spark_rows(awards.campus_totals(awards.distinct_records(records))) == \
        spark_rows(awards.campus_totals(awards.distinct_records(base)))
    ex = grants.normalize_grant_exports(read_table(spark, root, "grant_exports")
                                        .repartition(slices, "record_key"))
    assert spark_rows(funding.funding_breakdown(funding.funding_by_funder(ex))) == \
        spark_rows(grant_jobs.funding_breakdown(spark, root))
    typed = subawards.type_subawards(read_table(spark, root, "subawards")
                                     .repartition(slices))[0]
    assert spark_rows(subawards.current_reports(typed)) == \
        spark_rows(subaward_jobs.current_lines(spark, root))


def test_totals_equal_sum_over_named_funders(spark, data_dir):
    root = f"{data_dir}/odd"
    ex = grant_jobs.export_grants(spark, root)
    total = ex.where(F.col("funder").isNotNull()).agg(F.sum("funding_amount")).first()[0] or 0
    by_funder = grant_jobs.funding_by_funder(spark, root).agg(F.sum("total_amount")).first()[0]
    assert by_funder == total


def test_joins_keep_row_counts(spark, data_dir):
    root = f"{data_dir}/odd"
    typed = subaward_jobs.typed_lines(spark, root)
    attributed = subawards.attribute_to_campus(typed, subaward_jobs.crosswalk(spark, root))
    assert attributed.count() == typed.count()
    assert exports.enrich_grants(spark, root).count() == \
        read_table(spark, root, "grant_exports").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("MapInArrow", "PythonMapInArrow", "ArrowEvalPython", "BatchEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [
    award_jobs.campus_totals, award_jobs.sponsor_totals, award_jobs.top_sponsors_per_campus,
    award_jobs.campus_funding_growth, award_jobs.late_award_records,
    award_jobs.approx_distinct_sponsors, award_jobs.award_amount_quantiles,
    grant_jobs.funding_breakdown, grant_jobs.funding_by_campus_funder,
    exports.normalize_grant_exports, exports.coerce_numeric, exports.profile_sources,
    exports.filter_grants, subaward_jobs.subawards_by_campus_year,
    subaward_jobs.prime_award_summary, subaward_jobs.attribute_to_campus,
    dashboard.read_crosstabs, dashboard.stack_dashboard_exports,
    crosssource.cross_source_campus_funding, crosssource.match_grants_to_subawards,
])
def test_no_python_outside_page_parsing(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_page_jobs_run_python_once_per_table(spark, data_dir):
    plan = _plan(grant_jobs.grant_table(spark, f"{data_dir}/sf0.001"))
    assert plan.count("MapInArrow") == 2


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    totals_plan = _plan(award_jobs.campus_totals(spark, root))
    read_schema = totals_plan[totals_plan.index("ReadSchema"):].split("\n")[0]
    assert "award_title" not in read_schema and "sponsor_name" not in read_schema
    assert "award_amount" in read_schema
    sections_plan = _plan(grant_jobs.extract_detail_sections(spark, root))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in sections_plan
