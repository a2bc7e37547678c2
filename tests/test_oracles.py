"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fundscope.plans import awards, crosssource, dashboard, exports, grants, prime_awards, subawards
from fundscope.streaming import jobs as streams

from helpers import assert_same

CASES = {
    "funding_by_funder": (grants.funding_by_funder, grants.FUNDER_TOTALS_SQL),
    "funding_breakdown": (grants.funding_breakdown, grants.RANKED_FUNDERS_SQL),
    "funding_by_campus_funder": (grants.funding_by_campus_funder,
                                 grants.CAMPUS_FUNDER_TOTALS_SQL),
    "clean_integers": (exports.clean_integers, exports.EXPORT_DIGITS_SQL),
    "read_campus_files": (exports.read_campus_files, exports.REGISTERED_CAMPUS_FILES_SQL),
    "legacy_csv_roundtrip": (exports.legacy_csv_roundtrip, exports.LEGACY_EXPORT_ROWS_SQL),
    "unify_campus_names": (exports.unify_campus_names, exports.CAMPUS_NAME_MATCHES_SQL),
    "dedupe_campus_awards": (awards.dedupe_campus_awards, awards.DEDUPED_AWARDS_SQL),
    "campus_totals": (awards.campus_totals, awards.CAMPUS_YEAR_TOTALS_SQL),
    "sponsor_totals": (awards.sponsor_totals, awards.SPONSOR_CAMPUS_YEAR_TOTALS_SQL),
    "select_fiscal_years": (awards.select_fiscal_years, awards.AWARDS_IN_FISCAL_YEARS_SQL),
    "number_rows": (awards.number_award_rows, awards.AWARD_ROW_INDEX_SQL),
    "campus_funding_growth": (awards.campus_funding_growth, awards.CAMPUS_FUNDING_GROWTH_SQL),
    "sponsor_type_share": (awards.sponsor_type_share, awards.SPONSOR_TYPE_SHARE_SQL),
    "late_award_records": (awards.late_award_records, awards.LATE_AWARD_RECORDS_SQL),
    "top_sponsors_per_campus": (awards.top_sponsors_per_campus,
                                awards.TOP_SPONSORS_PER_CAMPUS_SQL),
    "sponsor_type_trend": (awards.sponsor_type_trend, awards.SPONSOR_TYPE_TREND_SQL),
    "stream_campus_totals": (streams.stream_campus_totals, awards.CAMPUS_YEAR_TOTALS_NO_RANK_SQL),
    "extract_campus_labels": (dashboard.extract_campus_labels, dashboard.CAMPUSES_OF_FILTER_LABELS_SQL),
    "read_crosstabs": (dashboard.read_crosstabs, dashboard.CROSSTAB_ROWS_SQL),
    "stack_dashboard_exports": (dashboard.stack_dashboard_exports,
                                dashboard.STACKED_EXPORT_ROWS_SQL),
    "collect_campus_totals": (dashboard.collect_campus_totals,
                              dashboard.LATEST_CAMPUS_TOTALS_SQL),
    "collect_sponsor_totals": (dashboard.collect_sponsor_totals,
                               dashboard.LATEST_SPONSOR_TOTALS_SQL),
    "read_subawards": (subawards.read_subawards, subawards.TYPED_SUBAWARD_LINES_SQL),
    "latest_subaward_reports": (subawards.latest_subaward_reports,
                                subawards.CURRENT_SUBAWARD_REPORTS_SQL),
    "stream_subaward_upsert": (streams.stream_subaward_upsert, subawards.CURRENT_SUBAWARDS_SQL),
    "filter_awards": (subawards.filter_awards, subawards.AGENCY_AWARDS_TO_CAMPUS_SQL),
    "attribute_to_campus": (subawards.attribute_to_campus, subawards.SUBAWARD_CAMPUS_LABELS_SQL),
    "crosswalk_conflicts": (subawards.crosswalk_conflicts, subawards.CROSSWALK_CONFLICTS_SQL),
    "subawards_by_campus_year": (subawards.subawards_by_campus_year,
                                 subawards.SUBAWARDS_BY_CAMPUS_YEAR_SQL),
    "fiscal_year_check": (subawards.fiscal_year_check, subawards.FISCAL_YEAR_MISMATCHES_SQL),
    "prime_award_summary": (subawards.prime_award_summary, subawards.PRIME_AWARD_SUMMARY_SQL),
    "late_subaward_reports": (subawards.late_subaward_reports,
                              subawards.LATE_SUBAWARD_LINES_SQL),
    "filter_grants": (exports.filter_grants, exports.CHOSEN_CAMPUS_GRANTS_SQL),
    "latest_detail_per_link": (grants.latest_detail_per_link, grants.LATEST_SUCCESSFUL_FETCH_SQL),
    "coerce_numeric": (exports.coerce_numeric, exports.NUMERIC_TYPE_PER_COLUMN_SQL),
    "profile_sources": (exports.profile_sources, exports.SOURCE_COLUMN_PROFILES_SQL),
    "merge_grant_exports": (exports.merge_grant_exports, exports.CURRENT_EXPORT_RECORDS_SQL),
    "reconcile_dashboard_totals": (dashboard.reconcile_dashboard_totals,
                                   dashboard.EXPORT_VS_RECORD_TOTALS_SQL),
    "cross_source_campus_funding": (crosssource.cross_source_campus_funding,
                                    crosssource.CAMPUS_FUNDING_BY_SOURCE_SQL),
    "match_grants_to_subawards": (crosssource.match_grants_to_subawards,
                                  crosssource.GRANTS_AND_SUBAWARDS_BY_AMOUNT_SQL),
    "match_grants_to_prime_awards": (prime_awards.match_grants_to_prime_awards,
                                     prime_awards.GRANTS_AND_AWARDS_BY_TITLE_SQL),
    "defence_money_by_campus": (prime_awards.defence_money_by_campus, prime_awards.DEFENCE_MONEY_SQL),
    "defence_share_of_funding": (prime_awards.defence_share_of_funding, prime_awards.DEFENCE_SHARE_SQL),
    "grant_history": (exports.grant_history, exports.GRANT_VERSIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), sql, folder)
