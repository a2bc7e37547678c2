"""Time-based jobs give the same instants whatever the session time zone."""

from __future__ import annotations

import pytest

from fundscope.plans import awards, exports, grants, subawards

from helpers import spark_rows

JOBS = [awards.late_award_records, subawards.late_subaward_reports, subawards.read_subawards,
        subawards.fiscal_year_check, grants.latest_detail_per_link,
        grants.extract_detail_sections, exports.read_campus_files]


@pytest.mark.parametrize("job", JOBS)
def test_same_result_in_other_session_time_zone(spark, data_dir, job):
    root = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    want = spark_rows(job(spark, root))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = spark_rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
