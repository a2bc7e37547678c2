"""Streams fed in several batches with a restart in between equal the batch jobs."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from fundscope.plans import awards, grants, subawards
from fundscope.streaming import jobs
from fundscope.sources.tables import read_table

from helpers import spark_rows


def _pieces(df, key: str, n: int, out_dir: str, prefix: str) -> list[str]:
    """Write ``df`` as ``n`` single-file pieces (by a hash of ``key``) into a staging folder."""
    staged = []
    for i in range(n):
        tmp = tempfile.mkdtemp(prefix="fs-piece-")
        (df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i).coalesce(1)
         .write.mode("overwrite").parquet(f"{tmp}/p"))
        src = glob.glob(f"{tmp}/p/*.parquet")[0]
        target = os.path.join(out_dir, f"{prefix}-{i:03d}.parquet")
        staged.append((src, target))
    return staged


def _feed(staged, upto):
    for src, target in staged[:upto]:
        if not os.path.exists(target):
            shutil.copy(src, target)


def test_campus_totals_stream_with_restart(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    records = read_table(spark, root, "campus_awards")
    src = tempfile.mkdtemp(prefix="fs-awards-src-")
    # Pieces in reverse order of award id, repeats split across pieces.
    staged = _pieces(records, "recorded_at", 4, src, "awards")
    base = tempfile.mkdtemp(prefix="fs-awards-run-")
    for upto in (2, 4):
        _feed(staged, upto)
        jobs.run_campus_totals(spark, jobs.table_stream(spark, src, files_per_batch=1,
                                                        schema=records.schema),
                               f"{base}/totals", f"{base}/cp")
    got = jobs.read_campus_totals(spark, f"{base}/totals")
    want = awards.campus_totals(spark, root).drop("rank_in_year")
    assert spark_rows(got) == spark_rows(want)
    # The second run left a table with one row per key; earlier batches aren't read any more.
    assert spark.read.parquet(f"{base}/totals/table/version=2").count() == want.count()
    for batch in (0, 1):
        os.rename(f"{base}/totals/rows/batch={batch}", f"{base}/old-{batch}")
    assert spark_rows(jobs.read_campus_totals(spark, f"{base}/totals")) == spark_rows(want)


def test_subaward_upsert_stream_with_restart(spark, data_dir):
    root = f"{data_dir}/odd"
    lines = read_table(spark, root, "subawards")
    src = tempfile.mkdtemp(prefix="fs-sub-src-")
    staged = _pieces(lines, "subaward_fsrs_report_last_modified_date", 3, src, "lines")
    base = tempfile.mkdtemp(prefix="fs-sub-run-")
    for upto in (1, 3):
        _feed(staged, upto)
        jobs.run_subaward_upsert(spark, jobs.table_stream(spark, src, files_per_batch=1,
                                                          schema=lines.schema),
                                 base, f"{base}/cp")
    got = jobs.read_current_subawards(spark, base)
    want = subawards.latest_subaward_reports(spark, root).drop("versions")
    assert spark_rows(got) == spark_rows(want)


def test_grant_stream_with_details_before_cards(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    listing = read_table(spark, root, "listing_pages")
    details = read_table(spark, root, "detail_pages")
    lsrc = tempfile.mkdtemp(prefix="fs-list-src-")
    dsrc = tempfile.mkdtemp(prefix="fs-det-src-")
    lstaged = _pieces(listing, "page_id", 3, lsrc, "pages")
    dstaged = _pieces(details, "detail_id", 3, dsrc, "fetches")
    base = tempfile.mkdtemp(prefix="fs-grants-run-")
    # First run: all details but only one listing piece; then the rest after a restart.
    for lupto, dupto in ((1, 3), (3, 3)):
        _feed(lstaged, lupto)
        _feed(dstaged, dupto)
        jobs.run_build_grants(
            spark,
            jobs.table_stream(spark, lsrc, files_per_batch=1, schema=listing.schema),
            jobs.table_stream(spark, dsrc, files_per_batch=2, schema=details.schema),
            base, f"{base}/cp")
    got = jobs.read_streamed_grants(spark, base, jobs.GRANT_STREAM_COLUMNS)
    want = grants.grant_table(spark, root).select(*jobs.GRANT_STREAM_COLUMNS)
    assert spark_rows(got) == spark_rows(want)


def test_table_stream_reads_single_file_and_directory_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    folder = tempfile.mkdtemp(prefix="fs-tables-")
    # The same table stored as a directory of part files, as Spark writes tables.
    read_table(spark, root, "campus_awards").repartition(3).write.parquet(
        f"{folder}/campus_awards.parquet")
    base = tempfile.mkdtemp(prefix="fs-dir-run-")
    jobs.run_campus_totals(spark, jobs.table_stream(spark, folder, "campus_awards", 1),
                           f"{base}/totals", f"{base}/cp")
    got = jobs.read_campus_totals(spark, f"{base}/totals")
    want = awards.campus_totals(spark, root).drop("rank_in_year")
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(jobs.stream_campus_totals(spark, root)) == spark_rows(want)
