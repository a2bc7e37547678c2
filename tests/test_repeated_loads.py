"""Loading runs one at a time into a stored table gives what loading them together gives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundscope.operators import exports as exporting
from fundscope.operators.grants import run_date_of
from fundscope.plans import exports, subawards
from fundscope.sources import versions

from helpers import spark_rows


@pytest.mark.parametrize("job", [exports.merge_grant_exports, exports.grant_history])
def test_export_runs_loaded_in_any_order(spark, data_dir, tmp_path, job):
    root = f"{data_dir}/sf0.001"
    table = spark.read.parquet(f"{root}/grant_exports.parquet").withColumn("d", run_date_of(F.col("source_file")))
    dates = sorted(r.d for r in table.select("d").distinct().collect())
    later = table.where(F.col("d") > dates[0])
    assert later.count() > 0
    for name, part in {"later": later, "first": table.where(F.col("d") == dates[0])}.items():
        part.drop("d").write.parquet(f"{tmp_path}/{name}/grant_exports.parquet")
    together = spark_rows(job(spark, root))
    for name in ["later", "first", "later"]:   # the last load is a repeat
        loaded = job(spark, f"{tmp_path}/{name}", output=f"{tmp_path}/stored")
    assert spark_rows(loaded) == together


def test_subaward_extracts_loaded_in_any_order(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    table = spark.read.parquet(f"{root}/subawards.parquet")
    late = F.col("subaward_fsrs_report_last_modified_date") > "2020"
    for name, part in {"late": table.where(late), "early": table.where(~late)}.items():
        part.write.parquet(f"{tmp_path}/{name}/subawards.parquet")
    for name in ["late", "early", "late"]:
        loaded = subawards.latest_subaward_reports(spark, f"{tmp_path}/{name}", output=f"{tmp_path}/stored")
    assert spark_rows(loaded) == spark_rows(subawards.latest_subaward_reports(spark, root))
    stored = spark.read.parquet(f"{tmp_path}/stored/version=3")
    assert stored.count() == stored.select("subaward_report_id").distinct().count()


def test_unfinished_version_is_passed_over(spark, tmp_path):
    path, rows = str(tmp_path), spark.range(3)
    stored = lambda: sorted(r.id for r in versions.read_last(spark, path, rows.schema).collect())
    assert stored() == []
    versions.renew(spark, path, rows.schema, lambda last: last.unionByName(rows))
    os.makedirs(f"{path}/version=2")   # a load that was stopped before its end
    spark.range(9).write.parquet(f"{path}/version=2/part")
    assert stored() == [0, 1, 2]
    versions.renew(spark, path, rows.schema, lambda last: last.unionByName(spark.range(7, 8)))
    assert stored() == [0, 1, 2, 7]


def test_only_touched_grants_are_worked_out_again(spark):
    """Made-up sightings: the stored versions of an untouched grant are kept, even where they look odd."""
    seen = spark.createDataFrame([("c", href, dt.date(2025, month, 1), ("r1", 1, (title, "f", 5, 2020, 2021)))
                                  for href, month, title in [("a", 1, "x"), ("a", 3, "x"), ("b", 1, "x"), ("b", 3, "x")]],
                                 "campus string, href string, run_date date, seen struct<run:string,key:bigint,"
                                 "v:struct<title:string,funder:string,funding_amount:bigint,start_year:int,end_year:int>>")
    stored = exporting.grant_versions(seen).withColumn("version", F.when(F.col("href") == "b", 7).otherwise(F.col("version")))
    between = seen.where("href = 'a'").limit(1).withColumns({
        "run_date": F.lit(dt.date(2025, 2, 1)), "seen": F.col("seen").withField("v", F.col("seen.v").withField("title", F.lit("y")))})
    found = exporting.version_spans(exporting.add_sightings(stored, between)).collect()
    assert sorted((r.href, r.version, r.title, r.valid_from.month, r.runs) for r in found) == [
        ("a", 1, "x", 1, 1), ("a", 2, "y", 2, 1), ("a", 3, "x", 3, 1), ("b", 7, "x", 1, 2)]
