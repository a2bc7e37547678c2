"""Loading downloaded award extracts; folders and lines are made up for the test."""

from __future__ import annotations

import csv
import os
from decimal import Decimal

from fundscope.operators.award_extracts import COLUMNS
from fundscope.plans.prime_awards import collect_award_extracts


def write_extract(base, folder, kind, lines):
    path = f"{base}/{folder}/kind={kind}"
    os.makedirs(path)
    with open(f"{path}/lines.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["unused", *COLUMNS[kind]])
        writer.writerows([["x", *line] for line in lines])


def test_overlapping_downloads_count_once(spark, tmp_path):
    text = ' He said "go",\nthen\r\nleft\ragain '
    write_extract(tmp_path, "U1_all", "prime", [("k1", "U1", "10.50", "old", "2020-01-01"), ("k2", "U1", "5d", text, "2020-01-01")])
    write_extract(tmp_path, "U1_2020", "prime", [("k1", "U1", "10.50", "old", "2020-01-01")] * 2)
    write_extract(tmp_path, "U2_all", "prime", [("k1", "U2", "-7", "new", "2021-01-01")])
    write_extract(tmp_path, "U2_2020", "subaward", [("k1", "U2", "", "passed on", "2019-01-01")])
    found = {tuple(r) for r in collect_award_extracts(spark, str(tmp_path), str(tmp_path / "loaded")).collect()}
    assert found == {("prime", "k1", "U2", Decimal("-7.00"), "new", "2021-01-01", 3),
                     ("prime", "k2", "U1", None, text, "2020-01-01", 1),
                     ("subaward", "k1", "U2", None, "passed on", "2019-01-01", 1)}


def test_no_downloads(spark, tmp_path):
    assert collect_award_extracts(spark, str(tmp_path)).count() == 0
