"""Grant-to-subaward matching on small tables built here, against a brute-force loop.

All rows below are made up for the test: identifiers, amounts and names are invented.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal

from fundscope.plans import crosssource

from helpers import spark_rows

EXPORT_COLS = ("source_file string, record_key string, title string, funder string, "
               "investigator string, abstract string, href string, funding_amount_usd string, "
               "start_year string, end_year string, section_details string, tldr string, "
               "key_highlights array<string>, top_keywords array<string>, "
               "research_categories array<string>, units_of_assessment array<string>, "
               "sdg_goals array<string>")
SUB_COLS = ["subaward_report_id", "prime_award_unique_key", "prime_award_awarding_agency_code",
            "prime_award_awarding_agency_name", "prime_award_awarding_sub_agency_name",
            "prime_awardee_uei", "prime_award_amount", "subawardee_uei", "subaward_amount",
            "subaward_action_date", "subaward_action_date_fiscal_year", "subaward_description",
            "subaward_place_of_performance_zip", "subaward_fsrs_report_last_modified_date",
            "subawardee_name"]


def _export(campus, key, amount, start, end, href=None):
    return (f"exports/2025-01-01/run-0/{campus}_grants_scraped.json", key, f"T{key}", "F",
            "to X", "A", href, amount, start, end, None, None, None, None, None, None, None)


def _line(rid, agency, uei, sub_amount, prime_amount, date, modified="2024-01-01 00:00:00+00"):
    return (rid, f"P{rid}", agency, "Agency", "Sub", "PRIME", prime_amount, uei, sub_amount,
            date, date[:4], "d", "00000", modified, "N")


def test_matches_equal_brute_force(spark):
    root = tempfile.mkdtemp(prefix="fs-match-")
    exports = [
        _export("north", "1", "1,000", "2020", "2022"),      # matches r1 by subaward amount
        _export("north", "2", "5,000", "2019", None),        # matches r2 by prime amount
        _export("north", "3", "7,000", "2010", "2011"),      # matches r3, years before it
        _export("south", "4", "1,000", "2020", "2022"),      # same amount, other campus: r1 no
        _export("north", "5", "Summarize", "2020", "2022"),  # no amount
        _export("north", "6", "2021", "‐", "2023"),          # amount slot holds the year
    ]
    lines = [
        _line("r1", "097", "U-NORTH", "1000.40", "9999.00", "2021-03-01"),
        _line("r2", "097", "U-NORTH", "12.00", "4999.50", "2019-05-05"),
        _line("r3", "097", "U-NORTH", "7000.00", "1.00", "2015-01-01"),
        _line("r4", "012", "U-NORTH", "1000.00", "1.00", "2021-01-01"),   # other agency
        _line("r5", "097", "U-BOTH", "1000.00", "1.00", "2021-01-01"),    # ambiguous identifier
        _line("r1", "097", "U-NORTH", "1000.00", "9999.00", "2021-03-01",
              "2023-01-01 00:00:00+00"),                                   # older version of r1
    ]
    ueis = [("U-NORTH", "NORTH LAB", None, None), ("U-SOUTH", "SOUTH LAB", None, None),
            ("U-BOTH", "NORTH LAB", None, None), ("U-BOTH", "SOUTH LAB", None, None)]
    registry = [("north", "o1", "u", "North", "NORTH LAB"), ("south", "o2", "u", "South",
                                                             "SOUTH LAB")]
    spark.createDataFrame(exports, EXPORT_COLS).write.parquet(f"{root}/grant_exports.parquet")
    spark.createDataFrame(lines, ", ".join(f"{c} string" for c in SUB_COLS)) \
        .write.parquet(f"{root}/subawards.parquet")
    spark.createDataFrame(ueis, "uei string, campus_label string, cite_source string, "
                          "notes string").write.parquet(f"{root}/recipient_ueis.parquet")
    spark.createDataFrame(registry, "campus_slug string, org_id string, listing_url string, "
                          "dashboard_label string, recipient_label string") \
        .write.parquet(f"{root}/campus_registry.parquet")

    # Brute force: every grant against every current line of the agency.
    campus_of = {"U-NORTH": "north", "U-SOUTH": "south"}
    current = {"r1": lines[0], "r2": lines[1], "r3": lines[2], "r4": lines[3], "r5": lines[4]}
    expected = Counter()
    for g in exports:
        campus = g[0].split("/")[-1].replace("_grants_scraped.json", "")
        has_amount = g[8] not in {"-", "‐"} and any(ch.isdigit() for ch in g[7])
        amount = int("".join(ch for ch in g[7] if ch.isdigit())) if has_amount else None
        same = [r for r in current.values()
                if r[2] == "097" and campus_of.get(r[7]) == campus
                and amount in {int(Decimal(r[i]).quantize(Decimal(1), rounding="ROUND_HALF_UP")) for i in (6, 8)}]
        years = [int(r[9][:4]) + (1 if int(r[9][5:7]) >= 10 else 0) for r in same]
        status = "no_amount" if amount is None else "matched" if same else "unmatched"
        expected[(campus, None, g[2], g[3], amount, status, len(same),
                  float(sum(Decimal(r[8]) for r in same)) if same else None,
                  min(years, default=None), max(years, default=None))] += 1
    assert spark_rows(crosssource.match_grants_to_subawards(spark, root)) == expected
    assert Counter(key[5] for key in expected.elements()) == {"matched": 3, "unmatched": 1, "no_amount": 2}
