"""Export normalisation against a plain-Python reading of the same rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from fundscope.operators.dashboard import extract_campus_labels
from fundscope.plans import exports
from fundscope.sources.grant_store import require_same_rows
from fundscope.sources.tables import read_table

DASHES = {"-", "‐", "‑", "‒", "–", "—", "―"}


def _digits(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    return int(d) if d and int(d) < 2**63 else None


def _year(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.0*)?\s*", s)
    return int(m.group(1)) if m else None


def _expected(r):
    campus = re.search(r"([^/]+)_grants_scraped\.json$", r.source_file)
    investigator = r.investigator[3:] if r.investigator.startswith("to ") else r.investigator
    if r.start_year in DASHES:
        amount, start = None, _year(r.funding_amount_usd)
    else:
        amount, start = _digits(r.funding_amount_usd), _year(r.start_year)
    return (campus.group(1) if campus else None, r.source_file, r.record_key, investigator,
            amount, start, _year(r.end_year))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalised_amounts_and_years(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    raw = read_table(spark, root, "grant_exports").collect()
    want = Counter(_expected(r) for r in raw)
    got = Counter(tuple(r) for r in exports.normalize_grant_exports(spark, root).select(
        "campus", "source_file", "record_key", "investigator", "funding_amount", "start_year",
        "end_year").collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalised_sections_and_categories(spark, data_dir, scale):
    from test_detail_parsing import categories, funding
    root = f"{data_dir}/{scale}"
    raw = read_table(spark, root, "grant_exports").collect()
    want = Counter()
    for r in raw:
        f = funding(r.section_details)
        cats = categories(None if r.research_categories is None else
                          "\n".join(["Fields of Research (ANZSRC 2020)", *r.research_categories]))
        want[(r.source_file, r.record_key, f["start_month"], f["start_day"], f["end_month"],
              f["end_day"], f["resulting_publications"], cats["fields_of_research"],
              cats["health_categories"], cats["research_activity_codes"],
              tuple(r.units_of_assessment) if r.units_of_assessment is not None else None,
              tuple(r.sdg_goals) if r.sdg_goals is not None else None)] += 1
    rows = exports.normalize_grant_exports(spark, root).collect()

    def tup(v):
        return tuple(v) if v is not None else None
    got = Counter((r.source_file, r.record_key, r.start_month, r.start_day, r.end_month,
                   r.end_day, r.resulting_publications, tup(r.fields_of_research),
                   tup(r.health_categories), tup(r.research_activity_codes),
                   tup(r.units_of_assessment), tup(r.sdg_goals)) for r in rows)
    assert got == want


def test_odd_labels(spark):
    # Made-up filter labels, including ones that must be skipped.
    rows = [("Location Name: North Field, Fiscal Year: 2012-13",),
            ("Location Name:South Bay",),
            ("  Location Name:   East Lab  , x",),
            ("Sponsor Type: Federal, Location Name: Hidden",),
            ("Fiscal Year: 2012-13",),
            (None,)]
    df = spark.createDataFrame(rows, "label string")
    got = sorted((r.label_head, r.campus) for r in extract_campus_labels(df).collect())
    assert got == [("  Location Name:   East Lab  ", "East Lab"),
                   ("Location Name: North Field", "North Field"),
                   ("Location Name:South Bay", "South Bay"),
                   ("Sponsor Type: Federal", "Sponsor Type: Federal")]


def test_rows_read_back_are_compared_strictly(spark):
    texts = [spark.createDataFrame([(value, [value])], "a string, b array<string>") for value in (None, "")]
    require_same_rows(texts[0], texts[0], ["a", "b"])
    require_same_rows(*texts, ["a"], null_is_empty=True)
    with pytest.raises(ValueError):
        require_same_rows(*texts, ["a"])
