"""Approximate reports against exact counts, and plan-level round trips and joins."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from fundscope.operators import records
from fundscope.plans import awards, exports, grants
from fundscope.sources.tables import read_table

from helpers import spark_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.1"


def test_approx_distinct_sponsors_within_bound(spark, root):
    raw = read_table(spark, root, "campus_awards").select(
        "campus_label", "fiscal_year", "sponsor_name").toPandas()
    raw["campus"] = raw.campus_label.str.strip(" ")
    exact = raw.dropna(subset=["sponsor_name"]).groupby(["campus", "fiscal_year"]) \
        .sponsor_name.nunique().to_dict()
    got = {(r.campus, r.fiscal_year): r.sponsors
           for r in awards.approx_distinct_sponsors(spark, root).collect()}
    assert set(got) == set(raw.groupby(["campus", "fiscal_year"]).groups)
    for key, estimate in got.items():
        true = exact.get(key, 0)
        assert abs(estimate - true) <= max(1, 0.05 * true), (key, estimate, true)


def test_award_quantiles_rank_within_one_percent(spark, root):
    raw = read_table(spark, root, "campus_awards").toPandas().drop_duplicates("award_id")
    raw = raw[raw.award_amount.notna()]
    got = {(r.sponsor_type, r.fiscal_year): r for r in
           awards.award_amount_quantiles(spark, root).collect()}
    for (stype, fy), g in raw.groupby(["sponsor_type", "fiscal_year"]):
        values = sorted(int(v) for v in g.award_amount)
        n = len(values)
        r = got[(stype, fy)]
        assert r.awards == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v) - 1
            target = q * n
            assert v in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (stype, fy, q)


def test_approx_investigators_within_bound(spark, root):
    listing = grants.grant_table(spark, root, with_details=False).toPandas()
    named = listing[listing.funder.notna() & listing.investigator.notna()]
    exact = named.groupby("funder").investigator.nunique().to_dict()
    for r in grants.approx_investigators_per_funder(spark, root).collect():
        assert abs(r.investigators - exact[r.funder]) <= max(1, 0.05 * exact[r.funder])


def test_enrich_keeps_rows_and_prefers_details(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    base = exports.normalize_grant_exports(spark, folder).toPandas()
    enriched = exports.enrich_grants(spark, folder).toPandas()
    assert len(enriched) == len(base)
    sections = grants.detail_sections(spark, folder)
    latest = grants.grants.latest_details(sections).toPandas().set_index("href")
    want = Counter()
    for r in base.itertuples():
        d = latest.loc[r.href] if r.href is not None and r.href in latest.index else None

        def pick(col):
            own = getattr(r, col)
            if d is not None and d[col] is not None and not pd.isna(d[col]):
                return d[col]
            return None if own is None or pd.isna(own) else own
        want[(r.source_file, r.record_key, r.href,
              None if pick("funding_amount") is None else int(pick("funding_amount")),
              None if pick("start_year") is None else int(pick("start_year")),
              None if pick("end_year") is None else int(pick("end_year")),
              pick("tldr"), d is not None)] += 1
    assert spark_rows(exports.enrich_grants(spark, folder)) == want


def test_combined_sources_keep_every_row(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    combined = exports.combine_grant_sources(spark, folder)
    counts = dict(map(tuple, combined.groupBy("source").count().collect()))
    assert counts == {"pages": grants.grant_table(spark, folder).count(),
                      "exports": read_table(spark, folder, "grant_exports").count()}


def test_json_round_trip_equals_input(spark, data_dir):
    folder = f"{data_dir}/odd"
    back = exports.grants_json_roundtrip(spark, folder)
    normalized = exports.normalize_grant_exports(spark, folder)
    want = Counter((r.campus, r.source_file, r.record_key, r.title, r.funding_amount,
                    tuple(r.key_highlights) if r.key_highlights is not None else None)
                   for r in normalized.collect())
    got_rows = back.collect()
    got = Counter((r.campus, r.source_file, r.record_key, r.title, r.funding_amount,
                   tuple(r.key_highlights) if r.key_highlights is not None else None)
                  for r in got_rows)
    assert got == want
    per_campus = Counter(r.campus for r in got_rows)
    for campus, n in per_campus.items():
        assert sorted(r["index"] for r in got_rows if r.campus == campus) == list(range(n))


def test_legacy_card_csv_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw = records.split_cards_raw(grants.listing_cards(spark, folder))
    assert spark_rows(grants.split_cards_raw(spark, folder)) == spark_rows(raw)
