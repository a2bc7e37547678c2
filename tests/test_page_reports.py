"""Page-derived reports against brute-force pandas versions over the same extracted cards."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest

from fundscope.operators import funding, quality
from fundscope.plans import grants as jobs
from fundscope.sources.tables import read_table

from helpers import spark_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def cards(spark, root):
    return jobs.listing_cards(spark, root).toPandas()


@pytest.fixture(scope="module")
def fetches(spark, root):
    return read_table(spark, root, "detail_pages").drop("html").toPandas()


@pytest.fixture(scope="module")
def grant_rows(spark, root):
    return jobs.grant_table(spark, root).toPandas()


def _counter(rows):
    return Counter(tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r)
                   for r in rows)


def test_one_grant_per_distinct_card(cards, grant_rows):
    linked = cards[cards.href.notna()][["campus_slug", "href"]].drop_duplicates()
    unlinked = cards[cards.href.isna()][["campus_slug", "card_text"]].drop_duplicates()
    assert len(grant_rows) == len(linked) + len(unlinked)
    assert not grant_rows[grant_rows.href.notna()].duplicated(["campus", "href"]).any()


def test_grant_values_come_from_latest_card_and_detail(spark, root):
    """Each grant worked out in plain Python from single cards and single detail fetches."""
    fetched = {r.page_id: r.fetched_at for r in read_table(spark, root, "listing_pages").select("page_id", "fetched_at").collect()}
    tried = {r.detail_id: r.fetched_at for r in read_table(spark, root, "detail_pages").select("detail_id", "fetched_at").collect()}
    cards, details = {}, {}
    for card in jobs.parse_cards(spark, root).where("href IS NOT NULL").collect():
        order = (fetched[card.page_id], card.page_id, -card.card_pos)
        cards[card.campus_slug, card.href] = max(cards.get((card.campus_slug, card.href), (order, card)), (order, card), key=lambda c: c[0])
    parts = [jobs.parse_funding_details, jobs.parse_summaries, jobs.parse_categories]
    fields = {}
    for part in parts:
        for row in part(spark, root).collect():
            fields.setdefault(row.detail_id, {}).update(row.asDict())
    for number, row in fields.items():
        order = (tried[number], number)
        details[row["href"]] = max(details.get(row["href"], (order, row)), (order, row), key=lambda d: d[0])

    expected, replaced = {}, 0
    for (campus, href), (_, card) in cards.items():
        grant = {name: card[name] for name in ("title", "funder", "investigator", "abstract", "funding_amount", "start_year", "end_year")}
        detail = details.get(href, (None, {}))[1]
        for name, value in detail.items():
            if name in ("funding_amount", "start_year", "end_year"):
                replaced += value is not None and value != grant[name]
                value = grant[name] if value is None else value
            grant[name] = value
        expected[campus, href] = {k: v for k, v in grant.items() if v is not None and k not in ("detail_id", "href")}
    assert replaced, "no detail differs from its card, so the preference isn't tested"
    built = jobs.grant_table(spark, root).where("href IS NOT NULL").collect()
    assert {(g.campus, g.href): {k: v for k, v in g.asDict().items() if v is not None and k not in ("campus", "href")}
            for g in built} == expected


def test_page_fetch_quality(spark, root, cards, fetches):
    pages = read_table(spark, root, "listing_pages").select("page_id", "campus_slug").toPandas()
    expected = []
    for campus, ps in pages.groupby("campus_slug"):
        cs = cards[cards.campus_slug == campus]
        links = set(cs.href.dropna())
        ok = set(fetches[fetches.http_status == 200].href)
        failed = fetches[(fetches.http_status != 200) & fetches.href.isin(links)]
        expected.append((campus, len(ps), len(set(ps.page_id) - set(cs.page_id)), len(cs),
                         len(links), int(cs.href.isna().sum()), len(links & ok), len(failed)))
    got = spark_rows(jobs.page_fetch_quality(spark, root))
    assert got == Counter(expected)


def test_links_without_details_and_orphans(spark, root, cards, fetches):
    links = cards[cards.href.notna()][["campus_slug", "href"]].drop_duplicates()
    ok = set(fetches[fetches.http_status == 200].href)
    latest = (fetches.sort_values(["fetched_at", "detail_id"]).groupby("href").tail(1)
              .set_index("href").http_status.to_dict())
    expected = Counter((r.campus_slug, r.href, latest.get(r.href))
                       for r in links.itertuples() if r.href not in ok)
    assert spark_rows(jobs.grants_without_details(spark, root)) == expected
    listed = set(links.href)
    orphans = Counter((r.detail_id, r.href, r.http_status) for r in fetches.itertuples()
                      if r.href not in listed)
    assert spark_rows(jobs.orphan_details(spark, root)) == orphans


def test_top_grants(spark, root, grant_rows):
    expected = []
    for campus, g in grant_rows.groupby("campus"):
        g = g.assign(_na=g.funding_amount.isna(), _hn=g.href.isna(),
                     _neg=-g.funding_amount.fillna(0))
        g = g.sort_values(["_na", "_neg", "_hn", "href", "title"])
        for pos, r in enumerate(g.head(10).itertuples(), start=1):
            expected.append((campus, pos, r.href, r.title, r.funder,
                             None if pd.isna(r.funding_amount) else int(r.funding_amount)))
    assert spark_rows(jobs.top_grants(spark, root)) == _counter(expected)
    everything = jobs.top_grants(spark, root, k=None)
    assert everything.count() == len(grant_rows)
    assert spark_rows(everything.where("position <= 10")) == _counter(expected)


def test_campus_funder_matrix(spark, root, grant_rows):
    named = grant_rows[grant_rows.funder.notna()]
    expected = []
    for keys, level in (((["campus", "funder"]), "pair"), ((["campus"]), "campus"),
                        ((["funder"]), "funder")):
        for k, g in named.groupby(keys):
            k = k if isinstance(k, tuple) else (k,)
            campus = k[0] if "campus" in keys else None
            funder = k[-1] if "funder" in keys else None
            expected.append((level, campus, funder, len(g), int(g.funding_amount.sum())))
    expected.append(("all", None, None, len(named), int(named.funding_amount.sum())))
    assert spark_rows(jobs.campus_funder_matrix(spark, root)) == Counter(expected)


def test_fields_and_keywords(spark, root, grant_rows):
    fields = Counter()
    dollars = Counter()
    campuses = {}
    for r in grant_rows.itertuples():
        if r.fields_of_research is None:
            continue
        for f in set(r.fields_of_research):
            fields[f] += 1
            dollars[f] += 0 if pd.isna(r.funding_amount) else int(r.funding_amount)
            campuses.setdefault(f, set()).add(r.campus)
    expected = Counter((f, n, dollars[f], len(campuses[f])) for f, n in fields.items())
    assert spark_rows(jobs.research_field_funding(spark, root)) == expected
    kw = Counter()
    for r in grant_rows.itertuples():
        if r.funder is None or r.top_keywords is None:
            continue
        for k in {x.strip().lower() for x in r.top_keywords}:
            kw[(r.funder, k)] += 1
    assert spark_rows(jobs.keyword_frequency(spark, root)) == \
        Counter((f, k, n) for (f, k), n in kw.items())


def test_validate_grants_rules(spark, root, grant_rows):
    def problems(r):
        out = []
        if r.funding_amount is None or pd.isna(r.funding_amount) or r.funding_amount <= 0:
            out.append("bad_amount")
        for c in ("start_day", "end_day"):
            v = getattr(r, c)
            if v is not None and not pd.isna(v) and not 1 <= v <= 31:
                out.append("bad_day")
                break
        for c in ("start_month", "end_month"):
            v = getattr(r, c)
            if v is not None and not pd.isna(v) and not 1 <= v <= 12:
                out.append("bad_month")
                break
        if not (pd.isna(r.end_year) or pd.isna(r.start_year)) and r.end_year < r.start_year:
            out.append("end_before_start")
        if r.funder is None or not str(r.funder).strip():
            out.append("missing_funder")
        if r.title is None or not str(r.title).strip():
            out.append("missing_title")
        return ",".join(sorted(out))
    expected = Counter((r.campus, r.href, problems(r)) for r in grant_rows.itertuples()
                       if problems(r))
    assert spark_rows(jobs.validate_grants(spark, root)) == expected


def test_amount_changes_between_fetches(spark, root):
    sections = jobs.detail_sections(spark, root)
    parsed = jobs.records.parse_funding_details(sections).join(
        sections.select("detail_id", "fetched_at"), "detail_id").toPandas()
    expected = []
    for href, g in parsed.sort_values(["fetched_at", "detail_id"]).groupby("href"):
        prev = None
        for r in g.itertuples():
            if prev is not None:
                old = None if pd.isna(prev.funding_amount) else int(prev.funding_amount)
                new = None if pd.isna(r.funding_amount) else int(r.funding_amount)
                if old != new:
                    change = None if old is None or new is None else new - old
                    expected.append((href, prev.detail_id, r.detail_id, old, new, change))
            prev = r
    assert spark_rows(jobs.detail_amount_changes(spark, root)) == Counter(expected)


def test_grant_duration_by_funder(spark, root, grant_rows):
    dated = grant_rows[grant_rows.funder.notna() & grant_rows.start_year.notna()
                       & grant_rows.end_year.notna()]
    expected = Counter()
    for funder, g in dated.groupby("funder"):
        years = g.end_year - g.start_year
        expected[(funder, len(g), round(float(years.mean()), 9), int(years.min()),
                  int(years.max()), int(g.funding_amount.fillna(0).sum()))] += 1
    assert spark_rows(jobs.grant_duration_by_funder(spark, root)) == expected


DASH_LINES = {"-", "‐", "‑", "‒", "–", "—", "―"}


def _card_fields(text):
    lines = text.split("\n")

    def at(i):
        return lines[i] if 0 <= i < len(lines) else None
    dash = next((i for i in range(4, len(lines)) if lines[i] in DASH_LINES), None)
    start = end = None
    if dash is not None:
        s = at(dash - 1)
        m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.0*)?\s*", s or "")
        start = int(m.group(1)) if m else None
        e = at(dash + 1)
        end = int(e) if e is not None and re.fullmatch(r"[0-9]{4}", e) else None
    amount = None
    line4 = at(4)
    if line4 is not None and dash != 5 and line4 != "Summarize":
        digits = re.sub(r"[^0-9]", "", line4)
        amount = int(digits) if 1 <= len(digits) <= 18 else None
    inv = at(2)
    if inv is not None and inv.startswith("to "):
        inv = inv[3:]
    return (at(0), at(1), inv, at(3), amount, start, end)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_cards_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    cards = jobs.listing_cards(spark, folder).collect()
    want = Counter((c.page_id, c.card_pos) + _card_fields(c.card_text) for c in cards)
    got = Counter(tuple(r) for r in jobs.parse_cards(spark, folder).select(
        "page_id", "card_pos", "title", "funder", "investigator", "abstract", "funding_amount",
        "start_year", "end_year").collect())
    assert got == want


def test_repeated_titles_and_start_years(spark, root, cards):
    linked = cards[cards.href.notna()].copy()
    linked["title"] = [_card_fields(t)[0] for t in linked.card_text]
    # One card per (campus, link): the title is the same on every copy of a grant.
    per_grant = linked.drop_duplicates(["campus_slug", "href"])
    expected = Counter()
    for title, g in per_grant.groupby("title"):
        if g.href.nunique() >= 2:
            expected[(title, g.href.nunique(), g.campus_slug.nunique())] += 1
    assert spark_rows(jobs.repeated_grant_titles(spark, root)) == expected


def test_funding_by_start_year(spark, root, grant_rows):
    expected = Counter()
    keyed = grant_rows.assign(_sy=grant_rows.start_year.astype("object").where(
        grant_rows.start_year.notna(), None))
    for (campus, sy), g in keyed.groupby(["campus", "_sy"], dropna=False):
        sy = None if sy is None or pd.isna(sy) else int(sy)
        expected[(campus, sy, len(g), int(g.funding_amount.fillna(0).sum()),
                  int(g.funding_amount.isna().sum()))] += 1
    assert spark_rows(jobs.funding_by_start_year(spark, root)) == expected


def test_unbroken_funding(spark, root, grant_rows):
    """Year by year: a spell is a run of years in which the investigator has a grant."""
    spells = []
    known = grant_rows[grant_rows.investigator.notna() & grant_rows.start_year.notna()]
    for (campus, investigator), own in known.groupby(["campus", "investigator"], dropna=False):
        grants = [(int(r.start_year), int(r.start_year if pd.isna(r.end_year) else max(r.start_year, r.end_year)), r) for r in own.itertuples()]
        active = sorted({year for start, end, _ in grants for year in range(start, end + 1)})
        firsts = [year for year in active if year - 1 not in active]
        for first in firsts:
            last = first
            while last + 1 in active:
                last += 1
            mine = [r for start, _, r in grants if first <= start <= last]
            spells.append((campus, investigator, first, last, len(mine), len({r.funder for r in mine if not pd.isna(r.funder)}),
                           int(sum(r.funding_amount for r in mine if not pd.isna(r.funding_amount)))))
    found = jobs.unbroken_defence_funding(spark, root)
    assert found.columns == ["campus", "investigator", "first_year", "last_year", "grants", "funders", "dollars"]
    assert spark_rows(found) == _counter(spells) and sum(s[4] for s in spells) == len(known)


def test_follow_on_grants_continue_a_spell(spark):
    grants = spark.createDataFrame([("a", "x", "f", 2001, 2010, 5), ("a", "x", None, 2003, 2004, None), ("a", "x", "g", 2011, None, 1),
                                    ("a", "x", "f", 2013, 2012, 2), ("a", None, "f", 2012, 2012, 9), ("a", "y", "f", None, 2012, 9)],
                                   "campus string, investigator string, funder string, start_year int, end_year int, funding_amount bigint")
    assert sorted(tuple(r) for r in funding.unbroken_funding(grants).collect()) == [
        ("a", "x", 2001, 2011, 3, 2, 6), ("a", "x", 2013, 2013, 1, 1, 2)]
