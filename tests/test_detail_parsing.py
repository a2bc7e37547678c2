"""Detail-section parsing against a plain-Python reading of the same rules, on stored pages."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from fundscope.operators import records
from fundscope.plans import grants as jobs

DASHES = {"-", "‐", "‑", "‒", "–", "—", "―"}
MONTHS = {m: i + 1 for i, m in enumerate(
    ["January", "February", "March", "April", "May", "June", "July", "August", "September",
     "October", "November", "December"])}
MONTHS.update({m[:3]: i for m, i in list(MONTHS.items())})
MONTHS["Sept"] = 9
HEADERS = {"Fields of Research (ANZSRC 2020)": "fields_of_research",
           "Units of Assessment": "units_of_assessment",
           "Health Category (HRCS)": "health_categories",
           "Research Activity Codes (HRCS)": "research_activity_codes",
           "Sustainable Development Goals": "sdg_goals"}


def _at(lines, i):
    return lines[i] if lines is not None and 0 <= i < len(lines) else None


def _int(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.0*)?\s*", s)
    return int(m.group(1)) if m else None


def _day_month(s):
    if s is None:
        return None, None
    head, _, rest = s.partition(" ")
    day = int(head) if re.fullmatch(r"[0-9]+", head) else None
    return day, (MONTHS.get(rest) if _ else None)


def funding(text):
    lines = text.split("\n") if text is not None else None
    out = dict.fromkeys(["funding_amount", "start_year", "start_month", "start_day", "end_year",
                         "end_month", "end_day", "resulting_publications"])
    if lines is None:
        return out
    if "Funding amount" in lines:
        d = re.sub(r"[^0-9]", "", _at(lines, lines.index("Funding amount") + 1) or "")
        out["funding_amount"] = int(d) if d else None
    if "Funding period" in lines:
        p = lines.index("Funding period")
        out["start_year"] = _int(_at(lines, p + 1))
        nxt = _at(lines, p + 2)
        if nxt in DASHES:
            end_at = p + 3
        else:
            out["start_day"], out["start_month"] = _day_month(nxt)
            end_at = p + 4 if _at(lines, p + 3) in DASHES else None
        if end_at is not None:
            out["end_year"] = _int(_at(lines, end_at))
            out["end_day"], out["end_month"] = _day_month(_at(lines, end_at + 1))
    if "Resulting DOD publications" in lines:
        out["resulting_publications"] = _int(
            _at(lines, lines.index("Resulting DOD publications") + 1))
    return out


def categories(text):
    out = dict.fromkeys(HEADERS.values())
    if text is None:
        return out
    lines = text.split("\n")
    for header, name in HEADERS.items():
        if header in lines:
            start = lines.index(header) + 1
            end = next((i for i in range(start, len(lines)) if lines[i] in HEADERS), len(lines))
            out[name] = tuple(lines[start:end])
    return out


def _lists(text):
    return tuple(text.split("\n")) if text is not None and text.strip() else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detail_fields_match_plain_python(spark, data_dir, scale):
    sections = jobs.detail_sections(spark, f"{data_dir}/{scale}")
    rows = sections.collect()
    parsed = {r.detail_id: r for r in records.parse_funding_details(sections).collect()}
    cats = {r.detail_id: r for r in records.parse_categories(sections).collect()}
    summ = {r.detail_id: r for r in records.parse_summaries(sections).collect()}
    for r in rows:
        want = funding(r.details_text)
        got = parsed[r.detail_id].asDict()
        assert {k: got[k] for k in want} == want, r.details_text
        want_c = categories(r.categories_text)
        got_c = {k: (tuple(v) if v is not None else None)
                 for k, v in cats[r.detail_id].asDict().items() if k in want_c}
        assert got_c == want_c, r.categories_text
        s = summ[r.detail_id]
        assert s.tldr == (r.tldr_text if r.tldr_text is not None and r.tldr_text.strip()
                          else None)
        assert (tuple(s.key_highlights) if s.key_highlights is not None else None) == \
            _lists(r.highlights_text)
        assert (tuple(s.top_keywords) if s.top_keywords is not None else None) == \
            _lists(r.keywords_text)


def test_months_and_attributes(spark, data_dir):
    sections = jobs.detail_sections(spark, f"{data_dir}/odd")
    months = Counter(tuple(r) for r in records.normalize_months(sections).collect())
    want = Counter()
    for r in sections.collect():
        if r.details_text is None:
            continue
        lines = r.details_text.split("\n")
        if "Funding period" not in lines:
            continue
        p = lines.index("Funding period")
        nxt = _at(lines, p + 2)
        pairs = []
        if nxt in DASHES:
            pairs.append(("end", _at(lines, p + 4)))
        else:
            pairs.append(("start", nxt))
            if _at(lines, p + 3) in DASHES:
                pairs.append(("end", _at(lines, p + 5)))
        for which, dm in pairs:
            if dm is None:
                continue
            day, month = _day_month(dm)
            text = dm.partition(" ")[2] if " " in dm else None
            want[(r.detail_id, which, text, month, day)] += 1
    assert months == want
    funding_rows = records.parse_funding_details(sections)
    for r in records.compact_attributes(funding_rows).collect():
        assert r.attribute_count == len(r.attributes)
