"""Parsing of card and detail-section lines, with the awkward cases spelled out.

All record content below is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from fundscope.functions.text import digits_long, month_number
from fundscope.operators import records


def _cards(spark, texts):
    rows = [(i, 0, "c", None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "page_id bigint, card_pos int, campus_slug string, href string, card_text string")


def test_parse_cards_shapes(spark):
    texts = [
        "T\nF\nto I\nA less\nUSD 1,200\n2020\n‐\n2023\nSummarize",   # full card
        "T\nF\nI\nA\n2020\n-\n2021",                                     # no amount
        "T\nF\nto I\nA\n5,000",                                          # no years
        "T\nF",                                                          # short card
        "T\nF\nto I\nA\nSummarize\n2019\n—\nsoon",                   # summarize slot
        "T\nF\nto I\nA\n" + "9" * 19 + "\n2020\n-\n2021",                 # too many digits
    ]
    got = {r.page_id: r for r in records.parse_cards(_cards(spark, texts)).collect()}
    assert (got[0].investigator, got[0].funding_amount, got[0].start_year, got[0].end_year) \
        == ("I", 1200, 2020, 2023)
    assert got[0].abstract == "A less"
    assert (got[1].investigator, got[1].funding_amount, got[1].start_year, got[1].end_year) \
        == ("I", None, 2020, 2021)
    assert (got[2].funding_amount, got[2].start_year, got[2].end_year) == (5000, None, None)
    assert (got[3].title, got[3].funder, got[3].investigator, got[3].funding_amount) \
        == ("T", "F", None, None)
    assert (got[4].funding_amount, got[4].start_year, got[4].end_year) == (None, 2019, None)
    assert got[5].funding_amount is None


def test_split_cards_raw_keeps_the_shift(spark):
    raw = records.split_cards_raw(_cards(spark, ["T\nF\nto I\nA\n2020\n-\n2021"])).first()
    assert (raw.investigator, raw.funding_amount_usd, raw.start_year, raw.end_year) \
        == ("to I", "2020", "-", None)


def _sections(spark, categories=None, details=None):
    return spark.createDataFrame(
        [(1, "h", None, None, None, categories, details)],
        "detail_id bigint, href string, tldr_text string, highlights_text string, "
        "keywords_text string, categories_text string, details_text string")


def test_categories_cut_at_headers(spark):
    text = ("stray\nUnits of Assessment\nU1\nFields of Research (ANZSRC 2020)\nF1\nNew heading\n"
            "F2\nSustainable Development Goals\nHealth Category (HRCS)\nH1\nH2")
    r = records.parse_categories(_sections(spark, categories=text)).first()
    assert r.fields_of_research == ["F1", "New heading", "F2"]
    assert r.units_of_assessment == ["U1"]
    assert r.sdg_goals == []
    assert r.health_categories == ["H1", "H2"]
    assert r.research_activity_codes is None
    empty = records.parse_categories(_sections(spark)).first()
    assert empty.fields_of_research is None and empty.sdg_goals is None


def test_funding_details(spark):
    text = ("Funding amount\nUSD 80,500\nFunding period\n2021\n3 Sept\n–\n2024\n"
            "30 June\nResulting DOD publications\n7")
    r = records.parse_funding_details(_sections(spark, details=text)).first()
    assert (r.funding_amount, r.start_year, r.start_month, r.start_day) == (80500, 2021, 9, 3)
    assert (r.end_year, r.end_month, r.end_day, r.resulting_publications) == (2024, 6, 30, 7)
    partial = records.parse_funding_details(
        _sections(spark, details="Funding period\n2019\n4 sep")).first()
    assert (partial.funding_amount, partial.start_year, partial.start_month,
            partial.start_day, partial.end_year) == (None, 2019, None, 4, None)


def test_months_and_digits(spark):
    df = spark.createDataFrame([("May",), ("Sep",), ("Sept",), ("sep",), ("Foo",), (None,)], "m string")
    assert [r[0] for r in df.select(month_number("m")).collect()] == [5, 9, 9, None, None, None]
    nums = spark.createDataFrame([("USD 1,200",), ("-5",), ("1.5M",), ("2021.0",), ("none",),
                                  ("99999999999999999999",)], "s string")
    assert [r[0] for r in nums.select(digits_long("s")).collect()] == \
        [1200, 5, 15, 20210, None, None]


def test_compact_attributes_keeps_zero(spark):
    funding = spark.createDataFrame(
        [(1, 0, None, None, None, None, None, None, None), (2,) + (None,) * 8],
        "detail_id bigint, funding_amount bigint, start_year int, start_month int, "
        "start_day int, end_year int, end_month int, end_day int, resulting_publications int")
    got = {r.detail_id: (r.attributes, r.attribute_count)
           for r in records.compact_attributes(funding).collect()}
    assert got == {1: ({"funding_amount": "0"}, 1), 2: ({}, 0)}
