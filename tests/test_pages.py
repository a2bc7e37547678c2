"""Visible text, cards and detail sections of small pages built here.

All page content below is made up for the tests.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Row

from fundscope.functions.html_text import page_cards, page_sections, visible_text
from fundscope.operators import pages

LISTING = """<html><head><style>p{}</style><script>var x = "<article>";</script></head>
<body><!-- <article data-bt="project_result_item">hidden</article> -->
<article data-bt="promo">Not a card</article>
<article data-bt="project_result_item">
  <h3>Deep   Sea &amp; Sky</h3><div>Naval Science Office</div><div>to A. Person</div>
  <p>An abstract <button>less</button></p><div>USD 1,200</div><div>2020</div>
  <div>&#8208;</div><div>2023</div>
  <a data-bt="detail_link" href="/project/7">open</a>
</article>
<article data-bt="project_result_item"><h3>Café Study</h3><br>line two
  <a data-bt="detail_link" href="https://other.example/p/9?x=1">x</a></article>
<article data-bt="project_result_item"><h3>No link</h3></article>
</body></html>"""


def test_visible_text_rules():
    html = "<div>a  <span>b</span>\n c</div><p></p><br><li>d &lt;e&gt;</li><script>z</script>"
    assert visible_text(html) == "a b c\nd <e>"


def test_cards_positions_links_and_text():
    cards = page_cards(LISTING, "https://grants.example/search?org=1")
    assert [c[0] for c in cards] == [0, 1, 2]
    assert cards[0][1] == "https://grants.example/project/7"
    assert cards[0][2].split("\n")[:4] == [
        "Deep Sea & Sky", "Naval Science Office", "to A. Person", "An abstract less"]
    assert "‐" in cards[0][2].split("\n")
    assert cards[1][1] == "https://other.example/p/9?x=1"
    assert cards[1][2] == "Café Study\nline two x"
    assert cards[2][1] is None


def test_sections_first_match_blank_and_missing():
    html = ('<div data-bt="tab_tldr"> short </div><div data-bt="tab_tldr">second</div>'
            '<ul data-bt="tab_key-highlights"><li>one</li><li>two</li></ul>'
            '<div data-bt="tab_top-keywords">   </div>')
    out = page_sections(html, ("tab_tldr", "tab_key-highlights", "tab_top-keywords",
                               "aside_section_content"))
    assert out == ["short", "one\ntwo", "", None]


def test_extract_operators_on_spark(spark):
    listing = spark.createDataFrame([
        Row(page_id=1, campus_slug="c1", url="https://grants.example/s", html=LISTING),
        Row(page_id=2, campus_slug="c1", url="https://grants.example/s", html="<html></html>"),
    ], "page_id bigint, campus_slug string, url string, html string")
    cards = pages.extract_cards(listing)
    assert cards.count() == 3
    details = spark.createDataFrame([
        Row(detail_id=1, href="h", fetched_at=None, http_status=200,
            html='<div data-bt="tab_tldr">t</div>'),
        Row(detail_id=2, href="h", fetched_at=None, http_status=404, html="error"),
        Row(detail_id=3, href="h", fetched_at=None, http_status=200, html=None),
    ], "detail_id bigint, href string, fetched_at timestamp, http_status int, html string")
    sections = pages.extract_detail_sections(details).collect()
    assert [(r.detail_id, r.tldr_text, r.details_text) for r in sections] == [(1, "t", None)]


def test_label_crosstab(spark):
    from fundscope.operators.dashboard import label_crosstab
    df = spark.createDataFrame([("x", "1", "2")], "_c0 string, _c1 string, _c2 string")
    out = label_crosstab(df, ["campus", "awards"], {"fiscal_year": "2012-13"})
    assert out.columns == ["campus", "awards", "_c2", "fiscal_year"]
    assert out.first().fiscal_year == "2012-13"


def test_first_detail_link_without_href_gives_null():
    html = ('<article data-bt="project_result_item"><h3>A</h3>'
            '<a data-bt="detail_link">no target</a>'
            '<a data-bt="detail_link" href="/p/2">second</a></article>')
    cards = page_cards(html, "https://grants.example/s")
    assert cards[0][1] is None


def test_few_pages_are_held_as_text_at_once():
    batch = pa.record_batch({"detail_id": range(100), "html": ["<p>made up</p>"] * 100})
    held = list(pages._few_pages([batch, batch.slice(0, 0), batch.slice(0, 1)]))
    assert max(b.num_rows for b in held) <= pages.PAGES_AT_ONCE
    assert [i for b in held for i in b["detail_id"].to_pylist()] == [*range(100), 0]
