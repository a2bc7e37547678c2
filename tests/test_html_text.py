"""Visible text of awkward markup, and pages that no limit may cut; all fragments are made up for the test."""

from __future__ import annotations

import time

import pytest

from fundscope.functions.html_text import page_cards, page_sections, visible_text

URL = "https://grants.example/search?page=1"
CARD = '<article data-bt="project_result_item"{0}><h3>Title</h3>{1}<p>Funder</p></article>'


@pytest.mark.parametrize("html, cards", [
    ('<article data-bt="project_result_item"><h3>A &amp; B</h3><br/>x<a data-bt="detail_link" href="/p?a=1&amp;b=2">go</a></article>',
     [(0, "https://grants.example/p?a=1&b=2", "A & B\nxgo")]),
    ('<article data-bt="project_result_item"><p>a < b > c</p><span title="x>y">t</span></article>', [(0, None, "a < b > c\nt")]),
    ('<article data-bt="project_result_item">open <div>never closed', [(0, None, "open\nnever closed")]),
    ('<article data-bt="project_result_item"><a data-bt="detail_link">no href</a></article>', [(0, None, "no href")]),
    ('<article data-bt="other">promo</article>', []),
    (CARD.format("", "<span title=it's>one</span> and 'two'"), [(0, None, "Title\none and 'two'\nFunder")]),
    (CARD.format("", '<a data-bt="detail_link" href="http://[bad/p">go</a>'), [(0, "http://[bad/p", "Title\ngo\nFunder")]),
])
def test_cards(html, cards):
    assert page_cards(html, URL) == cards


def test_sections_and_hidden_text():
    html = ("<div data-bt='tab_tldr'>single <b>quoted</b></div><div data-bt=tab_tldr>second</div>"
            '<DIV DATA-BT="x">Upper <BR>case<!-- hidden --><script>var s = "</div>";</script></DIV><div data-bt="empty"> </div>')
    assert page_sections(html, ("tab_tldr", "x", "empty", "absent")) == ["single quoted", "Upper\ncase", "", None]
    assert visible_text("<ul><li>one</li><li></li><li>  two  </li></ul>") == "one\ntwo"


@pytest.mark.parametrize("size", [9_000, 1_000_000])
def test_long_attributes_scripts_and_declarations_lose_nothing(size):
    long = "a" * size
    began = time.perf_counter()
    for html in (CARD.format(f' style="{long}"', ""), CARD.format("", f'<img src="data:{long}">'),
                 CARD.format("", f'<script data-x="{long}">{long}</script>'), CARD.format("", f"<!x {long}>")):
        assert page_cards(html, URL) == [(0, None, "Title\nFunder")]
    assert time.perf_counter() - began < 5


def test_an_unclosed_quote_costs_its_own_tag_and_no_more():
    cards = CARD.format(' class="x"', "") * 8_000
    began = time.perf_counter()
    found = page_cards(cards + '<p title="x>' + cards, URL)
    assert len(found) >= 15_999 and {text for _, _, text in found} == {"Title\nFunder"}
    assert time.perf_counter() - began < 10
