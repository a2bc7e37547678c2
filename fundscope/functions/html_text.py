"""Visible text of stored HTML pages.

This is the one per-row Python helper of the package: Spark has no HTML
parser, and the stored pages are HTML, not XML, so ``xpath`` functions
cannot read them. The operators in ``fundscope.operators.pages`` run it
inside ``mapInArrow`` tasks, one page at a time, and return small text
columns to the JVM.

Visible text is defined as follows: tags are removed; each block element
(article, div, p, h1-h6, li, ul, section, main) and each ``br`` starts a new
line; scripts, styles and comments are skipped; HTML entities are decoded;
runs of white space within a line become one space and are trimmed; blank
lines are dropped; lines are joined with ``\n``. Inline elements such as
``span`` and ``button`` stay on their line.

Pages are tokenised by the standard library's tolerant parser, which has no limit on
the length of attributes, scripts or declarations. Void elements never open, a stray end tag
is ignored, and an end tag closes every element opened after its match.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that start and end a line of visible text.
BLOCK_TAGS = frozenset(
    ["article", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "section", "main"])
# Elements whose content is never visible.
HIDDEN_TAGS = frozenset(["script", "style"])
# Elements that never have an end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
     "track", "wbr"])

CARD_MARKER = "project_result_item"
DETAIL_LINK_MARKER = "detail_link"


class _Capture:
    """Text lines collected for one element of interest."""

    __slots__ = ("marker", "depth", "order", "lines", "current", "link", "link_seen")

    def __init__(self, marker: str, depth: int, order: int = 0):
        self.marker = marker
        self.depth = depth
        self.order = order
        self.lines: list[str] = []
        self.current: list[str] = []
        self.link: str | None = None
        self.link_seen = False

    def break_line(self) -> None:
        if self.current:
            line = " ".join("".join(self.current).split())
            if line:
                self.lines.append(line)
            self.current = []

    def text(self) -> str:
        self.break_line()
        return "\n".join(self.lines)


class _SectionParser(HTMLParser):
    """Collects the visible text of elements whose ``data-bt`` is wanted.

    ``card_mode`` collects every ``article`` whose ``data-bt`` is the card
    marker, with the href of its first detail link. Otherwise the first
    element carrying each wanted ``data-bt`` value is collected.
    """

    def __init__(self, wanted: frozenset[str], card_mode: bool):
        super().__init__(convert_charrefs=True)
        self.wanted = wanted
        self.card_mode = card_mode
        self.stack: list[str] = []
        self.hidden = 0
        self.active: list[_Capture] = []
        self.done: list[_Capture] = []
        self.seen: set[str] = set()
        self.cards_started = 0

    def _break(self) -> None:
        for cap in self.active:
            cap.break_line()

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag == "br":
                self._break()
            return
        if tag in BLOCK_TAGS:
            self._break()
        self.stack.append(tag)
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        marker = None
        href = None
        for key, value in attrs:
            if key == "data-bt":
                marker = value
            elif key == "href":
                href = value
        if marker is None:
            return
        if marker == DETAIL_LINK_MARKER and self.card_mode:
            # Only the first detail link of a card counts, even without an href.
            for cap in self.active:
                if not cap.link_seen:
                    cap.link_seen = True
                    cap.link = href
        if self.card_mode:
            if tag == "article" and marker == CARD_MARKER:
                self.active.append(_Capture(marker, len(self.stack), self.cards_started))
                self.cards_started += 1
        elif marker in self.wanted and marker not in self.seen:
            self.seen.add(marker)
            self.active.append(_Capture(marker, len(self.stack)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            if tag == "br":
                self._break()
            return
        if tag not in self.stack:
            return
        while self.stack:
            open_tag = self.stack.pop()
            depth = len(self.stack) + 1
            if open_tag in HIDDEN_TAGS:
                self.hidden -= 1
            if open_tag in BLOCK_TAGS:
                self._break()
            still_open = []
            for cap in self.active:
                if cap.depth == depth:
                    cap.break_line()
                    self.done.append(cap)
                else:
                    still_open.append(cap)
            self.active = still_open
            if open_tag == tag:
                break

    def handle_data(self, data):
        if self.hidden:
            return
        for cap in self.active:
            cap.current.append(data)

    def finish(self) -> list[_Capture]:
        self.close()
        for cap in self.active:
            cap.break_line()
            self.done.append(cap)
        self.active = []
        return self.done


def visible_text(html: str) -> str:
    """Visible text of a whole fragment (used by tests and small helpers)."""
    parser = _SectionParser(frozenset(), card_mode=False)
    root = _Capture("", 0)
    parser.active.append(root)
    parser.feed(html)
    parser.finish()
    return root.text()


def _absolute(link: str | None, page_url: str | None) -> str | None:
    """The link resolved against its page; as it stands if either is no valid URL."""
    link = link.strip() if link is not None else None
    if link is None or not page_url:
        return link
    try:
        return urljoin(page_url, link)
    except ValueError:
        return link


def page_cards(html: str | None, page_url: str | None) -> list[tuple[int, str | None, str]]:
    """Cards of one listing page: ``(card_pos, absolute href or None, card_text)``."""
    if not html:
        return []
    parser = _SectionParser(frozenset(), card_mode=True)
    parser.feed(html)
    caps = parser.finish()
    # Order cards by where they started: an outer card that closes after an
    # inner one still comes first.
    caps.sort(key=lambda c: c.order)
    return [(pos, _absolute(cap.link, page_url), cap.text()) for pos, cap in enumerate(caps)]


def page_sections(html: str | None, markers: tuple[str, ...]) -> list[str | None]:
    """Visible text of the first element carrying each marker, ``None`` if absent."""
    if html is None:
        return [None] * len(markers)
    parser = _SectionParser(frozenset(markers), card_mode=False)
    parser.feed(html)
    found = {cap.marker: cap.text() for cap in parser.finish()}
    return [found.get(m) for m in markers]
