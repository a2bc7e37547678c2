"""Column expressions for reading values out of scraped text.

Everything here is a native Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines that separate a start date from an end date: ASCII hyphen-minus and
# the Unicode hyphen, non-breaking hyphen, figure dash, en dash, em dash and
# horizontal bar (U+2010 to U+2015).
DASHES = ["-", "‐", "‑", "‒", "–", "—", "―"]

# English month names and their three-letter abbreviations, plus "Sept".
MONTHS = {
    "January": 1, "February": 2, "March": 3, "April": 4, "May": 5, "June": 6,
    "July": 7, "August": 8, "September": 9, "October": 10, "November": 11, "December": 12,
    "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "Jun": 6, "Jul": 7, "Aug": 8, "Sep": 9,
    "Oct": 10, "Nov": 11, "Dec": 12, "Sept": 9,
}

# Header lines of the research-category side section, in page order, and the
# grant column each one fills.
CATEGORY_HEADERS = [
    ("Fields of Research (ANZSRC 2020)", "fields_of_research"),
    ("Units of Assessment", "units_of_assessment"),
    ("Health Category (HRCS)", "health_categories"),
    ("Research Activity Codes (HRCS)", "research_activity_codes"),
    ("Sustainable Development Goals", "sdg_goals"),
]

# Labels of the funding side section.
AMOUNT_LABEL = "Funding amount"
PERIOD_LABEL = "Funding period"
PUBLICATIONS_LABEL = "Resulting DOD publications"

# The text of the button that closes a card or sends a card to its detail page.
SUMMARIZE = "Summarize"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_long(c: Column | str) -> Column:
    """All ASCII digits of the text joined and read as a 64-bit integer.

    'USD 1,200' -> 1200, '-5' -> 5, '1.5M' -> 15. No digits, null input or a
    value beyond the 64-bit range gives null.
    """
    return F.regexp_replace(col_(c), "[^0-9]", "").try_cast("bigint")


def digits_long_upto18(c: Column | str) -> Column:
    """Like :func:`digits_long`, but more than 18 digits gives null."""
    d = F.regexp_replace(col_(c), "[^0-9]", "")
    return F.when(F.length(d).between(1, 18), d.cast("bigint"))


def plain_int(c: Column | str) -> Column:
    """A whole number written as digits (optionally '.0...'), else null.

    Reads '2021' and '2021.0' as 2021; '2021.5', 'n/a' and '' give null.
    """
    s = F.trim(col_(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+(\.0*)?$"),
                  F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def is_dash(c: Column | str) -> Column:
    """True when the whole line is one dash character."""
    return col_(c).isin(DASHES)


def month_number(c: Column | str) -> Column:
    """Month 1-12 from an English month name or abbreviation (case-sensitive)."""
    m = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    c = col_(c)
    return F.when(c.isNotNull(), F.try_element_at(m, c)).cast("int")


def strip_prefix_to(c: Column | str) -> Column:
    """Remove one leading 'to ' (the listing's investigator prefix)."""
    c = col_(c)
    return F.when(c.startswith("to "), F.substring(c, 4, 1 << 30)).otherwise(c)


def text_lines(c: Column | str) -> Column:
    """Split text into its lines; null stays null."""
    return F.split(col_(c), "\n")


def line(lines: Column, index: Column | int) -> Column:
    """0-based line access that gives null when out of range."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.when(idx >= 0, F.get(lines, idx))


def day_of(dm: Column) -> Column:
    """Day from a 'day Month' line: the text before the first space, if digits."""
    head = F.substring_index(dm, " ", 1)
    return F.when(head.rlike("^[0-9]+$"), head.try_cast("int"))


def month_text_of(dm: Column) -> Column:
    """The text after the first space of a 'day Month' line, null without one."""
    pos = F.instr(dm, " ")
    return F.when(pos > 0, dm.substr(pos + 1, F.lit(1 << 30)))


def cut_sections(lines: Column, headers: list[tuple[str, str]] = CATEGORY_HEADERS) -> list[Column]:
    """Cut a list of lines into one list per header line.

    Each list holds the lines after the first occurrence of its header up to
    the next header line of any kind, or the end. An absent header gives null,
    a header with no lines an empty list, and lines before the first header are
    dropped. The order of headers does not matter. Returns one column per
    header, aliased with the header's column name.
    """
    names = [h for h, _ in headers]
    out = []

    def next_header_after(start: Column) -> Column:
        return F.array_min(F.transform(
            lines, lambda x, i: F.when(x.isin(names) & (i + 1 > start), i + 1)))

    for header, name in headers:
        start = F.array_position(lines, header)  # 1-based, 0 when absent
        nxt = next_header_after(start)
        end = F.coalesce(nxt, F.size(lines) + 1)
        out.append(F.when(start > 0, F.slice(lines, start + 1, end - start - 1)).alias(name))
    return out


def first_index(lines: Column, predicate, after: int = -1) -> Column:
    """0-based index of the first line after ``after`` meeting ``predicate``, else null."""
    return F.array_min(F.transform(lines, lambda x, i: F.when((i > after) & predicate(x), i)))

