"""Typed grant fields from the visible text of cards and detail sections.

All parsing is done with native array and string expressions: a block of
text is split into lines once, and each field is a position or label lookup
in that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.text import (AMOUNT_LABEL, CATEGORY_HEADERS, PERIOD_LABEL,
                                      PUBLICATIONS_LABEL, SUMMARIZE, cut_sections, day_of,
                                      digits_long, digits_long_upto18, first_index, is_dash,
                                      line, month_number, month_text_of, plain_int,
                                      strip_prefix_to, text_lines)

FUNDING_FIELDS = ["funding_amount", "start_year", "start_month", "start_day", "end_year",
                  "end_month", "end_day", "resulting_publications"]


# ---------------------------------------------------------------- cards

def card_fields(card_text: Column) -> list[Column]:
    """Typed fields of one card's text lines.

    Lines 0-3 are title, funder, investigator and abstract. The start year is
    the line just before the first dash line after line 3 and the end year the
    line after it if that is four digits. Line 4 is the amount unless it is
    the start year (a card without amount) or the closing ``Summarize`` line.
    """
    lines = text_lines(card_text)
    dash = first_index(lines, is_dash, after=3)
    start_line = line(lines, dash - 1)
    end_line = line(lines, dash + 1)
    amount_line = line(lines, 4)
    amount = F.when((F.coalesce(dash - 1, F.lit(-1)) != 4) & (amount_line != SUMMARIZE),
                    digits_long_upto18(amount_line))
    return [
        line(lines, 0).alias("title"),
        line(lines, 1).alias("funder"),
        strip_prefix_to(line(lines, 2)).alias("investigator"),
        line(lines, 3).alias("abstract"),
        amount.alias("funding_amount"),
        plain_int(start_line).alias("start_year"),
        F.when(end_line.rlike("^[0-9]{4}$"), end_line.cast("int")).alias("end_year"),
    ]


def parse_cards(cards: DataFrame) -> DataFrame:
    """Typed grant fields of every card (see :func:`card_fields`)."""
    return cards.select("page_id", "card_pos", "campus_slug", "href",
                        *card_fields(F.col("card_text")))


def split_cards_raw(cards: DataFrame) -> DataFrame:
    """The legacy card layout: lines by fixed position, every value untouched.

    Line 4 is the amount, line 5 the start year if the card has over 5 lines
    and line 7 the end year if it has over 8; a card without amount therefore
    shows its year as the amount and a dash as the start year.
    """
    lines = text_lines(F.col("card_text"))
    n = F.size(lines)
    return cards.select(
        "page_id", "card_pos", "campus_slug",
        line(lines, 0).alias("title"),
        line(lines, 1).alias("funder"),
        line(lines, 2).alias("investigator"),
        line(lines, 3).alias("abstract"),
        line(lines, 4).alias("funding_amount_usd"),
        F.when(n > 5, line(lines, 5)).alias("start_year"),
        F.when(n > 8, line(lines, 7)).alias("end_year"),
    )


# ---------------------------------------------------------------- details

def _non_blank(c: Column) -> Column:
    return F.when(c.rlike(r"\S"), c)


def summary_fields(tldr_text: Column, highlights_text: Column,
                   keywords_text: Column) -> list[Column]:
    """tldr as text; highlights and keywords one element per line; blank -> null."""
    return [
        _non_blank(tldr_text).alias("tldr"),
        text_lines(_non_blank(highlights_text)).alias("key_highlights"),
        text_lines(_non_blank(keywords_text)).alias("top_keywords"),
    ]


def parse_summaries(sections: DataFrame) -> DataFrame:
    """Summary text and highlight and keyword lists of each detail fetch."""
    return sections.select("detail_id", "href",
                           *summary_fields(F.col("tldr_text"), F.col("highlights_text"),
                                           F.col("keywords_text")))


def category_fields(lines: Column) -> list[Column]:
    """The five research-category lists cut from the section's lines."""
    return cut_sections(lines, CATEGORY_HEADERS)


def category_columns(lines: Column) -> dict[str, Column]:
    """The five research-category lists by column name."""
    return dict(zip([name for _, name in CATEGORY_HEADERS], category_fields(lines)))


def parse_categories(sections: DataFrame) -> DataFrame:
    """Research-category lines of each detail fetch cut into five lists."""
    return sections.select("detail_id", "href",
                           *category_fields(text_lines(F.col("categories_text"))))


def _period_lines(lines: Column) -> tuple[Column, Column, Column, Column]:
    """Start-year line, start 'day Month' line, end-year line, end 'day Month' line.

    After ``Funding period`` come the start year and a 'day Month' line; a
    dash line then introduces the end year and its 'day Month' line. A dash
    straight after the start year means the start has no day and month.
    """
    period_at = F.array_position(lines, PERIOD_LABEL)  # 1-based label = 0-based next line
    has_period = period_at > 0
    dash_first = F.coalesce(is_dash(line(lines, period_at + 1)), F.lit(False))
    dash_second = F.coalesce(is_dash(line(lines, period_at + 2)), F.lit(False))
    start_year = F.when(has_period, line(lines, period_at))
    start_dm = F.when(has_period & ~dash_first, line(lines, period_at + 1))
    end_at = F.when(has_period & dash_first, period_at + 2) \
        .when(has_period & dash_second, period_at + 3)
    return start_year, start_dm, line(lines, end_at), line(lines, end_at + 1)


def funding_columns(lines: Column) -> dict[str, Column]:
    """Amount, start and end dates and publication count from funding lines.

    The amount is the digits of the line after ``Funding amount`` and the
    count the line after ``Resulting DOD publications``; dates are read as in
    :func:`_period_lines`. Missing labels or lines give null.
    """
    amount_at = F.array_position(lines, AMOUNT_LABEL)
    pubs_at = F.array_position(lines, PUBLICATIONS_LABEL)
    start_year, start_dm, end_year, end_dm = _period_lines(lines)
    cols = {
        "funding_amount": F.when(amount_at > 0, digits_long(line(lines, amount_at))),
        "start_year": plain_int(start_year),
        "start_month": month_number(month_text_of(start_dm)),
        "start_day": day_of(start_dm),
        "end_year": plain_int(end_year),
        "end_month": month_number(month_text_of(end_dm)),
        "end_day": day_of(end_dm),
        "resulting_publications": F.when(pubs_at > 0, plain_int(line(lines, pubs_at))),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def funding_fields(lines: Column) -> list[Column]:
    """The columns of :func:`funding_columns`, in grant-column order."""
    return list(funding_columns(lines).values())


def funding_date_lines(lines: Column) -> tuple[Column, Column]:
    """The start and end 'day Month' lines that :func:`funding_fields` reads."""
    _, start_dm, _, end_dm = _period_lines(lines)
    return start_dm, end_dm


def parse_funding_details(sections: DataFrame) -> DataFrame:
    """Funding amount, dates and publication count of each detail fetch."""
    return sections.select("detail_id", "href",
                           *funding_fields(text_lines(F.col("details_text"))))


def normalize_months(sections: DataFrame) -> DataFrame:
    """Month numbers of the 'day Month' lines read from funding sections.

    One row per detail fetch and ``which`` ('start' or 'end') whose line
    exists; month is null for anything but an English month name or
    abbreviation ('Sept' included), compared case-sensitively.
    """
    start_dm, end_dm = funding_date_lines(text_lines(F.col("details_text")))
    pairs = F.array(
        F.struct(F.lit("start").alias("which"), start_dm.alias("dm")),
        F.struct(F.lit("end").alias("which"), end_dm.alias("dm")))
    return (sections.select("detail_id", F.explode(pairs).alias("p"))
            .where(F.col("p.dm").isNotNull())
            .select("detail_id", F.col("p.which").alias("which"),
                    month_text_of(F.col("p.dm")).alias("month_text"),
                    month_number(month_text_of(F.col("p.dm"))).alias("month"),
                    day_of(F.col("p.dm")).alias("day")))


def compact_attributes(funding: DataFrame) -> DataFrame:
    """A map of only the funding attributes each fetch actually has.

    Values are decimal text; zero is kept; a fetch with none gets an empty map.
    """
    pairs = [x for name in FUNDING_FIELDS for x in (F.lit(name), F.col(name).cast("string"))]
    attrs = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return funding.select("detail_id", attrs.alias("attributes"),
                          F.size(attrs).alias("attribute_count"))
