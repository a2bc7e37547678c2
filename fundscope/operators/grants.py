"""The grant table: cards, details, exports, and the joins between them.

Shuffle plan of a full build: card de-duplication groups on
``(campus, href)``; detail reduction groups on ``href`` with partial
aggregation; the listing-to-detail join is an equi-join on ``href``.
Cards without a link are de-duplicated on their text and take a join key of
their own that no detail link can equal, so they spread like other keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.text import (CATEGORY_HEADERS, DASHES, digits_long, plain_int,
                                      strip_prefix_to, text_lines)
from fundscope.operators.records import (card_fields, category_columns, category_fields,
                                         funding_columns, funding_fields, summary_fields)

CARD_COLUMNS = ["title", "funder", "investigator", "abstract", "funding_amount", "start_year",
                "end_year"]
DETAIL_COLUMNS = ["funding_amount", "start_year", "start_month", "start_day", "end_year",
                  "end_month", "end_day", "resulting_publications", "tldr", "key_highlights",
                  "top_keywords", "fields_of_research", "units_of_assessment",
                  "health_categories", "research_activity_codes", "sdg_goals"]
GRANT_COLUMNS = ["campus", "href", "title", "funder", "investigator", "abstract",
                 "funding_amount", "start_year", "start_month", "start_day", "end_year",
                 "end_month", "end_day", "resulting_publications", "tldr", "key_highlights",
                 "top_keywords", "fields_of_research", "units_of_assessment",
                 "health_categories", "research_activity_codes", "sdg_goals"]
GRANT_TYPES = {
    "campus": "string", "href": "string", "title": "string", "funder": "string",
    "investigator": "string", "abstract": "string", "funding_amount": "bigint",
    "start_year": "int", "start_month": "int", "start_day": "int", "end_year": "int",
    "end_month": "int", "end_day": "int", "resulting_publications": "int", "tldr": "string",
    "key_highlights": "array<string>", "top_keywords": "array<string>",
    "fields_of_research": "array<string>", "units_of_assessment": "array<string>",
    "health_categories": "array<string>", "research_activity_codes": "array<string>",
    "sdg_goals": "array<string>",
}
# Fields a detail page replaces only when its own value is not null.
PREFERRED_FROM_DETAIL = ["funding_amount", "start_year", "end_year"]


def own_key(key: Column, *columns: str) -> Column:
    """``key`` as text or, where it is null, a text made from ``columns`` that no key equals.

    Rows without a key so keep out of a left join's matches, spread over its tasks like the
    others; null keys would all meet in one task.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), F.xxhash64(*columns).cast("string")))


# ---------------------------------------------------------------- listing side

def _wanted(names: list[str], columns: list[str] | None) -> list[str]:
    return names if columns is None else [c for c in names if c in columns]


def distinct_cards(cards: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One parsed card per ``(campus, href)``; link-less cards once per text.

    ``cards`` is :func:`fundscope.operators.pages.extract_cards` output with
    ``fetched_at`` carried along. When the same grant is shown more than once,
    the card from the latest fetch wins (then greater page id, then earlier
    position), so the choice does not depend on input order. ``columns`` limits the card fields
    carried along, since Spark can't drop parts of a struct it takes the maximum of.
    """
    kept = _wanted(CARD_COLUMNS, columns)
    parsed = cards.select(
        F.col("campus_slug").alias("campus"), "href", "card_text", "fetched_at", "page_id",
        "card_pos", *card_fields(F.col("card_text")))
    pick = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("card_pos")).alias("neg_pos"),
                    *[F.col(c) for c in kept])
    text_key = F.when(F.col("href").isNull(), F.col("card_text")).alias("text_key")
    return (parsed.groupBy("campus", "href", text_key)
            .agg(F.max(pick).alias("c"))
            .select("campus", "href", *[F.col("c." + c).alias(c) for c in kept]))


# ---------------------------------------------------------------- detail side

def detail_fields(sections: DataFrame) -> DataFrame:
    """All parsed fields of each successful detail fetch (sections as extracted)."""
    return sections.select(
        "detail_id", "href", "fetched_at",
        *summary_fields(F.col("tldr_text"), F.col("highlights_text"), F.col("keywords_text")),
        *category_fields(text_lines(F.col("categories_text"))),
        *funding_fields(text_lines(F.col("details_text"))))


def latest_per_link(fetches: DataFrame, columns: list[str]) -> DataFrame:
    """The fetch with the greatest ``(fetched_at, detail_id)`` per href, with a count.

    A grouped ``max`` of a struct: partial aggregation keeps one candidate per
    href per task before the shuffle, so repeated fetches never pile up.
    """
    pick = F.struct("fetched_at", "detail_id", *columns)
    return (fetches.groupBy("href")
            .agg(F.max(pick).alias("d"), F.count(F.lit(1)).alias("fetch_count"))
            .select("href", F.col("d.detail_id").alias("detail_id"),
                    F.col("d.fetched_at").alias("fetched_at"),
                    *[F.col("d." + c).alias(c) for c in columns], "fetch_count"))


def latest_detail_per_link(details: DataFrame) -> DataFrame:
    """Latest successful fetch per link (status 200 with HTML) and how many there were."""
    ok = details.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    return latest_per_link(ok.select("href", "fetched_at", "detail_id"), [])


def latest_details(sections: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parsed detail fields (all, or those in ``columns``) of the latest successful fetch of each link."""
    return latest_per_link(detail_fields(sections), _wanted(DETAIL_COLUMNS, columns))


# ---------------------------------------------------------------- the grant table

def build_grants(cards: DataFrame, details: DataFrame | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """The typed grant table: distinct cards enriched with their latest details.

    ``cards`` as :func:`distinct_cards` gives; ``details`` as
    :func:`latest_details` gives, or None for a listing-only run, in which
    case no join is planned at all. A non-null detail amount, start year or
    end year replaces the card's; month, day, publications and the summary
    and category lists come from details only.

    One left join on the link, so the cards are computed only once. ``columns`` limits the result, and
    what the inputs must hold, to some of the grant columns.
    """
    if details is None:
        return _card_only(cards, columns)
    keyed = cards.withColumn("_link", own_key(F.col("href"), "campus", *_wanted(CARD_COLUMNS, cards.columns)))
    d = details.select(F.col("href").alias("_link"),
                       *[F.col(c).alias("d_" + c) for c in _wanted(DETAIL_COLUMNS, columns)])
    joined = keyed.join(d, "_link", "left")
    out = []
    for c in _wanted(GRANT_COLUMNS, columns):
        if c in PREFERRED_FROM_DETAIL:
            out.append(F.coalesce(F.col("d_" + c), F.col(c)).alias(c))
        elif c in DETAIL_COLUMNS:
            out.append(F.col("d_" + c).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(out)


def _card_only(cards: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Grant rows from card values alone, detail-only columns null."""
    have = set(cards.columns)
    return cards.select([F.col(c) if c in have else F.lit(None).cast(GRANT_TYPES[c]).alias(c)
                         for c in _wanted(GRANT_COLUMNS, columns)])


# ---------------------------------------------------------------- exports

EXPORT_FILE_RE = r"([^/]+)_grants_scraped\.json$"


def campus_of_file(source_file: Column) -> Column:
    """The campus slug: the file name with ``_grants_scraped.json`` removed."""
    name = F.regexp_extract(source_file, EXPORT_FILE_RE, 1)
    return F.when(name != "", name)


def run_date_of(source_file: Column) -> Column:
    """The run date: the folder right after ``exports/``."""
    return F.try_to_date(F.regexp_extract(source_file, r"exports/([^/]+)/", 1), "yyyy-MM-dd")


def normalize_grant_exports(exports: DataFrame, keys: tuple[str, ...] | list[str] = ("source_file", "record_key")
                            ) -> DataFrame:
    """Exported scraper records, legacy and current, in the canonical grant columns.

    The campus comes from the file name; the investigator loses one leading
    'to '. When the start year is a dash the record had no amount: the
    amount slot holds the start year and the amount is null. Years read
    '2021.0' as 2021. Month, day and publications are read from
    ``section_details``; the research-category list lacks its first header,
    so that header is put back before the list is cut. ``keys`` are carried along unchanged.
    """
    dash_start = F.col("start_year").isin(DASHES)
    by_name = funding_columns(text_lines(F.col("section_details")))
    first_header = CATEGORY_HEADERS[0][0]
    cat_by_name = category_columns(
        F.concat(F.array(F.lit(first_header)), F.col("research_categories")))
    return exports.select(
        campus_of_file(F.col("source_file")).alias("campus"),
        *keys, "href", "title", "funder",
        strip_prefix_to(F.col("investigator")).alias("investigator"),
        "abstract",
        F.when(dash_start, F.lit(None).cast("bigint"))
         .otherwise(digits_long(F.col("funding_amount_usd"))).alias("funding_amount"),
        F.when(dash_start, plain_int(F.col("funding_amount_usd")))
         .otherwise(plain_int(F.col("start_year"))).alias("start_year"),
        by_name["start_month"], by_name["start_day"],
        plain_int(F.col("end_year")).alias("end_year"),
        by_name["end_month"], by_name["end_day"], by_name["resulting_publications"],
        "tldr", "key_highlights", "top_keywords",
        cat_by_name["fields_of_research"],
        "units_of_assessment",
        cat_by_name["health_categories"],
        cat_by_name["research_activity_codes"],
        "sdg_goals",
    )


def enrich_grants(grants: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Exported grants with fresh detail fields matched by link.

    A left join on ``href``: the row count never changes, and rows without a
    link match nothing. A non-null detail amount, start year, end year or
    tldr replaces the export's; ``matched`` tells whether a detail was found.
    Without details the grants come back as they are, ``matched`` false.
    """
    prefer = ["funding_amount", "start_year", "end_year", "tldr"]
    if details is None:
        return grants.withColumn("matched", F.lit(False))
    d = details.select(F.col("href").alias("_link"), F.lit(True).alias("_hit"),
                       *[F.col(c).alias("d_" + c) for c in prefer])
    linked = grants.withColumn("_link", own_key(F.col("href"), *grants.columns)).join(d, "_link", "left")
    cols = [F.coalesce(F.col("d_" + c), F.col(c)).alias(c) if c in prefer else F.col(c)
            for c in grants.columns]
    return linked.select(*cols, F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


def filter_grants(grants: DataFrame, campuses: list[str] | DataFrame | None = None,
                  exclude_funders: list[str] | DataFrame | None = None) -> DataFrame:
    """Grants of chosen campuses without chosen funders; a null funder is kept.

    Lists become ``isin`` filters; tables (one column each: ``campus`` and
    ``funder``) become semi and anti joins, so long lists never reach the
    driver.
    """
    out = grants
    if isinstance(campuses, DataFrame):
        out = out.join(campuses.select(F.col(campuses.columns[0]).alias("campus")).distinct(),
                       "campus", "left_semi")
    elif campuses is not None:
        out = out.where(F.col("campus").isin(list(campuses)))
    if isinstance(exclude_funders, DataFrame):
        ex = exclude_funders.select(F.col(exclude_funders.columns[0]).alias("_f")).distinct()
        named = out.where(F.col("funder").isNotNull())
        kept = named.join(ex, named["funder"] == ex["_f"], "left_anti")
        out = kept.unionByName(out.where(F.col("funder").isNull()))
    elif exclude_funders:
        out = out.where(F.col("funder").isNull() | ~F.col("funder").isin(list(exclude_funders)))
    return out


def stack_tables(frames: list[DataFrame], cast_conflicts_to_string: bool = True) -> DataFrame:
    """Append tables by column name in first-seen column order, gaps as null.

    Duplicates are kept. A column whose types differ between inputs is cast
    to string first, since a text/number union fails under ANSI mode.
    """
    if not frames:
        raise ValueError("stack_tables needs at least one table")
    types: dict[str, set[str]] = {}
    order: list[str] = []
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                types[field.name] = set()
                order.append(field.name)
            types[field.name].add(field.dataType.simpleString())
    conflict = {c for c, t in types.items() if len(t) > 1} if cast_conflicts_to_string else set()
    out = None
    for f in frames:
        g = f.select([F.col(c).cast("string").alias(c) if c in conflict else F.col(c)
                      for c in f.columns])
        out = g if out is None else out.unionByName(g, allowMissingColumns=True)
    return out.select(order)
