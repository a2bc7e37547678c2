"""Completeness and validity checks of stored fetches and built grants.

Each check is a set of aggregations and semi/anti joins keyed on the detail
link. Per-link reductions (``max`` of a struct, conditional counts) run
map-side before their shuffle, so a link fetched many times or a campus
holding a fifth of all cards still sends one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRANT_RULES = ["bad_amount", "bad_day", "bad_month", "end_before_start", "missing_funder",
               "missing_title"]


def link_status(details: DataFrame) -> DataFrame:
    """Per detail link: any successful fetch, failed fetch count, latest fetch's status.

    The latest fetch is the greatest ``fetched_at``, ties by greatest
    ``detail_id``.
    """
    return (details.groupBy("href")
            .agg(F.max(F.col("http_status") == 200).alias("has_ok"),
                 F.count_if(F.col("http_status") != 200).alias("failed"),
                 F.max(F.struct("fetched_at", "detail_id", "http_status"))
                 .getField("http_status").alias("last_status")))


def page_fetch_quality(pages: DataFrame, cards: DataFrame, details: DataFrame) -> DataFrame:
    """Per campus: listing pages, empty pages, cards, links, and detail fetch outcomes.

    ``cards`` as :func:`fundscope.operators.pages.extract_cards` gives.
    """
    page_counts = (pages.join(cards.select("page_id").distinct()
                              .withColumn("_has_cards", F.lit(True)), "page_id", "left")
                   .groupBy("campus_slug")
                   .agg(F.count(F.lit(1)).alias("pages"),
                        F.count_if(F.col("_has_cards").isNull()).alias("empty_pages")))
    card_counts = (cards.groupBy("campus_slug")
                   .agg(F.count(F.lit(1)).alias("cards"),
                        F.count_distinct("href").alias("distinct_links"),
                        F.count_if(F.col("href").isNull()).alias("cards_without_link")))
    links = cards.where(F.col("href").isNotNull()).select("campus_slug", "href").distinct()
    fetches = (links.join(link_status(details), "href")
               .groupBy("campus_slug")
               .agg(F.count_if("has_ok").alias("links_with_detail"),
                    F.sum("failed").alias("failed_fetches")))
    out = page_counts.join(card_counts, "campus_slug", "left").join(fetches, "campus_slug", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campus_slug", "pages", "empty_pages",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
          for c in ["cards", "distinct_links", "cards_without_link", "links_with_detail",
                    "failed_fetches"]])


def grants_without_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Listed links with no successful detail fetch, and the status of their latest try."""
    links = cards.where(F.col("href").isNotNull()).select("campus_slug", "href").distinct()
    return (links.join(link_status(details), "href", "left")
            .where(~F.coalesce("has_ok", F.lit(False)))
            .select("campus_slug", "href", "last_status"))


def orphan_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Detail fetches (any status) whose link is on no stored listing page."""
    listed = cards.where(F.col("href").isNotNull()).select("href").distinct()
    return details.join(listed, "href", "left_anti").select("detail_id", "href", "http_status")


def detail_amount_changes(funding: DataFrame) -> DataFrame:
    """Consecutive successful fetches of a link whose funding amount differs.

    ``funding`` holds one parsed row per successful fetch with ``href``,
    ``fetched_at``, ``detail_id`` and ``funding_amount``. A null amount is a
    value of its own; ``change`` is null when either side is null. The window
    is partitioned by link, so each task sorts only a link's few fetches.
    """
    w = Window.partitionBy("href").orderBy("fetched_at", "detail_id")
    prev = funding.select("href", "detail_id", "funding_amount",
                          F.lag("detail_id").over(w).alias("old_detail_id"),
                          F.lag("funding_amount").over(w).alias("old_amount"))
    return (prev.where(F.col("old_detail_id").isNotNull()
                       & ~F.col("funding_amount").eqNullSafe(F.col("old_amount")))
            .select("href", "old_detail_id", F.col("detail_id").alias("new_detail_id"),
                    "old_amount", F.col("funding_amount").alias("new_amount"),
                    (F.col("funding_amount") - F.col("old_amount")).alias("change")))


def grant_problems(grants: DataFrame) -> DataFrame:
    """Adds ``problems``: the broken rule names, sorted and comma-joined (null if none)."""
    def outside(c, lo, hi):
        return F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))

    checks = {
        "missing_title": F.col("title").isNull() | (F.trim("title") == ""),
        "missing_funder": F.col("funder").isNull() | (F.trim("funder") == ""),
        "bad_amount": F.col("funding_amount").isNull() | (F.col("funding_amount") <= 0),
        "end_before_start": F.coalesce(F.col("end_year") < F.col("start_year"), F.lit(False)),
        "bad_month": outside("start_month", 1, 12) | outside("end_month", 1, 12),
        "bad_day": outside("start_day", 1, 31) | outside("end_day", 1, 31),
    }
    broken = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in GRANT_RULES]))
    return grants.withColumn("problems", F.when(F.size(broken) > 0, F.array_join(broken, ",")))
