"""Funding totals and rankings over the grant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.ordering import number_rows


def total(amount: str = "funding_amount"):
    """Sum that ignores nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")


def funding_by_funder(grants: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Total dollars and grant count per funder, optionally per extra keys too.

    Rows without a funder are dropped; a funder whose amounts are all null
    totals 0; every row counts, repeats included. Partial aggregation runs
    before the shuffle, so a funder holding most rows costs one row per task.
    """
    keys = [*by, "funder"]
    return (grants.where(F.col("funder").isNotNull())
            .groupBy(*keys)
            .agg(total().alias("total_amount"), F.count(F.lit(1)).alias("grant_count")))


def funding_breakdown(totals: DataFrame) -> DataFrame:
    """Funders ranked by total dollars, ties by funder, with the bar-chart label.

    The label is the funder with every space turned into a line break. The
    rank comes from :func:`fundscope.operators.ordering.number_rows`, a range
    partitioned numbering, so no single task has to sort the whole funder
    list however long it grows.
    """
    ranked = number_rows(totals.select("funder", "total_amount"),
                         [F.col("total_amount").desc(), F.col("funder").asc()])
    return ranked.select((F.col("index") + 1).cast("int").alias("rank"), "funder",
                         "total_amount",
                         F.replace(F.col("funder"), F.lit(" "), F.lit("\n")).alias("label"))


def funding_by_start_year(grants: DataFrame) -> DataFrame:
    """Grant count, dollars and unknown amounts per campus and start year."""
    return (grants.groupBy("campus", "start_year")
            .agg(F.count(F.lit(1)).alias("grants"), total().alias("dollars"),
                 F.count_if(F.col("funding_amount").isNull()).alias("unknown_amounts")))


def campus_funder_matrix(grants: DataFrame) -> DataFrame:
    """Dollars of every campus/funder pair with campus and funder subtotals and a total.

    One ``GROUPING SETS`` aggregation: Spark expands each row once per set
    and aggregates all levels in the same shuffle.
    """
    named = grants.where(F.col("funder").isNotNull())
    agg = (named.cube("campus", "funder")
           .agg(F.count(F.lit(1)).alias("grants"), total().alias("dollars"),
                F.grouping_id("campus", "funder").alias("gid")))
    level = (F.when(F.col("gid") == 0, "pair").when(F.col("gid") == 1, "campus")
             .when(F.col("gid") == 2, "funder").otherwise("all"))
    return agg.select(level.alias("level"), "campus", "funder", "grants", "dollars")


def research_field_funding(grants: DataFrame) -> DataFrame:
    """Grant count, dollars and campuses per field of research.

    A grant counts once in each distinct field it lists; grants without
    fields are absent.
    """
    exploded = grants.select("campus", "funding_amount",
                             F.explode(F.array_distinct("fields_of_research")).alias("field"))
    return (exploded.groupBy("field")
            .agg(F.count(F.lit(1)).alias("grants"), total().alias("dollars"),
                 F.count_distinct("campus").alias("campuses")))


def keyword_frequency(grants: DataFrame) -> DataFrame:
    """How many of each funder's grants carry each top keyword (trimmed, lower-cased)."""
    kw = F.array_distinct(F.transform("top_keywords", lambda k: F.lower(F.trim(k))))
    exploded = (grants.where(F.col("funder").isNotNull())
                .select("funder", F.explode(kw).alias("keyword")))
    return exploded.groupBy("funder", "keyword").agg(F.count(F.lit(1)).alias("grants"))


def approx_investigators_per_funder(grants: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct investigators per funder (HyperLogLog++, mergeable sketches)."""
    return (grants.where(F.col("funder").isNotNull() & F.col("investigator").isNotNull())
            .groupBy("funder")
            .agg(F.approx_count_distinct("investigator", rsd).alias("investigators")))


def top_grants(grants: DataFrame, k: int | None = 10) -> DataFrame:
    """Each campus's largest grants first, optionally only the first ``k``.

    Order: amount descending with unknown last, then href, then title. With
    ``k`` set, Spark plans a window group limit that keeps at most ``k`` rows
    per campus in each task before the shuffle, so a campus holding a third
    of all grants still sends only ``k`` rows per task. Without ``k`` all grants are numbered over range
    partitions, so no campus is sorted in one task.
    """
    order = [F.col("funding_amount").desc_nulls_last(), F.col("href").asc_nulls_last(), F.col("title").asc_nulls_last()]
    columns = ["href", "title", "funder", "funding_amount"]
    if k is None:
        numbered = number_rows(grants.select("campus", *columns), order, partition_by=["campus"], index_col="before")
        return numbered.select("campus", (F.col("before") + 1).cast("int").alias("position"), *columns)
    position = F.row_number().over(Window.partitionBy("campus").orderBy(*order)).alias("position")
    return grants.select("campus", position, *columns).where(F.col("position") <= k)


def repeated_grant_titles(grants: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct linked grants, and on how many campuses."""
    linked = grants.where(F.col("href").isNotNull()).select("campus", "href", "title")
    return (linked.groupBy("title")
            .agg(F.count_distinct("href").alias("grants"),
                 F.count_distinct("campus").alias("campuses"))
            .where(F.col("grants") >= 2))


def grant_duration_by_funder(grants: DataFrame) -> DataFrame:
    """Grant lengths in years (end year minus start year) per funder.

    Only grants with a funder and both years count. ``grants`` counts them;
    ``mean_years``, ``min_years`` and ``max_years`` describe their lengths;
    ``dollars`` sums their known amounts.
    """
    dated = grants.where(F.col("funder").isNotNull() & F.col("start_year").isNotNull()
                         & F.col("end_year").isNotNull())
    years = F.col("end_year") - F.col("start_year")
    return (dated.groupBy("funder")
            .agg(F.count(F.lit(1)).alias("grants"), F.avg(years).alias("mean_years"),
                 F.min(years).alias("min_years"), F.max(years).alias("max_years"),
                 total().alias("dollars")))


def active_funding_by_year(grants: DataFrame) -> DataFrame:
    """Active grants and their dollars per campus and calendar year.

    A grant runs from its start to its end year, or in its start year alone when the end is unknown
    or earlier, and spreads its amount equally over them. Grants without a start year count under
    year null. Grants of the same campus and period are added up before they are spread.
    """
    end = F.greatest("start_year", F.coalesce("end_year", "start_year"))
    periods = (grants.groupBy("campus", "start_year", F.when(F.col("start_year").isNotNull(), end).alias("last_year"))
               .agg(F.count(F.lit(1)).alias("grants"), total().alias("dollars")))
    years = F.coalesce(F.sequence("start_year", "last_year"), F.array(F.lit(None).cast("int")))
    return (periods.select("campus", "grants", (F.col("dollars") / F.size(years)).alias("share"),
                           F.explode(years).alias("year"))
            .groupBy("campus", "year")
            .agg(F.sum("grants").alias("active_grants"), F.sum("share").alias("dollars")))


def unbroken_funding(grants: DataFrame) -> DataFrame:
    """Spells of calendar years in each of which an investigator has a grant, with the grants of each.

    A grant runs from its start to its end year, or in its start year alone when the end is unknown or
    earlier. A grant that starts in the year after another ends goes on with its spell. Investigators are told apart by
    campus and exact name; grants without a name or a start year are left out. A window holds one investigator's grants.
    """
    running = (grants.where(F.col("investigator").isNotNull() & F.col("start_year").isNotNull())
               .withColumn("last", F.greatest("start_year", F.coalesce("end_year", "start_year"))))
    by_start = Window.partitionBy("campus", "investigator").orderBy("start_year", "last")
    reached = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_year") > reached + 1, F.lit(True)).cast("int")
    spell = F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    return (running.withColumn("begins", begins).withColumn("spell", spell)
            .groupBy("campus", "investigator", "spell")
            .agg(F.min("start_year").alias("first_year"), F.max("last").alias("last_year"), F.count(F.lit(1)).alias("grants"),
                 F.count_distinct("funder").alias("funders"), total().alias("dollars"))
            .drop("spell"))
