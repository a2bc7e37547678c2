"""University award records: de-duplication, totals, shares, growth and lateness.

Award records arrive with exact repeats (the same ``award_id`` on identical
rows). Every total first collapses them with one hash shuffle on
``award_id``; the following aggregations are partial (map-side) and shuffle
only one row per group and task, so the hot sponsor that holds a tenth of
all rows costs no more than any other group. Windows run only over
aggregated tables (campus by year, campus by sponsor), never over records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.text import col_

_DAY_MICROS = 86_400 * 1_000_000


def total(c: str | Column) -> Column:
    """Sum that ignores nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def leading_year(label: Column | str) -> Column:
    """The integer before the first hyphen of a fiscal-year label ('2012-13' -> 2012).

    Labels without a hyphen, or with a non-number before it, give null.
    """
    label = col_(label)
    head = F.substring_index(label, "-", 1)
    return F.when(F.instr(label, "-") > 0,
                  F.when(F.trim(head).rlike("^[0-9]+$"), F.trim(head).try_cast("int")))


def dedupe_awards(awards: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``award_id`` with its values and how many input rows carried it.

    Rows sharing an ``award_id`` are exact copies, so grouping on the id and
    the wanted value columns is the same as grouping on the id alone; with
    only key columns the aggregation is hash based (no sort) and partial
    aggregation collapses copies before the shuffle.
    """
    cols = columns or [c for c in awards.columns if c != "award_id"]
    return (awards.groupBy("award_id", *cols)
            .agg(F.count(F.lit(1)).alias("copies")))


def distinct_records(awards: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Award records with repeats collapsed and ``campus`` = trimmed campus label.

    ``columns`` are the value columns the caller needs (default all); only
    they are read from the scan.
    """
    cols = columns or [c for c in awards.columns if c != "award_id"]
    if "campus_label" not in cols:
        cols = [*cols, "campus_label"]
    return (awards.select("award_id", *cols).distinct()
            .withColumn("campus", F.trim(F.col("campus_label"))))


def campus_totals(records: DataFrame, rank: bool = True) -> DataFrame:
    """Award count and dollars per campus and fiscal year, ranked within each year.

    ``records`` as :func:`distinct_records` gives. ``rank_in_year`` is 1 for
    the largest dollar amount of the year, ties by campus.
    """
    totals = (records.groupBy("campus", "fiscal_year")
              .agg(F.count(F.lit(1)).alias("award_count"),
                   total("award_amount").alias("dollar_amount")))
    if not rank:
        return totals
    w = Window.partitionBy("fiscal_year").orderBy(F.col("dollar_amount").desc(),
                                                  F.col("campus").asc())
    return totals.withColumn("rank_in_year", F.row_number().over(w))


SPONSOR_KEYS = ["sponsor_name", "sponsor_location", "sponsor_type", "campus", "fiscal_year"]


def sponsor_totals(records: DataFrame) -> DataFrame:
    """Award count and dollars per sponsor, location, type, campus and fiscal year.

    One five-key aggregation in place of a loop over years and campuses; a
    null in any key is a group of its own.
    """
    return (records.groupBy(*SPONSOR_KEYS)
            .agg(F.count(F.lit(1)).alias("award_count"),
                 total("award_amount").alias("dollar_amount")))


def select_fiscal_years(df: DataFrame, col: str = "fiscal_year", first: int = 2005,
                        last: int = 2022) -> DataFrame:
    """Rows whose fiscal-year label leads with a year in ``[first, last]``.

    Adds ``fy_start``. Labels without a numeric leading year are dropped.
    The filter is a plain predicate, so it runs inside the scan's stage.
    """
    fy = leading_year(F.col(col))
    return df.withColumn("fy_start", fy).where(F.col("fy_start").between(first, last))


def campus_funding_growth(totals: DataFrame) -> DataFrame:
    """Year-over-year change and running total of each campus's award dollars.

    ``totals`` as :func:`campus_totals` gives. The previous year is the one
    whose leading year is exactly one less (a range frame), so a gap year
    gives a null previous amount rather than an older year's.
    """
    t = totals.withColumn("_fy", leading_year("fiscal_year"))
    by_year = Window.partitionBy("campus").orderBy("_fy")
    prev = F.sum("dollar_amount").over(by_year.rangeBetween(-1, -1))
    running = F.sum("dollar_amount").over(by_year.rangeBetween(Window.unboundedPreceding, 0))
    out = t.select("campus", "fiscal_year", "dollar_amount",
                   prev.cast("bigint").alias("prev_dollars"),
                   running.cast("bigint").alias("cumulative_dollars"))
    change = F.col("dollar_amount") - F.col("prev_dollars")
    growth = F.when(F.col("prev_dollars") != 0, change / F.col("prev_dollars"))
    return out.select("campus", "fiscal_year", "dollar_amount", "prev_dollars",
                      change.alias("change"), growth.cast("double").alias("growth"),
                      "cumulative_dollars")


def sponsor_type_share(records: DataFrame) -> DataFrame:
    """Each sponsor type's share of a campus's award dollars in a fiscal year."""
    by_type = (records.groupBy("campus", "fiscal_year", "sponsor_type")
               .agg(total("award_amount").alias("dollar_amount")))
    campus_year = F.sum("dollar_amount").over(Window.partitionBy("campus", "fiscal_year"))
    return by_type.select(
        "campus", "fiscal_year", "sponsor_type", "dollar_amount",
        F.when(campus_year != 0, F.col("dollar_amount") / campus_year).alias("share"))


def fiscal_year_end_micros(label: Column | str) -> Column:
    """Microseconds since the epoch of 1 July 00:00 UTC after the fiscal year's start.

    Built from ``unix_date`` so the result does not depend on the session
    time zone.
    """
    y = leading_year(label)
    return F.unix_date(F.make_date(y + 1, F.lit(7), F.lit(1))).cast("bigint") * _DAY_MICROS


def late_award_records(records: DataFrame, days: int = 365) -> DataFrame:
    """Per campus and fiscal year, records entered more than ``days`` after the year ended."""
    lateness = F.unix_micros("recorded_at") - fiscal_year_end_micros("fiscal_year")
    return (records.where(lateness > days * _DAY_MICROS)
            .groupBy("campus", "fiscal_year")
            .agg(F.count(F.lit(1)).alias("late_count"),
                 total("award_amount").alias("late_dollars")))


def approx_distinct_sponsors(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sponsor names per campus and fiscal year (HyperLogLog++).

    Sketches merge across tasks, so each group costs a fixed-size buffer no
    matter how many rows it has; repeats do not change an estimate, so no
    de-duplication pass is needed. ``records`` need only a trimmed ``campus``.
    """
    return (records.groupBy("campus", "fiscal_year")
            .agg(F.approx_count_distinct("sponsor_name", rsd).alias("sponsors")))


def award_amount_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile award per sponsor type and fiscal year.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group size.
    """
    q = F.percentile_approx("award_amount", [0.5, 0.9], accuracy)
    return (records.where(F.col("award_amount").isNotNull())
            .groupBy("sponsor_type", "fiscal_year")
            .agg(F.count(F.lit(1)).alias("awards"), q.alias("_q"))
            .select("sponsor_type", "fiscal_year", "awards",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def top_sponsors_per_campus(records: DataFrame, k: int = 10) -> DataFrame:
    """Each campus's ``k`` largest named sponsors by dollars, with their share.

    The ranking window carries only a ``row_number`` filter, so Spark plans a
    window group limit that keeps ``k`` rows per campus and task before the
    shuffle; campus totals for the share come from a separate aggregate of
    the (small) sponsor table.
    """
    named = records.where(F.col("sponsor_name").isNotNull())
    per_sponsor = (named.groupBy("campus", "sponsor_name")
                   .agg(total("award_amount").alias("dollar_amount"),
                        F.count(F.lit(1)).alias("award_count")))
    campus_total = per_sponsor.groupBy("campus").agg(F.sum("dollar_amount").alias("_campus"))
    w = Window.partitionBy("campus").orderBy(F.col("dollar_amount").desc(),
                                             F.col("sponsor_name").asc())
    top = (per_sponsor.withColumn("position", F.row_number().over(w))
           .where(F.col("position") <= k))
    return (top.join(campus_total, "campus")
            .select("campus", "position", "sponsor_name", "dollar_amount", "award_count",
                    F.when(F.col("_campus") != 0, F.col("dollar_amount") / F.col("_campus"))
                    .alias("share")))


def sponsor_type_trend(records: DataFrame) -> DataFrame:
    """Award count, dollars and share of the year's dollars per sponsor type and fiscal year.

    Over all campuses. The share's denominator is a window over the small
    (type by year) table, not over records.
    """
    by_type = (records.groupBy("sponsor_type", "fiscal_year")
               .agg(F.count(F.lit(1)).alias("award_count"),
                    total("award_amount").alias("dollar_amount")))
    year_total = F.sum("dollar_amount").over(Window.partitionBy("fiscal_year"))
    return by_type.select("sponsor_type", "fiscal_year", "award_count", "dollar_amount",
                          F.when(year_total != 0, F.col("dollar_amount") / year_total)
                          .alias("share_of_year"))
