"""Federal prime awards: their current state, and defence money compared across sources.

Both comparisons stack the two sides and aggregate once. A hot campus or a missing title is
reduced to one row per task before the only shuffle, and no pair of records is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.subawards import SUM_TYPE, federal_fiscal_year

DEFENCE_AGENCY = "097"


def valid_date(name: str) -> F.Column:
    """The date that a text column states as ``yyyy-mm-dd``; null for any other text."""
    return F.when(F.col(name).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(name, "yyyy-MM-dd"))


def current_awards(lines: DataFrame) -> DataFrame:
    """The latest line of each award by modification date; amounts that aren't numbers are null.

    Lines equal in award key and modification date are copies, so the latest is unique.
    """
    values = ["awarding_agency_code", "recipient_uei", "award_base_action_date", "total_obligated_amount",
              "prime_award_base_transaction_description", "period_of_performance_start_date"]
    return (lines.groupBy("assistance_award_unique_key")
            .agg(F.max(F.struct("last_modified_date", *values)).alias("a"))
            .select("assistance_award_unique_key", *[F.col("a." + v).alias(v) for v in values])
            .withColumn("total_obligated_amount",
                        F.trim("total_obligated_amount").try_cast("decimal(18,2)")))


def campus_slug_by_uei(crosswalk: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry campus of each recipient identifier; identifiers of several campuses are left out."""
    labels = crosswalk.select("uei", F.upper(F.trim("campus_label")).alias("label"))
    named = registry.select("campus_slug", F.upper(F.trim("recipient_label")).alias("label"))
    return (labels.join(named, "label").groupBy("uei")
            .agg(F.min("campus_slug").alias("campus"), F.max("campus_slug").alias("_last"))
            .where(F.col("campus") == F.col("_last")).drop("_last"))


def title_key(title: str) -> F.Column:
    """A title's lower-cased letters and digits, null when it has none."""
    return F.nullif(F.regexp_replace(F.lower(title), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def match_by_title(grants: DataFrame, awards: DataFrame, campuses: DataFrame) -> DataFrame:
    """Grants and defence awards counted per campus and title, and which side has them.

    ``grants`` holds one current record per grant, ``awards`` as :func:`current_awards` gives,
    ``campuses`` as :func:`campus_slug_by_uei` gives. A missing campus or title matches nothing,
    so each side keeps a row of its own there.
    """
    none = F.lit(None)
    left = grants.select("campus", title_key("title").alias("title_key"), F.lit("only_grants").alias("side"),
                         F.col("funding_amount").alias("grant_amount"), none.cast("decimal(18,2)").alias("award_amount"))
    right = (awards.where(F.col("awarding_agency_code") == DEFENCE_AGENCY)
             .join(campuses, F.col("recipient_uei") == F.col("uei"), "left")
             .select("campus", title_key("prime_award_base_transaction_description").alias("title_key"),
                     F.lit("only_awards").alias("side"), none.cast("bigint").alias("grant_amount"),
                     F.col("total_obligated_amount").alias("award_amount")))
    alone = F.when(F.col("campus").isNull() | F.col("title_key").isNull(), F.col("side")).alias("alone")
    status = F.when(F.min("side") == F.max("side"), F.min("side")).otherwise("both")
    return (left.unionByName(right).groupBy("campus", "title_key", alone)
            .agg(status.alias("status"),
                 F.count_if(F.col("side") == "only_grants").alias("grants"),
                 F.count_if(F.col("side") == "only_awards").alias("awards"),
                 F.coalesce(F.sum("grant_amount"), F.lit(0)).cast("bigint").alias("grant_dollars"),
                 F.coalesce(F.sum("award_amount"), F.lit(0)).cast(SUM_TYPE).alias("award_dollars"))
            .drop("alone"))


def defence_money_by_campus(awards: DataFrame, subaward_totals: DataFrame) -> DataFrame:
    """Direct defence awards next to defence subawards, per campus and federal fiscal year.

    ``awards``: current awards labelled with their campus. ``subaward_totals``: subaward counts
    and dollars per campus, agency and year. Awards without a campus or a valid date are left out.
    """
    zero, no_money = F.lit(0).cast("bigint"), F.lit(0).cast(SUM_TYPE)
    direct = (awards.where((F.col("awarding_agency_code") == DEFENCE_AGENCY) & F.col("campus").isNotNull())
              .withColumn("date", valid_date("award_base_action_date")).where(F.col("date").isNotNull())
              .select("campus", federal_fiscal_year("date").alias("fiscal_year"),
                      F.lit(1).cast("bigint").alias("direct_awards"),
                      F.col("total_obligated_amount").cast(SUM_TYPE).alias("direct_dollars"),
                      zero.alias("subaward_count"), no_money.alias("subaward_dollars")))
    passed_on = (subaward_totals.where(F.col("agency_code") == DEFENCE_AGENCY)
                 .select("campus", "fiscal_year", zero.alias("direct_awards"), no_money.alias("direct_dollars"),
                         "subaward_count", "subaward_dollars"))

    def total(name: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return (direct.unionByName(passed_on).groupBy("campus", "fiscal_year")
            .agg(total("direct_awards", "bigint"), total("direct_dollars", SUM_TYPE),
                 total("subaward_count", "bigint"), total("subaward_dollars", SUM_TYPE)))


def university_fiscal_year(date: str) -> F.Column:
    """The label, such as 2012-13, of the university's fiscal year (July to June) that a date falls in."""
    start = F.year(date) - F.when(F.month(date) < 7, 1).otherwise(0)
    return F.concat_ws("-", start, F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def _slug_by_label(registry: DataFrame, label: str) -> DataFrame:
    """``(label, campus_slug)`` for each label that exactly one registry campus has, trimmed and in capitals."""
    return (registry.groupBy(F.upper(F.trim(label)).alias("label"))
            .agg(F.min("campus_slug").alias("campus_slug"), F.count_distinct("campus_slug").alias("n"))
            .where("label IS NOT NULL AND n = 1").drop("n"))


def defence_share_of_funding(awards: DataFrame, subawards: DataFrame, totals: DataFrame,
                             registry: DataFrame) -> DataFrame:
    """Defence money per registry campus and university fiscal year, and its share in all award money.

    ``awards``: current awards, and ``subawards``: current subaward lines, both labelled with their recipient's campus.
    ``totals``: award dollars per dashboard campus and fiscal year. Money of no registry campus, or of several, is left
    out. Each side is summed per label before it meets the registry. The share is null without award money; as the
    sources are independent, it may exceed 1.
    """
    def side(rows: DataFrame, date: str, direct: F.Column, passed_on: F.Column) -> DataFrame:
        return (rows.where((F.col("awarding_agency_code") == DEFENCE_AGENCY) & F.col(date).isNotNull())
                .groupBy(F.upper(F.trim("campus")).alias("label"), university_fiscal_year(date).alias("fiscal_year"))
                .agg(F.sum(direct).cast(SUM_TYPE).alias("direct_dollars"),
                     F.sum(passed_on).cast(SUM_TYPE).alias("subaward_dollars")))

    none = F.lit(None).cast(SUM_TYPE)
    defence = (side(awards.withColumn("date", valid_date("award_base_action_date")), "date",
                    F.col("total_obligated_amount"), none)
               .unionByName(side(subawards.withColumnRenamed("agency_code", "awarding_agency_code"), "action_date",
                                 none, F.col("subaward_amount")))
               .join(_slug_by_label(registry, "recipient_label"), "label")
               .withColumn("total_dollars", F.lit(None).cast("bigint")))
    everything = (totals.select(F.upper(F.trim("campus")).alias("label"), "fiscal_year", none.alias("direct_dollars"),
                                none.alias("subaward_dollars"), F.col("dollar_amount").alias("total_dollars"))
                  .join(_slug_by_label(registry, "dashboard_label"), "label"))
    defence_dollars = (F.col("direct_dollars") + F.col("subaward_dollars")).cast("double")
    return (defence.unionByName(everything).groupBy("campus_slug", "fiscal_year")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE).alias(c) for c in ("direct_dollars", "subaward_dollars")],
                 F.sum("total_dollars").alias("total_dollars"))
            .withColumn("share", defence_dollars / F.nullif("total_dollars", F.lit(0))))
