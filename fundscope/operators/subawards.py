"""Federal subaward extracts: typing, current versions, campus attribution, totals.

The extract is all text. :func:`type_subawards` validates each line with
native expressions and splits it into typed rows and a quarantine; nothing
leaves the JVM. Current versions are one grouped ``max`` of a struct per
report id (partial aggregation keeps one candidate per report and task).
The recipient crosswalk is a small dimension: it is reduced to one row per
identifier, which Spark broadcasts by its size, so the hot campus
identifier that receives an eighth of all lines causes no skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.operators.grants import own_key

_DAY_MICROS = 86_400 * 1_000_000
AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MODIFIED_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\+00)?$"
_DECIMAL_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def _amount(c: Column) -> tuple[Column, Column]:
    """(typed decimal or null, whether the text is acceptable: null or a decimal)."""
    ok_text = c.rlike(_DECIMAL_RE)
    value = F.when(ok_text, F.trim(c).try_cast(AMOUNT_TYPE))
    return value, c.isNull() | value.isNotNull()


def federal_fiscal_year(date: Column | str) -> Column:
    """The US federal fiscal year of a date: its year, plus one for October to December."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) + F.when(F.month(d) >= 10, 1).otherwise(0)).cast("int")


def _checked(raw: DataFrame) -> DataFrame:
    action = F.col("subaward_action_date")
    modified = F.col("subaward_fsrs_report_last_modified_date")
    action_date = F.when(action.rlike(_DATE_RE), F.try_to_date(action, "yyyy-MM-dd"))
    # The text is UTC; a 'Z' makes the parse independent of the session time zone.
    last_modified = F.when(modified.rlike(_MODIFIED_RE), F.try_to_timestamp(
        F.concat(F.substring(modified, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    prime, prime_ok = _amount(F.col("prime_award_amount"))
    sub, sub_ok = _amount(F.col("subaward_amount"))
    reasons = F.concat_ws(",", F.array_compact(F.array(
        F.when(action_date.isNull(), F.lit("bad_action_date")),
        F.when(last_modified.isNull(), F.lit("bad_last_modified")),
        F.when(~prime_ok, F.lit("bad_prime_award_amount")),
        F.when(~sub_ok, F.lit("bad_subaward_amount")))))
    return raw.select(
        "*",
        action_date.alias("_action_date"), last_modified.alias("_last_modified"),
        prime.alias("_prime"), sub.alias("_sub"),
        F.when(reasons != "", reasons).alias("_reasons"))


def check_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their parsed values (``_``-prefixed) and rejection reasons."""
    return _checked(raw)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed lines, quarantine) from :func:`check_lines` output."""
    raw_columns = [c for c in checked.columns if not c.startswith("_")]
    return _typed(checked), checked.where(F.col("_reasons").isNotNull()).select(
        *raw_columns, F.col("_reasons").alias("reason"))


def _typed(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("_reasons").isNull()).select(
        "subaward_report_id", "prime_award_unique_key",
        F.col("prime_award_awarding_agency_code").alias("agency_code"),
        F.col("prime_award_awarding_agency_name").alias("agency_name"),
        F.col("prime_award_awarding_sub_agency_name").alias("sub_agency_name"),
        _blank_to_null(F.col("prime_awardee_uei")).alias("prime_awardee_uei"),
        F.col("_prime").alias("prime_award_amount"),
        _blank_to_null(F.col("subawardee_uei")).alias("subawardee_uei"),
        "subawardee_name",
        F.col("_sub").alias("subaward_amount"),
        F.col("_action_date").alias("action_date"),
        F.trim(F.col("subaward_action_date_fiscal_year")).try_cast("int")
        .alias("stated_fiscal_year"),
        F.col("subaward_place_of_performance_zip").alias("place_zip"),
        F.col("_last_modified").alias("last_modified"))


def type_subawards(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extract lines into typed rows and a quarantine of lines that do not parse.

    A line is typed when its action date is a valid ``yyyy-mm-dd`` date, its
    last-modified text is ``yyyy-mm-dd hh:mm:ss`` with an optional ``+00``
    (UTC), and each amount is null or a decimal number. Amounts become
    ``decimal(18,2)``, codes, identifiers and ZIP codes stay text with their
    leading zeros, and a blank recipient identifier becomes null. The
    quarantine keeps the raw line and a comma-separated ``reason``.
    """
    checked = _checked(raw)
    bad = checked.where(F.col("_reasons").isNotNull()).select(
        *raw.columns, F.col("_reasons").alias("reason"))
    return _typed(checked), bad


def current_reports(typed: DataFrame) -> DataFrame:
    """The latest line of each report id (greatest ``last_modified``) and its version count.

    Lines with the same report id and modification time are exact copies,
    so the latest is unique; ``versions`` counts distinct modification times.
    """
    rest = [c for c in typed.columns if c not in ("subaward_report_id", "last_modified")]
    latest = F.max(F.struct("last_modified", *rest))
    return (typed.groupBy("subaward_report_id")
            .agg(latest.alias("r"), F.count_distinct("last_modified").alias("versions"))
            .select("subaward_report_id", "r.*", "versions")
            .select(*typed.columns, "versions"))


def report_states(typed: DataFrame) -> DataFrame:
    """The latest line of each report id, and in ``times`` all its modification times."""
    return join_report_states(typed.withColumn("times", F.array("last_modified")))


def join_report_states(states: DataFrame) -> DataFrame:
    """One state per report from those of several loads, which may overlap and come in any order."""
    rest = [c for c in states.columns if c not in ("subaward_report_id", "last_modified", "times")]
    return (states.groupBy("subaward_report_id")
            .agg(F.max(F.struct("last_modified", *rest)).alias("r"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("times")))).alias("times"))
            .select("subaward_report_id", "r.*", "times").select(*states.columns))


def crosswalk_by_uei(crosswalk: DataFrame) -> DataFrame:
    """One row per recipient identifier: its campus, or null and ``ambiguous`` when it has several.

    Campus labels are compared trimmed and upper-cased.
    """
    labels = crosswalk.select("uei", F.upper(F.trim("campus_label")).alias("label"))
    return (labels.groupBy("uei")
            .agg(F.array_sort(F.collect_set("label")).alias("campuses"))
            .select("uei",
                    F.when(F.size("campuses") == 1, F.col("campuses")[0]).alias("campus"),
                    (F.size("campuses") > 1).alias("ambiguous"),
                    "campuses"))


def attribute_to_campus(lines: DataFrame, crosswalk: DataFrame,
                        key: str = "subawardee_uei") -> DataFrame:
    """Label each line with the campus of its identifier; never adds or drops lines.

    The crosswalk is first reduced to one row per identifier, so an
    identifier listed under two campuses yields ``campus`` null and
    ``ambiguous`` true instead of two rows. Unlisted and null identifiers
    give null campus and ``ambiguous`` false.
    """
    by_uei = crosswalk_by_uei(crosswalk).select(
        F.col("uei").alias("_uei"), F.col("campus"), F.col("ambiguous").alias("_amb"))
    joined = lines.join(by_uei, F.col(key) == F.col("_uei"), "left")
    return joined.select(*lines.columns, "campus",
                         F.coalesce(F.col("_amb"), F.lit(False)).alias("ambiguous"))


def crosswalk_conflicts(crosswalk: DataFrame, registry: DataFrame) -> DataFrame:
    """Identifiers under more than one campus, and registry campuses without any identifier."""
    many = (crosswalk_by_uei(crosswalk).where("ambiguous")
            .select(F.lit("uei_many_campuses").alias("problem"), "uei",
                    F.array_join("campuses", ",").alias("campuses")))
    labels = crosswalk.select(F.upper(F.trim("campus_label")).alias("_label")).distinct()
    missing = (registry.join(labels, F.upper(F.trim("recipient_label")) == F.col("_label"),
                             "left_anti")
               .select(F.lit("campus_without_uei").alias("problem"),
                       F.lit(None).cast("string").alias("uei"),
                       F.col("recipient_label").alias("campuses")))
    return many.unionByName(missing)


def filter_awards(current: DataFrame, crosswalk: DataFrame, campus_label: str,
                  agency: str = "097", fiscal_year: int | None = None) -> DataFrame:
    """Current subaward lines of one awarding agency to one campus's identifiers.

    The agency code is compared as text, so leading zeros matter; the campus
    label is matched trimmed and case-insensitively; ``fiscal_year`` (the
    federal year of the action date) is optional. The identifier set is a
    semi-join against the crosswalk, so it never reaches the driver.
    """
    ueis = (crosswalk.where(F.upper(F.trim("campus_label")) == campus_label.strip().upper())
            .select(F.col("uei").alias("_uei")).distinct())
    fy = federal_fiscal_year("action_date")
    out = (current.where(F.col("agency_code") == agency)
           .join(ueis, F.col("subawardee_uei") == F.col("_uei"),
                 "left_semi")
           .withColumn("fiscal_year", fy))
    if fiscal_year is not None:
        out = out.where(F.col("fiscal_year") == fiscal_year)
    return out.select("subaward_report_id", "subawardee_uei", "agency_code", "action_date",
                      "fiscal_year", "subaward_amount")


def subawards_by_campus_year(attributed: DataFrame) -> DataFrame:
    """Subaward count and dollars and distinct prime awards per campus, agency and federal year.

    ``attributed``: current lines labelled by :func:`attribute_to_campus`.
    Prime award amounts repeat on every subaward line and are never summed.
    """
    return (attributed.where(F.col("campus").isNotNull())
            .groupBy("campus", "agency_code",
                     federal_fiscal_year("action_date").alias("fiscal_year"))
            .agg(F.count(F.lit(1)).alias("subaward_count"),
                 F.coalesce(F.sum("subaward_amount"), F.lit(0)).cast(SUM_TYPE)
                 .alias("subaward_dollars"),
                 F.count_distinct("prime_award_unique_key").alias("prime_awards")))


def fiscal_year_check(typed: DataFrame) -> DataFrame:
    """Lines whose stated federal fiscal year is missing or disagrees with the action date."""
    derived = federal_fiscal_year("action_date")
    return (typed.select("subaward_report_id", "action_date", "stated_fiscal_year",
                         derived.alias("derived_fiscal_year"))
            .where(F.col("stated_fiscal_year").isNull()
                   | (F.col("stated_fiscal_year") != F.col("derived_fiscal_year"))))


def prime_award_summary(current: DataFrame) -> DataFrame:
    """Per prime award: its subawards, their dollars, and the prime amounts reported on them."""
    return (current.groupBy("prime_award_unique_key")
            .agg(F.count(F.lit(1)).alias("subaward_count"),
                 F.coalesce(F.sum("subaward_amount"), F.lit(0)).cast(SUM_TYPE)
                 .alias("subaward_dollars"),
                 F.min("prime_award_amount").alias("min_prime_amount"),
                 F.max("prime_award_amount").alias("max_prime_amount"),
                 F.count_distinct("prime_award_amount").alias("distinct_prime_amounts"),
                 F.count_distinct("subawardee_uei").alias("recipients")))


def late_subaward_reports(typed: DataFrame, days: int = 365) -> DataFrame:
    """Lines last modified more than ``days`` after midnight UTC of their action date."""
    gap = F.unix_micros("last_modified") - F.unix_date("action_date").cast("bigint") * _DAY_MICROS
    return (typed.where(gap > days * _DAY_MICROS)
            .select("subaward_report_id", "action_date", "last_modified",
                    F.floor(gap / _DAY_MICROS).cast("int").alias("days_late")))


def match_by_amount(grants: DataFrame, lines: DataFrame) -> DataFrame:
    """Every grant with the number of subaward lines of its campus that have its amount.

    ``grants`` holds one current record per grant, ``lines`` current subaward lines with the same
    names of campuses. A line has the whole-dollar amount of its subaward and that of its prime award.
    Lines are reduced to one row per campus and amount before the join, so a common
    round amount multiplies nothing. ``status`` is 'matched', 'unmatched' or 'no_amount'.
    """
    whole = lambda name: F.round(name).cast("bigint")
    amounts = F.array_compact(F.array_distinct(F.array(whole("subaward_amount"), whole("prime_award_amount"))))
    found = (lines.where(F.col("campus").isNotNull())
             .select("campus", federal_fiscal_year("action_date").alias("year"), "subaward_amount", F.explode(amounts).alias("amount"))
             .groupBy(F.col("campus").alias("_campus"), F.col("amount").cast("string").alias("_amount"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("subaward_amount").cast(SUM_TYPE).alias("subaward_dollars"),
                  F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    keyed = grants.withColumn("_key", own_key(F.col("funding_amount"), "campus", "href", "title"))
    status = (F.when(F.col("funding_amount").isNull(), "no_amount").when(F.col("lines").isNull(), "unmatched")
              .otherwise("matched"))
    return (keyed.join(found, (F.col("campus") == F.col("_campus")) & (F.col("_key") == F.col("_amount")), "left")
            .select("campus", "href", "title", "funder", "funding_amount", status.alias("status"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("subaward_lines"), "subaward_dollars",
                    "first_year", "last_year"))
