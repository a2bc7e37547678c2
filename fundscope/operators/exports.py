"""Exported scraper records: campus files, run merging and source stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.grants import campus_of_file, run_date_of, stack_tables


def run_of(source_file) -> F.Column:
    """The run folder: the second folder after ``exports/``."""
    run = F.regexp_extract(source_file, r"exports/[^/]+/([^/]+)/", 1)
    return F.when(run != "", run)


def tag_campus_files(exports: DataFrame) -> DataFrame:
    """Adds ``campus`` (from the file name) and ``run_date`` (the folder after ``exports/``)."""
    return exports.select(campus_of_file(F.col("source_file")).alias("campus"),
                          run_date_of(F.col("source_file")).alias("run_date"), "*")


def select_campus_files(tagged: DataFrame, registry: DataFrame,
                        campuses: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows of chosen registered campuses, rows of files naming no registered campus).

    ``campuses`` defaults to every registry slug. Registered slugs are a
    semi-join against the registry, so the list never passes the driver.
    """
    slugs = registry.select(F.col("campus_slug").alias("campus")).distinct()
    known = tagged.join(slugs, "campus", "left_semi")
    unknown = tagged.join(slugs, "campus", "left_anti")
    if campuses is not None:
        known = known.where(F.col("campus").isin(list(campuses)))
    return known, unknown


VERSION_VALUES = ["title", "funder", "funding_amount", "start_year", "end_year"]


def export_states(grants: DataFrame) -> DataFrame:
    """What normalised export rows say about each grant: its latest record and the run dates it is in.

    Linked rows are one grant per campus and link; of its records the latest run date wins, then the greater run
    folder, then the greater record key read as an integer. Rows without a link are one grant per
    distinct full record, which ``record`` is a digest of.
    """
    source = F.col("source_file")
    record = F.when(F.col("href").isNull(), F.sha2(F.to_json(F.struct(*sorted(grants.columns))), 256)).alias("record")
    best = F.struct(run_date_of(source).alias("run_date"), run_of(source).alias("run"),
                    F.col("record_key").try_cast("bigint").alias("key"), "title", "funder", "funding_amount")
    return grants.groupBy("campus", "href", record).agg(
        F.max(best).alias("best"), F.array_sort(F.collect_set(run_date_of(source))).alias("run_dates"))


def join_states(states: DataFrame) -> DataFrame:
    """One state per grant from those of several loads, which may overlap and come in any order."""
    return states.groupBy("campus", "href", "record").agg(
        F.max("best").alias("best"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("run_dates")))).alias("run_dates"))


def current_exports(states: DataFrame) -> DataFrame:
    """The current record of each grant and how many run dates it was in."""
    return states.select("campus", "href", "best.run_date", "best.title", "best.funder", "best.funding_amount",
                         F.when(F.col("href").isNull(), 1).otherwise(F.size("run_dates")).cast("bigint").alias("run_count"))


def merge_grant_exports(grants: DataFrame) -> DataFrame:
    """One current record per grant over all runs that ``grants`` holds."""
    return current_exports(export_states(grants))


def export_sightings(grants: DataFrame) -> DataFrame:
    """Per campus, link and run date the values that count: those of the greatest run folder, then record key."""
    pick = F.struct(run_of(F.col("source_file")).alias("run"), F.col("record_key").try_cast("bigint").alias("key"),
                    F.struct(*VERSION_VALUES).alias("v"))
    return (grants.where(F.col("href").isNotNull())
            .groupBy("campus", "href", run_date_of(F.col("source_file")).alias("run_date")).agg(F.max(pick).alias("seen")))


def grant_versions(sightings: DataFrame) -> DataFrame:
    """Runs of equal values of each grant over successive run dates: ``campus, href, version, v, dates``.

    A value that returns after a change starts a new version. ``dates`` has the run date, run folder and record key of each
    sighting. A window holds only one grant's run dates.
    """
    keys = ["campus", "href"]
    by_date = Window.partitionBy(*keys).orderBy("run_date")
    before = F.lag("seen.v").over(by_date)
    return (sightings.groupBy(*keys, "run_date").agg(F.max("seen").alias("seen"))
            .withColumn("changed", (before.isNull() | ~F.col("seen.v").eqNullSafe(before)).cast("int"))
            .withColumn("version", F.sum("changed").over(by_date).cast("int"))
            .groupBy(*keys, "version").agg(F.first("seen.v").alias("v"),
                                           F.array_sort(F.collect_list(F.struct("run_date", "seen.run", "seen.key"))).alias("dates")))


def add_sightings(versions: DataFrame, sightings: DataFrame) -> DataFrame:
    """``versions`` with later or earlier ``sightings``: only the grants that these concern are worked out again."""
    keys = ["campus", "href"]
    touched = sightings.select(*keys).distinct()
    earlier = (versions.join(touched, keys, "left_semi").select(*keys, "v", F.explode("dates").alias("d"))
               .select(*keys, "d.run_date", F.struct("d.run", "d.key", "v").alias("seen")))
    return versions.join(touched, keys, "left_anti").unionByName(grant_versions(earlier.unionByName(sightings)))


def version_spans(versions: DataFrame) -> DataFrame:
    """Each version with the dates from and to which it held, and how many run dates it was in."""
    start = F.col("dates")[0]["run_date"]
    return versions.select("campus", "href", "version", start.alias("valid_from"),
                           F.lead(start).over(Window.partitionBy("campus", "href").orderBy("version")).alias("valid_to"),
                           F.size("dates").cast("bigint").alias("runs"), "v.*")


def combine_grant_sources(built: DataFrame, exported: DataFrame) -> DataFrame:
    """Built grants (source 'pages') and exported grants (source 'exports'), stacked by name."""
    return stack_tables([built.withColumn("source", F.lit("pages")),
                         exported.withColumn("source", F.lit("exports"))])
