"""Incremental jobs on Structured Streaming: grants, award totals and subaward versions.

Each job reads its tables as a file stream (new Parquet files in a folder
are new input). A batch appends what it brings, and so costs its own size however large the
table has grown. When a run ends, the new rows are folded into a table with one row per key;
readers take that table and the few rows that came later. The latest row of a key counts, so
the order in which rows arrive doesn't matter, and neither does a batch stored twice after a crash.

Award totals use Spark's own state: a streaming de-duplication on ``award_id`` followed by a
streaming aggregation, both checkpointed, so a record repeated in a later batch or
arriving years late counts exactly once. Each batch appends the totals it changed.

Every job has a ``run_*`` function taking explicit folders, a ``read_*`` function for
the current table, and a ``(spark, root)`` job that streams the tables of ``root`` once through
(``availableNow``) and returns the stored result. Streams that never end need ``Kept.fold`` from time to time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import grants, pages, subawards as sub
from fundscope.session import work_dir
from fundscope.sources.tables import table_path
from fundscope.sources.versions import is_file, latest_rows, no_rows, read_last, renew


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 files_per_batch: int | None = None, schema=None) -> DataFrame:
    """A file stream over a folder of Parquet files.

    ``name`` picks the table ``<name>.parquet`` in a folder of tables: when
    that is a directory of part files the stream watches the directory; when
    it is a single file the stream watches the folder for that file name.
    The schema is taken from the files present unless given.
    """
    source = folder
    glob = None
    if name:
        table = table_path(folder, name)
        if schema is None:
            schema = spark.read.parquet(table).schema
        source, glob = (folder, f"{name}.parquet") if is_file(spark, table) else (table, None)
    elif schema is None:
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


@dataclass(frozen=True)
class Kept:
    """A stored table that a stream keeps: the row of each key with the greatest ``latest``."""

    keys: tuple[str | Column, ...]
    latest: tuple[str | Column, ...]

    def store(self, rows: DataFrame, path: str, checkpoint: str, available_now: bool, mode: str = "append"):
        """Append the stream's batches under ``path``; a run that ends folds them into the table."""
        def write(batch: DataFrame, number: int) -> None:
            batch.write.mode("append").parquet(f"{path}/rows/batch={number}")

        write(no_rows(rows.sparkSession, rows.schema), -1)  # makes the table before the first batch comes
        query = _run(rows.writeStream.outputMode(mode).foreachBatch(write), checkpoint, available_now)
        if available_now:
            self.fold(rows.sparkSession, path)
        return query

    def fold(self, spark: SparkSession, path: str) -> None:
        """Write the table anew from the last one and the rows that came since. Older rows may be deleted then."""
        rows = spark.read.parquet(f"{path}/rows")
        renew(spark, f"{path}/table", rows.schema, lambda table: self._with_newer(table, rows))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """One row per key. Besides the table, only batches that aren't folded yet are read."""
        rows = spark.read.parquet(f"{path}/rows")
        return self._with_newer(read_last(spark, f"{path}/table", rows.schema), rows)

    def _with_newer(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        # The last folded batch is read again, in case it was being written at the time.
        folded = table.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
        return latest_rows(table.unionByName(rows.where(F.col("batch") >= folded)), self.keys, self.latest)


def _store(rows: DataFrame, path: str, checkpoint: str, available_now: bool):
    """Append a stream's rows to the Parquet table at ``path``, each exactly once."""
    return _run(rows.writeStream.format("parquet").option("path", path), checkpoint, available_now)


# ---------------------------------------------------------------- award totals

TOTAL_KEYS = ("campus", "fiscal_year")
TOTALS = Kept(TOTAL_KEYS, ("batch",))


def campus_totals_stream(records: DataFrame) -> DataFrame:
    """Running award count and dollars per campus and fiscal year of a record stream.

    ``dropDuplicates(["award_id"])`` keeps every seen id in the state store,
    which is what makes a repeat in any later batch count once; on large
    deployments that state belongs in the RocksDB state store provider.
    """
    return (records.dropDuplicates(["award_id"])
            .withColumn("campus", F.trim("campus_label"))
            .groupBy(*TOTAL_KEYS)
            .agg(F.count(F.lit(1)).alias("award_count"),
                 F.coalesce(F.sum("award_amount"), F.lit(0)).cast("bigint")
                 .alias("dollar_amount")))


def run_campus_totals(spark: SparkSession, records: DataFrame, store: str, checkpoint: str,
                      available_now: bool = True):
    """Stream ``records`` into the table at ``store``: each batch appends the totals it changed."""
    return TOTALS.store(campus_totals_stream(records), store, checkpoint, available_now, "update")


def read_campus_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals of each campus and year as the last batch that changed them left them."""
    return TOTALS.read(spark, store).drop("batch")


def stream_campus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Award totals kept by a stream over ``campus_awards``, read from their store."""
    base = work_dir(spark, "stream_campus_totals")
    run_campus_totals(spark, table_stream(spark, root, "campus_awards"),
                      f"{base}/totals", f"{base}/checkpoint")
    return read_campus_totals(spark, f"{base}/totals")


# ---------------------------------------------------------------- subaward versions

SUBAWARD_COLUMNS = ["subaward_report_id", "last_modified", "subaward_amount", "subawardee_uei",
                    "action_date"]
REPORTS = Kept(("subaward_report_id",), ("last_modified",))


def run_subaward_upsert(spark: SparkSession, lines: DataFrame, base: str, checkpoint: str,
                        available_now: bool = True) -> list:
    """Stream typed extract lines into ``base/reports``, those that do not parse into ``base/quarantine``."""
    typed, bad = sub.type_subawards(lines)
    return [REPORTS.store(typed.select(*SUBAWARD_COLUMNS), f"{base}/reports", f"{checkpoint}/reports", available_now),
            _store(bad, f"{base}/quarantine", f"{checkpoint}/quarantine", available_now)]


def read_current_subawards(spark: SparkSession, base: str) -> DataFrame:
    """The line of each report that was modified last, however late it arrived."""
    return REPORTS.read(spark, f"{base}/reports").select(*SUBAWARD_COLUMNS)


def stream_subaward_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current subaward table kept by a stream over ``subawards``."""
    base = work_dir(spark, "stream_subawards")
    run_subaward_upsert(spark, table_stream(spark, root, "subawards"), base, f"{base}/checkpoint")
    return read_current_subawards(spark, base)


# ---------------------------------------------------------------- grants

GRANT_STREAM_COLUMNS = ["campus", "href", "title", "funding_amount", "start_year", "end_year",
                        "tldr"]
DETAILS = Kept(("href",), ("fetched_at", "detail_id"))


def _cards() -> Kept:
    """The card that ``distinct_cards`` picks of each link; cards without one are told apart by their text."""
    text = F.when(F.col("href").isNull(), F.col("card_text")).alias("text")
    return Kept(("campus_slug", "href", text), ("fetched_at", "page_id", -F.col("card_pos")))


def run_build_grants(spark: SparkSession, listing: DataFrame, details: DataFrame, base: str,
                     checkpoint: str, available_now: bool = True) -> list:
    """Stream the cards of listing fetches and the fields of detail fetches into tables under ``base``.

    Each page is parsed once, when it arrives. The two streams need not keep step: a detail that
    arrives before its card is joined to it once the card is there.
    """
    cards = pages.extract_cards(listing, keep_fetched_at=True)
    fields = grants.detail_fields(pages.extract_detail_sections(details))
    return [_cards().store(cards, f"{base}/cards", f"{checkpoint}/cards", available_now),
            DETAILS.store(fields, f"{base}/details", f"{checkpoint}/details", available_now)]


def read_streamed_grants(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The grant table, or some of its columns, from all fetches streamed into ``base`` so far."""
    cards = grants.distinct_cards(_cards().read(spark, f"{base}/cards"), columns)
    wanted = [c for c in grants.DETAIL_COLUMNS if columns is None or c in columns]
    details = grants.latest_per_link(DETAILS.read(spark, f"{base}/details"), wanted)
    return grants.build_grants(cards, details, columns)


def stream_build_grants(spark: SparkSession, root: str) -> DataFrame:
    """The grant table kept by streams over ``listing_pages`` and ``detail_pages``."""
    base = work_dir(spark, "stream_grants")
    run_build_grants(spark, table_stream(spark, root, "listing_pages"),
                     table_stream(spark, root, "detail_pages"), base, f"{base}/checkpoint")
    return read_streamed_grants(spark, base, GRANT_STREAM_COLUMNS)
