"""Federal award extracts as they are downloaded: one folder per recipient and period.

A folder holds CSV files with headers in ``kind=prime`` (awards made to the recipient) and ``kind=subaward`` (awards
passed on to it). Downloads overlap: an award is in the extract of its year and in that of all years, often in different versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.subawards import AMOUNT_TYPE
from fundscope.sources.grant_store import CSV_OPTIONS
from fundscope.sources.versions import matches

#: The columns of each kind of line that give a record's key, recipient, amount, description and modification date.
COLUMNS = {
    "prime": ["assistance_award_unique_key", "recipient_uei", "total_obligated_amount",
              "prime_award_base_transaction_description", "last_modified_date"],
    "subaward": ["subaward_report_id", "subawardee_uei", "subaward_amount", "subaward_description",
                 "subaward_fsrs_report_last_modified_date"],
}
LINE_SCHEMA = ("kind string, record_key string, uei string, amount string, description string, "
               "last_modified string, folder string")


def read_extracts(spark: SparkSession, downloads: str, line_end: str = "\n") -> DataFrame:
    """The lines of both kinds in all folders below ``downloads``, as text, with the ``folder`` of each.

    Texts keep their quotes, line breaks and outer spaces; ``line_end`` is what ends a line of the files. The files of a kind have the same columns in the same order.
    """
    lines = spark.createDataFrame([], LINE_SCHEMA)
    for kind, columns in COLUMNS.items():
        files = f"{downloads.rstrip('/')}/*/kind={kind}"
        if matches(spark, files):
            found = spark.read.options(**CSV_OPTIONS, multiLine="true", lineSep=line_end).csv(files)
            lines = lines.unionByName(found.select(
                F.lit(kind).alias("kind"),
                *[F.col(c).alias(name) for c, name in zip(columns, ["record_key", "uei", "amount", "description", "last_modified"])],
                F.element_at(F.split("_metadata.file_path", "/"), -3).alias("folder")))
    return lines


def latest_records(lines: DataFrame) -> DataFrame:
    """Each record once, from its line with the greatest modification date, and the number of folders that hold it.

    An amount that isn't a number is null. The order of folders and lines doesn't matter.
    """
    latest = F.max(F.struct("last_modified", "uei", "amount", "description"))
    return (lines.groupBy("kind", "record_key").agg(latest.alias("line"), F.count_distinct("folder").alias("folders"))
            .select("kind", "record_key", "line.uei", F.trim("line.amount").try_cast(AMOUNT_TYPE).alias("amount"),
                    "line.description", "line.last_modified", "folders"))
