"""One register of grants over sources that partly list the same ones.

Records are the same grant if they share a link, or campus, title and start year. Each of these is a
node; a record that has both links its two nodes, so grants are connected components of nodes, never of
records. However many records share a node, they are summed up in their own tasks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.components import connected_components
from fundscope.operators.prime_awards import DEFENCE_AGENCY, title_key, valid_date
from fundscope.operators.subawards import SUM_TYPE


def scraped_records(grants: DataFrame) -> DataFrame:
    """Scraped grants in the canonical columns as records of the register."""
    return grants.select("href", F.lit(None).cast("string").alias("award_key"), "campus", "title", "start_year",
                         F.col("funding_amount").cast(SUM_TYPE).alias("amount"))


def award_records(awards: DataFrame, campuses: DataFrame) -> DataFrame:
    """Current defence awards as records; ``campuses`` names the campus of each recipient identifier."""
    return (awards.where(F.col("awarding_agency_code") == DEFENCE_AGENCY)
            .join(campuses, F.col("recipient_uei") == F.col("uei"), "left")
            .select(F.lit(None).cast("string").alias("href"), F.col("assistance_award_unique_key").alias("award_key"),
                    "campus", F.col("prime_award_base_transaction_description").alias("title"),
                    F.year(valid_date("period_of_performance_start_date")).alias("start_year"),
                    F.col("total_obligated_amount").cast(SUM_TYPE).alias("amount")))


def grant_register(records: DataFrame) -> DataFrame:
    """One row per grant: its links, award keys, number of records, least and greatest amount, and a title.

    Every record counts in exactly one grant; one with neither a link nor a full project (campus, title and
    start year) is a grant of its own.
    """
    link = F.concat(F.lit("link "), F.md5("href"))
    project = F.concat(F.lit("project "), F.md5(F.concat(
        F.col("start_year").cast("string"), F.lit(" "), title_key("title"), F.lit(" "), "campus")))
    nodes = records.select("*", link.alias("link"), project.alias("project"))
    roots = connected_components(nodes.select(F.col("link").alias("a"), F.col("project").alias("b")))

    totals = [F.min("min_amount").alias("min_amount"), F.max("max_amount").alias("max_amount"), F.min("title").alias("title")]
    per_node = (nodes.withColumn("node", F.coalesce("link", "project")).where("node IS NOT NULL").groupBy("node")
                .agg(F.collect_set("href").alias("hrefs"), F.collect_set("award_key").alias("award_keys"),
                     F.count(F.lit(1)).alias("records"), F.min("amount").alias("min_amount"),
                     F.max("amount").alias("max_amount"), F.min("title").alias("title")))
    linked = (per_node.join(roots, "node", "left").groupBy(F.coalesce("root", "node").alias("grant"))
              .agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hrefs", "award_keys")],
                   F.sum("records").alias("records"), *totals).drop("grant"))
    alone = (nodes.where("link IS NULL AND project IS NULL")
             .select(F.array().cast("array<string>").alias("hrefs"),
                     F.array_compact(F.array("award_key")).alias("award_keys"), F.lit(1).cast("bigint").alias("records"),
                     F.col("amount").alias("min_amount"), F.col("amount").alias("max_amount"), "title"))
    return linked.unionByName(alone)
