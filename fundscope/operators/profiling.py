"""Column profiles, numeric-type decisions and campus name unification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType


INTEGER_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _as_text(field) -> F.Column:
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(F.col(field.name))
    return F.col(field.name).cast("string")


def column_profile(df: DataFrame, source: str) -> DataFrame:
    """One row per column: position, type, non-null count and exact distinct count.

    The table is unpivoted to ``(column, value)`` pairs (lists as their JSON
    text) and counted in one aggregation; map-side partial aggregation
    removes repeated values before the shuffle.
    """
    fields = df.schema.fields
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), _as_text(f).alias("value"))
        for i, f in enumerate(fields)]))
    counted = (df.select(pairs.alias("p"))
               .groupBy(F.col("p.position").alias("position"))
               .agg(F.count("p.value").alias("non_null"),
                    F.count_distinct("p.value").alias("distinct_values")))
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    return (meta.join(counted, "position", "left")
            .select(F.lit(source).alias("source"), "column_name", "position", "data_type",
                    F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                    .alias("distinct_values")))


def profile_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several sources side by side; ``in_other`` marks shared column names."""
    profiles = [column_profile(df, name) for name, df in sources.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    names = {name: set(df.columns) for name, df in sources.items()}
    shared = [(name, c) for name, cols in names.items() for c in cols
              if any(c in other for o, other in names.items() if o != name)]
    shared_df = out.sparkSession.createDataFrame(
        shared, "source string, column_name string").withColumn("in_other", F.lit(True))
    return (out.join(F.broadcast(shared_df), ["source", "column_name"], "left")
            .select("source", "column_name", "position", "data_type", "non_null",
                    "distinct_values", F.coalesce("in_other", F.lit(False)).alias("in_other")))


def coerce_numeric_plan(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per text column: non-null count and the numeric type every value fits.

    ``bigint`` when every non-null value is an integer within 64 bits,
    ``double`` when every one is a plain number, else ``string``; a column
    without values stays ``string``. One global aggregation of boolean
    ``AND``s over all columns, so the table is scanned once.
    """
    text_cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for c in text_cols:
        v = F.trim(F.col(c))
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.coalesce(F.bool_and(F.when(v.isNotNull(), v.rlike(INTEGER_RE)
                                              & v.try_cast("bigint").isNotNull())),
                            F.lit(False)).alias(f"{c}__i"),
                 F.coalesce(F.bool_and(F.when(v.isNotNull(), v.rlike(NUMBER_RE))),
                            F.lit(False)).alias(f"{c}__d")]
    row = df.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                 F.when(F.col(f"{c}__n") == 0, "string")
                 .when(F.col(f"{c}__i"), "bigint")
                 .when(F.col(f"{c}__d"), "double")
                 .otherwise("string").alias("chosen_type"))
        for c in text_cols]))
    return row.select(per_col.alias("r")).select("r.*")


def coerce_numeric(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast the columns the plan marks numeric; the plan is one row per column (tiny)."""
    chosen = {r["column_name"]: r["chosen_type"] for r in plan.collect()}
    return df.select([F.col(c).cast(chosen[c]).alias(c)
                      if chosen.get(c) in ("bigint", "double") else F.col(c)
                      for c in df.columns])


def unify_campus_names(registry: DataFrame, named: dict[str, DataFrame]) -> DataFrame:
    """Map every raw campus name of several sources to one registry campus slug.

    ``named`` maps a source label to a one-column table of raw names. A name
    matches a registry row when, trimmed and ignoring case, it equals the
    slug, the dashboard label or the recipient label.
    """
    keys = (registry.select("campus_slug", F.explode(F.array(
        "campus_slug", "dashboard_label", "recipient_label")).alias("_name"))
        .where(F.col("_name").isNotNull())
        .select("campus_slug", F.lower(F.trim("_name")).alias("_key"))
        .groupBy("_key").agg(F.min("campus_slug").alias("campus_slug")))
    counted = None
    for source, df in named.items():
        c = (df.select(F.col(df.columns[0]).alias("raw_name"))
             .groupBy("raw_name").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("source", F.lit(source)))
        counted = c if counted is None else counted.unionByName(c)
    return (counted.join(keys, F.lower(F.trim("raw_name")) == F.col("_key"), "left")
            .select("source", "raw_name", "campus_slug", "rows"))
