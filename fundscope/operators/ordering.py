"""Stable zero-based row numbers over large tables.

Output files carry a 0-based index in a fixed order. A window
``row_number()`` over the whole table (or over one campus holding a third of
the rows) would sort everything in one task. Instead the table is range
partitioned on the full sort key, each task numbers its own sorted slice,
and a small table of per-slice row counts turns the local numbers into
global ones: one range shuffle plus an aggregate the size of the slice
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from fundscope.session import require_shared_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def _sort_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order_by: list[Column | str],
                partition_by: list[str] | tuple[str, ...] = (), index_col: str = "index",
                slices: int | None = None) -> DataFrame:
    """Add ``index_col``: 0-based position within each ``partition_by`` group.

    Rows are ordered by ``order_by``, then by every remaining column, so the
    numbering is a function of the data alone and equal rows get consecutive
    numbers. ``slices`` defaults to the session's number of shuffle partitions. The sorted slices are checkpointed to the session's checkpoint
    folder before counting, so range boundaries and numbers cannot change
    between the two passes or after a lost executor.
    """
    spark = df.sparkSession
    require_shared_dir(spark)
    named = {c for c in order_by if isinstance(c, str)} | set(partition_by)
    rest = [f.name for f in df.schema.fields
            if f.name not in named and not isinstance(f.dataType, MapType)]
    key = [F.col(c) for c in partition_by] + [_sort_column(c) for c in order_by] \
        + [F.col(c) for c in rest]
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n, *key).sortWithinPartitions(*key)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sliced = sliced.withColumn("_slice", F.shiftright("_mid", _POS_BITS))
    groups = list(partition_by)
    counts = (sliced.groupBy("_slice", *groups)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    before = Window.partitionBy(*groups).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_slice").alias("_o_slice"),
                            *[F.col(g).alias("_o_" + g) for g in groups], "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [F.col("_slice") == F.col("_o_slice")] + \
        [F.col(g).eqNullSafe(F.col("_o_" + g)) for g in groups]
    joined = sliced.join(offsets, cond, "inner")
    index = (F.col("_mid") - F.col("_first") + F.col("_offset")).cast("bigint")
    return joined.select(index.alias(index_col), *df.columns)
