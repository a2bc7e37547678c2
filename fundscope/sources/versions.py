"""Tables that a load renews as a whole: each version has a folder of its own, and the last finished one counts.

A load reads the last version and what is new, never what earlier loads read. Nothing stored is changed, so a load
that ends half-way leaves the table as it was, and readers aren't disturbed. Old versions may be deleted at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _files(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path for it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def is_file(spark: SparkSession, path: str) -> bool:
    files, at = _files(spark, path)
    return files.exists(at) and files.getFileStatus(at).isFile()


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits a path with wildcards."""
    files, at = _files(spark, pattern)
    return bool(files.globStatus(at))


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that the optimizer sees to be empty, so that plans with it leave it out."""
    return spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The number of each version's folder, and whether it is finished."""
    files, folder = _files(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return {int(name.removeprefix("version=")): files.exists(_files(spark, f"{path}/{name}/_SUCCESS")[1])
            for name in names if name.startswith("version=")}


def read_last(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The last finished version; no rows if there is none."""
    finished = [number for number, whole in _versions(spark, path).items() if whole]
    if not finished:
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(f"{path}/version={max(finished)}").select(schema.fieldNames())


def renew(spark: SparkSession, path: str, schema: StructType, change: Callable[[DataFrame], DataFrame],
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Write what ``change`` makes of the last version as the next one; returns it."""
    changed = change(read_last(spark, path, schema)).select(schema.fieldNames())
    number = max(_versions(spark, path), default=0) + 1
    writer = changed.hint("rebalance", *partition_by) if partition_by else changed
    writer.write.partitionBy(*partition_by).parquet(f"{path}/version={number}")
    return read_last(spark, path, schema)


def latest_rows(rows: DataFrame, keys: Sequence[str | Column], latest: Sequence[str | Column]) -> DataFrame:
    """One row per key: that with the greatest ``latest``, then the greatest other columns."""
    order = [(F.col(c) if isinstance(c, str) else c).alias(f"order_{i}") for i, c in enumerate(latest)]
    return rows.groupBy(*keys).agg(F.max(F.struct(*order, F.struct(*rows.columns).alias("row"))).alias("last")).select("last.row.*")
