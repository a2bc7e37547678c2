"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.session import require_shared_dir, ship_package, work_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words of a text, cut at spaces and the control characters 9 to 13."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def texts_of(column: pa.Array | pa.ChunkedArray) -> Iterator[str | None]:
    """The texts of an Arrow column one after another, without a list of them all."""
    return (value.as_py() for value in column)


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows, stored in the folder all executors share, so that later steps
    neither compute them again nor depend on one executor's disk."""
    require_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the shared folder. Unlike a checkpoint, it tells Spark its size, which
    decides how it is joined."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with this package shipped to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def replace_text(df: DataFrame, text_col: str,
                 function: Callable[[str | None], str | None]) -> DataFrame:
    """All columns and rows, with ``text_col`` passed through ``function`` row by row."""
    at = df.columns.index(text_col)

    def rewrite(batches):
        for batch in batches:
            column = batch.column(at)
            new = pa.array((function(t) for t in texts_of(column)), type=column.type)
            yield pa.RecordBatch.from_arrays(
                [new if i == at else c for i, c in enumerate(batch.columns)],
                names=batch.schema.names)

    return map_batches(df, rewrite, df.schema)


def text_key(text_col: str):
    """A 64-bit hash of a text; null and empty texts differ."""
    return F.when(F.col(text_col).isNotNull(), F.xxhash64(F.col(text_col)))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, size: int) -> tuple[DataFrame, dict[int, int]]:
    """``(of, label)`` of about ``size`` documents of each label 0 and 1, or all if there are fewer, and how many there are.

    A document is in the sample if its id's hash is below a bound, so the same labels give the same sample.
    """
    known = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    place = F.shiftrightunsigned(F.xxhash64("of"), 11) / float(1 << 53)
    bounds = [F.lit(size / max(1, counts.get(k, 0))) for k in (0, 1)]
    return known.where(place < F.when(F.col("label") == 0, bounds[0]).otherwise(bounds[1])), counts
