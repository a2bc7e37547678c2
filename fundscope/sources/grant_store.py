"""Readers and writers for stored grant tables: Parquet, CSV and JSON, by campus.

Every writer partitions its output by a campus column, so a later read of
some campuses only opens their folders (partition pruning), and replaces
only the campuses present in the written data (dynamic partition
overwrite). Rows are rebalanced by campus before writing: adaptive
execution groups small campuses into few files and splits a large campus
over several tasks, so no campus is funnelled through one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from fundscope.operators.ordering import number_rows

# Options shared by the CSV writer and reader: a header row, fields quoted
# with '"' and quotes inside them doubled, white space kept as it is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _overwrite(df: DataFrame, partition_by: str):
    # Rebalance by the partition column: adaptive execution packs small
    # campuses into few files and splits the largest campus over several
    # tasks, so a campus holding a third of the rows is not one writer.
    return (df.hint("rebalance", partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by))


def _with_partition_last(schema: StructType, partition_by: str) -> StructType:
    fields = [f for f in schema.fields if f.name != partition_by]
    fields += [f for f in schema.fields if f.name == partition_by]
    return StructType(fields)


# ---------------------------------------------------------------- Parquet

def write_by_campus(df: DataFrame, path: str, partition_by: str = "campus") -> None:
    """Store a table as Parquet partitioned by campus, replacing only written campuses."""
    _overwrite(df, partition_by).parquet(path)


def read_by_campus(spark: SparkSession, path: str, schema: StructType | None = None,
                   campuses: list[str] | None = None, partition_by: str = "campus",
                   columns: list[str] | None = None) -> DataFrame:
    """Read a table stored by :func:`write_by_campus`.

    With ``schema`` the campus column keeps its declared type instead of an
    inferred one. ``campuses`` becomes a filter on the partition column, so
    only the chosen campus folders are listed and read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_with_partition_last(schema, partition_by))
    df = reader.parquet(path)
    if campuses is not None:
        df = df.where(F.col(partition_by).isin(list(campuses)))
    if columns is None and schema is not None:
        columns = schema.fieldNames()
    return df.select(*columns) if columns else df


# ---------------------------------------------------------------- CSV

def _csv_ready(df: DataFrame) -> DataFrame:
    """Lists and maps become JSON text; CSV has no nested values."""
    return df.select([F.to_json(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, (ArrayType, MapType, StructType))
                      else F.col(f.name) for f in df.schema.fields])


def write_csv_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a CSV table with a header; nested values as JSON text, nulls as empty fields."""
    out = _csv_ready(df)
    if partition_by:
        _overwrite(out, partition_by).options(**CSV_OPTIONS).csv(path)
    else:
        out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   partition_by: str | None = None) -> DataFrame:
    """Read a CSV table written by :func:`write_csv_table` back into ``schema``.

    Values are read as text (fields may span lines), then lists and maps are
    parsed from their JSON text and other columns cast to their types.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields
                              if f.name != partition_by])
    if partition_by:
        text_schema = StructType(text_schema.fields + [StructField(partition_by, StringType())])
    df = (spark.read.schema(text_schema).options(**CSV_OPTIONS)
          # Without a named separator, Spark reads \r\n inside texts as \n.
          .options(multiLine="true", lineSep="\n").csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c)
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(cols)


def require_same_rows(written: DataFrame, back: DataFrame, columns: list[str], null_is_empty: bool = False) -> None:
    """Raise unless both hold the same rows, compared by count and a sum of hashes.

    ``null_is_empty`` is for formats that can't tell null from empty text.
    """
    def digest(df: DataFrame):
        texts = [F.to_json(c) if isinstance(df.schema[c].dataType, ArrayType) else F.col(c).cast("string") for c in columns]
        texts = [F.coalesce(t, F.lit("")) if null_is_empty else F.struct(t.isNull(), t) for t in texts]
        row = F.xxhash64(*texts).cast("decimal(38,0)")
        return df.agg(F.count(F.lit(1)), F.sum(row)).first()

    if digest(written) != digest(back):
        raise ValueError("the rows read back differ from those written")


# ---------------------------------------------------------------- JSON

def write_json_lines(df: DataFrame, path: str, partition_by: str = "campus") -> None:
    """One JSON object per line and campus folder; explicit nulls and lists kept."""
    _overwrite(df, partition_by).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType,
                    partition_by: str | None = "campus") -> DataFrame:
    """Read JSON Lines into a declared schema; missing keys read as null."""
    df = spark.read.schema(_with_partition_last(schema, partition_by) if partition_by
                           else schema).json(path)
    return df.select(schema.fieldNames())


def write_keyed_json(df: DataFrame, path: str, index_col: str = "index",
                     partition_by: str = "campus") -> None:
    """Write the index-keyed layout: each line is an object mapping a 0-based row index to its row.

    The layout is the same for every number of rows, and no task gathers a
    campus. ``df`` must already carry ``index_col`` (see
    :func:`fundscope.operators.ordering.number_rows`).
    """
    values = F.struct(*[F.col(c) for c in df.columns if c not in (index_col, partition_by)])
    line = F.to_json(F.create_map(F.col(index_col).cast("string"), values),
                     {"ignoreNullFields": "false"})
    _overwrite(df.select(partition_by, line.alias("value")), partition_by).text(path)


def read_keyed_json(spark: SparkSession, path: str, schema: StructType,
                    index_col: str = "index", partition_by: str | None = "campus",
                    whole_files: bool = False) -> DataFrame:
    """Read index-keyed objects back into one row per entry with its index.

    Each line is one object unless ``whole_files`` is set, in which case each
    file is read as one (possibly pretty-printed) object.
    """
    value_schema = StructType([f for f in schema.fields
                               if f.name not in (index_col, partition_by)])
    text = spark.read.text(path, wholetext=whole_files)
    keep = [partition_by] if partition_by else []
    entries = text.select(*keep, F.explode(F.from_json("value", MapType(StringType(),
                                                                        value_schema)))
                          .alias("k", "v"))
    return entries.select(*keep, F.col("k").cast("bigint").alias(index_col), "v.*") \
        .select(schema.fieldNames())


def _read_text_numbers(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns read as text to the schema's types; whole numbers go through decimal.

    Writers that turn integer columns with gaps into floats leave values such
    as ``2021.0``; a direct integer read would give null, so integers are
    read as text, cast to decimal and then to the integer type.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        name = f.dataType.simpleString()
        if name in ("bigint", "int", "smallint", "tinyint"):
            as_decimal = F.trim(c).try_cast("decimal(38,6)")
            whole = F.when(as_decimal == F.floor(as_decimal), as_decimal)
            cols.append(whole.try_cast(name).alias(f.name))
        elif isinstance(f.dataType, StringType) or isinstance(f.dataType, ArrayType):
            cols.append(c)
        else:
            cols.append(c.try_cast(name).alias(f.name))
    return df.select(cols)


def _text_schema(schema: StructType) -> StructType:
    """The schema with every non-nested column read as text."""
    return StructType([f if isinstance(f.dataType, (ArrayType, MapType, StructType))
                       else StructField(f.name, StringType()) for f in schema.fields])


def read_grants_json(spark: SparkSession, path: str, schema: StructType,
                     layout: str = "lines") -> DataFrame:
    """Read grant records written as JSON in any of three layouts into ``schema``.

    * ``lines``: one object per line;
    * ``array``: each file is one top-level array of objects;
    * ``keyed``: each file is one object mapping a row index to a record
      (``index`` in ``schema``, if present, receives the key).

    Missing keys read as null, lists stay lists, and whole numbers written
    as ``2021.0`` read as 2021. Array and keyed files cannot be split, so
    each file is read by one task; convert them to Parquet early.
    """
    text = _text_schema(schema)
    if layout == "lines":
        raw = spark.read.schema(text).json(path)
    elif layout == "array":
        raw = spark.read.schema(text).option("multiLine", "true").json(path)
    elif layout == "keyed":
        values = StructType([f for f in text.fields if f.name != "index"])
        entries = (spark.read.text(path, wholetext=True)
                   .select(F.explode(F.from_json("value", MapType(StringType(), values)))
                           .alias("k", "v")))
        raw = entries.select(F.col("k").alias("index"), "v.*")
    else:
        raise ValueError(f"unknown JSON layout: {layout}")
    return _read_text_numbers(raw.select([c for c in text.fieldNames() if c in raw.columns]),
                              StructType([f for f in schema.fields if f.name in raw.columns]))


def write_grants_json(df: DataFrame, path: str, layout: str = "lines",
                      partition_by: str = "campus", order_by: list[str] | None = None,
                      index_col: str = "index") -> None:
    """Write grants per campus as JSON Lines or in the index-keyed layout.

    For ``keyed`` without an ``index_col`` column, rows are numbered per
    campus in ``order_by`` order first (see
    :func:`fundscope.operators.ordering.number_rows`).
    """
    if layout == "lines":
        write_json_lines(df, path, partition_by)
    elif layout == "keyed":
        if index_col not in df.columns:
            df = number_rows(df, order_by or [], partition_by=[partition_by],
                             index_col=index_col)
        write_keyed_json(df, path, index_col=index_col, partition_by=partition_by)
    else:
        raise ValueError(f"unknown JSON layout: {layout}")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             drop_index: bool = True) -> DataFrame:
    """Read CSV files with a header row, quotes doubled inside quoted fields.

    Fields may span lines. Without ``schema`` every column is read as text
    (codes keep their leading zeros; cast explicitly afterwards). An unnamed
    leading index column, as pandas writes it, is dropped when
    ``drop_index`` is set.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if drop_index and df.columns and df.columns[0] in ("_c0", ""):
        df = df.drop(df.columns[0])
    return df
