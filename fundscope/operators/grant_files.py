"""Grant records out of whole JSON files, as scraper runs leave them.

A file is an array of grants or an object whose values are grants. Each task parses its own files
with the standard library, since a run that died leaves incomplete JSON, and Spark's JSON reader
would take part of it. The fields are then typed by native expressions.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.text import strip_prefix_to
from fundscope.operators.grants import GRANT_COLUMNS, GRANT_TYPES, normalize_grant_exports
from fundscope.session import ship_package

ENTRY_SCHEMA = "file_id bigint, path string, record_key string, record string, legacy boolean, reason string"
# Keys under which the current layout stores these columns.
KEY_OF = {"fields_of_research": "fields_of_research_key", "health_categories": "health_categories_key",
          "research_activity_codes": "research_activities_codes_key", "sdg_goals": "SDG_goals_kwy"}
LEGACY_TYPES = {
    "href": "string", "title": "string", "funder": "string", "investigator": "string", "abstract": "string",
    "funding_amount_usd": "string", "start_year": "string", "end_year": "string", "section_details": "string",
    "tldr": "string", "key_highlights": "array<string>", "top_keywords": "array<string>",
    "research_categories": "array<string>", "units_of_assessment": "array<string>", "SDG_goals": "array<string>"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not valid JSON")


def file_entries(content: str | None) -> tuple[list[tuple[str, dict]], str | None]:
    """``(key, grant)`` of every grant in a file, or no grants and the reason why it can't be read."""
    try:
        parsed = json.loads(content or "", parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return [], "not complete, valid JSON"
    if isinstance(parsed, list):
        parsed = {str(i): grant for i, grant in enumerate(parsed)}
    if not isinstance(parsed, dict) or not all(isinstance(grant, dict) for grant in parsed.values()):
        return [], "neither an array of grants nor an object of grants"
    return list(parsed.items()), None


def _entries_of_batches(batches):
    names = ["file_id", "path", "record_key", "record", "legacy", "reason"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string()])))
    for batch in batches:
        for i in range(batch.num_rows):
            file_id, path, content = (batch.column(c)[i].as_py() for c in range(3))
            found, reason = file_entries(content)
            rows = [(file_id, path, key.encode(errors="replace").decode(), json.dumps(grant),
                     "funding_amount_usd" in grant, None) for key, grant in found]
            rows += [(file_id, path, None, None, None, reason)] if reason else []
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)


def read_entries(files: DataFrame) -> DataFrame:
    """One row per grant in ``files`` (file_id, path, content), and one with a reason per unreadable file."""
    ship_package(files.sparkSession)
    return files.select("file_id", "path", "content").mapInArrow(_entries_of_batches, ENTRY_SCHEMA)


def _fields(entries: DataFrame, types: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"`{name}` {kind}" for name, kind in types.items())
    return entries.select("file_id", "record_key", F.col("path").alias("source_file"),
                          F.from_json("record", schema).alias("r")).select("*", "r.*").drop("r")


def typed_entries(entries: DataFrame) -> DataFrame:
    """The grants of :func:`read_entries` in the canonical grant columns, both layouts alike."""
    readable = entries.where(F.col("reason").isNull())
    legacy = normalize_grant_exports(
        _fields(readable.where("legacy"), LEGACY_TYPES).withColumnRenamed("SDG_goals", "sdg_goals"),
        keys=["file_id", "record_key", "source_file"])
    stored = {c: kind if kind.startswith("array") else "string" for c, kind in GRANT_TYPES.items() if c != "campus"}
    current = _fields(readable.where(~F.col("legacy")), {KEY_OF.get(c, c): kind for c, kind in stored.items()})

    def value(name: str) -> F.Column:
        column, kind = F.col(KEY_OF.get(name, name)), GRANT_TYPES[name]
        if kind in ("int", "bigint"):   # whole numbers may be written as 2021.0
            column = column.try_cast("decimal(38,6)").try_cast(kind)
        return (strip_prefix_to(column) if name == "investigator" else column).alias(name)

    current = current.select("file_id", "record_key", "source_file", *[value(c) for c in stored])
    campus = F.regexp_replace(F.substring_index("source_file", "/", -1), r"_grants_scraped\.json$", "")
    return (legacy.drop("campus").unionByName(current).withColumn("campus", campus)
            .select("file_id", "record_key", *GRANT_COLUMNS))
