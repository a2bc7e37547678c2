"""Fingerprints of documents as Merkle trees over sections, paragraphs and blocks of words.

A fingerprint reads ``root:tree``. The root hashes the sections' hashes, so two texts are equal if
their roots are. The tree lists, for each section (eight lines), its paragraphs (lines), and for
each paragraph the hashes of its blocks of up to eight words. So an edit changes the root and the
branch that leads to it, and nothing beside it. The first paragraph starts with shorter blocks that grow from two
characters on, so that short texts have several blocks too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION = r"(?:[^\n]*+\n){1,8}+|[^\n]++"
BLOCK = r"(?:\S{1,64}+\s*+){1,8}+|\s++"
LEAF = "[0-9A-F]{8}"
#: Characters in the first blocks of a text.
FIRST_BLOCKS = (2, 2, 4, 4, 8, 8, 16, 16)


def _leaf(block: Column) -> Column:
    return F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(block), 32)), 8, "0")


def _blocks(paragraph: Column) -> Column:
    return F.array_join(F.transform(F.regexp_extract_all(paragraph, F.lit(BLOCK), F.lit(0)), _leaf), "")


def _first_blocks(paragraph: Column) -> Column:
    starts = [sum(FIRST_BLOCKS[:i]) + 1 for i in range(len(FIRST_BLOCKS) + 1)]
    pieces = F.filter(F.array(*(F.substring(paragraph, start, size) for start, size in zip(starts, FIRST_BLOCKS))), lambda p: p != "")
    return F.concat(F.array_join(F.transform(pieces, _leaf), ""), _blocks(F.substr(paragraph, F.lit(starts[-1]))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null like empty."""
    sections = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SECTION), F.lit(0))
    nodes = F.transform(sections, lambda section, i: F.struct(
        F.md5(section.cast("binary")).alias("hash"),
        F.array_join(F.transform(F.split(section, "\n"), lambda paragraph, k: F.when(i + k == 0, _first_blocks(paragraph))
                                 .otherwise(_blocks(paragraph))), ".").alias("paragraphs")))
    return F.transform(F.array(nodes), lambda tree: F.concat(
        F.md5(F.array_join(tree["hash"], "").cast("binary")), F.lit(":"), F.array_join(tree["paragraphs"], "/")))[0]


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: the share of different blocks that two fingerprints have in common, of the one with more."""
    same_root = F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1)
    leaves = [F.array_distinct(F.regexp_extract_all(F.substring_index(f, ":", -1), F.lit(LEAF), F.lit(0))) for f in (one, other)]
    shared = F.size(F.array_intersect(*leaves))
    return F.when(same_root, 1.0).otherwise(
        F.coalesce(shared / F.nullif(F.greatest(*map(F.size, leaves)), F.lit(0)), F.lit(0.0)))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Numbers, from 1, of the paragraphs at which two fingerprints differ; none if the roots are equal."""
    lines = [F.split(F.substring_index(f, ":", -1), r"\.?/|\.") for f in (one, other)]
    differing = F.transform(F.zip_with(*lines, lambda a, b: ~a.eqNullSafe(b)), lambda differs, i: F.when(differs, i + 1))
    return F.when(one == other, F.array().cast("array<int>")).otherwise(F.array_compact(differing))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every row. Equal texts have equal fingerprints; other columns are ignored."""
    return docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint"))
