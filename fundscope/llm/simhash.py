"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint holds, for each of 64 bits, whether most of the text's shingle
hashes set it. Fingerprints that differ in at most ``max_bits`` bits are
linked. Cut into twice ``max_bits`` blocks, two such fingerprints agree in at least
half of the blocks, so joining on every choice of half the blocks finds all
of them, and the Hamming distance decides.

Fingerprints that share a choice of blocks form a bucket. A bucket above
``BUCKET`` different fingerprints is cut further by blocks of the bits that it leaves
open, so no bucket is ever compared all against all beyond that size, and
no link is lost: with 8 bits left open it can't hold more.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.frames import cut_lineage, map_batches, text_key, texts_of, words_of
from fundscope.operators.components import connected_components

HASH_SEED = 42
BUCKET = 256
ROWS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, unsigned; 0 if it has no words."""
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8",
                         len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[start:start + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, text_key, fingerprint)`` for every row; the fingerprint is a signed long."""
    def compute(batches):
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in texts_of(batch.column(2))),
                                 np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values)],
                                             names=["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, compute, f"id {kind}, text_key long, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(taken: int, max_bits: int) -> list[int]:
    """Masks that fix, besides the bits of ``taken``, half of the blocks of the other bits.

    Two numbers that agree on ``taken`` and differ in at most ``max_bits`` bits agree on one of them.
    """
    free = [i for i in range(64) if not taken >> i & 1]
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(free, 2 * max_bits)]
    return [taken | sum(chosen) for chosen in combinations(blocks, max_bits)]


def _bucket_links(max_bits: int):
    """Per bucket, links that join all of its fingerprints reachable within it."""
    def link(batches):
        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                values = np.unique(np.array(members.as_py(), np.int64)).view(np.uint64)
                close = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
                seen = np.zeros(len(values), bool)
                for root in range(len(values)):
                    if seen[root]:
                        continue
                    group = close[root]
                    while (wider := close[group].any(axis=0)).sum() > group.sum():
                        group = wider
                    seen |= group
                    found = values[group].view(np.int64)
                    left.append(found[found != found[0]])
                    right.append(np.full(len(left[-1]), found[0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in (left, right)],
                names=["a", "b"])
    return link


def fingerprint_links(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect the same fingerprints as all pairs within ``max_bits`` would.

    ``values`` has distinct longs in column ``fingerprint``.
    """
    if max_bits < 1:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    spark = values.sparkSession
    masks = block_masks(0, max_bits)
    members = values.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    links = None
    while True:
        placed = members.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))
        # Counts are summed within tasks first, and Spark can split the join of a crowded block.
        crowds = placed.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = cut_lineage(placed.join(crowds, ["mask", "block"]))
        small = (shared.where(F.col("n") <= BUCKET).groupBy("mask", "block")
                 .agg(F.collect_list("fingerprint").alias("members")).select("members"))
        found = map_batches(small, _bucket_links(max_bits), "a long, b long")
        links = found if links is None else links.unionByName(found)
        large = shared.where(F.col("n") > BUCKET)
        if large.isEmpty():
            return links
        finer = {m: block_masks(m, max_bits) for m in masks}
        masks = sorted({c for children in finer.values() for c in children})
        table = spark.createDataFrame([(_signed(m), [_signed(c) for c in children])
                                       for m, children in finer.items()], "mask long, finer array<long>")
        members = (large.join(F.broadcast(table), "mask")
                   .select("fingerprint", F.explode("finer").alias("mask")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id, text_key, fingerprint, root, component)`` for every row of ``docs``.

    ``root`` is the same for linked documents only, ``component`` is their least id. Null and
    empty texts have fingerprint 0 and are linked like any other; a component is null if
    all of its ids are. Repeated rows stay. Other columns are ignored.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    rooted = (first.join(roots, first.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(rooted.join(least, "root").select("fingerprint", "root", "component"), "fingerprint").select(
        "id", "text_key", "fingerprint", "root", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group.

    The row with the least id stays (null ids last, then by the text's hash); of rows
    equal in id and text, one. Columns stay as they are.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    order = F.struct(F.col("id").isNull(), "id", F.col("text_key").isNull(), "text_key")
    kept = groups.groupBy("root").agg(F.min(order).alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       text_key(text_col).alias("text_key"))
    joined = rows.join(kept.select(F.col("kept.id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")),
                       F.col("id").eqNullSafe(F.col("kept_id"))
                       & F.col("text_key").eqNullSafe(F.col("kept_key")))
    once = Window.partitionBy("id", "text_key").orderBy("id")
    return joined.withColumn("copy", F.row_number().over(once)).where("copy = 1").select("row.*")
