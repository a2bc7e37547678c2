"""The best matching documents of each query, found with bounds on pairs of terms.

Documents are kept in blocks. A block lists, for each term of the queries, the documents that hold it and what the term
adds to their scores (its impact). For pairs of terms of one query it also has the largest impact that both
have together in a document that holds both. Rare terms seldom meet, so these joint maxima are far below the sum of
the two terms' own maxima. A query adds up the bounds of its pairs, largest first, and reads in full only the lists
without which no document can reach the k-th best score so far; the other lists are looked up for documents still in the running.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundscope.llm.frames import map_batches, stored, texts_of

#: Documents and list entries in a block, at most (one document more may be over the second).
BLOCK_DOCUMENTS = 4096
BLOCK_ENTRIES = 1_000_000
#: About so many queries are searched at a time; more take further passes over the documents.
QUERIES_AT_ONCE = 2000
#: Stands for a null id in the lists, so that null comes first among equal scores.
NO_ID = -(1 << 63)

#: Bytes of terms stay, in lower case; other ASCII characters become spaces.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode()))

BLOCK = ("ids binary, lengths binary, documents long, words long, terms array<int>, sizes array<int>, places binary, "
         "counts binary")
INDEX = "ids binary, terms binary, sizes binary, places binary, impacts binary, joint binary"
HITS = "item long, id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


@dataclass
class Queries:
    """Queries as numbers of terms, and the pairs of neighbours in each query's terms from rare to common."""
    items: list[int | None]
    weights: np.ndarray  # by term; one more at the end for the missing partner of an odd term
    pairs: np.ndarray  # (pairs, 2) terms
    chosen: list[np.ndarray]  # each query's pairs


def count_terms(documents: DataFrame, codes: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents with how often each holds the terms of ``codes``."""
    def block(ids, lengths, terms, places, counts):
        order = np.argsort(np.array(terms, np.int32), kind="stable")
        found, sizes = np.unique(np.array(terms, np.int32), return_counts=True)
        lengths = np.array(lengths, np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([np.array(ids, np.int64).tobytes()]), pa.array([lengths.tobytes()]),
            pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
            pa.array([found], pa.list_(pa.int32())), pa.array([sizes.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([np.array(places, np.int32)[order].tobytes()]), pa.array([np.array(counts, np.int64)[order].tobytes()]),
        ], names=["ids", "lengths", "documents", "words", "terms", "sizes", "places", "counts"])

    def blocks(batches):
        held = [[], [], [], [], []]
        for batch in batches:
            for doc, text in zip(texts_of(batch.column(0)), texts_of(batch.column(1))):
                ids, lengths, terms, places, counts = held
                words = terms_of(text)
                known = Counter(code for code in map(codes.get, words) if code is not None)
                terms.extend(known)
                counts.extend(known.values())
                places.extend([len(ids)] * len(known))
                ids.append(NO_ID if doc is None else doc)
                lengths.append(len(words))
                if len(ids) == BLOCK_DOCUMENTS or len(terms) >= BLOCK_ENTRIES:
                    yield block(*held)
                    held = [[], [], [], [], []]
        if held[0]:
            yield block(*held)

    return map_batches(documents.select(F.col(id_col).cast("long"), F.col(text_col)), blocks, BLOCK)


def pair_terms(texts: dict[int | None, set[bytes]], codes: dict[bytes, int], weights: np.ndarray) -> Queries:
    """Each query's terms that some document holds, from the rarest on, in pairs."""
    numbers: dict[tuple[int, int], int] = {}
    items, chosen = [], []
    for item, terms in texts.items():
        known = sorted((code for code in map(codes.get, terms) if weights[code] > 0), key=lambda code: (-weights[code], code))
        if known:
            known += [len(codes)] * (len(known) % 2)
            items.append(item)
            chosen.append(np.array([numbers.setdefault(pair, len(numbers)) for pair in zip(known[::2], known[1::2])]))
    return Queries(items, weights, np.array(list(numbers), np.int64).reshape(-1, 2), chosen)


def _lists(terms: np.ndarray, sizes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each term's list starts and ends in a block; equal if it has none."""
    starts, ends = np.zeros(count, np.int64), np.zeros(count, np.int64)
    ends[terms] = np.cumsum(sizes)
    starts[terms] = ends[terms] - sizes
    return starts, ends


def add_impacts(blocks: DataFrame, queries: Queries, documents: int, words: int) -> DataFrame:
    """The index: blocks with impacts in place of counts, and the joint maximum of every pair of terms."""
    def index(batches):
        for batch in batches:
            for row in batch.to_pylist():
                terms, sizes = np.array(row["terms"], np.int64), np.array(row["sizes"], np.int64)
                places, counts = np.frombuffer(row["places"], np.int32), np.frombuffer(row["counts"], np.int64)
                # Long documents count less: the margin is 100 for one of average length.
                margins = 50 + (50 * np.frombuffer(row["lengths"], np.int64) * documents) // max(words, 1)
                impacts = np.repeat(queries.weights[terms], sizes) * (
                    (1_000_000_000 * counts) // (1000 * counts + 20 * margins[places]))
                starts, ends = _lists(terms, sizes, len(queries.weights))
                joint = np.zeros(len(queries.pairs), np.int64)
                held = np.zeros(len(margins), np.int64)
                for at in np.flatnonzero((ends > starts)[queries.pairs].all(axis=1)):
                    one, other = (slice(starts[term], ends[term]) for term in queries.pairs[at])
                    held[places[one]] = impacts[one]
                    met = held[places[other]]
                    joint[at] = np.max(np.where(met > 0, met + impacts[other], 0))
                    held[places[one]] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], pa.binary()) for value in (
                        row["ids"], terms.tobytes(), sizes.tobytes(), row["places"], impacts.tobytes(), joint.tobytes())],
                    names=["ids", "terms", "sizes", "places", "impacts", "joint"])

    return map_batches(blocks, index, INDEX)


def best_in_block(pairs: np.ndarray, bounds: np.ndarray, lists, documents: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a block that score ``least`` or more, which is above 0.

    ``pairs`` are a query's pairs of terms, ``bounds`` the most that each adds to a score; ``lists(term)`` gives
    a term's places and impacts.
    """
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    needed = int((rest >= least).sum())  # documents without any of these pairs can't score enough
    scores = np.zeros(documents, np.int64)
    for pair in order[:needed]:
        for term in pairs[pair]:
            places, impacts = lists(term)
            scores[places] += impacts
    running = np.flatnonzero((scores > 0) & (scores + rest[needed] >= least))
    scores = scores[running]
    for at, pair in enumerate(order[needed:], needed + 1):
        if not len(running):
            break
        for term in pairs[pair]:
            places, impacts = lists(term)
            if len(places):
                found = np.minimum(np.searchsorted(places, running), len(places) - 1)
                scores += np.where(places[found] == running, impacts[found], 0)
        still = scores + rest[at] >= least
        running, scores = running[still], scores[still]
    return running, scores


def search(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``(item, id, score)`` of documents among which are the ``k`` best of each query."""
    def hits(batches):
        first = np.cumsum([0, *map(len, queries.chosen[:-1])])
        flat = np.concatenate(queries.chosen)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.items]
        least = np.ones(len(queries.items), np.int64)  # the k-th best score so far
        for batch in batches:
            for row in batch.to_pylist():
                ids, terms, sizes, impacts, joint = (np.frombuffer(row[name], np.int64) for name in
                                                     ("ids", "terms", "sizes", "impacts", "joint"))
                places = np.frombuffer(row["places"], np.int32)
                starts, ends = _lists(terms, sizes, len(queries.weights))
                lists = lambda term: (places[starts[term]:ends[term]], impacts[starts[term]:ends[term]])
                most = np.zeros(len(queries.weights), np.int64)
                if len(terms):
                    most[terms] = np.maximum.reduceat(impacts, starts[terms])
                bounds = np.maximum(joint, most[queries.pairs].max(axis=1))
                for query in np.flatnonzero(np.add.reduceat(bounds[flat], first) >= least):
                    chosen = queries.chosen[query]
                    at, scores = best_in_block(queries.pairs[chosen], bounds[chosen], lists, len(ids), least[query])
                    scores, found = np.append(best[query][0], scores), np.append(best[query][1], ids[at])
                    top = np.lexsort((found, -scores))[:k]
                    best[query] = scores[top], found[top]
                    if len(top) == k:
                        least[query] = scores[top[-1]]
        for item, (scores, found) in zip(queries.items, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int64()), pa.array(found), pa.array(scores)],
                                             names=["item", "id", "score"])

    return map_batches(index, hits, HITS)


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """``(item, rank, id, score)`` of each query's ``k`` best documents with a score above 0.

    A score sums, over the query's different terms, a weight that falls with the number of documents holding the
    term, times a share that grows with how often the document holds it and falls with the document's length. All of
    it is whole numbers, so equal documents score equally; of those the smaller id comes first, null before all others.

    Ids are whole numbers. Null and empty texts have no terms: such documents are never found, such queries find
    nothing. Rows of ``queries`` with the same item are one query. A repeated document takes a rank for each row.
    Other columns don't matter.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col(item_col).cast("long").alias("item"), F.col(query_col).alias("text"))
    passes = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    found = spark.createDataFrame([], HITS)
    for turn in range(passes):
        texts: dict[int | None, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).collect():
            texts.setdefault(row["item"], set()).update(terms_of(row["text"]))
        codes = {term: code for code, term in enumerate(sorted(set().union(*texts.values())))}
        blocks = stored(count_terms(documents, codes, id_col, text_col), "search_blocks")
        total, words = blocks.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("documents", "words"))).first()
        holding = blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).groupBy("list.terms").agg(
            F.sum("list.sizes").alias("n")).collect()
        weights = np.zeros(len(codes) + 1, np.int64)
        for row in holding:
            weights[row["terms"]] = math.floor(1000 * math.log((2 * total + 2) / (2 * row["n"] + 1)))
        paired = pair_terms(texts, codes, weights)
        if paired.items:
            found = found.unionByName(search(add_impacts(blocks, paired, total, words), paired, k))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item", "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "score")
