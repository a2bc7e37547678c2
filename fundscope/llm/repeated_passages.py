"""Removing passages that stand elsewhere too, found by difference-cover anchors.

A passage repeats if a window of ``window`` consecutive words starts at another place as well. Hashing
every window would move a row for every word. Instead, shorter anchors are hashed at positions whose
remainder is in a difference cover of some period: for any two places that hold
the same window, some anchor within it falls on a covered position of both. So only windows around
anchors found twice are then hashed whole, which decides.

Within a batch of documents, equal texts and equal hashes are found before anything is shuffled, so a text or
passage that a third of all documents hold sends one row per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.frames import map_batches, texts_of, words_of
from fundscope.llm.rolling import window_hashes

#: Period: positions such that every remainder is a difference of two of them.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def period_for(window: int) -> int:
    """The longest period that leaves anchors of at least two fifths of the window."""
    return max(p for p in COVERS if p == 1 or window - p + 1 >= 0.4 * window)


class WordHashes(dict):
    """Word to 64-bit hash, computed once; forgets all when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


PLACES = "hash long, doc long, at int, found boolean"


def _places(hashes: list[np.ndarray], docs: dict[int, int], at: list[np.ndarray]) -> pa.RecordBatch:
    """A row for each place of ``docs``, which say how often the batch holds each text. Of places with equal hashes, the first informs other batches;
    all of them are ``found``, so the others need no lookup and get a key that spreads them."""
    all_hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
    all_at = np.concatenate([np.empty(0, np.int32), *at]).astype(np.int32)
    sizes = [len(h) for h in hashes]
    all_docs = np.repeat(np.array([*docs], np.int64), sizes)
    _, first, inverse, counts = np.unique(all_hashes, return_index=True, return_inverse=True, return_counts=True)
    found = counts[inverse] > 1
    others = found.copy()
    others[first] = False
    found |= np.repeat(np.array([*docs.values()], np.int64) > 1, sizes)
    spread = all_docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + all_at.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    keys = np.where(others, spread, all_hashes).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(all_docs), pa.array(all_at), pa.array(found)],
                                      names=["hash", "doc", "at", "found"])


def _anchors(window: int):
    period = period_for(window)
    covered = np.isin(np.arange(period), COVERS[period])

    def scan(batches):
        known = WordHashes()
        for batch in batches:
            hashes, at, docs = [], [], {}
            for doc, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                docs[doc] = docs.get(doc, 0) + 1
                if docs[doc] > 1:
                    continue
                words = known.of(text)
                places = np.flatnonzero(np.resize(covered, max(0, len(words) - window + period)))
                hashes.append(window_hashes(words, window - period + 1)[places])
                at.append(places)
            yield _places(hashes, docs, at)
    return scan


def _covering(starts: np.ndarray, before: int, after: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie from ``before`` ahead of a start up to ``after`` behind it."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, np.clip(starts - before, 0, length), 1)
    np.add.at(edges, np.clip(starts + after, 0, length), -1)
    return np.cumsum(edges)[:length] > 0


def _windows(window: int):
    period = period_for(window)

    def scan(batches):
        known = WordHashes()
        for batch in batches:
            hashes, at, docs = [], [], {}
            for doc, text, anchors in zip(batch.column(0).to_pylist(), texts_of(batch.column(2)), batch.column(3)):
                docs[doc] = docs.get(doc, 0) + 1
                if docs[doc] > 1:
                    continue
                words = known.of(text)
                near = _covering(np.array(anchors.values, np.int64), period - 1, 1, max(0, len(words) - window + 1))
                places = np.flatnonzero(near)
                hashes.append(window_hashes(words, window)[places])
                at.append(places)
            yield _places(hashes, docs, at)
    return scan


def _repeated(places: DataFrame) -> DataFrame:
    """``(of, at)``: per document, the sorted positions whose hash is also elsewhere."""
    count = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    return (places.withColumn("n", count).where("found OR n > 1")
            .groupBy(F.col("doc").alias("of")).agg(F.collect_set("at").alias("at")))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 35) -> DataFrame:
    """``(id, n_words, n_removed, kept)``: every document without the words of repeated passages.

    A word goes if any window of ``window`` words that covers it also starts elsewhere, in this document or
    another; all copies go. ``kept`` is the other words, joined by single spaces. Texts with fewer
    words than the window lose none, null texts have none. A repeated row repeats its text. Other columns are ignored.
    """
    texts = docs.select(F.xxhash64(text_col).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    anchors = _repeated(map_batches(texts.select("doc", "text"), _anchors(window), PLACES))
    # Both joins read the same shuffle of the texts.
    near = texts.join(anchors, F.col("doc") == F.col("of")).select("doc", "id", "text", "at")
    starts = _repeated(map_batches(near, _windows(window), PLACES))

    def cut(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(texts_of(batch.column(1)), batch.column(2)):
                words = words_of(text)
                gone = _covering(np.array(found.values if found.is_valid else [], np.int64), 0, window, len(words))
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts.join(starts, F.col("doc") == F.col("of"), "left").select("id", "text", "at"),
                       cut, f"id {kind}, n_words long, n_removed long, kept string")
