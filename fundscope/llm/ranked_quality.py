"""Document quality learned from preference pairs (Bradley and Terry).

Of two labelled documents, the good one is preferred to the bad one. The probability of that is the
logistic function of the difference of their scores, and scores are weighted sums of text features, so
the weights come from a logistic loss on feature differences. A score
quantile then separates what is kept from what isn't.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.frames import cut_lineage, map_batches, stored, texts_of
from fundscope.operators.ordering import number_rows

#: Labelled documents that are paired with each other, about, and of each label at least, if there are so many.
TOGETHER = 20_000
LEAST = 500
PAIRS_EACH = 8
#: A document is kept if its score is at least this.
KEPT = 0.3

BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&<>^~=_\\{}[]@",
                b"|", b"!?", b".,;:", b" \t", b"\n")


def features(text: str | None) -> list[float]:
    """Shares of kinds of characters, of repeated words, word pairs and lines, and lengths on a log scale."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [float(counts[list(kind)].sum()) / max(1, len(data)) for kind in BYTE_CLASSES]
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    different = [len(set(words)) / max(1, len(words)), (1 + pairs) / max(1, len(words)), len(set(lines)) / max(1, len(lines))]
    lengths = [math.log1p(len(words)), len(data) / max(1, len(words)) / 10, math.log1p(len(data) / max(1, len(lines)))]
    return [*(math.sqrt(s) for s in shares), *shares, *different, *(min(x, 3 * i) for i, x in zip((3, 2, 3), lengths)), float(not words)]


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the raw score that separates kept documents."""

    weights: np.ndarray
    cut: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, rising with the raw score, and ``KEPT`` at the cut."""
        raised = np.clip(self.raw(rows) - self.cut, -500, 500)
        return 1 / (1 + (1 - KEPT) / KEPT * np.exp(-raised))


def pair_differences(good: np.ndarray, bad: np.ndarray, seed: int = 0) -> np.ndarray:
    """Good less bad features of random pairs; each document is in ``PAIRS_EACH`` pairs at least."""
    rng = np.random.default_rng(seed)
    count = PAIRS_EACH * max(len(good), len(bad))
    pick = lambda n: np.concatenate([rng.permutation(n) for _ in range(-(-count // n))])[:count]
    return good[pick(len(good))] - bad[pick(len(bad))]


def deal(found: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``(part, good, bad)``: the features of all labelled documents in parts of about ``TOGETHER``, to be paired there.

    Documents of a rare label are in several parts, so that every part has some of both.
    """
    parts = -(-sum(counts.values()) // TOGETHER)
    bad, good = (min(parts, -(-parts * LEAST // counts[k])) for k in (0, 1))
    turns = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 0, bad - 1).otherwise(good - 1)))
    dealt = found.select("of", "label", "features", turns.alias("turn")).select(
        ((F.pmod(F.xxhash64("of"), F.lit(parts)) + F.col("turn")) % parts).alias("part"), "label", "features")

    def pack(table: pa.Table) -> pa.Table:
        rows = pc.list_flatten(table["features"]).to_numpy().reshape(table.num_rows, -1)
        order = np.lexsort(rows.T)  # pairs don't depend on the order in which rows arrive
        rows, labels = rows[order], table["label"].to_numpy()[order]
        return pa.table({"part": table["part"][:1], "good": [rows[labels == 1].tobytes()], "bad": [rows[labels == 0].tobytes()]})

    return cut_lineage(dealt.repartition(parts, "part").groupBy("part").applyInArrow(pack, "part long, good binary, bad binary"))


def fit_weights(dealt: DataFrame, width: int, steps: int = 40, ridge: float = 1e-3) -> np.ndarray:
    """Weights by Newton steps on the logistic loss of the pairs in all parts; a step's sums are made where the parts are."""
    weights = np.zeros(width)

    def sums(batches):
        for batch in batches:
            for part, *both in zip(*map(texts_of, batch.columns)):
                good, bad = (np.frombuffer(rows).reshape(-1, width) for rows in both)
                if len(good) and len(bad):
                    differences = pair_differences(good, bad, part)
                    preferred = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
                    curve = (differences * (preferred * (1 - preferred))[:, None]).T @ differences
                    found = [len(differences), *(differences.T @ (1 - preferred)), *curve.ravel()]
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([found], pa.list_(pa.float64()))], names=["part", "sums"])

    for _ in range(steps):
        rows = map_batches(dealt, sums, "part long, sums array<double>").collect()
        count, *total = np.sum([r["sums"] for r in sorted(rows, key=lambda r: r["part"])], axis=0)
        slope, curve = np.array(total[:width]) / count, np.array(total[width:]).reshape(width, width) / count
        change = np.linalg.solve(curve + ridge * np.eye(width), slope - ridge * weights)
        weights = weights + change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def with_features(docs: DataFrame, keep: list[Column], text_col: str) -> DataFrame:
    """``keep`` and the ``features`` of each text."""
    rows = docs.select(*keep, F.col(text_col).alias("text"))

    def compute(batches):
        for batch in batches:
            found = pa.array([features(t) for t in texts_of(batch.column(batch.num_columns - 1))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "features"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return map_batches(rows, compute, f"{kept}, features array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> Ranking:
    """A ranking learned from all ``labels`` (1 good, 0 bad; others are left out) of documents.

    As many labelled documents are below the cut as are bad; it lies midway between two scores. Features stay on the
    cluster; only sums over pairs reach Spark's driver. Null texts count as empty; other columns, whatever their names,
    are ignored. Without labels of both kinds every document is kept.
    """
    known = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    found = stored(with_features(docs, [F.col(id_col).alias("of")], text_col).join(known, "of"), "quality_features")
    counts = {row["label"]: row["count"] for row in found.groupBy("label").count().collect()}
    width = len(features(None))
    if len(counts) < 2:
        return Ranking(np.zeros(width), 0.0)
    ranking = Ranking(fit_weights(deal(found, counts), width), 0.0)

    def score(batches):
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(ranking.raw(rows)), batch.column(1)], names=["score", "tie"])

    # The second column deals many copies of a text, whose scores are equal, over several tasks.
    scores = map_batches(found.select("features", F.xxhash64("of").alias("tie")), score, "score double, tie long")
    ranked = number_rows(scores, ["score", "tie"])
    cut = ranked.where(F.col("index").isin(counts[0] - 1, counts[0])).agg(F.avg("score")).first()[0]
    return Ranking(ranking.weights, cut)


def quality_scores(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row, 0 to 1; null and empty texts are scored alike. Other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches):
        for batch in batches:
            found = np.array([features(t) for t in texts_of(batch.column(1))]).reshape(batch.num_rows, -1)
            values = ranking.scores(found) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], names=["id", "score"])

    return map_batches(rows, score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def keep_good_documents(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``KEPT``, with their columns. Null and empty texts are scored alike."""
    at = docs.columns.index(text_col)

    def choose(batches):
        for batch in batches:
            if batch.num_rows:
                found = np.array([features(t) for t in texts_of(batch.column(at))])
                yield batch.filter(pa.array(ranking.scores(found) >= KEPT))

    return map_batches(docs, choose, docs.schema)
