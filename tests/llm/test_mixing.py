"""The mix of sources: targets by hand, sizes near them, whole epochs first."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fundscope.llm import mixing


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: most * sizes[s] for s in rest if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 50, None: 5}, {"x": 7}, {"Z": 100, "a": 100, "é": 100, "b": 1, "c": 0}])
def test_targets(spark, sizes):
    rows = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_mix_meets_its_targets(odd_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert sorted(map(tuple, mixing.mix_sources(odd_docs.repartition(2)).collect()), key=str) == sorted(map(tuple, rows), key=str)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((texts[r.id] or "").encode().split())
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1) and r.copies <= 3
    for source, target in want.items():
        assert abs(taken[source] - target) <= 60
    assert sum(r.copies for r in rows) == mixing.take_mix(odd_docs).count()
    assert mixing.take_mix(odd_docs).schema == odd_docs.schema


def test_higher_weights_are_taken_more_often(spark):
    from pyspark.sql import functions as F
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    docs = docs.unionByName(docs.selectExpr("doc_id + 4000 AS doc_id", "text", "'t' AS source"))
    weight = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.2)
    rows = mixing.mix_sources(docs, weight=weight).where("source = 't'").collect()
    heavy = sum(r.copies for r in rows if r.id % 2 == 0)
    assert heavy > 2 * sum(r.copies for r in rows if r.id % 2)


def test_no_rows(no_docs, spark):
    assert mixing.mix_sources(no_docs).count() == mixing.take_mix(no_docs).count() == 0
    empty = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert [r.copies for r in mixing.mix_sources(empty).collect()] == [0, 0]


def test_small_sources_give_what_fits(spark):
    """Small sources of a plain document and one that is nearly all symbols, whose key may be very large."""
    rows = [(i, " ".join(["word"] * 3000), "a") for i in range(3)]
    for i in range(400):
        rows += [(2 * i + 10, " ".join(["word"] * 10), f"b{i}"), (2 * i + 11, " ".join(["#" * 400] * 15), f"b{i}")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("source <> 'a'")
    taken = defaultdict(int)
    for r in mixed.collect():
        taken[r.source] += r.size * r.copies
        target = r.target
        assert r.copies <= 3
    assert len(taken) == 400 and min(taken.values()) > 0
