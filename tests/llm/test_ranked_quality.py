"""Quality scores on held-out documents; the noisy texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fundscope.llm import ranked_quality


def labelled(spark, count=500):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdeimnorst", k=rng.randint(1, 9))) for _ in range(300)]
    rows = []
    for i in range(count):
        own = rng.choices(words, k=rng.randint(30, 120))
        if i % 4 == 0:
            own = [w.upper() + "!!" for w in own] if i % 8 else own[:4] * 20
        rows.append((i, " ".join(own), int(i % 4 != 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality")


def test_held_out_labels_are_met(spark, odd_docs, no_docs):
    docs, labels = labelled(spark)
    ranking = ranked_quality.fit_quality(docs, labels.where("doc_id % 5 > 0"))
    want = {r.doc_id: r.quality for r in labels.where("doc_id % 5 = 0").collect()}
    scores = {r.id: r.score for r in ranked_quality.quality_scores(docs, ranking).collect()}
    right = sum((scores[i] >= ranked_quality.KEPT) == (q == 1) for i, q in want.items())
    assert right >= 0.97 * len(want) and all(0 <= s <= 1 for s in scores.values())
    kept = ranked_quality.keep_good_documents(docs, ranking)
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= ranked_quality.KEPT}
    assert ranked_quality.quality_scores(odd_docs, ranking).count() == odd_docs.count()
    assert ranked_quality.keep_good_documents(odd_docs, ranking).schema == odd_docs.schema
    assert ranked_quality.quality_scores(no_docs, ranking).count() == 0


def test_without_labels_all_is_kept(spark, odd_docs):
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    ranking = ranked_quality.fit_quality(odd_docs, labels)
    assert ranked_quality.keep_good_documents(odd_docs, ranking).count() == odd_docs.count()


def test_columns_with_clashing_names_are_ignored(spark):
    docs = spark.createDataFrame([(i, "good words " * 30 if i % 2 else "BAD!! " * 30, 1, 0, "x", 5, "y") for i in range(200)],
                                 "doc_id long, text string, of int, label int, id string, quality int, features string")
    labels = spark.createDataFrame([(i, i % 2, 7) for i in range(200)], "doc_id long, quality int, of int")
    plain = docs.select("doc_id", "text")
    assert str(ranked_quality.fit_quality(docs, labels)) == str(ranked_quality.fit_quality(plain, labels))


def test_all_labelled_documents_set_the_cut(spark):
    """Made-up texts of many lengths, the longer the likelier good; as many are below the cut as are labelled bad."""
    length = F.col("doc_id") * 7919 % 30_011
    docs = spark.range(30_000).withColumnRenamed("id", "doc_id").withColumn(
        "text", F.concat(F.repeat(F.lit("a"), (length % 173 + 1).cast("int")), F.lit(" "), F.repeat(F.lit("B"), (length / 173 + 1).cast("int"))))
    labels = docs.select("doc_id", (length % 173 + F.abs(F.hash("doc_id")) % 100 > 100).cast("int").alias("quality")).cache()
    ranking = ranked_quality.fit_quality(docs, labels)
    below = ranked_quality.quality_scores(docs, ranking).where(F.col("score") < ranked_quality.KEPT).count()
    assert below == labels.where("quality = 0").count()


def test_a_rare_label_is_paired_with_all_others(spark, monkeypatch):
    monkeypatch.setattr(ranked_quality, "TOGETHER", 100)
    docs, labels = labelled(spark)
    found = ranked_quality.with_features(docs, [F.col("doc_id").alias("of")], "text").withColumn("label", (F.col("of") > 2).cast("int"))
    size = 8 * len(ranked_quality.features(None))
    parts = [(len(r.good) // size, len(r.bad) // size) for r in ranked_quality.deal(found, {0: 3, 1: 497}).collect()]
    assert len(parts) == 5 and all(bad == 3 for _, bad in parts) and all(good for good, _ in parts)
