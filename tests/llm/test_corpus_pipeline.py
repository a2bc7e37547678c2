"""The pipeline over a small table with odd rows, made up for the test, and over an empty one."""

from __future__ import annotations

import random

import corpus_pipeline
from fundscope.llm.simhash import near_duplicate_groups

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(14)
    words = ["".join(rng.choices("abcdeimnorst", k=rng.randint(2, 9))) for _ in range(500)]
    good = [" ".join(rng.choices(words, k=rng.randint(60, 150))) for _ in range(150)]
    bad = [" ".join(word.upper() + "!!" for word in rng.choices(words, k=80)) for _ in range(50)]
    texts = [*good, *bad, *good[:20], None, "", " \n", "Write to x@y.org " + good[0]]
    rows = [(i, text, None if i % 9 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    root = tables(spark, tmp_path, [*rows, rows[3]], [(i, int(i < 150), 0) for i in range(200)])
    found = corpus_pipeline.run(spark, root)
    assert found.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r for r in found.collect()}
    assert not kept.keys() & set(range(150, 200)), "rejected documents stay away"
    assert not kept.keys() & set(range(200, 220)), "copies of earlier documents stay away"
    assert len(kept.keys() & set(range(150))) > 75
    assert all("@" not in (r.text or "") for r in kept.values())
    assert all(r.n_tokens == len(r.token_ids) // 4 and (r.n_tokens > 0) == bool(r.text) for r in kept.values())
    groups = near_duplicate_groups(found.select("doc_id", "text").distinct()).select("root").distinct()
    assert groups.count() >= 0.95 * len(kept)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [])).count() == 0
