"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from fundscope.llm import queries, ranked_search
from fundscope.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item string, score long"
ITEMS = "item_id long, text string, rank int"


def plain_terms(text):
    return ["".join(c.lower() if c < "\x80" else c for c in term) for term in TERM.findall(text or "")]


def plain(docs, items, k):
    terms = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    total, words = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    holding = Counter(term for _, t in terms for term in t)
    rows = []
    for item, text in items:
        scores = []
        for doc, found in terms:
            margin = 50 + (50 * found.total() * total) // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1)))
                        * ((1_000_000_000 * found[term]) // (1000 * found[term] + 20 * margin))
                        for term in set(plain_terms(text)) if found[term])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("together", [4096, 7])
def test_same_as_scoring_everything(spark, monkeypatch, together):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", together)
    rng = random.Random(together)
    words = ["The", "of", "é", "x-ray", "ÀB", "a_b", "7", *(f"w{i}" for i in range(150))]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [None, "", "?!", "the " * 5000, *(text(rng.randint(1, 80)) for _ in range(300))]
    docs = list(enumerate(docs + docs[10:40]))
    items = list(enumerate([None, "", "unknownword", "The", *(text(rng.randint(1, 30)) for _ in range(25))]))
    found = best_documents(spark.createDataFrame([(*doc, "x", 1) for doc in docs], DOCS).repartition(3),
                           spark.createDataFrame([(*item, 1) for item in items], ITEMS), k=10)
    assert sorted(map(tuple, found.collect())) == plain(docs, items, 10)


def test_queries_in_several_passes(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 5} c") for i in range(100)]
    items = [(i, f"a{i} b{i}") for i in range(7)]
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 3)
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == plain(docs, items, 5)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "a"), (5, "c")], "item_id long, text string")
    ranks = sorted((tuple(row[:3]) for row in best_documents(docs, items).collect()), key=str)
    assert ranks == sorted([(None, 1, None), (None, 2, 1), (None, 3, 1), (5, 1, 2), (5, 2, None), (5, 3, 1), (5, 4, 1)], key=str)
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0


def test_benchmark_matches_of_a_folder(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    read = lambda name, *columns: [tuple(row) for row in spark.read.parquet(f"{root}/{name}.parquet").select(*columns).collect()]
    found = queries.benchmark_matches(spark, root)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 50)
