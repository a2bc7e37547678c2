"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fundscope.llm import repeated_passages as repeats


def plain_result(texts, window):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


def test_covers_hold_every_difference():
    for period, cover in repeats.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert repeats.period_for(35) == 21 and repeats.period_for(1) == 1


@pytest.mark.parametrize("window", [1, 4, 10, 35])
def test_matches_every_window(spark, odd_docs, window):
    rng = random.Random(window)
    passage = [str(rng.random()) for _ in range(80)]
    texts = [r.text for r in odd_docs.collect()]
    for _ in range(40):
        start = rng.randrange(60)
        own = [str(rng.random()) for _ in range(rng.randrange(40))]
        texts.append(" ".join(own + passage[start:start + rng.randrange(60)] + own[:20]))
    docs = spark.createDataFrame([(i if i % 9 else None, t, t) for i, t in enumerate(texts)], "doc_id long, text string, at string")
    got = repeats.drop_repeated_passages(docs.repartition(5), window=window).collect()
    want = [(i if i % 9 else None, *r) for i, r in enumerate(plain_result(texts, window))]
    assert Counter(map(tuple, got)) == Counter(want)


def test_no_rows(no_docs):
    assert repeats.drop_repeated_passages(no_docs).count() == 0
