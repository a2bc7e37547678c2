"""Fingerprints tell equal texts, and where others differ."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fundscope.llm import text_tree


def test_fingerprints_tell_texts_apart(odd_docs, no_docs):
    rows = odd_docs.select(F.coalesce("text", F.lit("")).alias("text"), text_tree.fingerprint(F.col("text")).alias("f")).distinct().collect()
    assert len({r.text for r in rows}) == len(rows) == len({r.f for r in rows}) == len({r.f[:32] for r in rows})
    assert all(re.fullmatch(r"[0-9a-f]{32}:([0-9A-F]{8}|[./])*", r.f) for r in rows)
    assert text_tree.document_fingerprints(no_docs).count() == 0


def compared(spark, pairs):
    one, other = (text_tree.fingerprint(F.col(c)) for c in ("a", "b"))
    df = spark.createDataFrame(pairs, "a string, b string")
    return [tuple(r) for r in df.select(text_tree.likeness(one, other), text_tree.changed_paragraphs(one, other)).collect()]


def test_edits_are_found(spark):
    lines = [f"line {i} " + " ".join(str(i * j) for j in range(20)) for i in range(30)]
    changed = [*lines[:11], "something new", *lines[12:]]
    got = compared(spark, [("\n".join(lines), "\n".join(changed)), ("same", "same"), (None, ""), ("", "text"), ("a b", "c d"), ("x\n", "x")])
    assert got[0][1] == [12] and 0.9 < got[0][0] < 1
    assert got[1:3] == [(1.0, []), (1.0, [])]
    assert got[3][0] == got[4][0] == 0 and got[5][0] == 1.0 - 0.0


def test_short_texts_are_like_their_own_edits(spark):
    """A changed last quarter leaves most blocks of a short text, with and without spaces and lines."""
    texts = ["abcdefgh", "One short line of text.", "Un texte court\nsur deux lignes", "x" * 5 + "y" * 50, "五十音図五十音図五十音図"]
    pairs = [(t, t[:-(len(t) // 4)] + "#" * (len(t) // 4)) for t in texts]
    assert all(near >= 0.5 for near, _ in compared(spark, pairs))
    assert all(near < 0.2 for near, _ in compared(spark, list(zip(texts, texts[1:]))))
