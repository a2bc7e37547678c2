"""Text statistics against plain counts, and rules that find planted faults."""

from __future__ import annotations

import random
import re
from collections import Counter

from fundscope.llm import quality_rules


def plain_statistics(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics(spark, odd_docs, no_docs):
    rng = random.Random(11)
    texts = ["".join(rng.choices(["a ", "b ", "a b c ", "\n", "\t", "#", "| x\n", "é "], k=k)) for k in (2, 5, 30, 400) for _ in range(20)]
    docs = spark.createDataFrame([(r.doc_id, r.text) for r in odd_docs.collect()] + [(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = Counter((r.id, *(r[n] for n in names)) for r in quality_rules.word_statistics(docs).collect())
    assert got == Counter((r.doc_id, *plain_statistics(r.text)) for r in docs.collect())
    assert quality_rules.word_statistics(no_docs).count() == 0


def test_rules_find_planted_faults(spark):
    rng, names = random.Random(12), list(quality_rules.measures())
    rows, bad = [], []
    for i in range(3000):
        row = {name: rng.random() for name in names}
        rows.append(row)
        bad.append(row["symbol_share"] > 0.8 or (row["words"] < 0.3 and row["repeat_share"] > 0.7))
    rules = quality_rules.learn_rules(rows, bad)
    said = [any(all(c.holds(r[c.measure]) for c in rule) for rule in rules) for r in rows]
    assert sum(a == b for a, b in zip(said, bad)) > 0.97 * len(rows)
    assert 2 <= len(rules) and all(len(rule) <= quality_rules.MOST_CONDITIONS for rule in rules)


def test_noise_and_no_labels_give_no_rules(spark, odd_docs):
    rng, names = random.Random(13), list(quality_rules.measures())
    rows = [{name: rng.random() for name in names} for _ in range(500)]
    assert quality_rules.learn_rules(rows, [rng.random() < 0.3 for _ in rows]) == []
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rules = quality_rules.fit_rules(odd_docs, labels)
    assert rules == [] and quality_rules.word_statistics(odd_docs).where(quality_rules.keeps(rules)).count() == odd_docs.count()


def test_rules_run_as_one_expression(spark, odd_docs):
    rules = [[quality_rules.Condition("words", False, 5.0)], [quality_rules.Condition("words", True, 50.0), quality_rules.Condition("upper_share", True, 0.5)]]
    counted = quality_rules.word_statistics(odd_docs)
    for r in counted.select("n_words", "n_upper", "word_chars", quality_rules.keeps(rules).alias("kept")).collect():
        assert r.kept == (r.n_words >= 5 and not (r.n_words >= 50 and r.n_upper / r.word_chars >= 0.5))


def test_columns_with_clashing_names_are_ignored(spark):
    docs = spark.createDataFrame([(i, "good words " * 30 if i % 2 else "BAD!! " * 30, 1, 0, "x", 5, "y") for i in range(200)],
                                 "doc_id long, text string, of int, label int, id string, quality int, features string")
    labels = spark.createDataFrame([(i, i % 2, 7) for i in range(200)], "doc_id long, quality int, of int")
    plain = docs.select("doc_id", "text")
    assert str(quality_rules.fit_rules(docs, labels)) == str(quality_rules.fit_rules(plain, labels))
