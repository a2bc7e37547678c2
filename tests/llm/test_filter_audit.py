"""The audit of filters against removing documents one filter at a time."""

import random
import re
from collections import Counter
from itertools import permutations

from fundscope.llm import queries
from fundscope.llm.filter_audit import COUNTS, audit_filters, count_failures

DOCS = "doc_id long, text string, source string, words string, quality int"
LABELS = "doc_id long, quality int, toxic int"


def plain(docs, labels):
    """Every count by its definition, over ``(doc_id, text, source)``."""
    marks = {doc: (quality, toxic) for doc, quality, toxic in labels}
    least = {}
    for doc, text, _ in docs:
        least[text or ""] = min(doc, least.get(text or "", doc))
    fails = {}
    for doc, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc] = {name for name, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), least[text] < doc]) if failed}
    rows = {}
    for part in {source or "" for *_, source in docs}:
        mine, shapley = [doc for doc, _, source in docs if (source or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                lost = [doc for doc in left if name in fails[doc]]
                left = [doc for doc in left if name not in fails[doc]]
                shapley[name] += len(lost)
                rows[part, "".join(order), step] = [
                    len(left), len(lost), sum(name in fails[doc] for doc in mine) - len(lost), sum(fails[doc] == {name} for doc in mine),
                    sum(marks.get(doc, (0, 0))[0] == 1 for doc in lost), sum(marks.get(doc, (0, 0))[1] == 1 for doc in lost)]
        for (where, order, step), row in rows.items():
            if where == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def as_dict(df):
    return {tuple(row[:3]): tuple(row[3:]) for row in df.collect()}


def test_same_as_removing_documents(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "ÀÉ " * 300, "one two", "A" * 50]
    for _ in range(90):
        words = [f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([150, 199, 200, 201, 300]))]
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words) + rng.choice(["", " |", " SHOUTING AND SHOUTING"]))
    texts += texts[:60] + [texts[7]] * 30
    rng.shuffle(texts)
    docs = [(i, text, rng.choice([None, "", "a", "b"])) for i, text in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(docs), 2)]
    counted = count_failures(spark.createDataFrame([(*doc, "x", 1) for doc in docs], DOCS).repartition(5),
                             spark.createDataFrame(labels, LABELS))
    assert as_dict(audit_filters(counted)) == plain(docs, labels)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s", "", 0), (1, "a", "s", "", 0), (None, "b", "s", "", 0), (2, "b", "s", "", 0)], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    counted = {row["failed"]: tuple(row[2:]) for row in count_failures(docs, labels).collect() if row["documents"]}
    assert counted == {1: (2, 1, 1), 17: (2, 1, 1)}
    assert audit_filters(count_failures(docs.limit(0), labels.limit(0))).count() == 0


def test_filter_interactions_of_a_folder(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = queries.filter_interactions(spark, root)
    assert found.columns == ["part", "filter_order", "step", *COUNTS]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert as_dict(found) == plain(docs, labels)
