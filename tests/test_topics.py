"""Topics of grants by the wording of their abstracts."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from statistics import mean

from pyspark.sql import functions as F

from fundscope.operators import topics
from fundscope.plans import exports


def _words(text):
    return set(text.lower().replace(".", " ").split())


def test_topics_follow_the_wording(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = exports.grant_topics(spark, root)
    abstracts = exports.import_grant_files(spark, root).select("file_id", "record_key", "abstract")
    rows = got.join(abstracts, ["file_id", "record_key"]).collect()
    assert len(rows) == abstracts.count()
    within, across, by_text, by_topic = [], [], defaultdict(set), defaultdict(list)
    for row in rows:
        blank = not (row.abstract or "").strip()
        assert (row.topic is None) == blank and (row.topic_words is None) == blank
        if not blank:
            by_text["".join(row.abstract.lower().split())].add(row.topic)
            by_topic[row.topic].append(row)
    assert all(len(found) == 1 for found in by_text.values())
    assert 2 <= len(by_topic) <= topics.TOPICS
    for members in by_topic.values():
        assert len({tuple(m.topic_words) for m in members}) == 1 and 1 <= len(members[0].topic_words) <= 10
        text = " ".join(m.abstract.lower() for m in members)
        assert all(word in text for word in members[0].topic_words)
    texts = sorted({(m.abstract, m.topic) for members in by_topic.values() for m in members})[:400]
    for (one, a), (other, b) in combinations(texts, 2):
        shared = len(_words(one) & _words(other)) / len(_words(one) | _words(other))
        (within if a == b else across).append(shared)
    assert mean(within) > mean(across)


def test_different_abstracts_with_the_same_words_use_two_topics(spark):
    # Made-up texts: the same words in another order, a repeat in other case, one of signs only, blanks.
    rows = spark.createDataFrame([(0, "a", "red blue"), (1, "b", "Blue red"), (2, "c", "RED  blue"), (3, "d", " \n"), (4, "e", None)],
                                 "file_id long, record_key string, abstract string").withColumn("key", topics.wording_key(F.col("abstract")))
    texts = (rows.where("key IS NOT NULL").groupBy("key").agg(F.min("abstract").alias("abstract"))
             .select("key", topics.distinct_words(F.col("abstract")).alias("words")))
    got = {r.file_id: (r.topic, r.topic_words) for r in topics.with_topics(rows, topics.cluster_abstracts(texts)).collect()}
    assert got[0] == got[2] and got[0][0] != got[1][0]
    assert got[3] == got[4] == (None, None)
    assert spark.range(1).select(topics.distinct_words(F.lit("-- --"))).first()[0] == ["--"]
