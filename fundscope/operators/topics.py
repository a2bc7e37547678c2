"""Research topics of grants, from the wording of their abstracts.

Different abstracts are clustered by the words they hold, rare words counting more (k-means of
Spark ML on normalised TF-IDF vectors). Repeated abstracts are clustered once, so a text that
many grants share neither draws the clusters to itself nor costs more than one vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.grants import own_key

TOPICS = 20
WORDS = 10
#: Positions of the hashed word vectors; a topic's centre has as many numbers.
VECTOR_SIZE = 1 << 14


def wording_key(text: Column) -> Column:
    """A digest of a text without case and white space; null for null and blank texts."""
    letters = F.nullif(F.regexp_replace(F.lower(text), r"(?U)\s+", ""), F.lit(""))
    return F.md5(letters.cast("binary"))


def distinct_words(text: Column) -> Column:
    """The different lower-case words of a text; of one without letters and digits, its signs."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)))
    signs = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?U)(\S+)"), F.lit(1)))
    return F.when(F.size(found) > 0, found).otherwise(signs)


def cluster_abstracts(abstracts: DataFrame, k: int = TOPICS, seed: int = 7) -> DataFrame:
    """Add ``topic``, 0 to ``k`` - 1, to rows of ``key`` and ``words``, one row per abstract.

    If all abstracts end up in one topic, as those with the same words do, the last
    by key gets a topic of its own, so that different abstracts always use two.
    """
    steps = [HashingTF(numFeatures=VECTOR_SIZE, inputCol="words", outputCol="counts", binary=True),
             IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features")]
    vectors = Pipeline(stages=steps).fit(abstracts).transform(abstracts).select("key", "words", "features")

    def differs(df: DataFrame, column: Column) -> bool:
        low, high = df.agg(F.min(column), F.max(column)).first()
        return low != high

    if differs(vectors, F.xxhash64("features")):
        found = KMeans(k=k, seed=seed, predictionCol="topic").fit(vectors).transform(vectors)
    else:   # k-means needs two different vectors
        found = vectors.withColumn("topic", F.lit(0))
    found = found.select("key", "words", "topic")
    if differs(found, F.col("topic")) or not differs(found, F.col("key")):
        return found
    last = found.agg(F.max("key")).first()[0]
    return found.withColumn("topic", F.when(F.col("key") == last, 1).otherwise(0))


def topic_words(clustered: DataFrame, most: int = WORDS) -> DataFrame:
    """``(topic, topic_words)``: the words that mark a topic's abstracts off from the others.

    A word scores by how many of the topic's abstracts hold it times the topic's share in all that do.
    """
    held = clustered.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    overall = held.groupBy("word").agg(F.sum("n").alias("total"))
    best = Window.partitionBy("topic").orderBy((F.col("n") * F.col("n") / F.col("total")).desc(), "word")
    return (held.join(overall, "word").withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("w"))
            .select("topic", F.col("w.word").alias("topic_words")))


def with_topics(grants: DataFrame, clustered: DataFrame) -> DataFrame:
    """``grants`` (with their abstract's ``key``) and the topic of each, null where the key is."""
    topics = clustered.select("key", "topic").join(F.broadcast(topic_words(clustered)), "topic")
    keyed = grants.withColumn("_key", own_key(F.col("key"), "file_id", "record_key")).drop("key")
    return keyed.join(topics.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")
