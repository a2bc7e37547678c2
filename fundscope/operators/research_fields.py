"""Fields of research suggested from the wording of abstracts.

A naive Bayes model of Spark ML learns which pieces of text go with which fields. Grants are dealt to a few parts by
their abstract, and each part is answered by a model that learned from the other parts only. So neither a grant's own
fields nor those of its copies in other files ever influence its suggestion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.operators.topics import wording_key

PARTS = 5
#: A model has one number per field and hashed piece of text; only the most frequent fields are suggested.
VECTOR_SIZE = 1 << 14
MOST_FIELDS = 250
PIECE_LETTERS = 5


def abstract_features(grants: DataFrame) -> DataFrame:
    """Each grant's ``key`` columns and known fields with its abstract as hashed pieces of five letters.

    Pieces are taken from the lower-case text without white space, so neither case nor line breaks matter.
    """
    letters = F.regexp_replace(F.lower("abstract"), r"(?U)\s+", "")
    rows = grants.select("file_id", "record_key", "campus", F.col("fields_of_research").alias("known_fields"),
                         wording_key(F.col("abstract")).alias("wording"),
                         F.split(F.coalesce(letters, F.lit("")), "").alias("letters"))
    pieces = NGram(n=PIECE_LETTERS, inputCol="letters", outputCol="pieces").transform(rows)
    return (HashingTF(numFeatures=VECTOR_SIZE, inputCol="pieces", outputCol="features", binary=True)
            .transform(pieces).drop("letters", "pieces"))


def _answer(asked: DataFrame, examples: DataFrame) -> DataFrame:
    """``asked`` with the field that a model of ``examples`` (``field`` and ``features``) finds likeliest."""
    common = examples.groupBy("field").count().orderBy(F.desc("count"), "field").limit(MOST_FIELDS).select("field")
    examples = examples.join(F.broadcast(common), "field")
    fields = StringIndexer(inputCol="field", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
    model = NaiveBayes(predictionCol="place", probabilityCol="", rawPredictionCol="raw").fit(fields.transform(examples))
    return IndexToString(inputCol="place", outputCol="suggested_field", labels=fields.labels).transform(model.transform(asked))


def _cross_answer(asked: DataFrame, examples: DataFrame, parts: list[Column]) -> list[DataFrame]:
    """Answers to all of ``asked``, each part from the examples outside it.

    If all examples lie in one part, that part is divided again by the next of ``parts``.
    """
    answers = []
    for number in range(PARTS):
        mine, others = asked.where(parts[0] == number), examples.where(parts[0] != number)
        if not others.isEmpty():
            answers.append(_answer(mine, others))
        elif len(parts) > 1:
            answers += _cross_answer(mine, examples, parts[1:])
        else:
            answers.append(mine.withColumn("suggested_field", F.lit(None).cast("string")))
    return answers


def suggest_fields(features: DataFrame) -> DataFrame:
    """Every grant of :func:`abstract_features` with its known fields and ``suggested_field``.

    The suggestion is null without an abstract, or if no other grant has a field.
    """
    parts = [F.pmod(F.xxhash64(*key), F.lit(PARTS)) for key in (["wording"], ["file_id", "record_key"])]
    examples = features.withColumn("field", F.explode("known_fields")).where("field IS NOT NULL AND wording IS NOT NULL")
    columns = ["file_id", "record_key", "campus", "known_fields", "suggested_field"]
    blank = features.where("wording IS NULL").withColumn("suggested_field", F.lit(None).cast("string"))
    answers = _cross_answer(features.where("wording IS NOT NULL"), examples, parts)
    return reduce(DataFrame.unionByName, [a.select(columns) for a in [blank, *answers]])


def agreement(suggested: DataFrame) -> DataFrame:
    """One row: grants with known fields and a suggestion, how many agree, and how many the most frequent field would fit."""
    known = suggested.where("size(known_fields) > 0 AND suggested_field IS NOT NULL")
    most = (known.select(F.explode(F.array_distinct("known_fields")).alias("field")).groupBy("field").count()
            .agg(F.max("count").alias("with_most_frequent_field")))
    agreeing = known.agg(F.count(F.lit(1)).alias("grants"),
                         F.count_if(F.array_contains("known_fields", F.col("suggested_field"))).alias("agreeing"))
    both = agreeing.unionByName(most, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in both.columns])
