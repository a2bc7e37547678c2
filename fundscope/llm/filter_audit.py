"""What each text filter removes, alone and behind others, in every order of the filters.

Documents are counted by the set of filters that they fail. One walk over all subsets of filters, in Gray-code order,
switches a single filter at a time and keeps the number of survivors up to date; any order of filters is then a path
through these subsets, and each of its steps the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fundscope.llm.frames import SPACE, map_batches

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
STEPS = T.StructType([T.StructField("part", T.StringType()), T.StructField("filter_order", T.StringType()),
                      T.StructField("step", T.IntegerType()), *(T.StructField(name, T.LongType()) for name in COUNTS)])


def text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text is short, repeats itself, shouts, or holds symbols."""
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 2 * F.length(text),
            text.rlike(r"[#$%&*|]")]


def count_failures(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """``(part, failed, documents, good, toxic)``: documents by the filters that they fail.

    Bits 0 to 3 of ``failed`` are those of ``text_failures``; bit 4 marks copies, texts that a smaller id has too.
    ``good`` and ``toxic`` count documents labelled so (``quality`` and ``toxic`` 1); a document with several labels
    is each of them. A null text is empty, a null part too. A null id is the smallest. Of rows with the same id and
    text all but one are copies. Other columns don't matter. No documents give no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), text.alias("text"),
                             F.filter(F.split(text, SPACE + "+"), lambda word: word != "").alias("words"))
    bits = [F.when(fails, 1 << at).otherwise(0) for at, fails in enumerate(text_failures(F.col("text"), F.col("words")))]
    judged = texts.select("id", "part", F.unhex(F.sha2("text", 256)).alias("same"), sum(bits[1:], bits[0]).alias("failed"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        *(F.max((F.col(name) == 1).cast("long")).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))))
    alike = judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]).groupBy(
        "same", "part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id")).alias("least"))
    # One document of each text is no copy: the one with the least id.
    place = F.row_number().over(Window.partitionBy("same").orderBy("least", "part", "good", "toxic"))
    both = F.explode(F.array(F.struct("failed", F.col("first").alias("n")),
                             F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("first")).alias("n"))))
    return alike.withColumn("first", (place == 1).cast("long")).select("part", "good", "toxic", both.alias("cell")).groupBy("part", "cell.failed").agg(
        F.sum("cell.n").alias("documents"), *(F.sum(F.col("cell.n") * F.col(mark)).alias(mark) for mark in ("good", "toxic")))


def survivors(cells: dict[int, np.ndarray], filters: int) -> dict[int, np.ndarray]:
    """What is left of the counts in ``cells``, by set of failed filters, behind every set of filters."""
    failing = dict.fromkeys(cells, 0)
    left = sum(cells.values(), np.zeros(3, np.int64))
    states, on = {0: left}, 0
    for step in range(1, 1 << filters):
        switched = step & -step
        on ^= switched
        for failed, counts in cells.items():
            if failed & switched:
                before = failing[failed]
                failing[failed] += 1 if on & switched else -1
                if not before:
                    left = left - counts
                elif not failing[failed]:
                    left = left + counts
        states[on] = left
    return states


def order_steps(cells: dict[int, np.ndarray], names: str) -> Iterator[tuple]:
    """``(order, step, *COUNTS)`` for every order of the filters and each of its steps."""
    states, every = survivors(cells, len(names)), (1 << len(names)) - 1
    bit = {name: 1 << at for at, name in enumerate(names)}
    alone = {name: int((states[0] - states[bit[name]])[0]) for name in names}
    last = {name: int((states[every ^ bit[name]] - states[every])[0]) for name in names}
    # A set of s filters stands before a filter in s! (n - s - 1)! orders.
    weight = [factorial(s) * factorial(len(names) - s - 1) for s in range(len(names))]
    shapley = {name: sum(weight[before.bit_count()] * int((states[before] - states[before | bit[name]])[0])
                         for before in states if not before & bit[name]) for name in names}
    for order in permutations(names):
        on = 0
        for step, name in enumerate(order, 1):
            lost = states[on] - states[on | bit[name]]
            on |= bit[name]
            removed, good, toxic = map(int, lost)
            yield ("".join(order), step, int(states[on][0]), removed, alone[name] - removed, last[name], good, toxic, shapley[name])


def audit_filters(counted: DataFrame, names: str = "ABCDE") -> DataFrame:
    """``(part, filter_order, step, *COUNTS)`` for every part, order of the filters and step.

    ``counted`` is what ``count_failures`` returns; ``names`` has a letter for each bit of ``failed``. ``kept`` and
    ``removed`` are the documents left after the step and removed by it, ``redundant`` those failing its filter but removed
    before, ``unique_fails`` those failing no other filter, ``good_lost`` and ``toxic_lost`` labelled ones removed
    by it, and ``shapley`` what its filter removes in all orders together. Steps that remove nothing have their row too.
    """
    cells = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))

    def steps(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = {c["failed"]: np.array([c["documents"], c["good"], c["toxic"]], np.int64) for c in row["cells"]}
                columns = zip(*((row["part"], *step) for step in order_steps(found, names)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(columns, [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(COUNTS)])], names=STEPS.names)

    return map_batches(cells, steps, STEPS)
