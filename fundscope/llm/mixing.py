"""Mixing sources to target weights, by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): in the order of these keys, each prefix of a source is a
weighted sample. A source whose target is several times its size is taken whole that often;
the rest of the target is a prefix of the order, plus the one document that best closes
what is left. So a source is described by two keys, and documents are
chosen by comparing their own key with them, without moving any text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.frames import WORD, cut_lineage, stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
#: Slices of a source's keys; each is summed on its own, so no source is sorted in one task.
SLICES = 4096


def symbol_weight(text: Column) -> Column:
    """A document's quality weight: its share of characters that aren't symbols of markup or tables, 0.1 at least."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\^~=_]"))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - symbols / F.nullif(F.length(text), F.lit(0))), F.lit(0.1))


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: how much of the total each source gives.

    Sources in order of their code points, null last, get ``weights`` in turn.
    A target stops at ``most_epochs`` times the source's size; what is over goes to the others by
    weight. Filled in the order of size over weight, the sources that stop come first.
    There is a row for each source, so one task orders them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    filled = Window.orderBy("full", "turn_no")
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    weighted = (sources.withColumn("turn_no", F.row_number().over(by_name))
                .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
                .withColumn("most", F.col("source_size") * float(most_epochs))
                .withColumn("full", F.col("most") / F.col("weight")))
    before = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = weighted.withColumn(
        "level", (F.sum("source_size").over(Window.partitionBy()) - before) / F.sum("weight").over(rest))
    open_level = F.first(F.when(F.col("full") > F.col("level"), F.col("level")), ignorenulls=True).over(
        filled.rowsBetween(Window.unboundedPreceding, 0))
    return (level.withColumn("open", open_level)
            .select("source", "source_size",
                    F.coalesce(F.least("most", F.col("weight") * F.col("open")), "most").alias("target")))


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str, weight: Column | None, seed: int) -> DataFrame:
    """All columns of a row in ``row``, its source, size and key."""
    text = F.col(text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + 0.5) / float(1 << 53)
    return docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long")).alias("size"),
        (-F.log(uniform) / (symbol_weight(text) if weight is None else weight)).alias("key"))


def plan_mix(keyed: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``epochs``, ``last_key`` and ``closing_key``."""
    rows = cut_lineage(keyed.select("source", "size", "key"))
    slices = rows.withColumn("slice", F.least(F.floor((1 - F.exp(-F.col("key"))) * SLICES), F.lit(SLICES - 1)))
    sums = slices.groupBy("source", "slice").agg(F.sum("size").alias("sum"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(sums.withColumn("start", F.coalesce(F.sum("sum").over(ahead), F.lit(0))))
    planned = targets(starts.groupBy("source").agg(F.sum("sum").alias("source_size")), weights, most_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    planned = cut_lineage(planned.withColumn("epochs", epochs)
                          .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    # Only the slice in which a source's rest ends has to be ordered document by document.
    ends = (starts.join(planned, starts.source.eqNullSafe(planned.source))
            .where("start <= rest AND rest < start + sum")
            .select(starts.source.alias("of"), F.col("slice").alias("last_slice"), "start", "rest"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    within = (slices.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last_slice")))
              .withColumn("upto", F.col("start") + running))
    cuts = within.groupBy("source").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("key", "upto"))).alias("cut"),
        F.first("start").alias("start"), F.first("rest").alias("rest"), F.first("last_slice").alias("last_slice"))
    cuts = cuts.select(F.col("source").alias("of"),
                       F.coalesce("cut.key", -F.log(1 - F.col("last_slice") / SLICES)).alias("last_key"),
                       (F.col("rest") - F.coalesce("cut.upto", "start")).alias("gap"))
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).where(F.col("key") > F.col("last_key"))
               .where(off < F.col("gap")).groupBy("source").agg(F.min(F.struct(off, "key")).alias("best"))
               .select(F.col("source").alias("closed"), F.col("best.key").alias("closing_key")))
    return (planned.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .join(closing, F.col("source").eqNullSafe(F.col("closed")), "left")
            .select("source", "source_size", "target", "epochs", "last_key", "closing_key"))


def _planned(docs, id_col, text_col, source_col, weight, weights, most_epochs, seed) -> DataFrame:
    keyed = _keyed(docs, id_col, text_col, source_col, weight, seed)
    plan = stored(plan_mix(keyed, weights, most_epochs).withColumnRenamed("source", "planned"), "mix")
    partly = (F.col("key") <= F.col("last_key")) | (F.col("key") == F.col("closing_key"))
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("planned")))
            .withColumn("copies", F.col("epochs") + F.coalesce(partly, F.lit(False)).cast("long")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weight: Column | None = None, weights: Sequence[float] = WEIGHTS,
                most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """``(id, source, size, source_size, target, copies)``: how often the mix takes each document.

    Sizes are words. The mix has as many words as ``docs``; ``targets`` says how sources share
    them. ``weight`` is a document's quality weight, by default ``symbol_weight``. The same rows
    and ``seed`` give the same mix. Null and empty texts have size 0, a null source is a source;
    rows equal in id and text are taken alike. Other columns are ignored.
    """
    return (_planned(docs, id_col, text_col, source_col, weight, weights, most_epochs, seed)
            .select(F.col(f"row.{id_col}").alias("id"), "source", "size", "source_size", "target", "copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weight: Column | None = None, weights: Sequence[float] = WEIGHTS,
             most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """The rows of the mix itself: each document as often as ``mix_sources`` says, with its own columns.

    Null and empty texts have no words to give. They come as often as the whole source does, and more often if their key is chosen.
    """
    mixed = _planned(docs, id_col, text_col, source_col, weight, weights, most_epochs, seed)
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
