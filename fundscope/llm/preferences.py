"""Preference data from pairs of conversations: one shared prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER = "<|{role}|>\n"
END = "<|end|>\n"
#: Turn numbers in a row of a pair; longer conversations go on in further rows.
TURNS = 1000


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """The rendered turns of each pair: ``pair, part, turn, message, text, loss_start, loss_end``.

    The longest run of first turns that both conversations share is rendered once, as part
    ``prompt``; what follows is part ``chosen`` and part ``rejected``. A part's text is that of its
    rows in the order of turn and message. Loss is taken on characters ``loss_start`` to ``loss_end`` of
    a row: the words and end mark of ``trained_role`` in completions, nothing elsewhere.

    Rows stay turns, so a conversation of any length is spread over tasks. Rows that are repeated
    count once; different messages with one turn number make up one turn, ordered by role and
    text; a null turn number comes first. Null texts and roles are rendered as empty. A
    conversation that the other table lacks has no prompt. Other columns are ignored.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(pair_col).alias("pair"), F.col(turn_col).cast("long").alias("turn"), F.lit(name).alias("side"),
                         F.struct(F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("said"))

    def of(name: str):
        return F.sort_array(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)

    turns = (side(chosen, "chosen").unionByName(side(rejected, "rejected"))
             .groupBy("pair", "turn").agg(of("chosen"), of("rejected")))
    number = F.coalesce("turn", F.lit(-(1 << 63)))
    parting = (turns.where(F.col("chosen") != F.col("rejected")).groupBy(F.col("pair").alias("parted"))
               .agg(F.min(number).alias("first")))
    shared = F.col("first").isNull() | (number < F.col("first"))
    parts = F.when(shared, F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))).otherwise(
        F.array(F.struct(F.lit("chosen").alias("part"), F.col("chosen").alias("said")),
                F.struct(F.lit("rejected").alias("part"), F.col("rejected").alias("said"))))
    before, after = HEADER.split("{role}")
    header = F.concat(F.lit(before), F.coalesce("said.role", F.lit("")), F.lit(after))
    trained = (F.col("part") != "prompt") & F.coalesce(F.col("said.role") == trained_role, F.lit(False))
    return (turns.join(parting, F.col("pair").eqNullSafe(F.col("parted")), "left")
            .select("pair", "turn", F.inline(parts))
            .select("pair", "part", "turn", F.posexplode("said").alias("message", "said"))
            .select("pair", "part", "turn", "message",
                    F.concat(header, F.coalesce("said.text", F.lit("")), F.lit(END)).alias("text"),
                    F.length(header).alias("start"), trained.alias("trained"))
            .select("pair", "part", "turn", "message", "text",
                    F.when(F.col("trained"), F.col("start")).otherwise(0).alias("loss_start"),
                    F.when(F.col("trained"), F.length("text")).otherwise(0).alias("loss_end")))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, pair_col: str = "conv_id", turns: int = TURNS, **columns: str) -> DataFrame:
    """Each pair as ``pair, piece, prompt, chosen, rejected, chosen_loss, rejected_loss``.

    ``prompt`` is what both conversations start with; ``chosen`` and ``rejected`` are how each goes on. Loss is taken on the
    characters from ``start`` to ``end`` of each span in ``chosen_loss`` and ``rejected_loss``. A pair is one row, ``piece`` 0,
    unless its turn numbers reach ``turns``: then the texts of its pieces follow one another, and no task has to hold all of them.

    Pairs whose conversations are the same express no preference and are left out; so are pairs that have no rows. Everything
    else about odd rows, and ``columns``, is as in ``format_preferences``.
    """
    rows = format_preferences(chosen, rejected, pair_col, **columns).withColumn(
        "piece", F.floor(F.coalesce("turn", F.lit(0)) / turns))
    before = Window.partitionBy("pair", "piece", "part").orderBy("turn", "message").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("at", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
    span = F.struct((F.col("at") + F.col("loss_start")).alias("start"), (F.col("at") + F.col("loss_end")).alias("end"))

    def text(part: str):
        said = F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct("turn", "message", "text"))))
        return F.array_join(said["text"], "").alias(part)

    def loss(part: str):
        return F.array_sort(F.collect_list(F.when((F.col("part") == part) & (F.col("loss_end") > 0), span))).alias(f"{part}_loss")

    pieces = placed.groupBy("pair", "piece").agg(text("prompt"), text("chosen"), text("rejected"), loss("chosen"), loss("rejected"))
    differing = rows.where("part <> 'prompt'").select(F.col("pair").alias("of")).distinct()
    return pieces.join(differing, F.col("pair").eqNullSafe(F.col("of")), "left_semi")
