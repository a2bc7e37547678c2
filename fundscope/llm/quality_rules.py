"""Quality rules as a learned decision list, run as one conditional expression.

Text statistics are Spark expressions. From labelled documents' statistics,
sequential covering learns rules that reject: each is a conjunction of thresholds, grown on two thirds of the
documents that earlier rules leave, pruned on the other third, and kept if it is precise there.
The list becomes ``CASE WHEN`` in the order learned, so anyone can read why a document goes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.frames import SPACE, WORD, labelled_sample

#: Labelled documents that rules are learned from, about this many of each label.
SAMPLE = 8_000
THRESHOLDS = 60
MOST_CONDITIONS = 4
MOST_RULES = 12
#: A rule must be right about this share of the documents it rejects, after one doubtful case.
PRECISION = 0.9

SYMBOLS = r"[#*$%&|<>]"


def _at_once(df: DataFrame, keep: Sequence[str], **columns: Column) -> DataFrame:
    """``keep`` and new columns, each computed once per row however often it is used later."""
    return df.select(*keep, F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def word_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every row's whole text: ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and
    counts of characters for the rules.

    ``n_dup_lines`` counts lines with a word that equal an earlier one, ``n_repeat_words`` words in windows of three
    words that the text holds twice or more. Null texts count as empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    rows = _at_once(docs.select(F.col(id_col).alias("id"), text.alias("text")), ["id", "text"],
                    words=F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)), lines=lines)
    counted = _at_once(
        rows, ["id"], words=F.col("words"), n_words=F.size("words").cast("long"), n_chars=F.length("text").cast("long"),
        word_chars=F.length("text") - count(SPACE), n_symbols=count(SYMBOLS), n_upper=count("[A-Z]"), n_marks=count("[!?]"),
        n_digits=count("[0-9]"), n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_distinct=F.size(F.array_distinct("words")).cast("long"))
    kept = [c for c in counted.columns if c != "words"]
    windows = F.expr("""if(n_words < 3, cast(array() as array<bigint>),
        transform(sequence(0, cast(n_words as int) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))""")
    hashed = _at_once(counted, kept, windows=windows)
    # Sorted by hash, a window that the text holds twice or more has its like beside it.
    ordered = _at_once(hashed, kept, placed=F.expr("""
        if(size(array_distinct(windows)) = size(windows), cast(array() as array<struct<hash: bigint, place: int>>),
           sort_array(transform(windows, (w, i) -> struct(w as hash, i as place))))"""))
    found = _at_once(ordered, kept, places=F.expr("""
        sort_array(transform(filter(placed, (p, i) -> p.hash <=> get(placed, i - 1).hash or p.hash <=> get(placed, i + 1).hash),
                             p -> p.place))"""))
    gaps = F.zip_with("places", F.expr("slice(places, 2, size(places))"), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    return found.select(*kept, F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap).alias("n_repeat_words"))


def measures() -> dict[str, Column]:
    """What rules compare: shares and averages of ``word_statistics``."""
    per = lambda part, whole: F.coalesce(F.col(part) / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return {
        "symbol_share": per("n_symbols", "word_chars"), "upper_share": per("n_upper", "word_chars"),
        "mark_share": per("n_marks", "word_chars"), "digit_share": per("n_digits", "word_chars"),
        "repeat_share": per("n_repeat_words", "n_words"), "distinct_share": per("n_distinct", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"), "word_length": per("word_chars", "n_words"),
        "line_words": per("n_words", "n_lines"), "words": F.col("n_words").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, value: float) -> bool:
        return value >= self.threshold if self.above else value < self.threshold

    def column(self) -> Column:
        value = measures()[self.measure]
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.above else '<'} {self.threshold:.4g}"


def _candidates(rows: Sequence[dict]) -> dict[Condition, int]:
    """Each condition with the rows it holds for, as the bits of a number."""
    found = {}
    for name in measures():
        values = sorted({r[name] for r in rows})
        step = max(1, len(values) // THRESHOLDS)
        for threshold in values[step::step]:
            above = sum(1 << i for i, r in enumerate(rows) if r[name] >= threshold)
            found[Condition(name, True, threshold)] = above
            found[Condition(name, False, threshold)] = (1 << len(rows)) - 1 ^ above
    return found


def learn_rules(rows: Sequence[dict], bad: Sequence[bool]) -> list[list[Condition]]:
    """An ordered list of rejecting rules, from documents' measures and whether each is bad."""
    candidates = _candidates(rows) if rows else {}
    bad_bits = sum(1 << i for i, b in enumerate(bad) if b)
    left = (1 << len(rows)) - 1
    prune = sum(1 << i for i in range(0, len(rows), 3))
    rules: list[list[Condition]] = []

    def right_and_wrong(rule: Sequence[Condition], among: int) -> tuple[int, int]:
        for condition in rule:
            among &= candidates[condition]
        return (among & bad_bits).bit_count(), (among & ~bad_bits).bit_count()

    def grow(among: int) -> list[Condition]:
        rule: list[Condition] = []
        right, wrong = right_and_wrong(rule, among)
        while wrong and right and len(rule) < MOST_CONDITIONS:
            base = math.log2(right / (right + wrong))
            best, gain = None, 1e-9
            for condition, holds in candidates.items():
                good, off = (among & holds & bad_bits).bit_count(), (among & holds & ~bad_bits).bit_count()
                if good and (won := good * (math.log2(good / (good + off)) - base)) > gain:
                    best, gain = condition, won
            if best is None:
                break
            rule.append(best)
            among &= candidates[best]
            right, wrong = right_and_wrong([], among)
        return rule

    def worth(rule: Sequence[Condition]) -> float:
        right, wrong = right_and_wrong(rule, left & prune)
        return (right - wrong) / max(1, right + wrong)

    while len(rules) < MOST_RULES and left & bad_bits:
        rule = grow(left & ~prune)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        right, wrong = right_and_wrong(rule, left)
        checked = right_and_wrong(rule, left & prune)
        if not rule or right < (PRECISION * (right + wrong + 1)) or checked[0] < PRECISION * sum(checked):
            break
        rules.append(rule)
        covered = left
        for condition in rule:
            covered &= candidates[condition]
        left &= ~covered
    return rules


def keeps(rules: Sequence[Sequence[Condition]]) -> Column:
    """True unless a rule rejects, over the columns of ``word_statistics``."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = verdict.when(holds, F.lit(False))
    return verdict.otherwise(F.lit(True))


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", sample: int = SAMPLE) -> list[list[Condition]]:
    """Rules learned from ``labels`` (1 good, 0 bad; others are left out).

    They come from about ``sample`` documents of each label, chosen by the hash of their ids; only
    those documents' measures reach Spark's driver. Without labels there are no rules, and all is kept. Null texts count as
    empty; other columns, whatever their names, are ignored.
    """
    chosen, _ = labelled_sample(labels, id_col, label_col, sample)
    picked = (docs.select(F.col(id_col).alias("of"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "of")
              .select(F.struct("of", "label").alias("key"), "text"))
    found = word_statistics(picked, "key", "text").select("id.of", "id.label", *(c.alias(n) for n, c in measures().items())).collect()
    found.sort(key=lambda r: (crc32(str(r["of"]).encode()), str(r["of"])))
    return learn_rules([r.asDict() for r in found], [r["label"] == 0 for r in found])
