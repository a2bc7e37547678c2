"""Rows that the tests of the text operators share."""

from __future__ import annotations

import random

import pytest

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, row string, n_chars int"


def made_up_texts(count: int = 60, seed: int = 5) -> list[str | None]:
    """Random words, copies, near copies, and odd texts; all made up for the tests."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeimnorst", k=rng.randint(1, 9))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "Two words", "é　ü 😀 x" * 3, "a" * 3000]
    for _ in range(count):
        texts.append(" ".join(rng.choices(words, k=rng.randint(3, 200))) + rng.choice(["", ".\nEnd", "\r\n"]))
    for text in texts[10:25]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [text, " ".join(changed), text.upper()]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null and repeated texts, null languages and sources, an extra column, and a repeated row."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "extra", None)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[12]], TEXT_SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], TEXT_SCHEMA)
