"""Suggested fields of research, on grants made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fundscope.operators.research_fields import abstract_features, agreement, suggest_fields

SCHEMA = "file_id long, record_key string, campus string, abstract string, fields_of_research array<string>"
WORDS = {"Physics": "laser photon quantum optics plasma", "Biology": "genome protein enzyme bacteria tissue",
         "Computing": "network compiler software algorithm robot"}


def suggest(spark, rows):
    suggested = suggest_fields(abstract_features(spark.createDataFrame(rows, SCHEMA)))
    return {(r.file_id, r.record_key): r.suggested_field for r in suggested.collect()}


@pytest.fixture(scope="module")
def grants():
    rng = random.Random(3)
    rows = []
    for i in range(120):
        field = list(WORDS)[i % 3]
        rows.append((i, "0", "north", " ".join(rng.choices(WORDS[field].split(), k=12)), [field] if i % 10 else None))
    return rows + [(200, "0", "north", None, ["Physics"]), (200, "1", "north", " \n", None), (200, "2", "north", "?", [])]


def test_fields_follow_the_wording(spark, grants):
    found = suggest(spark, grants)
    assert len(found) == len(grants)
    assert all(found[i, "0"] == list(WORDS)[i % 3] for i in range(120))
    assert found[200, "0"] is None and found[200, "1"] is None and found[200, "2"] in WORDS


def test_own_fields_case_and_spaces_do_not_matter(spark, grants):
    found = suggest(spark, grants)
    for at, fields in ((7, None), (8, ["Only here"])):
        changed = [(*r[:4], fields) if i == at else r for i, r in enumerate(grants)]
        changed[at] = (*changed[at][:3], changed[at][3].upper().replace(" ", "\n  "), fields)
        assert suggest(spark, changed)[at, "0"] == found[at, "0"]


def test_one_shared_abstract_is_answered_from_other_rows(spark):
    found = suggest(spark, [(i, "0", "north", "the same text", ["Physics"]) for i in range(40)])
    assert set(found.values()) == {"Physics"}


def test_without_examples(spark):
    assert suggest(spark, [(1, "0", "north", "text", None), (2, "0", "north", "text two", [])]) == {(1, "0"): None, (2, "0"): None}
    assert suggest(spark, []) == {}


def test_agreement(spark):
    rows = [(["a", "b"], "b"), (["a"], "b"), (["c"], None), ([], "a"), (None, "a")]
    df = spark.createDataFrame(rows, "known_fields array<string>, suggested_field string")
    assert [tuple(r) for r in agreement(df).collect()] == [(2, 1, 2)]
