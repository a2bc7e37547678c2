"""The register of grants against a plain union-find, on records made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from fundscope.operators.components import connected_components
from fundscope.operators.register import award_records, grant_register

SCHEMA = "href string, award_key string, campus string, title string, start_year int, amount decimal(28,2)"


def plain_register(records):
    parent = {}

    def root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            node = parent[node]
        return node

    nodes = []
    for i, (href, _, campus, title, year, _) in enumerate(records):
        key = "".join(c for c in (title or "").lower() if c.isalnum())
        mine = [("record", i)]
        mine += [("link", href)] if href is not None else []
        mine += [("project", campus, key, year)] if campus is not None and key and year is not None else []
        for other in mine[1:]:
            parent[root(other)] = root(mine[0])
        nodes.append(mine[0])
    groups = defaultdict(list)
    for node, record in zip(nodes, records):
        groups[root(node)].append(record)
    return groups.values()


def summary(group):
    amounts = [r[5] for r in group if r[5] is not None]
    return (tuple(sorted({r[0] for r in group if r[0] is not None})), tuple(sorted({r[1] for r in group if r[1] is not None})),
            len(group), min(amounts, default=None), max(amounts, default=None),
            min((r[3] for r in group if r[3] is not None), default=None))


def check(spark, records):
    found = [(tuple(r.hrefs), tuple(r.award_keys), r.records, r.min_amount, r.max_amount, r.title)
             for r in grant_register(spark.createDataFrame(records, SCHEMA).repartition(3)).collect()]
    assert sorted(found, key=str) == sorted(map(summary, plain_register(records)), key=str)


def test_random_records(spark):
    rng = random.Random(5)
    pick = lambda *values: rng.choice([None, *values])
    check(spark, [(pick(*[f"h{n}" for n in range(60)]), pick(*[f"k{n}" for n in range(40)]), pick("north", "south"),
                   pick("A b", "a-B!", "", "...", *[f"Title {n}" for n in range(40)]), pick(2001, 2002),
                   pick(Decimal("1.50"), Decimal("-3.00"))) for _ in range(250)])


def test_a_long_chain_is_one_grant(spark):
    # Record n shares its link with one neighbour and its project with the other.
    check(spark, [(f"h{(n + 1) // 2}", None, "north", f"T{n // 2}", 2001, None) for n in range(120)])


def test_records_without_links_stay_apart(spark):
    alone = (None, "k", None, "Same title", 2001, None)
    check(spark, [alone, alone, (None, None, None, None, None, None)])
    assert grant_register(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_valid_start_dates_count(spark):
    awards = spark.createDataFrame(
        [("a", "097", "U", "2010-05-01"), ("b", "097", "V", "2010-5-1"), ("c", "097", None, "2010-02-30"), ("d", "012", "U", None)],
        "assistance_award_unique_key string, awarding_agency_code string, recipient_uei string, "
        "period_of_performance_start_date string").withColumns(
        {"prime_award_base_transaction_description": F.lit("T"), "total_obligated_amount": F.lit(None).cast("decimal(18,2)")})
    campuses = spark.createDataFrame([("U", "north")], "uei string, campus string")
    assert sorted((r.award_key, r.campus, r.start_year) for r in award_records(awards, campuses).collect()) == [
        ("a", "north", 2010), ("b", None, None), ("c", None, None)]


def test_components_of_texts(spark):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("x", "y"), ("z", "z"), (None, "a")], "a string, b string")
    assert {r.node: r.root for r in connected_components(links).collect()} == {"b": "a", "c": "a", "y": "x"}
