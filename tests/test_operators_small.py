"""Small operator cases on rows built here (all values made up for the tests)."""

from __future__ import annotations

from fundscope.operators import grants, profiling


def test_filter_grants_lists_and_tables_keep_null_funders(spark):
    df = spark.createDataFrame(
        [("a", "F1", 1), ("a", None, 2), ("b", "F2", 3), ("c", "F1", 4), ("a", "F2", 5)],
        "campus string, funder string, n int")
    by_list = grants.filter_grants(df, ["a", "b"], ["F2"])
    assert sorted(r.n for r in by_list.collect()) == [1, 2]
    campuses = spark.createDataFrame([("a",), ("b",), ("a",)], "slug string")
    excluded = spark.createDataFrame([("F2",), (None,)], "name string")
    by_table = grants.filter_grants(df, campuses, excluded)
    assert sorted(r.n for r in by_table.collect()) == [1, 2]
    assert grants.filter_grants(df).count() == 5


def test_coerce_numeric_casts_only_fully_numeric_columns(spark):
    df = spark.createDataFrame(
        [(" 12", "1.5", "1,000", None, "9223372036854775808"),
         ("-3", "2e3", "7", None, "1"),
         (None, None, None, None, None)],
        "ints string, nums string, commas string, empty string, huge string")
    plan = profiling.coerce_numeric_plan(df)
    chosen = {r.column_name: (r.non_null, r.chosen_type) for r in plan.collect()}
    assert chosen == {"ints": (2, "bigint"), "nums": (2, "double"), "commas": (2, "string"),
                      "empty": (0, "string"), "huge": (2, "double")}
    cast = profiling.coerce_numeric(df, plan)
    assert [f.dataType.simpleString() for f in cast.schema.fields] == \
        ["bigint", "double", "string", "string", "double"]
    assert sorted((r.ints for r in cast.collect()), key=lambda v: (v is None, v)) == [-3, 12, None]


def test_stack_tables_fills_gaps_and_widens_conflicts(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("2", 3.5)], "id string, w double")
    out = grants.stack_tables([a, b])
    assert out.columns == ["id", "v", "w"]
    assert sorted((r.id, r.v, r.w) for r in out.collect()) == [("1", "x", None),
                                                               ("2", None, 3.5)]
