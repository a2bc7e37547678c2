"""Round trips through the stores, and the keyed merge.

Text values below are made up for the tests and include quotes, commas,
line breaks, leading spaces and non-ASCII letters on purpose.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fundscope.operators.ordering import number_rows
from fundscope.sources import grant_store

SCHEMA = ("campus string, index bigint, title string, funding_amount bigint, "
          "key_highlights array<string>")
ROWS = [
    ("a", 0, 'He said "yes", twice', 10, ["x", 'q"uote']),
    ("a", 1, "line one\nline two", None, []),
    ("a", 2, "  leading and trailing  ", 0, None),
    ("b", 0, "Café – naïve", 5, ["ü"]),
    ("b", 1, None, None, None),
]


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select("campus", "index", "title", "funding_amount",
                                              "key_highlights").collect())


def test_json_lines_and_keyed_round_trip(spark):
    df = _df(spark)
    base = tempfile.mkdtemp(prefix="fs-json-")
    grant_store.write_json_lines(df, f"{base}/lines")
    grant_store.write_keyed_json(df, f"{base}/keyed")
    lines = grant_store.read_json_lines(spark, f"{base}/lines", df.schema)
    keyed = grant_store.read_keyed_json(spark, f"{base}/keyed", df.schema)
    assert _rows(lines) == _rows(df)
    assert _rows(keyed) == _rows(df)


def test_csv_round_trip_keeps_text(spark):
    df = _df(spark)
    path = tempfile.mkdtemp(prefix="fs-csv-") + "/t"
    grant_store.write_csv_table(df, path, partition_by="campus")
    back = grant_store.read_csv_table(spark, path, df.schema, partition_by="campus")
    assert _rows(back) == _rows(df)


def test_parquet_by_campus_prunes(spark):
    df = _df(spark)
    path = tempfile.mkdtemp(prefix="fs-pq-") + "/t"
    grant_store.write_by_campus(df, path)
    only_b = grant_store.read_by_campus(spark, path, schema=df.schema, campuses=["b"])
    assert {r.campus for r in only_b.collect()} == {"b"}
    plan = only_b._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(campus" in plan or "campus IN (b)" in plan


def test_number_rows_matches_brute_force(spark):
    rows = [(g, k, v) for g in ("x", "y", None) for k in (3, 1, 2, 1) for v in ("p", "p")]
    df = spark.createDataFrame(rows, "g string, k int, v string")
    got = number_rows(df, ["k"], partition_by=["g"], slices=3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r["index"], r.k))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [i for i, _ in pairs] == list(range(len(pairs)))
        assert [k for _, k in pairs] == sorted(k for _, k in pairs)
    assert len(got) == len(rows)
    flat = number_rows(df, [F.col("k").desc()], slices=4).orderBy("index").collect()
    assert [r["index"] for r in flat] == list(range(len(rows)))
    assert [r.k for r in flat] == sorted((r[1] for r in rows), reverse=True)


def test_read_grants_json_layouts(spark):
    # Made-up records; the float-looking year mimics writers that widen integer columns.
    base = tempfile.mkdtemp(prefix="fs-layouts-")
    records = ['{"title": "A", "start_year": 2021.0, "key_highlights": ["x"]}',
               '{"title": "B \\"q\\"", "start_year": null}',
               '{"title": "C", "start_year": "2019", "key_highlights": []}']
    import os
    os.makedirs(f"{base}/lines")
    os.makedirs(f"{base}/array")
    os.makedirs(f"{base}/keyed")
    with open(f"{base}/lines/a.json", "w") as f:
        f.write("\n".join(records))
    with open(f"{base}/array/a.json", "w") as f:
        f.write("[\n" + ",\n".join(records) + "\n]")
    with open(f"{base}/keyed/a.json", "w") as f:
        f.write("{\n" + ",\n".join(f'    "{i}":\n    {r}' for i, r in enumerate(records)) + "\n}")
    schema = spark.createDataFrame([], "title string, start_year int, "
                                   "key_highlights array<string>").schema
    want = [("A", 2021, ["x"]), ('B "q"', None, None), ("C", 2019, [])]
    for layout in ("lines", "array"):
        got = grant_store.read_grants_json(spark, f"{base}/{layout}", schema, layout)
        assert sorted(tuple(r) for r in got.collect()) == want
    keyed_schema = spark.createDataFrame(
        [], "index bigint, title string, start_year int, key_highlights array<string>").schema
    got = grant_store.read_grants_json(spark, f"{base}/keyed", keyed_schema, "keyed")
    assert sorted(tuple(r) for r in got.collect()) == [(i,) + w for i, w in enumerate(want)]


def test_read_csv_drops_unnamed_index_and_keeps_codes(spark):
    # A made-up extract in the pandas layout: unnamed index column, quoted text.
    base = tempfile.mkdtemp(prefix="fs-csv-in-")
    with open(f"{base}/a.csv", "w") as f:
        f.write(',agency,note\n0,097,"a, ""quoted""\nnote"\n1,012,plain\n')
    df = grant_store.read_csv(spark, base)
    assert df.columns == ["agency", "note"]
    assert sorted(tuple(r) for r in df.collect()) == [("012", "plain"),
                                                      ("097", 'a, "quoted"\nnote')]


def test_write_grants_json_keyed_numbers_rows(spark):
    df = _df(spark).drop("index")
    base = tempfile.mkdtemp(prefix="fs-wj-")
    grant_store.write_grants_json(df, f"{base}/keyed", layout="keyed", order_by=["title"])
    back = grant_store.read_keyed_json(spark, f"{base}/keyed", _df(spark).schema)
    got = sorted((r.campus, r["index"]) for r in back.collect())
    assert got == [("a", 0), ("a", 1), ("a", 2), ("b", 0), ("b", 1)]


def test_build_grants_rerun_replaces_only_present_campuses(spark, data_dir):
    from pyspark.sql import functions as F
    from fundscope.plans import grants as jobs
    from fundscope.sources.tables import read_table
    root = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="fs-grants-out-") + "/grants"
    first = jobs.build_grants(spark, root, output=out)
    before = first.groupBy("campus").count().collect()
    again = jobs.build_grants(spark, root, output=out)
    assert sorted(map(tuple, again.groupBy("campus").count().collect())) == \
        sorted(map(tuple, before))
    # A run over one campus's pages rewrites that campus only.
    one = sorted(before)[0][0]
    pages = read_table(spark, root, "listing_pages").where(F.col("campus_slug") == one)
    from fundscope.operators import grants as ops, pages as page_ops
    from fundscope.sources import grant_store
    part = ops.build_grants(ops.distinct_cards(page_ops.extract_cards(pages, True)), None)
    grant_store.write_by_campus(part, out)
    after = grant_store.read_by_campus(spark, out, schema=first.schema)
    counts = dict(map(tuple, after.groupBy("campus").count().collect()))
    assert counts == dict(map(tuple, before))


def test_csv_table_keeps_line_breaks(spark, tmp_path):
    texts = ["a\r\nb", "a\rb", "a\nb", ' "q", ', "plain"]   # made up for the test
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    grant_store.write_csv_table(table, str(tmp_path / "csv"))
    back = grant_store.read_csv_table(spark, str(tmp_path / "csv"), table.schema)
    assert {r.id: r.text for r in back.collect()} == dict(enumerate(texts))
