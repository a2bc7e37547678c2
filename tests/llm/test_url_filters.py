"""Rules for URLs against a plain version and against SQL."""

import random

import duckdb

from fundscope.llm import queries
from fundscope.llm.url_filters import judge_urls

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, host string, short string, rule string"


def plain(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        ends = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:ends])
        path = rest[ends:].split("?")[0].split("#")[0]
    fits = [(len(h or "") + len(p or ""), len(h or ""), verdict, (h or "") + (p or "")) for h, p, verdict in rules
            if (host == (h or "") or (h and host.endswith("." + h))) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, default, None))
    return host, path, best[3], best[2]


def test_same_as_plain_rules(spark):
    rng = random.Random(3)
    hosts = ["example.org", "a.example.org", "ORG", "notexample.org", "x.y.example.org", "org.", "", "é.org", "localhost:80"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/en/12/x", "/es/", "/en/1?x=/es/", "#/en/", "?q", "/é/ü"]
    urls = [None, "", "no scheme/org", "a://b://org/x", "http://org/" + "x/" * 20_000, "http://" + "a." * 5_000 + "org/en/1"]
    urls += [rng.choice(["http://", "HTTPS://", "://"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(300)]
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("example.org", "/en/1", "allow"), ("a.example.org", "", "block"),
             ("org", "/en/12/x", "block"), (None, None, "block"), ("localhost:80", "/é", "block"), ("y.example.org", "/en", "allow"),
             ("example.org", "/", "block")]
    pages = spark.createDataFrame([(i, url, "h", "s", "r") for i, url in enumerate(urls)], PAGES)
    found = judge_urls(pages, spark.createDataFrame(rules, RULES))
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == {i: plain(url, rules) for i, url in enumerate(urls)}


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://b.org/"), (1, "http://b.org/"), (None, "http://b.org/")], "page_id long, url string")
    rules, none = spark.createDataFrame([("b.org", "/", "block")], RULES), spark.createDataFrame([], RULES)
    row = ("b.org", "/", "b.org/", "block")
    assert sorted(map(tuple, judge_urls(pages, rules).collect()), key=str) == [(1, *row), (None, *row)]
    assert {tuple(r[3:]) for r in judge_urls(pages, none, default="block").collect()} == {(None, "block")}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_page_verdicts_match_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS FROM '{data_dir}/sf0.01/pages.parquet'")
    con.execute("CREATE TABLE rules (host text, path text, verdict text)")
    con.executemany("INSERT INTO rules VALUES (?, ?, ?)", queries.URL_RULES)
    expected = sorted(con.execute(queries.URL_VERDICTS_SQL).fetchall())
    found = queries.page_verdicts(spark, f"{data_dir}/sf0.01")
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.collect())) == expected
    assert {row[3] for row in expected} >= {None, "org/", "com/de/", "com/fr/"}
