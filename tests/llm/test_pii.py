"""Personal data against plain patterns; all names and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from fundscope.llm import pii

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return True


def plain_spans(text):
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(BASE.items())
                  for m in re.finditer(p, text) if valid(kind, m[0]))


def test_base_kinds_match_plain_patterns():
    rng = random.Random(3)
    bits = ["@", "@", ".", "a.b", "x", "@c.de", "+1", " ", "-", "(", ")", "10.", "255", "256.1.2.3", "1.2.3.4", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+1 (555) 010-9999", "é", "😀", "\n", "0", "٣", "7", "007"]
    for _ in range(4000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 14)))
        got = [(s, list(BASE).index(k), e) for k, s, e in pii.find_spans(text) if k in BASE]
        assert got == plain_spans(text), text


def test_announced_identifiers_and_logins():
    def found(text):
        return [(k, text[s:e]) for k, s, e in pii.find_spans(text)]

    assert found('api_key = "ab12cd34ef56".') == [("account", "ab12cd34ef56")]
    assert found("Account no: 1234567 is open") == [("account", "1234567")]
    assert found("IBAN GB82 WEST 1234 5698 7654 32, thanks") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found("https://user:pw1@db.example.com/x")[0] == ("login", "https://user:pw1@db.example.com")
    for clean in ("A token of thanks", "the account of 1999", "see https://example.com/a@b", "tokens: many", "secretary = someone"):
        assert found(clean) == []


def test_long_hostile_texts_take_linear_time():
    for text in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "@a" * 150_000, "+1" * 150_000, "+1" + " " * 300_000):
        pii.find_spans(text)


def test_tables(odd_docs, no_docs, spark):
    assert pii.personal_data(no_docs).count() == 0
    assert pii.personal_data(odd_docs).count() == odd_docs.count()
    docs = spark.createDataFrame([(1, "mail a@b.cd and 1.2.3.4", 9), (2, None, 9), (None, "", 9)], "doc_id long, text string, spans int")
    got = pii.redact_personal_data(docs)
    assert got.schema == docs.schema
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "mail <email> and <ip>", 9), (2, None, 9), (None, "", 9)]


def test_long_runs_take_linear_time():
    """Made-up texts of one pattern over and over; reading the rest again at each cue would take hours."""
    assert pii.find_spans("0" * 5000 + ".1.1.1")[0] == ("ip", 0, 5006)
    assert pii.find_spans("9" * 5000 + ".1.1.1") == []
    for part in ("token=", "secret:", "1.", "12 ", "a@", "+1 ", "http://a:", "account no ", "0", "x@y."):
        pii.find_spans(part * (1_000_000 // len(part)))
    assert [k for k, *_ in pii.find_spans("token=" * 1000 + "abcdefg1")] == ["account"]


def test_texts_are_redacted_and_rows_kept(spark, odd_docs):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "Mail me: x@y.org or 10.0.0.1!", "c")], "doc_id long, text string, spans string")
    assert [tuple(r) for r in pii.redact_personal_data(docs).orderBy("doc_id").collect()] == [
        (1, None, "a"), (2, "", "b"), (3, "Mail me: <email> or <ip>!", "c")]
