"""Near-duplicate groups against fingerprints and links worked out one by one."""

from __future__ import annotations

import random
from collections import Counter

import xxhash

from fundscope.llm import simhash
from fundscope.operators.components import connected_components


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(pairs):
    """The least member that each number reaches over the pairs."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def plain_components(values: dict, max_bits=3):
    ids = sorted(values)
    return groups_of((a, b) for a in ids for b in ids if a <= b and (values[a] ^ values[b]).bit_count() <= max_bits)


def test_groups_match_all_pairs(odd_docs):
    rows = odd_docs.collect()
    want = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    roots = plain_components(want)
    got = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.fingerprint % (1 << 64), r.component) for r in got} == {(i, want[i], roots[i]) for i in want}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(roots.values()))


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (1 << 64) - 1
              for c in centres for _ in range(60)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_components(signed)
    assert {x: got.get(x, x) for x in signed} == want


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    names = rng.sample(range(1000), 300)
    pairs = list(zip(names[:150], names[1:150])) + [(names[200], x) for x in names[201:]] + [(5, 5)]
    links = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {
        x: r for x, r in groups_of(pairs).items() if x != r}


def test_null_ids_and_no_rows(spark, no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (None, "other words here now"), (None, "a b c d"), (4, "A b c d")],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [
        (0, "other words here now"), (4, "A b c d")]
