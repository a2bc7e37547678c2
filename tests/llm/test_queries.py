"""What the queries return for a small folder of tables, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundscope.llm import queries
from test_mixing import plain_targets
from test_pii import BASE, plain_spans
from test_quality_rules import plain_statistics
from test_simhash import plain_components, plain_fingerprint


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, root):
    """Text and source by id."""
    return {r.doc_id: (r.text, r.source) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def by_id(df, columns):
    assert df.columns[:len(columns)] == columns
    rows = [tuple(r)[:len(columns)] for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def part(doc: int, modulus: int) -> int:
    return crc32(str(doc).encode()) % modulus


def test_near_duplicates(spark, root, docs):
    prints = {doc: plain_fingerprint(text) for doc, (text, _) in docs.items()}
    groups = plain_components(prints)
    assert by_id(queries.near_duplicate_documents(spark, root), ["doc_id", "fingerprint", "component_id"]) == {
        doc: (f"{value:016x}", groups[doc]) for doc, value in prints.items()}


def test_personal_data(spark, root, docs):
    kinds = list(BASE)
    found = by_id(queries.personal_data_spans(spark, root), ["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"])
    for doc, (text, _) in docs.items():
        spans = plain_spans(text or "")
        listed = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans]
        assert found[doc][:-1] == (*(sum(s[1] == k for s in spans) for k in range(len(kinds))), sha256(",".join(listed).encode()))
        assert set(listed) <= set(found[doc][-1].split(","))
    assert len(found) == len(docs)


def test_source_mix(spark, root, docs):
    sizes = defaultdict(int)
    for text, source in docs.values():
        sizes[source] += len((text or "").encode().split())
    target = plain_targets(sizes)
    taken = defaultdict(int)
    for doc, (size, source_size, goal, took) in by_id(queries.source_mix(spark, root), ["doc_id", "size", "source_size", "target", "taken"]).items():
        text, source = docs[doc]
        assert (size, source_size) == (len((text or "").encode().split()), sizes[source]) and goal == pytest.approx(target[source])
        assert took <= 3 * size
        taken[source] += took
    largest = max(len((text or "").split()) for text, _ in docs.values())
    assert all(abs(taken[source] - target[source]) <= largest / 2 for source in sizes)


def test_tokens(spark, root, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = {}
    for doc, (text, _) in docs.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[doc] = len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(tokenizer.decode(ids, skip_special_tokens=False).encode())
    assert by_id(queries.document_tokens(spark, root), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]) == want


def test_repeated_passages(spark, root, docs):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, (text, _) in docs.items()}
    windows = lambda own: [tuple(own[i:i + 35]) for i in range(len(own) - 34)]
    counts = Counter(window for own in words.values() for window in windows(own))
    want = {}
    for doc, own in words.items():
        covered = {at + k for at, window in enumerate(windows(own)) if counts[window] > 1 for k in range(35)}
        kept = " ".join(word for at, word in enumerate(own) if at not in covered)
        want[doc] = len(own), len(covered), sha256(kept.encode())
    assert by_id(queries.documents_without_repeats(spark, root), ["doc_id", "n_words", "n_removed", "kept_sha256"]) == want


def test_quality_scores(spark, root, docs):
    found = by_id(queries.quality_scores(spark, root), ["doc_id", "held_out", "score", "predicted"])
    assert found.keys() == docs.keys()
    for doc, (held_out, score, predicted) in found.items():
        assert held_out == (part(doc, 5) == 0) and 0 <= score <= 1 and predicted == (score >= 0.3)


def test_rule_verdicts(spark, root, docs):
    found = by_id(queries.rule_verdicts(spark, root), ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])
    assert found.keys() == docs.keys()
    for doc, (*counts, failed, kept) in found.items():
        assert tuple(counts) == plain_statistics(docs[doc][0])
        assert failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (failed and kept)


def test_text_probabilities(spark, root, docs):
    tokens = {doc: [*"".join(c.lower() if c < "\x80" else c for c in text or "").encode().split(), None] for doc, (text, _) in docs.items()}
    counts = Counter(t for doc, own in tokens.items() if part(doc, 7) != 2 for t in own)
    total = sum(counts.values())
    found = by_id(queries.text_probabilities(spark, root), ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    assert found.keys() == docs.keys()
    for doc, (held_out, n_tokens, n_known, trained, base, score) in found.items():
        own = tokens[doc]
        assert (held_out, n_tokens, n_known, trained) == (part(doc, 7) == 2, len(own), sum(t in counts for t in own), total)
        assert base == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)) and -math.inf < score < 0


def test_all_training_texts_fit_the_mixer(spark, root, docs, monkeypatch):
    read = []
    monkeypatch.setattr(queries.context_mixing, "fit", lambda model, groups: read.extend(groups.where("place < 0").collect()))
    queries.text_probabilities(spark, root)
    assert sorted(doc for r in read for doc in r["ids"]) == sorted(doc for doc in docs if part(doc, 7) != 2)
