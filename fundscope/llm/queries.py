"""The operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import (bpe, context_mixing, filter_audit, mixing, pii, quality_rules, ranked_quality, ranked_search,
                           repeated_passages, simhash, url_filters)
from fundscope.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the least document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def _listed(spans):
    """``kind:start:end`` of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.personal_data(read_table(spark, root, "documents"))
    plain = ("email", "ip", "card", "phone")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"), *(of_kind(kind).alias(f"n_{kind}") for kind in plain),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.encode(texts, path).select("doc_id", "token_ids")
    return bpe.decode(tokens, path).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document belong to repeated passages, and a digest of the others."""
    return repeated_passages.drop_repeated_passages(read_table(spark, root, "documents"), window=35).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def _part(modulus: int, id_col: str = "doc_id"):
    """The remainder of the CRC-32 of a document id's text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; labels of one fifth of the documents are held out."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    ranking = ranked_quality.fit_quality(documents, labels.where(_part(5) != 0))
    return ranked_quality.quality_scores(documents, ranking).withColumnRenamed("id", "doc_id").select(
        "doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= ranked_quality.KEPT).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, two fixed limits on them, and the verdict of the learned rules."""
    documents = read_table(spark, root, "documents")
    rules = quality_rules.fit_rules(documents, read_table(spark, root, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.word_statistics(documents).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.keeps(rules)).alias("kept"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document, by word counts and by context mixing; one seventh of the documents is held out."""
    return context_mixing.score_texts(read_table(spark, root, "documents"), held_out=_part(7) == 2, spare=F.lit(True)).select(
        F.col("id").alias("doc_id"), (_part(7, "id") == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    documents, items = (read_table(spark, root, name) for name in ("documents", "benchmark"))
    return ranked_search.best_documents(documents, items, k=50).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, in all orders of the filters."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return filter_audit.audit_filters(filter_audit.count_failures(documents, labels), "ABCDE")


#: Host, start of the path, and verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: The same verdicts in DuckDB, where ``rules`` holds ``URL_RULES`` as host, path and verdict.
URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, coalesce(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC NULLS LAST) = 1
"""


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))).toDF("host", "path", "verdict")
    return url_filters.judge_urls(read_table(spark, root, "pages"), rules).withColumnRenamed("id", "page_id")
