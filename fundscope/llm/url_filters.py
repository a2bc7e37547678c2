"""Allow and block rules for URLs, matched as lookups of host suffixes and path prefixes.

A rule is a host and the start of a path. It fits a URL if the URL's host is the rule's host or a subdomain of it, and
its path starts with the rule's path. So every URL is expanded into the pairs of host suffix and path prefix that a rule
could name, and these are looked up by a short prefix of their digest; a match counts once the whole digests agree.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows with the same digest prefix are dealt over so many keys, as one rule may fit a large share of all URLs.
SALTS = 16


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower-case ASCII letters; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    """A digest of a host suffix and a path prefix. The length keeps apart pairs that join to the same text."""
    return F.sha2(F.concat(F.length(host).cast("string"), F.lit(":"), host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every row of ``pages``.

    ``rules`` has the text columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). Of the rules that fit,
    the longest decides (host and path together), of equally long ones that with the longer host, and of the same rule
    given twice ``block``. URLs that no rule fits have a null ``rule`` and get ``default``.

    Null URLs and those without ``://`` have an empty host and path, which only a rule with an empty host and path
    fits. A null host or path of a rule is empty. Rows of ``pages`` that are equal in id, host and path give one row.
    Other columns don't matter. Without rules, every URL gets ``default``.
    """
    known = rules.select(*(F.coalesce(name, F.lit("")).alias(f"rule_{name}") for name in ("host", "path")), "verdict")
    labels = lambda host: F.size(F.split(host, r"\."))
    # Few pairs differ: rules with n different ones have over n texts of different lengths or label counts.
    shapes = known.agg(F.collect_set(F.struct(labels(F.col("rule_host")).alias("labels"),
                                              F.length("rule_path").alias("letters")))).scalar()
    listed = known.select(
        "*", _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    ).withColumn("short", F.substring("rule_digest", 1, 8))

    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"),
                        shapes.alias("shapes"))
    fitting = F.filter("shapes", lambda s: (s["labels"] <= labels(F.col("host"))) & (s["letters"] <= F.length("path")))
    expanded = urls.withColumn("shape", F.explode_outer(fitting)).withColumn(
        "digest", _digest(F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.letters)"))
    ).select("id", "host", "path", "digest", F.substring("digest", 1, 8).alias("short"),
             F.pmod(F.xxhash64("id", "host", "path"), F.lit(SALTS)).cast("int").alias("salt"))
    same = (F.col("digest") == F.col("rule_digest")) & ((F.col("rule_host") != "") | (F.col("host") == ""))
    fit = F.when(same, F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("letters"), F.length("rule_host").alias("host_letters"),
        F.col("verdict"), F.concat("rule_host", "rule_path").alias("rule")))
    return (expanded.join(listed, ["short", "salt"], "left").groupBy("id", "host", "path").agg(F.max(fit).alias("best"))
            .select("id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
