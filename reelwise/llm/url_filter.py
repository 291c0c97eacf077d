"""URL filtering with allow and block rules, falling back to a classifier when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path.
Filtering is a single projection of built-in functions, with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.frames import bind, store
from reelwise.scratch import drop_materialized

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """A linear model of the log-odds of blocking: an intercept and a weight per hash bucket."""

    intercept: float
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<double>"
        )
        # Matches the bucket that HashingTF assigns to a 64-bit term.
        buckets = F.transform(
            _ngram_hashes(host, path),
            lambda term: F.pmod(F.hash(term), len(self.weights)),
        )

        def compute_log_odds(bound_weights: Column) -> Column:
            intercept = F.lit(self.intercept)
            features = F.array_distinct(buckets)
            return F.aggregate(
                features, intercept, lambda acc, bucket: acc + bound_weights[bucket]
            )

        return 1 / (1 + F.exp(-bind(weights, compute_log_odds)))


def url_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to any of ``/?#``, or else empty."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Return the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, the longest matching ``rule``, and its ``verdict``.

    Ties go to the first rule listed. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed = df.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 10_000,
    num_buckets: int = 2**15,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Fit the model to a table of ``url`` and ``verdict`` (``allow`` or ``block``).

    Rows are deduplicated and sampled by hash down to at most ``max_examples``. Rows with a null URL
    or any other verdict are ignored. If only one class is present, the model predicts it for every
    URL; with no examples, it allows every URL.
    """
    examples = store(
        labelled.select("url", "verdict")
        .filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "verdict")
        .limit(max_examples),
        "url-examples",
    )
    class_counts = {ALLOW: 0, BLOCK: 0} | dict(
        examples.groupBy("verdict").count().collect()
    )
    if all(class_counts.values()):
        terms = examples.select(
            _ngram_hashes(url_host("url"), url_path("url")).alias("terms"),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
        hasher = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=num_buckets, binary=True
        )
        regression = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40
        )
        fitted = regression.fit(hasher.transform(terms))
        model = UrlModel(fitted.intercept, fitted.coefficients.toArray().tolist())
    else:
        model = UrlModel(
            math.log((class_counts[BLOCK] + 1) / (class_counts[ALLOW] + 1)), [0.0]
        )
    drop_materialized(examples)
    return model


def filter_urls(
    df: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    If no rule matches, a URL is blocked when its probability exceeds ``threshold``. Null and
    malformed URLs get an empty host and path, and long URLs are not truncated. Duplicates are kept,
    empty input gives empty output, and existing columns with these five names are overwritten.
    """
    scored = apply_rules(df, rules).withColumn(
        "block_probability", model.block_probability(F.col("host"), F.col("path"))
    )
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _ngram_hashes(host: Column, path: Column) -> Column:
    def hash_ngrams(name: str, part: Column, size: int) -> Column:
        # A lookahead finds all n-grams in one pass; substring would rescan the string for each.
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        grams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
        return F.transform(grams, lambda gram: F.xxhash64(F.lit(name), gram))

    parts = {"host": host, "path": path}
    return F.concat(
        *[hash_ngrams(*part, size) for part in parts.items() for size in NGRAM_SIZES]
    )
