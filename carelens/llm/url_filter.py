"""Classify URLs with allow and block rules, falling back to gradient-boosted trees.

The model uses only features of the URL: lengths, depth, digits, entropy, parameters, and the block
rate of labelled URLs with the same suffixes. This generalizes a blocklist to unlisted hosts.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    translate,
    when,
    xxhash64,
)

from carelens.llm.relational import lookup_join, stored

# Hostname keywords that indicate gambling, pornography, drugs, spam or tracking.
SPAM_HOST_WORDS = (
    *(
        "ads",
        "adult",
        "bet",
        "bets",
        "betting",
        "casino",
        "escort",
        "lottery",
        "pharma",
    ),
    *("pills", "poker", "porn", "slots", "spam", "tracker", "viagra", "warez", "xxx"),
)

# Pseudo-count for smoothing each suffix's block rate toward the global rate.
SUFFIX_PRIOR_URLS = 20

# Suffix statistics are keyed by fold: 0 and 1 for the labelled URLs, and this ID for inference.
_NEW_URLS = 2

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Source column and extraction pattern for each target-encoded suffix type.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"\.[^.]*$"),
    "domain": ("host", r"(?<![^.])[^.]*\.[^.]*$"),
    "extension": ("path", r"\.[^./]*$"),
}


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. If a class was missing, `trees` is None and URLs score `blocked_share`."""

    blocked_share: float
    suffix_shares: DataFrame
    trees: GBTClassificationModel | None


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = SPAM_HOST_WORDS
) -> DataFrame:
    """Label each `url` as `blocked` if its host contains a keyword; for use without a blocklist."""
    pattern = rf"(?<![a-z])({'|'.join(map(re.escape, keywords))})(?![a-z])"
    return _split(pages.select("url")).select(
        "url", col("host").rlike(pattern).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame, max_per_label: int = 200_000, trees: int = 20, depth: int = 4
) -> UrlModel:
    """Train the classifier on `url` and boolean `blocked`, dropping rows where either is null.

    Suffix statistics use all distinct labelled URLs. The trees train on at most `max_per_label`
    URLs per class, sampled by hash and weighted by the inverse sampling rate so that scores are
    comparable across dataset sizes. Training uses out-of-fold suffix statistics from two folds to
    avoid target leakage.
    """
    urls = stored(
        _split(labelled.select("url", "blocked").dropna().distinct()), "labelled-urls"
    )
    urls = urls.withColumn("label", col("blocked").cast("double"))
    label_counts = Counter(dict(urls.groupBy("blocked").count().collect()))
    blocked_share = label_counts[True] / max(label_counts.total(), 1)

    smoothed_share = (F.sum("label") + SUFFIX_PRIOR_URLS * blocked_share) / (
        count("*") + SUFFIX_PRIOR_URLS
    )
    fold = pmod(F.hash("url"), lit(2))
    suffix_keys = (
        _suffix_hash(suffix_type, target_fold)
        for suffix_type in _SUFFIX_PATTERNS
        for target_fold in (1 - fold, lit(_NEW_URLS))
    )
    by_suffix = urls.select("label", explode(array(*suffix_keys)).alias("suffix"))
    suffix_shares = stored(
        by_suffix.groupBy("suffix").agg(smoothed_share.alias("share")), "suffixes"
    )
    model = UrlModel(blocked_share, suffix_shares, None)
    if blocked_share in (0, 1):
        return model
    samples = (
        urls.filter(col("blocked") == label)
        .orderBy(xxhash64("url"))
        .limit(max_per_label)
        .withColumn("stands_for", lit(max(total / max_per_label, 1.0)))
        for label, total in label_counts.items()
    )
    sample = stored(reduce(DataFrame.union, samples), "url-sample")
    # Merge identical examples into weighted rows, sorted so that partitioning cannot affect order.
    grouped = _with_features(sample, model, fold).groupBy("features", "label")
    examples = grouped.agg(expr("count(*) * max(stands_for) AS urls"))
    examples = stored(
        examples.repartition(1).sortWithinPartitions("features", "label"), "examples"
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, weightCol="urls", seed=0
    )
    fitted = classifier.fit(
        examples.withColumn("features", array_to_vector("features"))
    )
    return UrlModel(blocked_share, suffix_shares, fitted)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict` and model `block_score`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, URLs
    scoring at least `threshold` are blocked. A URL that is null or lacks `://` gets an empty host
    and path and is still scored. Duplicate rows are each classified, URLs are never truncated,
    other columns are ignored, and empty input returns an empty result.
    """
    urls = _split(pages.select("page_id", "url"))
    if model.trees is None:
        scored = urls.withColumn("block_score", lit(model.blocked_share))
    else:
        features_df = _with_features(urls, model, lit(_NEW_URLS))
        vectors = features_df.withColumn("features", array_to_vector("features"))
        block_probability = vector_to_array(col("probability"))[1]
        scored = model.trees.transform(vectors).withColumn(
            "block_score", block_probability
        )

    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )
    no_match = lit(None).cast("array<string>")
    matched_rule = coalesce(
        *(
            when(_matches_rule(r), lit([r.host + r.path, r.verdict]))
            for r in sorted_rules
        ),
        no_match,
    )
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    return scored.withColumn("fit", matched_rule).select(
        *("page_id", "host", "path"),
        col("fit")[0].alias("rule"),
        coalesce(col("fit")[1], model_verdict).alias("verdict"),
        "block_score",
    )


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the `url`, `host` and `path` columns."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit(r"[^.]+")),
        "path_depth": regexp_count(path, lit(r"[^/]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": regexp_count(query, lit(r"[^&;]+")),
        "escapes": regexp_count(url, lit(r"%\p{XDigit}{2}")),
    }


def _split(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"url": url, "host": lowercase_host, "path": path})


def _matches_rule(rule: Rule) -> Column:
    host_matches = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return host_matches & col("path").startswith(rule.path)


def _with_features(urls: DataFrame, model: UrlModel, fold: Column) -> DataFrame:
    for suffix_type in _SUFFIX_PATTERNS:
        suffix_shares = model.suffix_shares.toDF("suffix", suffix_type)
        keyed = urls.withColumn("suffix", _suffix_hash(suffix_type, fold))
        urls = lookup_join(keyed, suffix_shares, ["suffix"], "left")
    suffix_features = (
        coalesce(suffix_type, lit(model.blocked_share))
        for suffix_type in _SUFFIX_PATTERNS
    )
    features = array(*lexical_features().values(), *suffix_features).cast(
        "array<double>"
    )
    return urls.withColumn("features", features)


def _suffix_hash(suffix_type: str, fold: Column) -> Column:
    column, pattern = _SUFFIX_PATTERNS[suffix_type]
    return xxhash64(lit(suffix_type), fold, regexp_extract(column, pattern, 0))


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probs = transform(characters, lambda c: 1 - length(replace(text, c)) / length(text))
    return aggregate(probs, lit(0.0), lambda acc, p: acc - nvl(p * log2(p), lit(0)))
