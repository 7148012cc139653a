"""Tests for URL rules, lexical features and the tree-based classifier. All URLs are synthetic."""

import random
import re
from itertools import permutations

import pytest

from carelens.llm import corpus, queries
from carelens.llm.url_filter import (
    Rule,
    classify_urls,
    train_url_model,
    lexical_features,
)
from carelens.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import with_conflicting_columns, words

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "http://Example.ORG/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
    "http://a.b.example.org/en/17?x#y": (
        "a.b.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "ftp://com/de/#/x": ("com", "/de/", "com/de/", "block"),
    "http://É.com/fr/\n://b.com/de/": (
        "É.com",
        "/fr/\n://b.com/de/",
        "com/fr/",
        "allow",
    ),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "a.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return with_conflicting_columns(
        create_small_df(spark, enumerate(urls), "page_id long, url string")
    )


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "url string, blocked boolean")
    )


def generate_url(rng, blocked):
    """Generate a URL. Blocked URLs get a random hex host, many query parameters or a suspicious TLD."""
    host = words(rng, 2)[0]
    path = "/".join(words(rng, 2))
    suffix = "net"
    query = "page=2"
    spam_signal = rng.randrange(3) if blocked else None
    host = f"{rng.getrandbits(64):x}" if spam_signal == 0 else host
    query = (
        "&".join(f"{name}=1" for name in words(rng, 6)) if spam_signal == 1 else query
    )
    return f"https://{host}.{'zip' if spam_signal == 2 else suffix}/{path}?{query}"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(labels(spark, []))


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(9)
    rows = [(generate_url(rng, n % 4 == 0), n % 4 == 0) for n in range(800)]
    return train_url_model(
        labels(spark, [*rows, (None, True), ("http://a", None)]), trees=5
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    result_df = classify_urls(pages(spark, CASES), untrained, queries.URL_RULES).drop(
        "block_score"
    )
    assert_same_rows(result_df, [(n, *case) for n, case in enumerate(CASES.values())])


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark, untrained):
    rules = [Rule("allow", "a.net", "/"), Rule("block", "net", "/xy")]
    assert (
        classify_urls(pages(spark, ["http://a.net/xyz"]), untrained, rules).first().rule
        == "net/xy"
    )


def test_lexical_features_match_hand_computed_values(spark):
    row = ("x://a1-1.a1a/b/%20?p=1&q#r&s", "a1-1.a1a", "/b/%20")
    url_df = create_small_df(spark, [row], "url string, host string, path string")
    expected = {"host_length": 8, "host_depth": 2, "path_depth": 2, "host_hyphens": 1}
    expected |= {
        "host_digit_ratio": 3 / 8,
        "host_entropy": 1.8113,
        "parameters": 2,
        "escapes": 1,
    }
    actual = url_df.withColumns(lexical_features()).select(*expected).first().asDict()
    assert actual == pytest.approx(expected, abs=1e-4)


def test_model_generalises_to_unseen_urls(spark, trained):
    rng = random.Random(10)
    urls = [generate_url(rng, n % 2 == 0) for n in range(400)]
    rows = classify_urls(pages(spark, urls), trained).collect()
    assert (
        sum((row.verdict == "block") == (row.page_id % 2 == 0) for row in rows)
        >= 0.98 * 400
    )


def test_sampling_preserves_suffix_statistics_and_class_prior(spark):
    urls = [f"http://a.net/{''.join(letters)}" for letters in permutations("uvwxyz")]
    labels_df = labels(spark, [(url, n % 10 == 0) for n, url in enumerate(urls)])
    full_model, sampled_model = (
        train_url_model(labels_df, limit, trees=2, depth=0) for limit in (1_000, 30)
    )

    assert_same_rows(sampled_model.suffix_shares, full_model.suffix_shares.collect())
    scores = [
        classify_urls(pages(spark, urls), model).first().block_score
        for model in (full_model, sampled_model)
    ]
    assert scores[0] < 0.2 and scores[1] == pytest.approx(scores[0])


def test_edge_case_urls_are_scored_and_rules_override_scores(spark, trained):
    edge_cases_df = pages(
        spark,
        [None, "", "http://a.net/" + "9z" * 200_000, "https://ba.zip/ne/ki?page=2"],
    )
    rows = classify_urls(
        edge_cases_df.union(edge_cases_df), trained, [Rule("allow", "ba.zip", "/")]
    ).collect()

    assert len(rows) == 8 and all(0 <= row.block_score <= 1 for row in rows)
    assert {(row.verdict, row.block_score > 0.5) for row in rows if row.rule} == {
        ("allow", True)
    }
    assert classify_urls(pages(spark, []), trained).isEmpty()


def test_blocks_spam_hosts_when_no_rule_matches(spark, usual_data):
    rows = queries.url_verdicts(spark, usual_data).collect()
    assert len(rows) == corpus.read(spark, usual_data, "pages").count()
    for row in (row for row in rows if row.rule is None):
        is_spam = re.search(r"\b(ads|adult|bets|casino|pills|spam)\b", row.host)
        assert row.verdict == ("block" if is_spam else "allow")
