"""Tests for URL filter rules and the URL classifier. All URLs are synthetic."""

import pytest

from reelwise.llm import queries
from reelwise.llm.url_filter import UrlModel, filter_urls, train_url_model
from tests.llm.corpus import make_random_text
from tests.support import assert_same_rows, physical_plan, collect_tuples

LABELLED_URLS_SCHEMA = "url string, verdict string"
CASES = [
    (
        "https://WWW.Example.ORG/es/A?x#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/21#/es/", "example.org", "/en/21", "org/", "allow"),
    ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
    ("x://com/de/x://b.org/", "com", "/de/x://b.org/", "com/de/", "block"),
    ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
    ("http://a.org?to=/es/", "a.org", "", None, "allow"),
    ("http://É.org:80/\n", "É.org:80", "/\n", None, "allow"),
    ("http://a.net/" + "é" * 200_000, "a.net", "/" + "é" * 200_000, None, "allow"),
    ("a.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_urls(seed):
    templates = {
        "http://{}-jackpot.test/{}": "block",
        "http://{}.test/buy-pills/{}": "block",
        "http://{}-library.test/{}": "allow",
        "http://{}.test/jackpot/{}": "allow",
    }
    return [
        (template.format(*make_random_text((seed, template, n), 2).split()), verdict)
        for template, verdict in templates.items()
        for n in range(25)
    ]


def test_longest_matching_rule_applies_and_malformed_urls_have_empty_components(frame):
    urls_df = frame(
        [(case[0], "old", 1) for case in CASES], "url string, host string, verdict int"
    )
    result = filter_urls(urls_df, UrlModel(-1.0, [0.0] * 64), queries.URL_RULES)
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), CASES)


def test_model_classifies_unseen_urls_by_host_and_path(frame):
    invalid_rows = [
        (None, "block"),
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
    ]
    model = train_url_model(
        frame(make_labelled_urls("train") + invalid_rows, LABELLED_URLS_SCHEMA),
        max_examples=80,
    )
    result = filter_urls(
        frame(make_labelled_urls("test"), "url string, truth string"), model
    )
    assert result.filter("verdict != truth").count() <= 3


@pytest.mark.parametrize(
    ("seen", "expected"), [([], "allow"), (["allow"], "allow"), (["block"], "block")]
)
def test_model_trained_on_fewer_than_two_classes_is_constant(frame, seen, expected):
    model = train_url_model(
        frame([("http://a.test/", verdict) for verdict in seen], LABELLED_URLS_SCHEMA)
    )
    assert (
        filter_urls(frame([("http://b/",)], "url string"), model).first().verdict
        == expected
    )
    assert collect_tuples(filter_urls(frame([], "url string"), model)) == []


def test_query_classifies_every_page_without_shuffle_or_udf(spark, tables):
    result = queries.url_verdicts(spark, tables)
    rows = result.collect()
    assert len(rows) == spark.read.parquet(f"{tables}/pages.parquet").count()
    matches_model = [
        (row.block_probability > 0.5) == (row.verdict == "block") for row in rows
    ]
    assert sum(matches_model) >= 0.98 * len(rows)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Exchange", "Python", "UDF")
    )
