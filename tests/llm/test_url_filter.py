"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from reeltally.llm import corpus, queries, url_filter
from reeltally.session import session_settings
from tests.llm import made_up
from tests.llm.made_up import by_id
from tests.support import get_executed_plan

# Each case is (URL, host, path, longest matching rule, rule verdict).
CASES = [
    (
        "http://A.Example.ORG/es/1?x=/#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2#/en/1", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("://org/", "org", "/", "org/", "allow"),
    ("http://É.com/fr/a\nb://c", "É.com", "/fr/a\nb://c", "com/fr/", "allow"),
    (
        "http://" + "a." * 30_000 + "com/de/",
        "a." * 30_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("http://example.org", "example.org", "", None, None),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("http://xorg/", "xorg", "/", None, None),
    ("http://a.com/de", "a.com", "/de", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    pages = [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    corpus_dir = made_up.write_corpus(
        tmp_path, pages=[*pages, pages[0], (1, "a"), (None, "://org/")]
    )
    actual = by_id(queries.url_verdicts(spark, corpus_dir))
    assert len(actual) == len(CASES)
    for doc_id, (_, host, path, rule, verdict) in enumerate(CASES):
        predicted = "block" if actual[doc_id].block_probability > 0.5 else "allow"
        assert actual[doc_id][1:5] == (host, path, rule, verdict or predicted)


def test_lexical_features_match_expected_values(spark):
    urls = spark.sql("SELECT 'a://b-1.c/d/?e&f' AS url, 'b-1.c' AS host, '/d/' AS path")
    features = urls.select(*url_filter.lexical_features().values()).first()
    assert tuple(features) == pytest.approx((16, 5, 3, 2, 1, 1, 1 / 16, 3.5, 2))


def test_model_classifies_held_out_spam_and_article_urls(spark):
    rng, rows = random.Random(7), []
    for index in range(1200):
        domain, topic = made_up.generate_words(index, 2)
        tld = rng.choice(["test", "example"])
        article_url = f"https://{domain}.{tld}/{topic}/{rng.randrange(99)}.html"
        spam_url = rng.choice(
            [
                f"http://{domain}-{topic}-deals.test/{topic}",
                f"http://{domain}.example/go?id={rng.getrandbits(64):x}&a=1&b={index}",
                f"https://{domain}.invalid/{topic}/{rng.randrange(99)}.html",
            ]
        )
        rows.append(
            (spam_url if index % 3 == 0 else article_url, index % 3 == 0, index >= 900)
        )
    urls = spark.createDataFrame(rows, "url string, blocked boolean, features boolean")
    model = url_filter.UrlModel.fit(
        urls.filter("NOT features"), max_examples=600, trees=5
    )
    predictions = model.score(urls.filter("features")).collect()
    assert (
        sum((row.block_probability > 0.5) == row.blocked for row in predictions)
        >= 0.98 * 300
    )


def test_suffix_lookup_uses_broadcast_join_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", 0)
    # The hostnames are synthetic test data.
    urls = spark.range(60).selectExpr(
        "concat('https://h', id, '.com/') url", "id < 10 blocked"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(url_filter.UrlModel.fit(urls, trees=1).score(urls))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan
