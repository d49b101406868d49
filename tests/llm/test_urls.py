"""Tests for URL rules, word segmentation and naive Bayes classification. All hosts are fictional."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from terracut.llm.queries import URL_RULES, url_verdicts
from terracut.llm.urls import (
    BLOCKED_WORDS,
    Segmenter,
    UrlModel,
    classify_urls,
    label_by_words,
    url_parts,
    extract_visible_text,
    viterbi_split,
)
from terracut.session import create_local_dataframe
from tests.support.compare import assert_same_rows, to_tuples

PAGES = "url string, host int, log_odds string"
RULES = "host string, path string, verdict string"


def match_url_rule(url):
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (h + p, verdict)
        for h, p, verdict in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


@pytest.fixture(scope="module")
def segmenter(spark):
    html = "<p>The best garden roads, ro and lucky <b>online</b> news example</p><script>bestcasino</script>"
    return Segmenter(
        create_local_dataframe(spark, [(html,), (None,)], "html string"),
        extract_visible_text(col("html")),
    )


def test_viterbi_minimizes_cost_and_keeps_unknown_substrings_intact():
    word_spans = [(0, 2, 5.0), (0, 3, 1.0), (2, 3, 2.0), (3, 2, 9.0)]
    assert viterbi_split("abcde", word_spans, 20) == ["ab", "cde"]
    assert viterbi_split("abcxyz", word_spans[:2], 20) == ["abc", "xyz"]
    assert viterbi_split("", [], 20) == []


def test_segmenter_splits_names_using_corpus_vocabulary(spark, segmenter):
    expected = {
        text.replace(" ", ""): text.split()
        for text in ("best casino online", "roads", "qzqz poker", "q")
    }
    assert (
        dict(
            to_tuples(
                segmenter.split(
                    create_local_dataframe(spark, zip(expected), "name string")
                )
            )
        )
        == expected
    )


def test_naive_bayes_log_odds_match_formula(spark):
    rows = [
        (host, "", in_host, "x")
        for host, in_host in zip("aabbc", [True, True, True, False, False])
    ]
    tokens = create_local_dataframe(
        spark, rows, "site string, address string, in_host boolean, word string"
    )
    label_rows = [("a", "", True), ("b", "", False), ("c", "", None)]
    labels = create_local_dataframe(
        spark, label_rows, "site string, address string, blocked boolean"
    )
    host_weight = math.log((3 / 4) / (2 / 4))
    path_weight = math.log((1 / 4) / (2 / 4))
    expected = [
        ("a", "", 2 * host_weight),
        ("b", "", host_weight + path_weight),
        ("c", "", path_weight),
    ]
    assert_same_rows(UrlModel(tokens, labels, smoothing=1).log_odds(tokens), expected)


def test_classify_urls_applies_rules_then_falls_back_to_model(spark, segmenter):
    blocked = [
        "https://luckycasinoonline.test/",
        *(f"http://BESTPOKER.test/{page}" for page in range(50)),
    ]
    rule_cases = [
        "http://casino.org/",
        "x://A.Example.ORG/en/17?u=a://b",
        "http://example.org/en/2#/es/",
        "http://com/de/",
    ]
    edge_cases = [
        None,
        None,
        "",
        "example.org/es/",
        "http://example.org",
        "http://Énotorg/",
        "http://a.org:80/",
        "://?#",
    ]
    allowed = [
        f"https://{name}.test/news"
        for name in ("garden", "roads", "thenews", "bestgarden")
    ]
    training_df = create_local_dataframe(
        spark, zip(blocked + allowed), "url string"
    ).withColumns(url_parts(col("url")))
    tokens = segmenter.tokens(training_df)
    # This host has no blocked word, but its words only occur alongside one in the training data.
    blocked.append("https://onlinelucky.test/")
    urls = [
        *blocked,
        *allowed,
        *rule_cases,
        *edge_cases,
        "http://𝒜" + "roads" * 4000 + "/news" * 100_000,
    ]
    pages = create_local_dataframe(spark, [(url, 1, "x") for url in urls], PAGES)
    rules = create_local_dataframe(spark, URL_RULES * 2, RULES)

    classified = classify_urls(
        pages, rules, segmenter, UrlModel(tokens, label_by_words(tokens))
    )
    classified = classified.select("url", "log_odds", "host", "path", "rule", "verdict")
    fallback = dict.fromkeys(urls, "allow") | dict.fromkeys(blocked, "block")
    assert_same_rows(
        classified,
        [
            (
                url,
                "x",
                *match_url_rule(url)[:3],
                match_url_rule(url)[3] or fallback[url],
            )
            for url in urls
        ],
    )


def test_empty_input_returns_no_rows(spark):
    pages = create_local_dataframe(spark, [], PAGES)
    assert (
        classify_urls(
            pages,
            create_local_dataframe(spark, [], RULES),
            Segmenter(pages, col("url"), ()),
        ).count()
        == 0
    )


def test_url_verdicts_match_rules_and_blocked_words(spark, sample_dir):
    expected = []
    for page_id, url in to_tuples(
        pq.read_table(f"{sample_dir}/pages.parquet", columns=["page_id", "url"])
    ):
        host, path, rule, verdict = match_url_rule(url)
        has_blocked_word = not set(BLOCKED_WORDS).isdisjoint(
            host.replace("-", ".").split(".")
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict or ("block" if has_blocked_word else "allow"),
            )
        )
    assert_same_rows(
        url_verdicts(spark, sample_dir).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )
