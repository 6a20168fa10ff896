"""Tests for URL rules, canonicalization and the blocklist, using synthetic URLs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from clickmill.llm.bloom import BlockedBloomFilter
from clickmill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from clickmill.sources.tables import create_local_df
from tests.llm.corpora import (
    assert_native_plan,
    assert_extra_columns_preserved,
    collect_row_counts,
    with_conflicting_columns,
)

RULES = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/")]
RULES += [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/xy")]
LISTED_URLS = [
    "https://bad.example/page?a=1&b=2",
    "http://bad.example/page?b=2&a=1",
    "http://x.org/",
    None,
    "no scheme",
]

# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("no scheme", "", "", None, ALLOW),
    (
        "HTTP://WWW.Example.ORG/es/Ü?q=://x#f",
        "www.example.org",
        "/es/Ü",
        "example.org/es/",
        BLOCK,
    ),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://É.org?x=/es/", "É.org", "", None, ALLOW),
    ("http://x.org/", "x.org", "/", "org/", ALLOW),
    ("http://x.org", "x.org", "", None, BLOCK),
    ("http://a.test/xy", "a.test", "/xy", "test/xy", BLOCK),
    (
        "ftp://me@www.BAD.example.:443//page/?b=2&utm_id=7&a=1#top",
        "me@www.bad.example.:443",
        "//page/",
        None,
        BLOCK,
    ),
    ("https://bad.example/page?a=1", "bad.example", "/page", None, ALLOW),
    ("https://bad.example/Page?a=1&b=2", "bad.example", "/Page", None, ALLOW),
    ("x://h\n/" + "p" * 500_000, "h\n", "/" + "p" * 500_000, None, ALLOW),
]


def create_pages_df(spark, urls):
    rows = [(index % 5 or None, url) for index, url in enumerate(urls)]
    return with_conflicting_columns(
        create_local_df(spark, rows, {"page_id": "bigint", "url": "string"})
    )


def test_classifies_urls_by_rules_and_blocklist(spark, capsys):
    pages_df = create_pages_df(spark, [case[0] for case in CASES] * 2).withColumns(
        {"host": lit(1), "listed": lit(2)}
    )
    classified_df = classify_urls(pages_df, RULES, create_pages_df(spark, LISTED_URLS))
    assert collect_row_counts(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES * 2)
    assert_extra_columns_preserved(classified_df, pages_df)
    assert_native_plan(classified_df, capsys)


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_bloom_filter_false_positives_are_not_blocked(spark, max_blocks):
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'http://x.test/' || id AS url"
    )
    blocklist_df = pages_df.filter("page_id < 5000")
    hit_count = (
        BlockedBloomFilter.build(blocklist_df, "url", max_blocks)
        .probe(pages_df, col("url"), "hit")
        .filter("hit")
        .count()
    )
    assert hit_count == 20_000 if max_blocks == 1 else 5000 <= hit_count < 5100
    classified_df = classify_urls(pages_df, [], blocklist_df, max_blocks=max_blocks)
    assert collect_row_counts(classified_df, col("page_id") < 5000, "verdict") == {
        (True, BLOCK): 5000,
        (False, ALLOW): 15_000,
    }


def test_handles_empty_input_and_empty_blocklist(spark):
    empty_df = create_pages_df(spark, [])
    assert classify_urls(empty_df, RULES, create_pages_df(spark, LISTED_URLS)).isEmpty()
    assert collect_row_counts(
        classify_urls(create_pages_df(spark, LISTED_URLS), [], empty_df), "verdict"
    ) == {(ALLOW,): len(LISTED_URLS)}
