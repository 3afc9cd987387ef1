"""Tests for URL rules and blocklists, with hand-computed results. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string

from cartlake.llm import bloom
from cartlake.llm.url_filter import UrlRule, canonical_url, classify_urls
from tests.support import assert_rows, get_final_plan

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "a.test", "/x"),
    UrlRule("block", "test", "/xyz"),
]
LONG_PATH = "/p" * 50_000


def make_urls_df(table, urls):
    return table([(url,) for url in urls], "url STRING")


def generate_urls_df(spark, count):
    return spark.range(count).select(
        format_string("http://site.example/%d", "id").alias("url")
    )


def test_rules_take_precedence_over_blocklist(table):
    expected = [
        (
            "https://A.Example.NET/en/1?q#f",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            "http://example.net/en/listed",
            "example.net",
            "/en/listed",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://x.net:80/", "x.net:80", "/", None, "allow"),
        ("x://Ä\n.net/a://b", "Ä\n.net", "/a://b", "net/", "block"),
        ("http://a.test/xyz", "a.test", "/xyz", "test/xyz", "block"),
        *[("https://WWW.bad.example/p/#top", "www.bad.example", "/p/", None, "block")]
        * 2,
        ("https://bad.example/P", "bad.example", "/P", None, "allow"),
        (f"http://bad.example{LONG_PATH}", "bad.example", LONG_PATH, None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        None,
        "",
        "http://example.net/en/listed",
        *["http://bad.example/p"] * 2,
    ]
    classified_df = classify_urls(
        make_urls_df(table, [row[0] for row in expected]),
        make_urls_df(table, blocklist),
        RULES,
    )
    assert_rows(classified_df.drop("listed"), expected)


def test_url_canonicalization(table):
    expected = [
        (
            "HTTPS://me@WWW.Site.Example.:443/a/?z=1&utm_source=x&&b=2#c",
            "site.example/a?b=2&z=1",
        ),
        ("http://site.example/?gclid=1", "site.example"),
        ("http://site.example:8080/A?utm=1", "site.example:8080/A?utm=1"),
        ("file:///tmp", None),
    ]
    urls_df = make_urls_df(table, [url for url, _ in expected])
    assert_rows(urls_df.withColumn("canonical", canonical_url(col("url"))), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.BlockedBloomFilter.of(generate_urls_df(spark, 20_000), "url")
    assert (
        bloom_filter.probe(generate_urls_df(spark, 20_000), "url", "hit")
        .filter("NOT hit")
        .count()
        == 0
    )
    assert (
        bloom_filter.probe(generate_urls_df(spark, 120_000), "url", "hit")
        .filter("hit")
        .count()
        < 20_300
    )


@pytest.mark.parametrize("max_broadcast_blocks", [0, 100])
def test_false_positives_are_removed_without_python_udfs(
    spark, configure, monkeypatch, max_broadcast_blocks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(bloom, "KEYS_PER_BLOCK", 200)
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", max_broadcast_blocks)
    blocklist_df = generate_urls_df(spark, 1_000)
    classified_df = classify_urls(generate_urls_df(spark, 5_000), blocklist_df)
    assert_rows(
        classified_df.filter("verdict = 'block'").select("url"), blocklist_df.collect()
    )
    plan = get_final_plan(classified_df)
    assert "Python" not in plan and "Arrow" not in plan and "ShuffledHashJoin" in plan
    assert ("BroadcastHashJoin" in plan) == bool(max_broadcast_blocks)


def test_handles_column_name_collisions_and_empty_inputs(table):
    pages_df = table(
        [("http://a.net/", 1, 2, 3)], "url STRING, host INT, canonical INT, row INT"
    )
    empty_df = make_urls_df(table, [])
    expected = [("http://a.net/", "a.net", 2, 3, "/", "net/", False, "block")]
    assert_rows(classify_urls(pages_df, empty_df, RULES), expected)
    assert classify_urls(empty_df, empty_df, RULES).collect() == []
