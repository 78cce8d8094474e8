"""Test URL rules and learned path templates. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan
from tiffin.llm.queries import URL_RULES, url_verdicts
from tiffin.llm.urls import UrlRule, classify_urls, looks_like_junk

PAGES_SCHEMA = "page_id bigint, url string, junk boolean"


def test_templates_merge_similar_paths_and_block_matching_unlabelled_pages(spark):
    junk_by_section = {
        "news": False,
        "blog": False,
        "shop": False,
        "help": False,
        "tag": True,
    }
    pages = [
        (f"http://a.example/{language}/{section}/{n}.html", is_junk if n < 5 else None)
        for language in ("en", "de", "fr")
        for section, is_junk in junk_by_section.items()
        for n in range(8)
    ]
    pages += [
        (f"http://b.example/user/{name}/feed", True) for name in "abcdefghijklmnop"
    ]
    pages += [("http://b.example/user/new/feed", None), ("http://c.example/once", True)]
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, col("junk"), [UrlRule("a.example", "/fr/tag/7", "allow")]
    )
    assert_same_rows(
        classified_df.groupBy("host", "template", "verdict").count(),
        [
            ("a.example", "/*/*/#.html", "allow", 96),
            ("a.example", "/*/tag/#.html", "block", 23),
            ("a.example", "/*/tag/#.html", "allow", 1),
            ("b.example", "/user/*/feed", "block", 17),
            ("c.example", "/*", "allow", 1),
        ],
    )
    host_junk_rate = (15 + 4 * 32 / (92 + 4)) / (75 + 4)
    purity = classified_df.where("template = '/*/tag/#.html'").first().purity
    assert purity == pytest.approx((15 + 4 * host_junk_rate) / (15 + 4))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(classified_df))


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    deep_path = "/x" * 3000
    expected_by_url = {
        "https://WWW.Example.NET/en/1?q=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x\n://É.org/fr/\n://a.net/#b": (
            "É.org",
            "/fr/\n://a.net/",
            "org/fr/",
            "allow",
        ),
        f"http://d.example{deep_path}": ("d.example", deep_path, None, "allow"),
        **dict.fromkeys([None, "", "example.net/de/"], ("", "", None, "allow")),
    }
    rows = [(None, url, None) for url in expected_by_url] * 2
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    classified_df = classify_urls(pages_df, col("junk"), URL_RULES)
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [*expected_by_url.values()] * 2,
    )


def test_junk_detection_uses_only_visible_text(spark):
    pages = [
        "<p>a b</p>c<script>casino</script>",
        "a b <i>Casino</i>",
        "<b x='y z'>a<!-- b c -->",
        None,
    ]
    pages_df = spark.createDataFrame([(html,) for html in pages], "html string")
    labels = [
        row[0]
        for row in pages_df.select(looks_like_junk("html", min_words=3)).collect()
    ]
    assert labels == [False, True, True, None]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(spark.createDataFrame([], PAGES_SCHEMA), col("junk")).isEmpty()


def test_url_verdicts_applies_same_rules_as_reference_sql(spark, medium_tables):
    classified_df = url_verdicts(spark, medium_tables).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(classified_df, "fitting_url_rules", medium_tables)
