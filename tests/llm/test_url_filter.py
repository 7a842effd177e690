"""Tests for URL rules and block propagation to aliases. All URLs are synthetic."""

from __future__ import annotations

import pytest

from boxtally.llm.queries import URL_RULES, url_verdicts
from boxtally.llm.url_filter import classify_urls
from boxtally.sources.literals import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.samples import run_sql_definition, pages


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark):
    cases = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.NET/es/\n://b": ("É.net", "/es/\n://b", "net/es/", "block"),
        "http://tied.org/": ("tied.org", "/", "tied.org/", "allow"),
        f"http://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        **dict.fromkeys(["example.net/es/", "", None], ("", "", None, "allow")),
    }
    rules = [
        *URL_RULES,
        ("block", "tied.org", "/"),
        ("allow", "Tied.org", "/"),
        (None, None, None),
    ]
    classified_df = classify_urls(
        pages(spark, [(None, url, None) for url in cases] * 2), rules
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, tiny_limits):
    def build_canonical_html(target: str) -> str:
        return f"<head><LINK href='{target}' REL=canonical></head>"

    blocked_url = "http://bad.net/es/1"
    cases = [
        ("http://mirror.org/a/1", build_canonical_html(blocked_url), "block"),
        ("https://Mirror.org/a/1/?utm_source=feed#top", "", "block"),
        ("http://mirror.org/b/2", build_canonical_html("../a/1"), "block"),
        (
            "http://s.org/",
            '<meta http-equiv="Refresh" content="0; URL=//mirror.org/b/2">',
            "block",
        ),
        (
            "http://late.org/",
            "<p>text</p>" * 50_000 + build_canonical_html(blocked_url),
            "block",
        ),
        ("http://hop.org/0", None, "block"),
        ("http://news.com/", build_canonical_html(blocked_url), "allow"),
        ("http://mirror.org/a/1?page=2", build_canonical_html("http://["), "allow"),
        ("http://quiet.org/", f"<!-- {build_canonical_html(blocked_url)} -->", "allow"),
        ("http://loop.org/1", build_canonical_html("/2"), "allow"),
        ("http://loop.org/2", build_canonical_html("/1"), "allow"),
        (None, build_canonical_html(blocked_url), "allow"),
    ]
    hops = [*(f"http://hop.org/{i}" for i in range(150)), "http://s.org"]
    redirects_df = create_local_df(
        spark, zip(hops, hops[1:]), "url string, target string"
    )
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    classified_df = classify_urls(pages(spark, rows), URL_RULES, redirects_df)
    assert_same_rows(
        classified_df.select("page_id", "verdict", "blocked_alias"),
        [
            (page_id, verdict, "bad.net/es/1" if verdict == "block" else None)
            for page_id, (*_, verdict) in enumerate(cases)
        ],
    )


def test_sample_url_rules_match_sql_definition(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    classified_df = url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_same_rows(
        classified_df, run_sql_definition("longest_url_rules", pages=sample_df)
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(pages(spark, []), []).isEmpty()


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(pages(spark, []), [("deny", "org", "/")])
