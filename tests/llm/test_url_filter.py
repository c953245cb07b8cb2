"""Tests for URL filtering. All URLs and credentials are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from market_signals.llm.bloom import BloomFilter
from market_signals.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.support import assert_native_plan, with_clashing_columns
from tests.support import collect_sorted_rows, table

RULES = [
    ("test", "/", "allow"),
    ("Site.test", "/en/", "block"),
    ("www.site.test", "/en/", "allow"),
    ("tie.test", "/", "allow"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "block"),
    ("whole.invalid", None, "block"),
    (None, "/", "block"),
    ("other.invalid", "/", None),
]


def run_url_filter(spark, urls, rules=(), blocked_urls=(), **options):
    pages_df = with_clashing_columns(
        table(spark, "page_id BIGINT, url STRING", enumerate(urls))
    )
    blocklist_df = table(spark, "url STRING", zip(blocked_urls))
    return filter_urls(
        pages_df, table(spark, RULE_SCHEMA, rules), blocklist_df, **options
    )


def test_applies_most_specific_matching_rule(spark, either_join):
    long_path = "/en/" + "x" * 100_000
    cases = {
        "http://A.SITE.test/en/p?q#f": (
            "a.site.test",
            "/en/p",
            "site.test/en/",
            "block",
        ),
        "http://m.www.site.test/en/": (
            "m.www.site.test",
            "/en/",
            "www.site.test/en/",
            "allow",
        ),
        "http://website.test/en/": ("website.test", "/en/", "test/", "allow"),
        "http://site.test/EN/": ("site.test", "/EN/", "test/", "allow"),
        "http://site.test?to=x://site.test/en/": ("site.test", "", None, "allow"),
        f"x://site.test{long_path}": ("site.test", long_path, "site.test/en/", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "http://É.whole.invalid": ("É.whole.invalid", "", "whole.invalid", "block"),
        "http://other.invalid/a\nb": ("other.invalid", "/a\nb", None, "allow"),
        "site.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, cases, RULES, [None, "", "no address"])
    assert [row[1:5] for row in collect_sorted_rows(result_df)] == list(cases.values())
    assert_native_plan(result_df)


def test_blocklist_matches_canonical_urls_and_rules_take_precedence(spark):
    blocked_urls = ["http://spam.invalid/a/b?x=1&y=2"] * 2 + ["http://good.test/a"]
    cases = {
        "HTTPS://me:pw@WWW.Spam.invalid.:443//a/b/?y=2&utm_source=z&x=1#top": (
            "block",
            True,
        ),
        "http://spam.invalid/a/B?x=1&y=2": ("allow", False),
        "http://spam.invalid:8080/a/b?x=1&y=2": ("allow", False),
        "http://spam.invalid/a/b": ("allow", False),
        "http://good.test/a": ("allow", True),
    }
    result_df = run_url_filter(spark, cases, RULES, blocked_urls).select(
        "page_id", "verdict", "listed"
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(cases.values())


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_bloom_filter_false_positives_do_not_affect_verdicts(spark, max_blocks):
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(1, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    blocked_urls, urls = (
        ["http://" + "".join(generate_host_and_path()) for _ in range(n)]
        for n in (600, 900)
    )

    def get_expected_verdict(url):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matches = [
            (len(rule_host + rule_path), action)
            for rule_host, rule_path, action in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return (
            max(matches)[1] if matches else "block" if url in blocked_urls else "allow"
        )

    actual = collect_sorted_rows(
        run_url_filter(spark, urls, rules, blocked_urls, max_blocks=max_blocks)
    )
    assert [row[4] for row in actual] == list(map(get_expected_verdict, urls))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(4_096), F.col("id"))
    hits_df = bloom.probe(spark.range(50_000), F.col("id")).filter("maybe")
    assert hits_df.filter("id < 4096").count() == 4_096
    assert 0 < hits_df.filter("id >= 4096").count() < 460


def test_handles_duplicate_pages_and_empty_inputs(spark):
    pages_df = table(spark, "page_id BIGINT, url STRING", [(None, "x://tie.test/")] * 2)
    result_df = filter_urls(
        pages_df, table(spark, RULE_SCHEMA, RULES), pages_df.limit(0)
    )
    assert (
        collect_sorted_rows(result_df.select("page_id", "verdict"))
        == [(None, "block")] * 2
    )
    assert collect_sorted_rows(
        run_url_filter(spark, ["x://tie.test/"]).select("verdict")
    ) == [("allow",)]
    assert collect_sorted_rows(run_url_filter(spark, [], RULES)) == []
