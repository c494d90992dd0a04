"""Tests for URL filtering. All URLs are synthetic test data."""

import re

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.addresses import canonical_url
from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.jobs import CRAWL_RULES, url_verdicts
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.url_filter import classify_urls
from tallyhouse.sources.tables import literal_table
from tests.llm.corpus import ascii_lower, collect_by_id, table, with_conflicting_columns
from tests.support import assert_rows, values

RULES_SCHEMA = "verdict string, host string, path string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://ÉX.net/es/\n",
    "x://net/fr/?u=http://example.com/en/",
    "http://" + "a." * 3000 + "net/es/" + "b" * 50_000,
]


def reference_url_verdict(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = ascii_lower(host)
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in CRAWL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def make_pages(spark, urls):
    return table(
        spark, "pages", [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_verdicts_match_brute_force(spark, sample_folder, spread_out):
    urls = values(read_table(spark, sample_folder, "pages"), "url") + EDGE_CASE_URLS
    pages = make_pages(spark, urls).union(make_pages(spark, urls[:3]))
    pages = with_conflicting_columns(
        pages.union(table(spark, "pages", [(None, urls[0], "")]))
    )
    assert_rows(
        url_verdicts(spark, {"pages": pages}).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        [(page_id, *reference_url_verdict(url)) for page_id, url in enumerate(urls)],
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "http://shop.test/a/b?x=1&y=2",
        "HTTPS://user@WWW.Shop.test.:443/a//c/../b/?y=2&utm_source=feed&x=1#top",
        "ftp://shop.test/./a/b/index.html?x=1&ref=z&y=2",
    ]
    other_urls = [
        "http://shop.test/A/b?x=1&y=2",
        "http://shop.test:8080/a/b?x=1&y=2",
        "shop.test",
    ]
    canonical = make_pages(spark, equivalent_urls + other_urls).withColumn(
        "url", canonical_url(col("url"))
    )
    assert [
        row.url for _, row in sorted(collect_by_id(canonical, "page_id").items())
    ] == [
        *["shop.test/a/b?x=1&y=2"] * 3,
        "shop.test/A/b?x=1&y=2",
        "shop.test:8080/a/b?x=1&y=2",
        None,
    ]


@pytest.mark.parametrize("filter_blocks", [1, 1000])
def test_blocklist_matching_is_exact_even_with_saturated_bloom_filter(
    spark, filter_blocks
):
    pages = make_pages(
        spark, [f"https://www.site{n % 2}.test/{n}/#top" for n in range(900)]
    )
    blocklist = [(f"site{n % 2}.test/{n}",) for n in range(0, 900, 3)] * 2 + [(None,)]
    rules = literal_table(spark, [("allow", "site1.test", None)], RULES_SCHEMA)
    classified = classify_urls(
        pages, rules, table(spark, "blocked_urls", blocklist), filter_blocks
    )
    assert_rows(
        classified.select("page_id", "listed", "verdict"),
        [(n, n % 3 == 0, "allow" if n % 6 else "block") for n in range(900)],
    )


def test_rule_tiebreak_prefers_longer_host_then_block(spark):
    rules = [
        ("block", "test", "/ab"),
        ("allow", "A.test", "/"),
        ("allow", "b.test", "/"),
        ("block", "b.test", "/"),
        (None, "a.test", "/abc"),
        ("block", None, "/"),
    ]
    pages = make_pages(spark, ["http://a.test/abc", "http://b.test/"])
    classified = classify_urls(pages, literal_table(spark, rules, RULES_SCHEMA))
    assert_rows(
        classified.select("rule", "verdict"),
        [("a.test/", "allow"), ("b.test/", "block")],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, absent = BlockedBloomFilter(spark.range(5000), 5000).split(
        spark.range(55_000), "id"
    )
    assert absent.where("id < 5000").isEmpty()
    assert candidates.count() == 55_000 - absent.count() < 5000 + 200


def test_empty_tables(spark):
    assert url_verdicts(spark, {"pages": make_pages(spark, [])}).collect() == []
    classified = classify_urls(
        make_pages(spark, ["http://a.test/"]), literal_table(spark, [], RULES_SCHEMA)
    )
    assert_rows(classified.select("rule", "verdict"), [(None, "allow")])
