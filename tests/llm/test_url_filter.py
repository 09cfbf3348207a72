"""URL filter tests. All URLs and pages in this module are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from offerloom.llm.queries import URL_RULES
from offerloom.llm.url_filter import filter_urls, resolve_url
from offerloom.session import settings
from tests.llm.corpora import assert_colliding_columns_preserved, add_colliding_columns
from tests.support import CLUSTER_LIKE_CONF, sort_rows, rows_of, table

RULES_SCHEMA = "host string, path string, verdict string"


@pytest.fixture
def rules(spark):
    return table(spark, RULES_SCHEMA, URL_RULES)


def make_canonical_link_html(target):
    return f'<head><link href="{target}" REL=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark, rules):
    expected = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://alone.net?x=/", "alone.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://É.org/fr/?u=http://b.net/", "É.org", "/fr/", "org/fr/", "allow"),
        (
            "http://" + "a." * 20_000 + "net/",
            "a." * 20_000 + "net",
            "/",
            "net/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = add_colliding_columns(
        table(spark, "url string", expected), "host", "verdict"
    )
    result = filter_urls(pages, rules)
    assert rows_of(result, "url", "host", "path", "rule", "verdict") == sort_rows(
        expected
    )
    assert_colliding_columns_preserved(result)


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    edge_cases = [
        ("A.b", "/", "block"),
        ("a.b", "/", "allow"),
        ("c", None, "block"),
        (None, "/", "block"),
    ]
    rules = table(spark, RULES_SCHEMA, [*edge_cases, *edge_cases, ("d", "/", None)])
    pages = table(spark, "url string", [("x://a.b/",), ("x://c",), ("x://d/",)])
    actual = rows_of(filter_urls(pages, rules), "url", "rule", "verdict")
    assert [row[1:] for row in actual] == [
        ("a.b/", "allow"),
        ("c", "block"),
        (None, "allow"),
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, rules):
    meta_refresh = (
        """<META content="0; URL='/moved?a=1&amp;b=2'" http-equiv="Refresh">"""
    )
    ignored_links = f"<!-- {make_canonical_link_html('http://spam.net/')} --><script>{make_canonical_link_html('//spam.net/')}</script>"
    pages = [
        (
            "http://direct.com/",
            make_canonical_link_html("https://SPAM.net/#top"),
            "block",
        ),
        ("http://hop.com/old", meta_refresh, "block"),
        ("http://target.com/", None, "block"),
        ("http://source.net/", make_canonical_link_html("//target.com"), "block"),
        ("http://ok.org/fr/", make_canonical_link_html("http://spam.net/"), "allow"),
        ("http://behind.com/", make_canonical_link_html("http://ok.org/fr/"), "block"),
        ("http://clean.com/a", make_canonical_link_html("b"), "allow"),
        ("http://hidden.com/", ignored_links + "x" * 500_000, "allow"),
        (None, make_canonical_link_html("http://spam.net/"), "allow"),
        *(
            (f"http://fan.com/{i}", make_canonical_link_html("/0"), "block")
            for i in range(40)
        ),
    ]
    hops = [
        "http://hop.com/moved?a=1&b=2",
        *(f"http://r{n}.com/" for n in range(30)),
        "x://z.net/",
    ]
    redirects = [
        *zip(hops, hops[1:]),
        (hops[9], hops[2]),
        ("http://fan.com/0", hops[5]),
    ]
    redirects.append((None, ""))
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = filter_urls(
            table(spark, "url string, html string, expected string", pages),
            rules,
            table(spark, "url string, target string", redirects),
        ).collect()
    assert len(actual) == len(pages)
    assert [row.url for row in actual if row.verdict != row.expected] == []
    for row in actual:
        assert row.inherited_rule == (
            "net/" if row.verdict == "block" and not row.rule else None
        )


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://a.com", "https://a.com/x/y/z?q=1"]
    links = [
        "http://b.com/c",
        "//b.com/c",
        "/c",
        "c",
        "./c/d",
        "../c",
        "../../../c?e",
        "?e=2",
    ]
    pairs = table(
        spark, "base string, link string", [(a, b) for a in bases for b in links]
    )
    actual = pairs.withColumn("target", resolve_url(col("base"), col("link"))).collect()
    assert [row.target for row in actual] == [
        urljoin(row.base, row.link) for row in actual
    ]
