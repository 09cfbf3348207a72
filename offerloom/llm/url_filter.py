"""URL filtering by host and path rules, with block verdicts propagated to a page's aliases.

URLs connected by redirects or canonical links, in either direction and over any number of hops, are
*aliases* of the same page. This module uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    equal_null,
    explode,
    explode_outer,
    greatest,
    left,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from offerloom.functions.text import lower_ascii
from offerloom.operators.components import connected_components
from offerloom.operators.skew import lookup_join
from offerloom.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Also matches comments and scripts so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each ``url`` by applying ``rules (host, path, verdict)`` to it and its aliases.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The
    longest matching rule applies, and allow takes precedence in a tie. A URL with no matching rule
    is blocked if a rule blocks any of its aliases, crawled or not, and is allowed otherwise. An
    allow rule therefore protects the URLs it matches, but a blocked site cannot bypass the filter
    by declaring one of them as its canonical URL.

    Aliases come from the ``html`` column, if present, and from ``redirects (url, target)``. URLs
    that differ only in scheme, fragment or host case are also aliases.

    Adds or replaces ``host``, ``path``, ``rule`` (null if none matches), ``verdict`` and
    ``inherited_rule``, which is set when an alias caused the block. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Duplicate rows are kept and get the same
    verdict.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(
        links.select("url", resolve_url(col("url"), col("target")).alias("target"))
    )
    edges = links.select(
        _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
    )
    aliases = connected_components(edges).toDF("address", "component")

    urls = links.select(explode(array("url", "target")).alias("url")).distinct()
    urls = urls.withColumn("address", _normalize_url("url")).filter(
        col("address").isNotNull()
    )
    urls = materialize(lookup_join(urls, aliases, ["address"], "left"))
    url_rules = materialize(
        lookup_join(urls, match_rules(urls, rules), ["url"], "left").select(
            "url", coalesce("component", "address").alias("page"), "rule", "verdict"
        )
    )
    blocked = (
        url_rules.filter(col("verdict") == BLOCK)
        .groupBy("page")
        .agg(F.min("rule").alias("by"))
    )
    inherited_rule = when(col("rule").isNull(), col("by"))
    verdict = coalesce("verdict", when(inherited_rule.isNotNull(), BLOCK))
    verdicts = lookup_join(url_rules, blocked, ["page"], "left").select(
        "url", "rule", verdict.alias("verdict"), inherited_rule.alias("inherited_rule")
    )

    input_pages = pages.drop("host", "path", "rule", "verdict", "inherited_rule").alias(
        "own"
    )
    joined = input_pages.join(
        verdicts.alias("found"), equal_null("own.url", "found.url"), "left"
    )
    return joined.select(
        "own.*",
        extract_host("own.url").alias("host"),
        extract_path("own.url").alias("path"),
        "found.rule",
        coalesce("found.verdict", lit(ALLOW)).alias("verdict"),
        "found.inherited_rule",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` with the best matching rule for each URL that has one.

    Each URL is joined on its host suffixes, then on only those path prefixes whose length occurs in
    a rule for that host. Both are equi-joins, so this scales to any number of rules. Rules without
    a host or a valid verdict are ignored, and a null rule path matches every path.
    """
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules, metrics = materialize_with_metrics(
        valid_rules, labels=F.max(size(split("host", r"\.")))
    )
    path_lengths = rules.groupBy("host").agg(
        collect_set(length("path")).alias("lengths")
    )

    suffixes = [
        substring_index("host", ".", -n) for n in range(1, (metrics["labels"] or 1) + 1)
    ]
    host_suffixes = urls.select("url", extract_host("url").alias("host")).withColumn(
        "host", explode(array_distinct(array(*suffixes)))
    )
    path_prefixes = (
        lookup_join(host_suffixes, path_lengths, ["host"])
        .select("url", "host", explode("lengths").alias("length"))
        .select("url", "host", left(extract_path("url"), "length").alias("path"))
    )
    rule = concat("host", "path")
    precedence = struct(length(rule), col("verdict") == ALLOW, length("host"))
    best_match = max_by(struct(rule.alias("rule"), "verdict"), precedence)
    matches = lookup_join(path_prefixes, rules, ["host", "path"])
    return (
        matches.groupBy("url").agg(best_match.alias("winner")).select("url", "winner.*")
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for each canonical link or meta refresh in ``html``.

    ``target`` is null for a page that has neither.
    """
    html = col("html") if "html" in pages.columns else lit("")

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(target, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(html, lit(_HEAD_TAG_PATTERN), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    return pages.select(
        "url", explode_outer(transform(candidate_tags, extract_target)).alias("target")
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL; return null if the link is null or empty."""
    link = nullif(btrim(link, lit(" \t\n\f\r")), lit(""))
    origin = regexp_extract(base, r"^[^/?#]*://[^/?#]*", 0)
    base_dir = regexp_extract(extract_path(base), r"^/(.*/)?", 1)
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("#"), base)
        .when(link.startswith("//"), concat(regexp_extract(base, "^[^:]*:", 0), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .when(
            link.isNotNull(),
            concat(origin, lit("/"), _remove_dot_segments(concat(base_dir, link))),
        )
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def _normalize_url(url: str) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(
        nullif(extract_host(url), lit("")), path, regexp_extract(url, _URL_PATTERN, 3)
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return btrim(value, lit("\"'"))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a relative path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        appended = when(segment == ".", acc).otherwise(array_append(acc, segment))
        return when(segment == "..", parent).otherwise(appended)

    empty_segments = array().cast("array<string>")
    return array_join(aggregate(split(path, "/"), empty_segments, apply_segment), "/")
