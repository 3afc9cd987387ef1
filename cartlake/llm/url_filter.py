"""Allow or block web pages by URL, using only built-in Spark functions.

A small set of manual host and path rules takes precedence. Other pages are blocked if their
canonical URL is on a blocklist of any size. A Bloom filter of the blocklist rules out nearly all
pages map-side, so only its possible matches go through an exact join with the blocklist.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from cartlake.functions.evaluation import prevent_filter_pushdown
from cartlake.llm.bloom import BlockedBloomFilter
from cartlake.llm.frames import materialize, quoted, unpack_row
from cartlake.operators.joins import join_dimension

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAMETER = r"^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, under the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as `example.org/news/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first `://` up to `/`, `?` or `#`; else empty."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host up to `?` or `#`; empty if there is no `://`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    The scheme, user, default port, leading `www.`, trailing slash, fragment and tracking
    parameters are dropped, and the remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = array_join(sort_array(query_params), "&")
    normalized_url = concat(host, rtrim(url_path(url), lit("/")), lit("?"), query)
    return when(_extract_url_part(url, 1) != "", rtrim(normalized_url, lit("?")))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `listed` and `verdict` to every row, including duplicates.

    `rule` is the name of the longest matching rule; block rules win ties. If no rule matches,
    `verdict` is `block` when the page is `listed`, meaning its canonical URL matches that of a
    `url` in `blocklist`, and `allow` otherwise. A URL that is null or lacks `://` has an empty host
    and path and is never listed. Existing columns with the same names are replaced.
    """
    blocked_urls = blocklist.select(
        prevent_filter_pushdown(canonical_url(col("url"))).alias("canonical")
    )
    blocked_urls = materialize(blocked_urls.dropna().distinct())
    url = col(quoted(url_col))
    keyed_pages = pages.select(
        struct("*").alias("row"),
        prevent_filter_pushdown(canonical_url(url)).alias("canonical"),
    )
    probed = BlockedBloomFilter.of(blocked_urls, "canonical").probe(
        keyed_pages, "canonical", "is_possible"
    )
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified = join_dimension(
        probed.filter("is_possible"), blocklist_lookup, "canonical", "left"
    )
    checked_pages = probed.filter("NOT is_possible").unionByName(
        verified, allowMissingColumns=True
    )

    url = col("row")[url_col]
    is_listed = isnotnull("listed")
    parsed = checked_pages.withColumns({"host": url_host(url), "path": url_path(url)})
    with_rule = parsed.withColumn(
        "rule", _longest_matching_rule(rules, col("host"), col("path"))
    )
    blocklist_verdict = when(is_listed, "block").otherwise("allow")
    return unpack_row(
        with_rule,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        listed=is_listed,
        verdict=coalesce("rule.verdict", blocklist_verdict),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    rule_matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("STRUCT<name STRING, verdict STRING>")
    )
