"""URL filters that follow redirects and canonical links.

Rules allow or block a path prefix on a host and its subdomains. A blocked site may also be
reachable through unlisted mirrors and short links, so addresses linked by redirects or canonical
links are grouped into connected components, and a block propagates to its entire component. An
explicit allow always takes precedence over a propagated block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    when,
)

from boxtally.llm.urls import extract_url_aliases, url_address, url_host, url_path
from boxtally.operators.graphs import connected_components
from boxtally.operators.joins import splittable_join
from boxtally.sources.literals import create_local_df
from boxtally.workspace import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[tuple[str, str, str]],
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`, `html`) using `rules` (`verdict`, `host`, `path`).

    The result has `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias`. The longest
    matching rule applies, with ties going to allow. A page with no matching rule is allowed unless
    it has a blocked alias, which is reported in `blocked_alias`. `redirects` optionally adds a
    crawler's HTTP redirects as `url` and `target`. An alias does not have to appear in `pages`.

    A null or malformed URL has an empty host and path and no aliases. Rules with a null field are
    ignored. Duplicate pages are preserved.
    """
    if not isinstance(rules, DataFrame):
        rules = create_local_df(
            pages.sparkSession, rules, "verdict string, host string, path string"
        )
    page_urls = materialize(pages.select("page_id", *_url_columns("url")), "urls")
    links = extract_url_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = materialize(links, "aliases")

    link_urls = links.select(explode(array("url", "target")).alias("url")).select(
        *_url_columns("url")
    )
    rule_matches = materialize(
        _match_best_rules(page_urls.drop("page_id").union(link_urls), rules), "ruled"
    )
    blocked = rule_matches.filter(col("verdict") == BLOCK).select("address").dropna()
    edges = links.select(
        url_address("url").alias("a"), url_address("target").alias("b")
    )
    propagated_blocks = materialize(
        _propagate_blocked(blocked, connected_components(edges.filter("a != b"))),
        "blocks",
    )

    pages_with_rules = splittable_join(
        page_urls, rule_matches, ["host", "path", "address"], "left"
    )
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    return splittable_join(
        pages_with_rules, propagated_blocks, ["address"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        blocked_alias.alias("blocked_alias"),
    )


def _url_columns(url_col: str) -> list[Column]:
    extractors = {"host": url_host, "path": url_path, "address": url_address}
    return [extract(url_col).alias(name) for name, extract in extractors.items()]


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matching URL with its highest-priority `rule` and `verdict`.

    Each URL is expanded to its domain suffixes, then to a path prefix for each length used by that
    domain's rules. Both steps are equi-joins, so this scales to millions of rules per host.
    """
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("A rule must allow or block, not: "), "verdict"))
    )
    rules = rules.select("verdict", "host", "path").dropna()
    rules = rules.select(verdict, lower("host"), "path").toDF(
        "verdict", "domain", "prefix"
    )
    rules, max_depth = materialize_with_metric(
        rules.distinct(),
        "url-rules",
        coalesce(F.max(size(split("domain", r"\."))), lit(1)),
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    domains = (
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    candidates = urls.withColumn("domain", explode(array_distinct(array(*domains))))
    rule = concat("domain", "prefix")
    return (
        candidates.join(materialize(prefix_lengths, "rule-lengths"), "domain")
        .withColumn("prefix", left("path", "length"))
        .join(rules, ["domain", "prefix"])
        .groupBy(*urls.columns)
        .agg(F.min(struct(-length(rule), "verdict", rule.alias("rule"))).alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
    )


def _propagate_blocked(blocked: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `address` blocked directly or through its component, with its `blocked_alias`."""
    members = components.withColumnRenamed("vertex", "address")
    blocked_components = (
        members.join(blocked, "address", "semi")
        .groupBy("component")
        .agg(F.min("address"))
    )
    propagated = splittable_join(
        members, blocked_components.toDF("component", "alias"), ["component"]
    )
    all_blocked = propagated.select("address", "alias").union(
        blocked.select("address", "address")
    )
    return all_blocked.groupBy("address").agg(F.min("alias").alias("blocked_alias"))
