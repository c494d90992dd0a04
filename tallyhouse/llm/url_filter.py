"""Classify URLs against allow/block lists with a blocked Bloom prefilter and an exact hash join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    lower,
    split,
)

from tallyhouse.llm.addresses import canonical_url, extract_host, extract_path
from tallyhouse.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from tallyhouse.llm.tables import deduplicate_by_key
from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.folders import materialize


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each of ``pages`` (page_id, url) as allowed or blocked.

    A rule in ``rules`` (verdict, host, path) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins; ties go to the longer host, then to
    ``block``. If no rule matches, a page is blocked when its canonical URL equals that of a ``url``
    in ``blocklist``, and allowed otherwise.

    Both lists may be of any size. Each URL is expanded into a few lookup keys, a Bloom filter over
    the list entries drops nearly all non-matching keys before the shuffle, and an exact join
    removes the remaining false positives. Hot keys are salted to avoid skew.

    Returns page_id, host, path, rule (as host and path, or null), verdict, canonical_url and
    listed. A null URL, or one without ``://``, has an empty host and path and is allowed.
    List rows without a host or verdict are ignored, and a null rule path is treated as empty.
    """
    url = col("url")
    parsed_urls = materialize(
        deduplicate_by_key(pages.select("page_id", "url"), "page_id").select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            canonical_url(url).alias("canonical_url"),
        )
    )
    entries = materialize(_build_filter_entries(rules, blocklist))
    bloom = BlockedBloomFilter(
        entries.select("entry"), entries.count(), max_filter_blocks
    )
    candidates, _ = bloom.split(_build_lookup_keys(parsed_urls, entries), "entry")

    hits = HotKeys(materialize(candidates), "entry", "page_id").lookup(
        entries.hint("shuffle_hash")
    )
    page_matches = hits.groupBy("page_id").agg(
        expr("max(ruling) AS ruling"), expr("any(ruling IS NULL) AS listed")
    )
    return parsed_urls.join(page_matches, "page_id", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        "coalesce(ruling.verdict, IF(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "coalesce(listed, false) AS listed",
    )


def _build_filter_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build the distinct entries. Rule keys start with ``#``, which no canonical URL contains."""
    rules = rules.select(
        lower("verdict").alias("verdict"),
        extract_host(concat(lit("://"), "host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    entries = rules.where("host != '' AND verdict IN ('allow', 'block')").selectExpr(
        "concat('#', host, path) AS entry",
        "named_struct('length', length(host || path), 'host_length', length(host),"
        " 'verdict', verdict, 'rule', host || path) AS ruling",
    )
    if blocklist is not None:
        absolute_url = expr("IF(contains(url, '://'), url, '://' || url)")
        blocklist_entries = blocklist.select(
            canonical_url(absolute_url).alias("entry")
        ).dropna()
        entries = entries.unionByName(blocklist_entries, allowMissingColumns=True)
    return entries.distinct()


def _build_lookup_keys(parsed_urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Build join keys: the canonical URL, plus each host suffix with rule-length path prefixes."""
    path_lengths = entries.select(
        collect_set(expr("ruling.length - ruling.host_length"))
    )
    rule_keys = """flatten(transform(labels, (label, place) -> transform(
        filter(cuts, cut -> cut <= length(path)),
        cut -> concat('#', substring_index(host, '.', -place - 1), left(path, cut)))))"""
    max_host_depth = entries.where("ruling IS NOT NULL").selectExpr(
        r"coalesce(max(size(split(left(ruling.rule, ruling.host_length), '\\.'))), 0)"
    )
    host_labels = F.slice(split("host", r"\."), 1, max_host_depth.scalar())
    return (
        parsed_urls.where("host != ''")
        .withColumns({"cuts": path_lengths.scalar(), "labels": host_labels})
        .selectExpr(
            "page_id", f"explode(array_append({rule_keys}, canonical_url)) AS entry"
        )
    )
