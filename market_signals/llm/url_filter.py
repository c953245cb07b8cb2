"""Allow or block pages by URL, using rules and a blocklist of any size.

Rules and blocklisted URLs are stored as keys in a single blocked Bloom filter. Each page probes it
with its canonical URL and with every host suffix and path prefix combination that could match a
rule. Only candidate matches go on to an exact hash join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.llm.bloom import MAX_BLOCKS, BloomFilter
from market_signals.llm.joins import skew_safe_join
from market_signals.llm.texts import lower_ascii, coalesce_to_empty
from market_signals.session import materialize

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, then the blocklist, defaulting to allow.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path, and ``block`` wins ties between rules of
    equal length. ``blocklist`` has a ``url`` column, which is compared in canonical form.

    The result has ``page_id``, ``host``, ``path``, the matched ``rule``, the ``verdict``, the
    ``url`` and a ``listed`` flag for blocklisted URLs. A URL that is null or lacks ``://`` gets an
    empty host and path and is allowed. Duplicate pages each get a row, while rules and blocklist
    entries are deduplicated. Those without a host, rules with an invalid verdict, and other columns
    are ignored. Any input may be empty, and URLs are compared in full regardless of length.
    """
    entries = materialize(
        _build_rule_entries(rules).unionByName(_build_blocklist_entries(blocklist)),
        "url-entries",
    )
    bloom = BloomFilter.of(entries, F.col("key"), max_blocks)
    # Distinct host label counts and path lengths; the longest rule's length bounds both sets.
    rule_shapes = entries.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    url = coalesce_to_empty("url")
    parsed = pages.select(
        "page_id",
        "url",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    lookup_keys = F.explode(
        F.array_append(_candidate_rule_keys(*rule_shapes), _blocklist_key(url))
    ).alias("key")
    probed = bloom.probe(parsed.select("page_id", "url", lookup_keys), F.col("key"))
    matches = skew_safe_join(
        probed.filter("maybe"), entries.select("key", "ruling"), "key", "page_id"
    )
    page_matches = matches.groupBy(F.struct("page_id", "url").alias("page")).agg(
        F.max("ruling").alias("ruling"), F.bool_or(F.isnull("ruling")).alias("listed")
    )
    joined = parsed.withColumn("page", F.struct("page_id", "url")).join(
        page_matches, "page", "left"
    )
    return joined.selectExpr(
        "page_id",
        "host",
        "path",
        "ruling.rule AS rule",
        "coalesce(ruling.verdict, if(listed, 'block', 'allow')) AS verdict",
        "url",
        "coalesce(listed, false) AS listed",
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, so that variants of the same page compare equal.

    Strips the scheme, credentials, default port, leading ``www.``, repeated and trailing slashes,
    tracking parameters and fragment. Lowercases the host and sorts the query parameters.
    """
    host = F.regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(_extract_url_part(url, 2), r"/(?=/|$)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws("?", F.concat(host, path), query)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return lower_ascii(_extract_url_part(url, 1))


def _blocklist_key(url: Column) -> Column:
    return F.concat(F.lit("#"), canonicalize_url(url))


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("?"), path)


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build all rule keys that could match the row, for the given label counts and path lengths."""
    counts, lengths = (
        F.lit(sorted(sizes)).cast("ARRAY<INT>")
        for sizes in (label_counts, path_lengths)
    )
    dot = F.lit(".")
    host_suffixes = F.transform(
        counts, lambda n: F.call_function("substring_index", "host", dot, -n)
    )
    path_prefixes = F.array_distinct(F.transform(lengths, lambda n: F.left("path", n)))
    return F.flatten(
        F.transform(
            F.array_distinct(host_suffixes),
            lambda host: F.transform(path_prefixes, lambda p: _rule_key(host, p)),
        )
    )


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host = lower_ascii(coalesce_to_empty("host"))
    path = coalesce_to_empty("path")
    rule = F.concat(host, path)
    valid_rules = rules.filter((host != "") & F.col("verdict").isin("allow", "block"))
    return valid_rules.select(
        _rule_key(host, path).alias("key"),
        F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule")).alias(
            "ruling"
        ),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _build_blocklist_entries(blocklist: DataFrame) -> DataFrame:
    url = coalesce_to_empty("url")
    keys = (
        blocklist.filter(_extract_host(url) != "")
        .select(_blocklist_key(url).alias("key"))
        .distinct()
    )
    return keys.selectExpr(
        "key", "NULL AS ruling", "NULL AS labels", "NULL AS path_length"
    )
