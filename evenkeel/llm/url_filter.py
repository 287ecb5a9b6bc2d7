"""URL filtering with allow and block rules, looked up in Bloom filter cascades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from evenkeel.checks import require_columns
from evenkeel.llm import urls
from evenkeel.llm.bloom_cascade import BITS_PER_KEY, build_cascade
from evenkeel.llm.columns import (
    ascii_lower,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
)

VERDICTS = ("allow", "block")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bits_per_key: int = BITS_PER_KEY,
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the matching `rule`, and the `verdict`.

    A rule has a `host`, a `path` prefix and a `verdict` of allow or block, and applies to its host
    and all subdomains. The longest matching rule takes precedence, with ties broken by the longer
    host. A rule listed as both allow and block is treated as block. Rules without a host or a valid
    verdict are ignored, a null path matches every path, and a missing leading slash is added.

    Each URL is expanded into a few candidate rule keys. One cascade, built over the keys of all
    pages, tests whether a key is a rule. A second, built over the rules, tests whether it blocks.
    This avoids joining or shuffling the pages, regardless of host skew. Pages are scanned twice and
    must not change between scans.

    If no rule matches, `rule` is null and the verdict is `default`. This includes URLs that are
    null or lack `://`, whose host and path are empty. All rows (including duplicates) and other
    columns are preserved, and empty input is supported. The four output columns overwrite existing
    columns with the same names.
    """
    require_columns(pages, "url")
    require_columns(rules, "host", "path", "verdict")
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}.")
    rules = _with_rule_keys(rules)
    pages = pages.withColumns({"host": urls.host(), "path": urls.path()})
    keys = _candidate_join_keys(rules)
    rule_cascade = build_cascade(
        rules, pages.select(explode(keys).alias("key")), bits_per_key
    )
    block_cascade = build_cascade(
        rules.filter(col("verdict") == "block"), rules, bits_per_key
    )

    def build_sort_key(key: Column) -> Column:
        host_length = F.length(substring_index(key, "/", 1))
        return struct(F.length(key), host_length, key.alias("key"))

    def resolve_verdict(rule: Column) -> Column:
        verdict = when(rule.isNull(), default).when(
            block_cascade.contains(rule), "block"
        )
        return struct(rule.alias("rule"), verdict.otherwise("allow").alias("verdict"))

    longest_match = array_max(
        transform(F.filter(keys, rule_cascade.contains), build_sort_key)
    )["key"]
    return with_struct_fields(
        pages, evaluate_once(longest_match, resolve_verdict), "rule", "verdict"
    )


def _with_rule_keys(rules: DataFrame) -> DataFrame:
    host = ascii_lower(text_or_empty("host"))
    path = regexp_replace(text_or_empty("path"), "^(?=[^/])", "/")
    valid_rules = rules.filter((host != "") & col("verdict").isin(*VERDICTS))
    normalised_rules = valid_rules.select(
        host.alias("host"), path.alias("path"), "verdict"
    )
    return normalised_rules.withColumn("key", concat("host", "path"))


def _candidate_join_keys(rules: DataFrame) -> Column:
    """Combine a page's host suffixes and path prefixes at the rules' label counts and lengths."""
    n_labels = size(split("host", r"\."))
    rule_sizes = rules.agg(collect_set(n_labels), collect_set(F.length("path"))).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    host_suffixes = transform(
        F.filter(label_counts, lambda count: count <= n_labels),
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    path_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))

    def append_path_prefixes(host: Column) -> Column:
        return transform(
            path_lengths, lambda length: concat(host, left("path", length))
        )

    return flatten(transform(host_suffixes, append_path_prefixes))
