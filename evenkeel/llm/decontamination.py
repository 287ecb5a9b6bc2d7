"""Detect benchmark items in documents, including variants with other numbers, names and units."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_and,
    broadcast,
    coalesce,
    collect_set,
    count,
    explode,
    flatten,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from evenkeel.checks import require_at_least, require_columns
from evenkeel.execution import MAX_BROADCAST_ROWS
from evenkeel.llm.columns import text_or_empty, unused_column_name
from evenkeel.llm.frames import (
    build_bitset,
    document_key,
    join_by_document_key,
    materialize,
)
from evenkeel.llm.kernels.blocks import ROW_BLOCK, make_block_mapper
from evenkeel.llm.kernels.templates import item_windows, suspect_windows
from evenkeel.operators.hot_groups import salt

MAX_SIEVE_BITS = 1 << 28

_SIEVE_BITS_PER_WINDOW = 512
_JOIN_SALTS = 16
_WINDOWS = "code bigint, start bigint, n_tokens bigint, slots array<bigint>"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a passage to a benchmark item.

    Windows of `window` tokens must match at the same alignment and cover `min_coverage` of the item
    or `min_matched` tokens. Items under `min_tokens` tokens are too generic to identify. At least
    a `min_consistency` fraction of the distinct slot substitutions must be one-to-one, unless the
    verbatim windows alone provide enough coverage.
    """

    window: int = 8
    min_tokens: int = 5
    min_matched: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8

    def __post_init__(self):
        require_at_least(1, min_tokens=self.min_tokens)
        require_at_least(self.min_tokens, window=self.window)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return one row per matching `doc_id` and `item_id`, describing the best passage.

    Texts are normalized to templates, and their windows are hash-joined to the benchmark's. A
    bitset prefilter of at most `MAX_SIEVE_BITS` bits drops nearly all unmatched windows before the
    join, with no false negatives. Matches are grouped by alignment, and their slots must be
    consistent: values are equal in the passage exactly when they are equal in the item.

    The columns are `matched_tokens`, their `coverage` of the item, the `consistency`, and whether
    the passage is `reparameterised`. Ties in length go to the more consistent passage, then to a
    verbatim one. Null and empty texts match nothing, and long texts are not truncated. Null ids are
    preserved and duplicate rows are reported once. Other columns are ignored. The result is empty
    if either input is empty.
    """
    leaks = _find_leaks_by_key(documents, benchmark, criteria)
    return leaks.select("key.doc_id", *leaks.drop("key").columns)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Add a `contaminated` flag, the `n_items` found by `find_leaks`, and their maximum `coverage`.

    All rows and other columns are preserved. Existing columns with these names are overwritten.
    """
    by_document = _find_leaks_by_key(documents, benchmark, criteria).groupBy("key")
    leak_stats = by_document.agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    temp_col = unused_column_name(documents)
    flags = {
        "contaminated": F.col(temp_col).isNotNull(),
        "n_items": coalesce(F.col(temp_col)["n_items"], lit(0)),
        "coverage": coalesce(F.col(temp_col)["coverage"], lit(0.0)),
    }
    joined = join_by_document_key(
        documents, materialize(leak_stats, "leaks"), temp_col, "left"
    )
    return joined.withColumns(flags).drop(temp_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, leaving the columns unchanged."""
    leak_keys = materialize(
        _find_leaks_by_key(documents, benchmark, criteria).select("key").distinct(),
        "leaks",
    )
    return join_by_document_key(
        documents, leak_keys, unused_column_name(documents), "left_anti"
    )


def _find_leaks_by_key(
    documents: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    def n_distinct(arrays: Column) -> Column:
        return size(array_distinct(flatten(collect_set(arrays))))

    def has_coverage(count_col: str) -> Column:
        coverage = F.col(count_col) / F.col("item_n_tokens")
        return (F.col(count_col) >= criteria.min_matched) | (
            coverage >= criteria.min_coverage
        )

    is_verbatim = F.col("slots") == F.col("item_slots")
    covered_positions = sequence("item_start", F.col("item_start") + size("slots") - 1)
    item_slots = array_remove("item_slots", 0)
    doc_slots = array_remove("slots", 0)
    n_slot_pairs = n_distinct(
        zip_with(item_slots, doc_slots, lambda a, b: xxhash64(a, b))
    )
    consistency = try_divide(
        least(n_distinct(item_slots), n_distinct(doc_slots)), n_slot_pairs
    )
    passages = (
        _match_windows(documents, benchmark, criteria)
        .groupBy(
            "key", "item_key", "item_n_tokens", F.col("start") - F.col("item_start")
        )
        .agg(
            n_distinct(covered_positions).alias("matched_tokens"),
            n_distinct(when(is_verbatim, covered_positions)).alias("copied_tokens"),
            coalesce(consistency, lit(1.0)).alias("consistency"),
            bool_and(is_verbatim).alias("verbatim"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_n_tokens"))
    )
    is_consistent = F.col("consistency") >= criteria.min_consistency
    best_match = F.max(struct("coverage", "matched_tokens", "consistency", "verbatim"))
    return (
        passages.filter(
            has_coverage("matched_tokens") & is_consistent
            | has_coverage("copied_tokens")
        )
        .groupBy("key", "item_key.item_id")
        .agg(best_match.alias("best"))
        .select("key", "item_id", "best.*")
        .withColumn("reparameterised", ~F.col("verbatim"))
        .drop("verbatim")
    )


def _match_windows(
    documents: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Join each document window to every benchmark window with the same template."""
    require_columns(documents, "doc_id", "text")
    require_columns(benchmark, "item_id", "text")
    # Names cannot be detected in single-case text, so also search for each item in lowercase.
    case_variants = explode(array(text_or_empty(), lower(text_or_empty())))
    items = benchmark.select("item_id", case_variants.alias("text")).distinct()
    item_key = struct("item_id", xxhash64("text").alias("digest"))
    options = {"window": criteria.window, "min_tokens": criteria.min_tokens}
    targets = materialize(
        _extract_windows(items, item_key, item_windows, **options), "benchmark"
    )

    n_targets, widths = targets.agg(count("*"), collect_set(size("slots"))).first()
    n_bits = min(MAX_SIEVE_BITS, _SIEVE_BITS_PER_WINDOW << n_targets.bit_length())
    prefilter = build_bitset(targets, F.col("code").bitwiseAND(n_bits - 1), n_bits)
    widths = widths or [criteria.window]
    candidates = _extract_windows(
        documents, document_key(), suspect_windows, widths=widths, sieve=prefilter
    )

    targets = targets.toDF(
        *[col if col == "code" else f"item_{col}" for col in targets.columns]
    )
    if n_targets <= MAX_BROADCAST_ROWS:
        return candidates.join(broadcast(targets), "code")
    replicated = targets.withColumn(
        "salt", explode(sequence(lit(0), lit(_JOIN_SALTS - 1)))
    )
    salted = candidates.withColumn("salt", salt(["key"], _JOIN_SALTS))
    return salted.join(replicated.hint("shuffle_hash"), ["code", "salt"])


def _extract_windows(
    texts: DataFrame, key: Column, kernel: Callable, **options
) -> DataFrame:
    keyed = texts.select(key.alias("key"), text_or_empty().alias("text"))
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, {_WINDOWS}"
    return keyed.mapInArrow(make_block_mapper(kernel, ROW_BLOCK, **options), schema)
