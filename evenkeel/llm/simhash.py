"""Near-duplicate detection using SimHash with pigeonring candidate filtering."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
)

from evenkeel.checks import require_at_least, require_columns
from evenkeel.execution import broadcast_if_small
from evenkeel.llm.columns import apply_kernel, text_or_empty, unused_column_name
from evenkeel.llm.components import EDGE_SCHEMA, connected_components
from evenkeel.llm.frames import document_key, join_by_document_key, look_up, materialize
from evenkeel.llm.kernels.fingerprints import SegmentRing, bucket_links, simhashes
from evenkeel.operators.hot_groups import salt

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_CHUNK_SIZE = 512


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text` from XXH64 hashes of ASCII-lowercased word shingles.

    A text shorter than `shingle_words` words is a single shingle. Null texts and texts with no
    words have fingerprint zero.
    """
    require_at_least(1, shingle_words=shingle_words)
    return apply_kernel(
        partial(simhashes, shingle_words=shingle_words), text_or_empty(), "bigint"
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chunk_size: int = BUCKET_CHUNK_SIZE,
) -> DataFrame:
    """Find edges connecting distinct `fingerprint` values within Hamming distance `max_distance`.

    Fingerprints are bucketed by chains of ring segments. Within a bucket, the chain's thresholds
    prune candidates before the full distance is computed, and each task emits only a spanning
    forest. Buckets with more than `chunk_size` fingerprints are salted into chunks, and each pair
    of chunks is compared once.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}.")
    ring = SegmentRing(max_distance)
    probes = [
        struct(
            lit(start).alias("start"),
            lit(i).alias("probe"),
            _mask_fingerprint(mask).alias("bits"),
        )
        for i, (start, mask) in enumerate(ring.probes())
    ]
    bucket_key = ["start", "probe", "bits"]
    entries = fingerprints.select("fingerprint", inline(array(*probes)))
    chunk_counts = entries.groupBy(*bucket_key).agg(
        ceil(count("*") / chunk_size).alias("parts")
    )
    skewed_buckets = broadcast_if_small(
        materialize(chunk_counts.filter(col("parts") > 1), "crowded")
    )

    n_chunks = coalesce("parts", lit(1))
    chunk_id = salt(["fingerprint"], n_chunks)
    other_chunk_ids = array_remove(sequence(lit(0), n_chunks - 1), chunk_id)
    candidate_groups = (
        entries.join(skewed_buckets, bucket_key, "left")
        .withColumn("other", explode_outer(other_chunk_ids))
        .groupBy(*bucket_key, least(chunk_id, "other"), greatest(chunk_id, "other"))
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .filter(size("fingerprints") > 1)
        .select("start", "fingerprints")
    )
    return candidate_groups.mapInArrow(partial(bucket_links, ring=ring), EDGE_SCHEMA)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's lowest id).

    Rows are connected when their fingerprints differ in at most `max_distance` bits; sharing an id
    does not connect them. Fingerprints are deduplicated first, so exact duplicates add no search
    cost. Null and empty texts share a component, and long texts are not truncated. Duplicate rows
    are preserved, and `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input gives an empty result.
    """
    components = _with_component_representative(documents, shingle_words, max_distance)
    component_id = col("first.key.doc_id").alias("component_id")
    return components.select("key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, preserving all columns.

    The row with the lowest id is kept, with ties broken by the lowest text hash. Rows with the same
    id and text are deduplicated.
    """
    key_counts = (
        _with_component_representative(documents, shingle_words, max_distance)
        .groupBy("key", (col("key") == col("first.key")).alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("stays") | (col("count") > 1)), "surplus"
    )
    temp_key_col = unused_column_name(documents)
    unique_rows = join_by_document_key(
        documents, duplicate_keys.select("key"), temp_key_col, "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select("key")
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = join_by_document_key(documents, tied_keys, temp_key_col, "inner")
    return unique_rows.union(
        tied_rows.dropDuplicates([temp_key_col]).drop(temp_key_col)
    )


def _mask_fingerprint(mask: int) -> Column:
    signed_mask = mask - (1 << 64) if mask >> 63 else mask
    return col("fingerprint").bitwiseAND(lit(signed_mask).cast("bigint"))


def _with_component_representative(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    require_columns(documents, "doc_id", "text")
    fingerprints = documents.select(document_key(), fingerprint(shingle_words)).toDF(
        "key", "fingerprint"
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    null_ids_last = struct(col("key.doc_id").isNull().alias("no_id"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(null_ids_last).alias("first")),
        "nodes",
    )
    roots = connected_components(find_similarity_edges(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    node_roots = nodes.join(roots, "fingerprint", "left")
    node_roots = materialize(
        node_roots.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    representatives = node_roots.groupBy("root").agg(F.min("first").alias("first"))
    components = look_up(
        node_roots.drop("first"), representatives, ["root"], spread_by=["fingerprint"]
    )
    return look_up(fingerprints, components, ["fingerprint"], spread_by=["key"])
