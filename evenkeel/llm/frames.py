"""DataFrame utilities shared by several operators."""

import json
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from evenkeel.execution import broadcast_if_small, new_scratch_path
from evenkeel.operators.hot_groups import NUM_SALTS, salt
from evenkeel.sources.filesystem import Folder

MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 128


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is computed once and survives executor loss."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


def load_or_compute(
    spark: SparkSession, base_path: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the named result from `base_path`, computing and writing it first if it is missing.

    The `<name>.json` manifest is published once the write completes, and records the subdirectory
    and row count. Partial output from an interrupted attempt is never read.
    """
    folder = Folder(spark, base_path)
    manifest = f"{name}.json"
    if not folder.names(manifest):
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        n_rows = _write_and_reload(compute(), f"{base_path}/{attempt_dir}").count()
        folder.publish_text(
            manifest, json.dumps({"folder": attempt_dir, "n_rows": n_rows})
        )
    return spark.read.parquet(
        f"{base_path}/{json.loads(folder.read_text(manifest))['folder']}"
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(
    df: DataFrame, lookup: DataFrame, keys: list[str], spread_by: list[str]
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table with one row per join key.

    The `MAX_HOT_KEYS` most frequent keys are salted by `spread_by`, and their lookup rows are
    replicated for each salt. Any other key accounts for less than 1 / `MAX_HOT_KEYS` of the rows.
    """
    salts_per_key = least(ceil(col("count") / _ROWS_PER_SALT), lit(NUM_SALTS))
    key_counts = df.groupBy(*keys).count().filter(col("count") > _ROWS_PER_SALT)
    top_keys = key_counts.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    hot_keys = broadcast(top_keys.select(*keys, salts_per_key.alias("_salts")))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, keys, "left")
            .withColumn("_salt", salt_expr)
            .drop("_salts")
        )

    replicated = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    salted = add_salt(df, salt(spread_by, n_salts))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def document_key() -> Column:
    """Build a compact key from the id and text hash, usable even with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def join_by_document_key(
    documents: DataFrame, results: DataFrame, name: str, how: str
) -> DataFrame:
    """Join narrow `results` on their `key` from `document_key`, as a struct column called `name`.

    Document text is not shuffled unless `results` is too large to broadcast.
    """
    packed = broadcast_if_small(results.select(struct("*").alias(name)))
    left, right = document_key(), col(name)["key"]
    condition = left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["digest"] == right["digest"]
    )
    return documents.join(packed, condition, how)


def build_bitset(df: DataFrame, position: Column, n_bits: int) -> bytes:
    """Build a little-endian bitset of `n_bits` bits with each row's `position` set.

    Only the aggregated 64-bit words are collected to the driver.
    """
    words = (
        df.select(position.alias("position"))
        .groupBy(shiftright("position", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(position % 64))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(-(-n_bits // 64), "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.tobytes()
