"""Size-limited sampling of labelled texts for training classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from evenkeel.checks import require_at_least, require_columns
from evenkeel.llm.columns import text_or_empty

MAX_ROWS = 4_000
MAX_BYTES = 8_000_000


class Sample(NamedTuple):
    """Untruncated texts, their labels, and the smoothed positive-class prior before sampling."""

    texts: pa.Array
    labels: np.ndarray
    prior: float


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> Sample:
    """Sample distinct texts, up to `max_rows` rows and `max_bytes` bytes per class (0 and 1).

    Sampling is hash-based, so it does not depend on row order or partitioning. Ids are sampled
    first to avoid shuffling the documents. Other labels and null ids are ignored, and a document
    with both labels is treated as 1.
    """
    require_columns(documents, "doc_id", "text")
    require_columns(labels, "doc_id", label_col)
    require_at_least(1, max_rows=max_rows, max_bytes=max_bytes)
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    n_positive, n_total = doc_labels.agg(
        count_if(col("label") == 1), count("*")
    ).first()

    def limit_per_class(df: DataFrame) -> DataFrame:
        samples = [
            df.filter(col("label") == label).orderBy("draw").limit(max_rows)
            for label in (0, 1)
        ]
        return samples[0].union(samples[1])

    sampled_ids = limit_per_class(doc_labels.withColumn("draw", xxhash64("doc_id")))
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .select("label", text_or_empty().alias("text"))
        .withColumn("draw", xxhash64("label", "text"))
    )
    sizes = examples.select("draw", "label", octet_length("text")).distinct()
    remaining_bytes = [max_bytes, max_bytes]
    selected_hashes = []
    for example_hash, label, size in sorted(limit_per_class(sizes).collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(example_hash)
    hashes_df = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    table = (
        examples.join(broadcast(hashes_df), "draw").distinct().toArrow().sort_by("draw")
    )
    return Sample(
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
        (n_positive + 1) / (n_total + 2),
    )
