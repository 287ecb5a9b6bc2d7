"""Score texts with a smoothed n-gram model sharded across Elias-Fano tries.

The model stores every training n-gram, so it grows with the corpus and no single machine holds it.
N-grams are partitioned by their last word. To limit skew, those ending in a hot word are also
partitioned by the preceding word, and so on. Only the counts of these hot suffixes are replicated
to all shards. One shuffle serves both training and scoring, and a second, smaller one returns the
per-document sums.

Each task sends to at most `FAN_OUT` others, which keeps messages large. With more shards than that,
both shuffles take several hops: two up to 65,536 shards, three up to 16 million.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    size,
)

from evenkeel.checks import require_at_least, require_columns
from evenkeel.execution import new_scratch_path
from evenkeel.llm.columns import text_or_empty
from evenkeel.llm.frames import materialize
from evenkeel.llm.kernels import ngrams
from evenkeel.llm.kernels.blocks import make_block_mapper
from evenkeel.llm.kernels.ngrams import Layout
from evenkeel.llm.kernels.trie import BOUNDARY, FrequentNgrams
from evenkeel.sources.filesystem import Folder
from evenkeel.sources.tables import ddl

ORDER = 3
SHARD_TOKENS = 750_000
FAN_OUT = 256

# Limits on the data replicated to every task. They affect shuffle size and skew, but not scores.
MAX_FREQUENT_WORDS = 1 << 22
MAX_CROWN = 1 << 17

_BUSY_SHARE_OF_SHARD = 1 / 16
_PARCELS = "task int, payload binary"
_SCORES = """
    doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double
"""


def train_and_score(
    documents: DataFrame,
    train_filter: Column,
    model_folder: str | None = None,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[DataFrame, int]:
    """Train on rows matching `train_filter`; return all rows' scores and the training token count.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each result
    row has `doc_id`, `learned` (whether it was used for training), `n_tokens`, `n_known` (tokens
    seen in training), the add-one unigram `base_score`, and `score`. Both scores are log10
    probabilities of the whole text; `score` is within 1/2048 per token of the unquantised model's.

    Pass a new `model_folder`, accessible to all executors, to save the model for `score`.

    A null or empty text is a single end token, and long texts are not truncated. A null filter
    value counts as false, and null ids are preserved. Duplicate rows are all used for training and
    all returned, with equal scores. Without training data, scores are 0. Other columns are ignored,
    and empty input gives an empty result.
    """
    require_at_least(1, order=order, shard_tokens=shard_tokens)
    spark = documents.sparkSession
    texts = _select_texts(documents, train_filter)
    layout, n_train_tokens = _plan_layout(texts, order, shard_tokens)
    folder = Folder(spark, model_folder or new_scratch_path(spark, "tries"))
    if folder.last_name("layout.*"):
        raise FileExistsError(f"{model_folder} already holds a model.")
    scores = _score_texts(
        texts, layout, folder.qualified(), learn=True, keep=bool(model_folder)
    )
    if model_folder:
        scores = materialize(scores, "scores")
        layout.save(folder.qualified())
    return scores, n_train_tokens


def score(documents: DataFrame, model_folder: str) -> DataFrame:
    """Score documents with a model saved by `train_and_score`, returning the same columns."""
    folder = Folder(documents.sparkSession, model_folder).qualified()
    texts = _select_texts(documents, lit(False))
    return _score_texts(texts, Layout.load(folder), folder, learn=False, keep=True)


def _select_texts(documents: DataFrame, train_filter: Column) -> DataFrame:
    require_columns(documents, "doc_id", "text")
    columns = (
        col("doc_id").cast("bigint"),
        train_filter.eqNullSafe(True),
        text_or_empty(),
    )
    return documents.select(*columns).toDF("doc_id", "learn", "text")


def _plan_layout(texts: DataFrame, order: int, shard_tokens: int) -> tuple[Layout, int]:
    """Choose the shard count, compact word keys and hot n-grams from corpus counts."""
    keys = [f"word_{lag}" for lag in range(order)]
    schema = ddl(dict.fromkeys(["uses", "learned", *keys], "bigint"))
    by_block = texts.mapInArrow(
        make_block_mapper(ngrams.count_frequent, order=order), schema
    )
    counts = by_block.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("uses", "learned")]
    )
    counts = materialize(
        counts.withColumn("length", size(array_compact(array(*keys)))), "counts"
    )

    unigrams = counts.where("length = 1")
    totals = unigrams.agg(F.sum("uses"), F.sum("learned"), count_if(col("learned") > 0))
    n_tokens, n_train, vocab_size = (total or 0 for total in totals.first())
    n_shards = n_tokens // shard_tokens + 1
    is_frequent = col("uses") > max(1, n_tokens / MAX_FREQUENT_WORDS)
    frequent = unigrams.where(is_frequent & (col("word_0") != BOUNDARY)).select(
        "word_0", "uses"
    )
    ranked = frequent.toArrow().sort_by(
        [("uses", "descending"), ("word_0", "ascending")]
    )

    # Break ties in favour of shorter n-grams, so that every suffix of a hot n-gram is included.
    candidates = counts.where(col("uses") > n_tokens / n_shards * _BUSY_SHARE_OF_SHARD)
    top = candidates.orderBy(desc("uses"), "length", *keys).limit(MAX_CROWN).toArrow()
    top = top.sort_by([("length", "descending")])
    word_hashes = np.array([top[name].fill_null(BOUNDARY).to_numpy() for name in keys])
    hot_ngrams = FrequentNgrams(
        word_hashes, top["length"].to_numpy(), np.zeros(len(top), np.int64)
    )
    layout = Layout(
        n_shards, n_train + vocab_size + 1, pd.Index(ranked[0].to_numpy()), hot_ngrams
    )
    hot_ngrams.grams[:] = layout.keys(word_hashes)

    counter = make_block_mapper(ngrams.count_crown, layout=layout)
    partial_counts = texts.where("learn").mapInArrow(
        counter, "member bigint, uses bigint"
    )
    hot_ids, exact_counts = (
        partial_counts.groupBy("member").sum("uses").toArrow().columns
    )
    hot_ngrams.counts[hot_ids.to_numpy()] = exact_counts.to_numpy()
    return layout, n_train


def _routing_strides(n_tasks: int) -> list[int]:
    """Return each hop's stride: the size of the task group that a message is routed to."""
    hops = max(1, math.ceil(math.log(n_tasks, FAN_OUT)))
    return [
        math.ceil(n_tasks ** (1 / hops)) ** remaining
        for remaining in reversed(range(hops))
    ]


def _score_texts(
    texts: DataFrame, layout: Layout, folder: str, learn: bool, keep: bool
) -> DataFrame:
    def run_stage(
        df: DataFrame, kernel: Callable, schema: str = _PARCELS, **kwargs
    ) -> DataFrame:
        by_task = df.repartitionById(layout.n_shards, "task").groupBy("task")
        return by_task.applyInArrow(
            lambda rows: pa.table(kernel(rows, **kwargs)), schema
        )

    first, *rest = _routing_strides(layout.n_shards)
    # Messages identify rows by position, so row order must be deterministic across task retries.
    ordered = texts.sortWithinPartitions("doc_id", "learn", "text")
    indexed = ordered.withColumn("place", monotonically_increasing_id())
    grams = indexed.mapInArrow(
        make_block_mapper(ngrams.deal, layout=layout, stride=first), _PARCELS
    )
    for stride in rest:
        grams = run_stage(grams, ngrams.pass_on_grams, layout=layout, stride=stride)
    if learn and keep:
        all_shards = texts.sparkSession.range(layout.n_shards).selectExpr(
            "int(id) AS task"
        )
        grams = grams.unionByName(all_shards, allowMissingColumns=True)
    model_args = {"layout": layout, "folder": folder, "learn": learn, "keep": keep}
    results = run_stage(grams, ngrams.answer, stride=first, **model_args)
    for stride in rest:
        results = run_stage(
            results, ngrams.pass_on_answers, n_tasks=layout.n_shards, stride=stride
        )
    return run_stage(
        results, ngrams.total_up, _SCORES, unigram_total=layout.unigram_total
    )
