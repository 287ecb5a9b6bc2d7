"""Helpers for building small test corpora. All text is synthetic."""

import itertools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de ki lo mu na pe ri so tu".split()
WORDS = [
    "".join(parts)
    for n in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=n)
]
_WEIGHTS = list(itertools.accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "É\u00a0é \x1c x\x0by\0z",
    "日本語 🙂 ß İ",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate text from nonsense words with Zipf-distributed frequencies."""
    return " ".join(random.Random(seed).choices(WORDS, cum_weights=_WEIGHTS, k=n_words))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], ids=None
) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    rows = list(zip(ids or itertools.count(), texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    names = (*names, "_work", "_salt", "key")
    return df.withColumns({name: lit(f"own {name}") for name in names})


def collect_ordered_by_id(
    df: DataFrame, column: str, id_column: str = "doc_id"
) -> list:
    """Collect the values of `column`, sorted by `id_column`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[id_column])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
