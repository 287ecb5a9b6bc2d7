"""Toxicity scoring by compression distance to dictionaries trained on toxic and non-toxic text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from evenkeel.checks import require_at_least, require_columns
from evenkeel.llm.columns import apply_kernel, text_or_empty, with_struct_fields
from evenkeel.llm.kernels.compression import ToxicityModel, fit_model
from evenkeel.llm.sampling import MAX_BYTES, MAX_ROWS, labelled_sample

WINDOW_WORDS = 48
THRESHOLD = 0.3


def fit(
    documents: DataFrame,
    labels: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Train on `labels.toxic`, using at most `max_rows` texts and `max_bytes` bytes per class.

    If either class has no examples, the model predicts a constant score: the smoothed fraction of
    toxic labels, or 0 if there are no examples at all.
    """
    require_at_least(1, window_words=window_words)
    sample_limits = max_rows, max_bytes
    model = fit_model(
        *labelled_sample(documents, labels, "toxic", *sample_limits), window_words
    )
    # Release the sample's memory, which Arrow would otherwise hold for the rest of the job.
    pa.default_memory_pool().release_unused()
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `gain_bytes` and `score`, without a shuffle.

    Each text window is compressed with both dictionaries. `gain_bytes` is the number of bytes the
    toxic dictionary saves on the top three windows, so one toxic passage can flag a text of any
    length. `score` is the calibrated toxicity probability for that gain; a gain exactly on a
    calibration threshold gets the higher probability.

    Null and empty texts have zero gain and get the lowest score. All rows (including duplicates)
    and other columns are preserved, and empty input is supported. Existing `gain_bytes` and `score`
    columns are overwritten.
    """
    require_columns(documents, "text")
    return with_struct_fields(documents, _toxicity_score(model), "score", "gain_bytes")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows with a toxicity score below `threshold`, leaving their columns unchanged."""
    require_columns(documents, "text")
    return documents.filter(_toxicity_score(model)["score"] < threshold)


def _toxicity_score(model: ToxicityModel) -> Column:
    return apply_kernel(model.score, text_or_empty(), "score double, gain_bytes bigint")
