"""Document quality scoring with a byte-level convolutional network."""

from pyspark.sql import DataFrame

from evenkeel.checks import require_at_least, require_columns
from evenkeel.llm.columns import apply_kernel, text_or_empty
from evenkeel.llm.kernels.convnet import Network, fit_network
from evenkeel.llm.sampling import MAX_BYTES, MAX_ROWS, labelled_sample

STEPS = 1_500
THRESHOLD = 0.3


def fit(
    documents: DataFrame,
    labels: DataFrame,
    steps: int = STEPS,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> Network:
    """Train on `labels.quality`, using at most `max_rows` texts and `max_bytes` bytes per class.

    Training is deterministic. If either class has no examples, the network predicts the smoothed
    fraction of positive labels for every text.
    """
    require_at_least(1, steps=steps)
    return fit_network(
        *labelled_sample(documents, labels, "quality", max_rows, max_bytes), steps
    )


def score(documents: DataFrame, network: Network) -> DataFrame:
    """Add `score`, the probability that `text` is high quality, without truncation or a shuffle.

    Null and empty texts are scored as one chunk of padding, and identical texts get the same score.
    All rows (including duplicates) and other columns are preserved, and empty input is supported.
    An existing `score` column is overwritten.
    """
    require_columns(documents, "text")
    return documents.withColumn(
        "score", apply_kernel(network.probabilities, text_or_empty(), "double")
    )
