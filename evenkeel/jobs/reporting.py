"""What a job shows to the person who runs it."""

import logging

from pyspark.sql import DataFrame

LOG = logging.getLogger("evenkeel")
SHOWN_ROWS = 20


def log_preview(title: str, rows: DataFrame) -> None:
    """Log the first rows of a result. Nothing is computed unless the log takes INFO messages."""
    if LOG.isEnabledFor(logging.INFO):
        LOG.info(
            "%s\n%s", title, rows.limit(SHOWN_ROWS).toPandas().to_string(index=False)
        )
