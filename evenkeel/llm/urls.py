"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from evenkeel.llm.columns import ascii_lower, text_or_empty

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def host() -> Column:
    """Extract the lowercased host from `url`, or an empty string if there is none.

    The host runs from after the first `://` to the next `/`, `?` or `#`.
    """
    return ascii_lower(regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 1))


def path() -> Column:
    """Extract the path from `url`, excluding the query string and fragment."""
    return regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 2)
