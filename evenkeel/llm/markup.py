"""Extract visible text and the declared language from HTML, in linear time on any input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from evenkeel.llm.columns import text_or_empty

_NON_VISIBLE_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[^<>]*+>)|&#?\w{1,10};"
_LANG_CODE_PATTERN = r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_LANG_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANG_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANG_CODE_PATTERN}",
)


def visible_text() -> Column:
    """Strip comments, scripts, styles, tags and entities from the `html` column."""
    return regexp_replace(text_or_empty("html"), _NON_VISIBLE_PATTERN, " ")


def declared_language() -> Column:
    """Return the primary language code from `<html>`, else from `<meta>`, else an empty string."""
    matches = [
        regexp_extract("html", pattern, 1) for pattern in _LANG_DECLARATION_PATTERNS
    ]
    return lower(coalesce(*[nullif(code, lit("")) for code in matches], lit("")))
