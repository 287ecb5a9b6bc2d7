"""Format-preserving pseudonymisation of PII in text, using only built-in Spark functions."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from evenkeel.checks import require_columns
from evenkeel.llm.columns import evaluate_once, with_struct_fields
from evenkeel.llm.feistel import permute
from evenkeel.llm.formats import FORMATS, PiiFormat

# A match must not be part of a longer word or number, except that a time may follow a date.
_BEFORE = r"(?<![A-Za-z\d])"
_AFTER = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"


def pseudonymise(
    documents: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms and list the kind of each replacement in `pii_kinds`.

    Valid card, bank account, phone and social security numbers, IPv4 addresses, dates and email
    addresses are permuted within their format by a Feistel network keyed by `secret`. Pseudonyms
    are also valid and preserve length and punctuation. Equal values map to the same pseudonym
    across documents and layouts, with no lookup table or shuffle. Invalid values are unchanged.

    Anyone with the secret can reverse the mapping. So can anyone who can read the query plan, which
    contains the secret's digest after `pseudonym-key:`. Use `spark.sql.redaction.string.regex` to
    redact it from logs.

    Null and empty texts are unchanged and get an empty `pii_kinds`; long texts are not truncated.
    All rows (including duplicates) and other columns are preserved, and empty input is supported.
    An existing `pii_kinds` column is overwritten.
    """
    require_columns(documents, "text")
    return with_struct_fields(
        documents, pseudonymise_text(secret, formats), "text", "pii_kinds"
    )


def pseudonymise_text(secret: str, formats: Sequence[PiiFormat] = FORMATS) -> Column:
    """Return the `text` and `pii_kinds` outputs of `pseudonymise` as a struct column."""
    if not secret or not formats:
        raise ValueError("Pseudonyms need a secret and at least one format.")
    key = lit(f"pseudonym-key:{hashlib.sha256(secret.encode()).hexdigest()}")
    text = col("text").cast("string")
    patterns = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    candidate_pattern = f"{_BEFORE}(?:{patterns}){_AFTER}"

    def apply_replacements(replacements: Column) -> Column:
        segments = split(text, candidate_pattern)
        interleaved = zip_with(
            segments,
            replacements["value"],
            lambda segment, value: concat_ws("", segment, value),
        )
        new_text = when(size(replacements) > 0, array_join(interleaved, "")).otherwise(
            text
        )
        return struct(
            new_text.alias("text"),
            array_compact(replacements["kind"]).alias("pii_kinds"),
        )

    # Every format contains a digit or "@", so check for those first: it is much cheaper.
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(candidate_pattern), 0)
    )
    replacements = transform(
        matches.otherwise(array()),
        lambda value: _pseudonymise_candidate(value, key, formats),
    )
    return evaluate_once(replacements, apply_replacements)


def _pseudonymise_candidate(
    value: Column, key: Column, formats: Sequence[PiiFormat]
) -> Column:
    """Return a candidate's `kind` and new `value`; if invalid, null and the original value."""

    def format_index_if_valid(index: int, fmt: PiiFormat) -> Column:
        return when(
            value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), index)
        )

    def build_replacement(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *[
                    when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                ]
            )

        kind = dispatch(lambda fmt: lit(fmt.kind))
        digits = dispatch(lambda fmt: fmt.digits(value))
        radices = dispatch(lambda fmt: fmt.radices(value))
        permuted = evaluate_once(
            radices, lambda radices: permute(digits, radices, key, kind)
        )
        pseudonym = evaluate_once(
            permuted,
            lambda new_digits: dispatch(lambda fmt: fmt.write(value, new_digits)),
        )
        return struct(kind.alias("kind"), coalesce(pseudonym, value).alias("value"))

    return evaluate_once(
        coalesce(*[format_index_if_valid(*pair) for pair in enumerate(formats)]),
        build_replacement,
    )
