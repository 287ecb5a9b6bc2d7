"""Fail-fast argument validation."""

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """Raised when a job rejects its input. The message gives the reason."""


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ValueError if `df` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"The input has no column {', '.join(missing)}; it has {df.columns}."
        )


def require_at_least(minimum: int, **settings: int) -> None:
    """Raise ValueError if any setting is below `minimum`."""
    for name, value in settings.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}.")
