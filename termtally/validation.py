"""Argument validation that lets jobs fail fast."""

from pyspark.sql import DataFrame, Row


def require_positive(name: str, value: int) -> None:
    """Raise `ValueError` if the value is less than 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise `ValueError` if any of the named columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; the table has {df.columns}")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows used to build a plan, such as patterns; raise if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"One run takes at most {limit} {description}")
    return rows
