"""Linear-time operations on token arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tail(items: Column, n: int) -> Column:
    """Return the last `n` items, or all if there are fewer."""
    return F.slice(items, F.greatest(F.size(items) - n + 1, F.lit(1)), n)


def explode_sliding_windows(items: Column, *output_cols: str) -> Column:
    """Generate a row for the sliding window starting at each item, null-padded past the end."""
    shifted = [
        F.slice(items, offset + 1, F.size(items)) for offset in range(len(output_cols))
    ]
    return F.inline(F.arrays_zip(*shifted)).alias(*output_cols)


def explode_symmetric_pairs(first: str, second: str) -> Column:
    """Generate two rows from a pair of columns: ``(first, second)`` and ``(second, first)``."""
    return F.stack(F.lit(2), first, second, second, first)
