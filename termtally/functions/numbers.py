"""Deterministic numeric expressions, independent of floating-point noise and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def desc_rounded_score(score_col: str) -> Column:
    """Order by score descending, treating scores that are equal to six decimals as ties."""
    return F.rint(F.col(score_col) * 1e6).desc()


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit counts without overflow or rounding."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide 64-bit integers exactly, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def most_frequent(value_col: str, weight_col: str = "cnt") -> Column:
    """Aggregate to the value with the greatest weight; ties go to the first by code point."""
    return F.min(F.struct(-F.col(weight_col), value_col))[value_col]


def uniform_hash(*columns: Column | str) -> Column:
    """Hash values to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
