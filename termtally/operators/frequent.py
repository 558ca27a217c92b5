"""Finds a column's most frequent values (heavy hitters) in one pass with bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.validation import require_positive

_COUNTERS_PER_VALUE = 10
_SKETCHES_PER_MERGE = 256


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return ``value, est_cnt, total`` for values found in at least ``1 / one_in`` of the rows.

    Every such value is returned, and none below half that threshold. The frequent-items
    sketch never underestimates, and with ten counters per possible result it overestimates by
    less than half the threshold, regardless of row order. Only sketches are shuffled.
    The column must not contain nulls.
    """
    require_positive("one_in", one_in)
    n_counters = F.lit(_COUNTERS_PER_VALUE * one_in)
    # Merge sketches in two stages so that no task receives one from every other task.
    partial_sketches = df.groupBy(
        F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    ).agg(
        F.call_function("approx_top_k_accumulate", F.col(column), n_counters).alias(
            "sketch"
        ),
        F.count("*").alias("n_rows"),
    )
    # Group by a constant key to exclude empty partitions, which this aggregate cannot handle.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("total"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    estimates = merged.select(F.inline(top_items).alias("value", "est_cnt"), "total")
    return estimates.filter(F.col("est_cnt") * one_in >= F.col("total"))
