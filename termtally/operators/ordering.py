"""Window functions for groups that are too large for one task.

A standard window sends each group to a single task. Here the rows are range-partitioned by group
and sort keys, which splits a large group into contiguous slices of similar size. Each slice is
processed independently, and one summary row per slice propagates results across slice boundaries.

`order` must be a total order within each group. Null group keys are treated as regular values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termtally.functions.arrays import tail
from termtally.operators.joins import join_lookup
from termtally.storage import pin

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
_ROW = "_row"


def add_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group; `total` names an optional column for the group size."""
    return add_row_numbers_from_slices(
        _range_partition(df, by, order), by, _SLICE, _ROW, output_col, total
    )


def add_row_numbers_from_slices(
    partitioned: DataFrame,
    by: Sequence[str],
    slice_col: str,
    row_col: str,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add row numbers to a materialized DataFrame that is already split into ordered slices.

    `row_col` must contain consecutive integers within each slice of a group.
    """
    keys = [*by, slice_col]
    slice_stats = partitioned.groupBy(*keys).agg(
        F.min(row_col).alias("_first"), F.count("*").alias("_n")
    )
    n_preceding = F.sum("_n").over(_running_window(by, slice_col)) - F.col("_n")
    columns = [(n_preceding - F.col("_first") + 1).alias(output_col)]
    if total:
        columns.append(F.sum("_n").over(Window.partitionBy(*by)).alias(total))
    return (
        join_lookup(
            partitioned, slice_stats.select(*keys, *columns), keys, null_safe=True
        )
        .withColumn(output_col, F.col(row_col) + F.col(output_col))
        .drop(slice_col, row_col)
    )


def add_running_sums(
    df: DataFrame, by: Sequence[str], order: SortOrder, sums: Mapping[str, str]
) -> DataFrame:
    """Add running totals up to and including each row; `sums` maps output to input columns."""
    partitioned = _range_partition(df, by, order)
    keys = [*by, _SLICE]
    offset_cols = {f"_carry_{name}": column for name, column in sums.items()}
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(column).alias(offset) for offset, column in offset_cols.items())
    )
    slice_offsets = subtotals.withColumns(
        {
            offset: F.sum(offset).over(_running_window(by, _SLICE)) - F.col(offset)
            for offset in offset_cols
        }
    )
    running_totals = {
        name: F.sum(column).over(_running_window(keys, _ROW)) + F.col(offset)
        for name, (offset, column) in zip(sums, offset_cols.items())
    }
    joined = join_lookup(partitioned, slice_offsets, keys, null_safe=True)
    return joined.withColumns(running_totals).drop(_SLICE, _ROW, *offset_cols)


def with_preceding_items(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    items_col: str,
    n: int,
    output_col: str,
) -> DataFrame:
    """Add a column with the last `n` items that precede each row in its group.

    `items_col` must contain non-empty arrays, which are treated as one sequence per group.
    """
    partitioned = _range_partition(df, by, order)
    keys = [*by, _SLICE]
    empty_array = F.array().cast(df.schema[items_col].dataType)

    def concat_lags(values: Column, window: WindowSpec) -> Column:
        lags = (
            F.coalesce(F.lag(values, offset).over(window), empty_array)
            for offset in range(n, 0, -1)
        )
        return F.concat(*lags)

    row_tail = tail(F.col(items_col), n)
    reverse_row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(_ROW))
    )
    slice_tails = (
        partitioned.select(*keys, _ROW, row_tail.alias("_ending"))
        .withColumn("_from_end", reverse_row_number)
        .filter(F.col("_from_end") <= n)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(_ROW, "_ending"))).alias("_last_rows")
        )
    )
    prev_slice_items = concat_lags(
        F.flatten("_last_rows._ending"), Window.partitionBy(*by).orderBy(_SLICE)
    )
    carryover = slice_tails.select(*keys, prev_slice_items.alias("_carry")).filter(
        F.size("_carry") > 0
    )
    prev_row_items = concat_lags(row_tail, Window.partitionBy(*keys).orderBy(_ROW))
    return (
        join_lookup(partitioned, carryover, keys, "left", null_safe=True)
        .withColumn(
            output_col, F.concat(F.coalesce("_carry", empty_array), prev_row_items)
        )
        .withColumn(output_col, tail(F.col(output_col), n))
        .drop(_SLICE, _ROW, "_carry")
    )


def _range_partition(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _ROW: F.monotonically_increasing_id(),
    }
    return pin(sorted_df.withColumns(position_cols))


def _running_window(by: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
