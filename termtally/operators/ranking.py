"""Ranks count tables. Ties are broken by word, so results are deterministic."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.operators.counting import LIST_KEY, global_aggregate, word_totals
from termtally.operators.joins import join_lookup
from termtally.operators.ordering import SortOrder, add_row_numbers
from termtally.storage import pin, checkpoint_partitions
from termtally.validation import require_positive

DEFAULT_K = 100

_MAX_HEAP_ROWS = 20_000
# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
_START_BITS = 32


def frequency_order(tie_break: str = "word") -> SortOrder:
    """Order by `cnt` descending, then by a text column in code point order."""
    return [F.desc("cnt"), tie_break]


def window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest k for which Spark applies a per-group limit before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_k(
    df: DataFrame,
    k: int = DEFAULT_K,
    by: Sequence[str] = LIST_KEY,
    order: SortOrder | None = None,
) -> DataFrame:
    """Return the top `k` rows per group, ranked as `rnk`; the default order is by frequency.

    Each task keeps only `k` rows per group before the shuffle, so no task receives an entire
    large group. Spark only does this up to a threshold; a larger `k` uses range partitioning.
    """
    require_positive("k", k)
    order = order or frequency_order()
    if k > (window_group_limit_threshold(df.sparkSession) if by else _MAX_HEAP_ROWS):
        ranked = add_row_numbers(df, by, order, "rnk")
    else:
        candidates = df if by else df.orderBy(*order).limit(k)
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = candidates.withColumn("rnk", F.row_number().over(window))
    value_cols = [name for name in df.columns if name not in by]
    return ranked.filter(F.col("rnk") <= k).select(
        *by, F.col("rnk").cast("long"), *value_cols
    )


def top_k_per_row(df: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Explode each row's non-empty `words` array into its top `k` as ``rnk, word, cnt`` rows.

    Words are sorted and run-length encoded within each row, which avoids a shuffle.
    """
    require_positive("k", k)
    words, starts = F.col("words"), F.col("starts")
    indices = F.sequence(F.lit(0), F.size(words) - 1)
    run_starts = F.filter(indices, lambda i: ~words[i].eqNullSafe(F.get(words, i - 1)))

    def encode_run(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(words))
        # Pack (-length, start) into one long, which sorts faster than a struct.
        return F.shiftleft((start - end).cast("long"), _START_BITS) + start

    start = F.pmod("_run", F.lit(1 << _START_BITS)).cast("int")
    return (
        df.withColumn("words", F.sort_array(words))
        .withColumn("starts", run_starts)
        .withColumn(
            "_runs", F.slice(F.sort_array(F.transform(starts, encode_run)), 1, k)
        )
        # With an inner explode, Spark would recompute the runs to filter out empty arrays.
        .select("*", F.posexplode_outer("_runs").alias("_place", "_run"))
        .select(
            *df.drop("words").columns,
            (F.col("_place") + 1).cast("long").alias("rnk"),
            words[start].alias("word"),
            (-F.shiftright("_run", _START_BITS)).alias("cnt"),
        )
    )


def rank_corpus_words(file_counts: DataFrame, k: int) -> DataFrame:
    """Rank ``file_name, word, cnt`` corpus-wide as ``rnk, word, cnt, n_files, per_million``."""
    require_positive("k", k)
    totals = pin(word_totals(file_counts))
    per_million = F.col("cnt") * 1e6 / global_aggregate(totals, F.sum("cnt"))
    return top_k(totals, k, by=()).withColumn("per_million", per_million)


def rank_all(count_table: DataFrame) -> DataFrame:
    """Add `rnk` to every word of every list, with no cutoff."""
    return add_row_numbers(count_table, LIST_KEY, frequency_order(), "rnk")


def sort_globally(count_table: DataFrame, n_partitions: int) -> DataFrame:
    """Sort rows across all lists by descending frequency and add a global row number, `pos`.

    One range shuffle produces ordered partitions. Only their sizes are collected to the driver.
    """
    order = [*frequency_order(), *LIST_KEY]
    sorted_df = count_table.repartitionByRange(
        n_partitions, *order
    ).sortWithinPartitions(*order)
    sorted_df = checkpoint_partitions(sorted_df)
    sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    starts = accumulate((sizes.get(i, 0) for i in range(n_partitions)), initial=1)
    partition_start = F.from_json(F.lit(str(list(starts))), "array<long>")[
        F.spark_partition_id()
    ]
    row_offset = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    return sorted_df.select((partition_start + row_offset).alias("pos"), "*")


def frequency_levels(counts: DataFrame, by: Sequence[str] = LIST_KEY) -> DataFrame:
    """Aggregate each list to one row per distinct `cnt`.

    `n_tied` is the number of words with that count. `words_through` and `cnt_through` are the
    cumulative words and occurrences with that count or higher. A list of N occurrences has at most
    sqrt(2N) distinct counts, so a standard window is safe here.
    """
    running_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("cnt"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    levels = counts.groupBy(*by, "cnt").agg(F.count("*").alias("n_tied"))
    return levels.withColumns(
        {
            "words_through": F.sum("n_tied").over(running_window),
            "cnt_through": F.sum(F.col("n_tied") * F.col("cnt")).over(running_window),
        }
    )


def top_k_with_ties(count_table: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return words ranked up to `k`, including ties at the cutoff; equal counts share a rank."""
    require_positive("k", k)
    count_table = pin(count_table)
    shared_rank = (F.col("words_through") - F.col("n_tied") + 1).alias("rnk")
    levels = frequency_levels(count_table).select(
        *LIST_KEY, "cnt", shared_rank, "n_tied"
    )
    return join_lookup(
        count_table,
        levels.filter(F.col("rnk") <= k),
        [*LIST_KEY, "cnt"],
        null_safe=True,
    )
