"""Approximate aggregations in bounded memory, for vocabularies too large to count exactly.

These functions take one row per word occurrence, as produced by `explode_words`, and shuffle only
fixed-size sketches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.numbers import uniform_hash
from termtally.operators.counting import count_words, list_key_columns, global_aggregate
from termtally.operators.frequent import find_frequent_values
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.rules import Rules
from termtally.validation import require_positive

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
_SAMPLE_SEED = 1


def find_heavy_hitters(words: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return ``word, est_cnt, total_words`` for words with relative frequency >= ``1 / one_in``.

    Every word meeting the threshold is reported, and none below half the threshold. Counts are
    never underestimated, and are overestimated by less than half the threshold.
    """
    return find_frequent_values(words, "word", one_in).toDF(
        "word", "est_cnt", "total_words"
    )


def build_vocabulary_sketches(words: DataFrame, by: str) -> DataFrame:
    """Summarise each group as `n_words` and a mergeable HLL `sketch` of its distinct words."""
    return words.groupBy(by).agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg("word", _LOG_REGISTERS).alias("sketch"),
    )


def estimate_vocabulary_sizes(sketches: DataFrame, by: str) -> DataFrame:
    """Return ``scope, grp, n_words, est_distinct`` for each group and for the whole corpus."""
    sizes = sketches.rollup(by).agg(
        (F.grouping(by) == 1).alias("is_corpus"),
        F.sum("n_words").alias("n_words"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_distinct"),
    )
    key_cols = list_key_columns(F.col("is_corpus"), F.col(by).cast("string"))
    return sizes.filter(F.col("n_words") > 0).select(
        *key_cols, "n_words", "est_distinct"
    )


def estimate_rolling_vocabulary(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct word counts per `day_utc`."""
    # An unpartitioned window is safe: there is one small row per day, regardless of corpus size.
    day_window = Window.orderBy(F.unix_date("day_utc"))

    def estimate_distinct(frame_start: int) -> Column:
        merged = F.hll_union_agg("sketch").over(day_window.rangeBetween(frame_start, 0))
        return F.hll_sketch_estimate(merged)

    return daily_sketches.select(
        "day_utc",
        F.hll_sketch_estimate("sketch").alias("est_day"),
        estimate_distinct(-6).alias("est_week"),
        estimate_distinct(Window.unboundedPreceding).alias("est_to_date"),
    )


def build_count_min_sketch(
    words: DataFrame, depth: int = 4, width: int = 1 << 16
) -> DataFrame:
    """Build a count-min sketch as exactly ``depth * width`` rows of ``row_no, column_no, cnt``."""
    require_positive("depth", depth)
    require_positive("width", width)
    zeros = words.sparkSession.range(depth * width).select("id", F.lit(0).alias("cnt"))
    increments = words.select(
        F.explode(_cells(depth, width)).alias("id"), F.lit(1).alias("cnt")
    )
    cell = F.col("id")
    return (
        increments.union(zeros)
        .groupBy(cell)
        .agg(F.sum("cnt").alias("cnt"))
        .select(
            F.floor(cell / width).alias("row_no"),
            (cell % width).alias("column_no"),
            "cnt",
        )
    )


def estimate_frequencies(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``word, est_cnt, total_words`` from a count-min sketch, which never underestimates."""
    depth, width = sketch.agg(F.max("row_no") + 1, F.max("column_no") + 1).first()
    cells = sketch.select(
        (F.col("row_no") * width + F.col("column_no")).alias("id"), "cnt"
    )
    probes = words.select("word", F.explode(_cells(depth, width)).alias("id"))
    total = global_aggregate(sketch.filter(F.col("row_no") == 0), F.sum("cnt"))
    estimates = (
        join_lookup(probes, cells, ["id"])
        .groupBy("word")
        .agg(F.min("cnt").alias("est_cnt"))
    )
    return estimates.withColumn("total_words", total)


def _cells(depth: int, width: int) -> Column:
    columns = (
        F.pmod(F.xxhash64(F.lit(row), "word"), F.lit(width)) for row in range(depth)
    )
    return F.array(*(column + row * width for row, column in enumerate(columns)))


def preview_top_words(
    lines: DataFrame, rules: Rules, one_in: int = 10, k: int = DEFAULT_K
) -> DataFrame:
    """Estimate the top `k` words, as ``rnk, word, est_cnt``, from a ``1 / one_in`` line sample.

    Lines are sampled by a hash of `line_id`, so reruns and retries see the same sample.
    """
    require_positive("one_in", one_in)
    sample = lines.filter(uniform_hash(F.lit(_SAMPLE_SEED), "line_id") < 1 / one_in)
    ranked = top_k(count_words(sample, rules), k, by=())
    return ranked.select("rnk", "word", (F.col("cnt") * one_in).alias("est_cnt"))
