"""Validate existing reports against the expected word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.jobs.reports import count_text_files
from termtally.operators.counting import LIST_KEY
from termtally.operators.ranking import DEFAULT_K
from termtally.rules import Rules
from termtally.validation import require_positive


def verify_files(
    reported: DataFrame,
    input_path: str,
    rules: Rules,
    k: int = DEFAULT_K,
    raw_names: bool = False,
) -> DataFrame:
    """Recompute word counts from text files and validate the reports with `verify_reports`."""
    expected_counts = count_text_files(
        reported.sparkSession, input_path, rules, raw_names
    )
    return verify_reports(reported, expected_counts, k)


def verify_reports(
    reported: DataFrame, count_table: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``scope, grp, n_lines, n_wrong, agrees`` for every report key in either input.

    Other tools break ties differently and may keep different words at the cutoff, so words are
    not compared by position. A report agrees if it lists `k` distinct words (or all, if fewer
    exist) with consecutive ranks from 1, their counts are correct and in descending order, and no
    omitted word is more frequent than a listed one. This avoids ranking the expected counts.
    """
    require_positive("k", k)
    reported_entries = reported.select(
        *LIST_KEY, "word", "rnk", F.col("cnt").alias("claimed")
    )
    word_stats = (
        reported_entries.unionByName(count_table, allowMissingColumns=True)
        .groupBy(*LIST_KEY, "word")
        .agg(
            F.count("rnk").alias("n_lines"),
            F.min("rnk").alias("rnk"),
            F.min("claimed").alias("claimed"),
            F.max("cnt").alias("cnt"),
        )
    )
    is_reported = F.col("n_lines") > 0
    cnt = F.col("cnt")
    top_k_entry = F.when(F.col("rnk") <= k, F.struct("rnk", "claimed"))
    report_stats = word_stats.groupBy(*LIST_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        F.count_if(is_reported & ~F.col("claimed").eqNullSafe(cnt)).alias("n_wrong"),
        F.least(F.count(cnt), F.lit(k)).alias("n_due"),
        F.max(F.when(~is_reported, cnt).otherwise(0)).alias("best_left_out"),
        F.sort_array(F.collect_list(top_k_entry)).alias("entries"),
    )
    reported_counts = F.col("entries.claimed")
    is_valid = (
        (F.col("n_wrong") == 0)
        & (F.col("n_lines") == F.col("n_due"))
        & (F.col("entries.rnk") == F.sequence(F.lit(1), "n_due"))
        & (reported_counts == F.sort_array(reported_counts, asc=False))
        & (F.array_min(reported_counts) >= F.col("best_left_out"))
    )
    return report_stats.select(
        *LIST_KEY, "n_lines", "n_wrong", is_valid.alias("agrees")
    )
