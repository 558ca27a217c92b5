"""Word-frequency reports: the top words per file or group, and for the whole corpus.

`report_files` runs the pipeline end to end. `count_files` and `rank_saved_counts` run its two
stages separately so that counts can be reused. `report_table` takes a DataFrame instead of files.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.names import label
from termtally.functions.report_format import format_report_line
from termtally.operators.counting import LIST_KEY, build_count_table, compute_counters
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.operators.words import texts_to_lines
from termtally.rules import DEFAULT_MIN_LENGTH, DEFAULT_PATTERNS, Rules
from termtally.sources.reports import write_reports
from termtally.sources.rule_files import read_rules
from termtally.sources.saved_counts import read_saved_counts
from termtally.sources.text_files import read_lines
from termtally.storage import pin, require_new_paths, save_table, temporary_pins
from termtally.validation import require_columns, require_positive

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounters:
    """Run metrics: word occurrences after filtering, and rows in the count table."""

    input_words: int
    output_words: int

    @classmethod
    def of(cls, count_table: DataFrame) -> "RunCounters":
        """Compute the counters from a count table so that task retries cannot inflate them."""
        result = cls(**compute_counters(count_table).first().asDict())
        logger.info(
            "Kept %d words in %d count rows", result.input_words, result.output_words
        )
        return result


@temporary_pins()
def report_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pattern_files: Sequence[str] = (),
    stop_word_files: Sequence[str] = (),
    min_length: int = DEFAULT_MIN_LENGTH,
    k: int = DEFAULT_K,
    raw_names: bool = False,
) -> RunCounters:
    """Write a top-`k` report per file label, and one for the corpus, to a new directory.

    Files with the same label share a report; `raw_names` groups by base name instead. Invalid
    arguments or rule files raise an error before anything is written.
    """
    require_positive("k", k)
    require_new_paths(spark, output_path)
    rules = read_rules(spark, pattern_files, stop_word_files, min_length)
    counts = pin(count_text_files(spark, input_path, rules, raw_names))
    write_reports(top_k(counts, k), output_path)
    return RunCounters.of(counts)


@temporary_pins()
def count_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    *,
    pattern_files: Sequence[str] = (),
    stop_word_files: Sequence[str] = (),
    min_length: int = DEFAULT_MIN_LENGTH,
) -> RunCounters:
    """Save the full count table, per base name and for the corpus, as a new Parquet table."""
    require_new_paths(spark, table_path)
    rules = read_rules(spark, pattern_files, stop_word_files, min_length)
    counts = count_text_files(spark, input_path, rules, raw_names=True)
    return RunCounters.of(save_table(counts, table_path))


@temporary_pins()
def rank_saved_counts(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_K,
    quarantine_path: str | None = None,
) -> None:
    """Write reports from a count table or packed records without reading the source text.

    Invalid rows are written with a rejection reason to a new table at `quarantine_path`, which
    defaults to ``<output_path>-quarantine``.
    """
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}-quarantine"
    require_positive("k", k)
    require_new_paths(spark, output_path, quarantine_path)
    saved_counts = read_saved_counts(spark, table_path)
    is_valid = F.col("reason").isNull()
    saved_counts.filter(~is_valid).write.parquet(quarantine_path)
    write_reports(top_k(merge_labels(saved_counts.filter(is_valid)), k), output_path)


def count_text_files(
    spark: SparkSession, path: str, rules: Rules, raw_names: bool = False
) -> DataFrame:
    """Lazily count words in text files by label, or by base name if `raw_names` is set."""
    name = F.col("file_name")
    return build_count_table(
        read_lines(spark, path), rules, name if raw_names else label(name)
    )


def merge_labels(count_table: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map file names to labels and sum the word counts for each label."""
    labelled = count_table.withColumn("grp", label(F.col("grp")))
    return labelled.groupBy(*within, *LIST_KEY, "word").agg(F.sum("cnt").alias("cnt"))


def report_table(
    table: DataFrame,
    text_column: str,
    group_column: str,
    *,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
    stop_words: Iterable[str] | DataFrame = (),
    min_length: int = DEFAULT_MIN_LENGTH,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the top `k` words per group and overall as ``scope, grp, rnk, word, cnt, line``.

    The group column may have any type that casts to a string, and nulls form a separate group.
    Patterns are applied to multiline text one line at a time. The plan is lazy, with one scan
    and two shuffles.
    """
    require_positive("k", k)
    require_columns(table, text_column, group_column)
    rules = Rules(patterns, stop_words, min_length)
    rules.validate(table.sparkSession)
    lines = texts_to_lines(
        table,
        _quoted_column(text_column),
        rules,
        _quoted_column(group_column).alias("grp"),
    )
    return top_k(build_count_table(lines, rules, F.col("grp")), k).withColumn(
        "line", format_report_line()
    )


def _quoted_column(name: str) -> Column:
    """Return a quoted column reference that treats dots and backticks in `name` literally."""
    return F.col(f"`{name.replace('`', '``')}`")
