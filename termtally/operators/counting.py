"""Word counts per group and across the corpus.

A *count table* has the columns ``scope, grp, word, cnt``. A *list* is the set of rows with one
``(scope, grp)`` key: scope ``group`` for a file or any other group, and ``('corpus', 'all')`` for
the total. The scope prevents a group named "all" from colliding with the total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.operators.words import explode_words
from termtally.rules import Rules
from termtally.storage import pin

GROUP_SCOPE = "group"
CORPUS_SCOPE = "corpus"
CORPUS_NAME = "all"
LIST_KEY = ("scope", "grp")


def count_words(lines: DataFrame, rules: Rules, *by: str) -> DataFrame:
    """Count occurrences as `cnt`, grouped by the `by` columns and `word`."""
    return (
        explode_words(lines, rules, *by)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("cnt"))
    )


def count_words_per_file(lines: DataFrame, rules: Rules) -> DataFrame:
    """Count per `file_name` and `word`, excluding null file names, and materialize the result."""
    return pin(
        count_words(lines.filter(F.col("file_name").isNotNull()), rules, "file_name")
    )


def build_count_table(lines: DataFrame, rules: Rules, group: Column) -> DataFrame:
    """Build the count table for every group and the corpus, in one scan and one shuffle."""
    keyed_lines = lines.select(group.cast("string").alias("grp"), "line")
    return aggregate_by_scope(
        explode_words(keyed_lines, rules, "grp"), cnt=F.count("*")
    )


def rollup_counts(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build a count table from ``grp, word, cnt`` rows, separately for each value of `within`."""
    return aggregate_by_scope(counts, within, cnt=F.sum("cnt"))


def aggregate_by_scope(
    df: DataFrame, within: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Aggregate ``grp, word`` rows per word at both group and corpus level in a single pass."""
    group_keys = [*within, "grp", "word"]
    corpus_keys = [*within, "word"]
    counts = df.groupingSets([group_keys, corpus_keys], *group_keys).agg(
        (F.grouping("grp") == 1).alias("is_corpus"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return counts.select(
        *within,
        *list_key_columns(F.col("is_corpus"), F.col("grp")),
        "word",
        *aggregates,
    )


def list_key_columns(is_corpus: Column, group: Column) -> list[Column]:
    """Return `scope` and `grp` for rows that belong either to the corpus or to `group`."""
    return [
        F.when(is_corpus, CORPUS_SCOPE).otherwise(GROUP_SCOPE).alias("scope"),
        F.when(is_corpus, CORPUS_NAME).otherwise(group).alias("grp"),
    ]


def word_totals(file_counts: DataFrame) -> DataFrame:
    """Aggregate ``file_name, word, cnt`` to ``word, cnt, n_files``; `n_files` ignores nulls."""
    return file_counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count("file_name").alias("n_files")
    )


def compute_counters(count_table: DataFrame) -> DataFrame:
    """Return a count table's total occurrences (`input_words`) and row count (`output_words`)."""
    corpus_total = F.sum(F.when(F.col("scope") == CORPUS_SCOPE, F.col("cnt")))
    return count_table.agg(
        F.coalesce(corpus_total, F.lit(0)).alias("input_words"),
        F.count("*").alias("output_words"),
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, usable with any DataFrame."""
    return df.agg(aggregate).scalar()
