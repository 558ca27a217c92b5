"""Write, validate and import reports in the flat layout of a MapReduce word count.

A run's reports are stored in one directory as ``<label>-r-00000``, and ``all-r-00000`` covers the
whole run. For compatibility with those jobs, labels follow `flat_label` and word length is measured
in UTF-16 code units. *Report lines* have the columns ``report_name, line_no, line``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.names import flat_label
from termtally.functions.report_format import format_report_line
from termtally.operators.counting import (
    CORPUS_SCOPE,
    CORPUS_NAME,
    count_words,
    list_key_columns,
    rollup_counts,
)
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.rules import Rules
from termtally.sources.batches import BatchLog
from termtally.sources.folders import list_files
from termtally.sources.plain_files import read_plain_lines
from termtally.sources.reports import write_grouped_text
from termtally.sources.rule_files import read_rules
from termtally.sources.tables import SCHEMAS
from termtally.sources.text_files import read_lines
from termtally.storage import require_new_paths, temporary_pins
from termtally.validation import require_positive

# Suffix that MapReduce appends to output files from the first reducer.
SUFFIX = "-r-00000"

_NUMBER = "[1-9][0-9]{0,17}"
_LINE_REGEX = rf"(?s)\A({_NUMBER}): (.+),({_NUMBER})\z"


@temporary_pins()
def export_flat_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_K,
    **rule_options,
) -> None:
    """Count words in text files and write flat reports, then ``_SUCCESS``, to a new directory.

    `rule_options` are passed to `read_rules`.
    """
    require_positive("k", k)
    require_new_paths(spark, output_path)
    rules = read_rules(spark, **rule_options)
    ranked = top_k(
        count_by_flat_report(read_lines(spark, input_path), rules), k, ["report_name"]
    )
    name = F.col("report_name")
    write_grouped_text(
        ranked,
        output_path,
        ["report_name"],
        "rnk",
        format_report_line(),
        file_path=name,
    )


def verify_flat_reports(
    spark: SparkSession,
    input_path: str,
    report_folder: str,
    *,
    k: int = DEFAULT_K,
    **rule_options,
) -> DataFrame:
    """Recompute word counts and check a directory of flat reports with `validate_report_lines`."""
    counts = count_by_flat_report(
        read_lines(spark, input_path), read_rules(spark, **rule_options)
    )
    return validate_report_lines(read_flat_reports(spark, report_folder), counts, k)


def read_flat_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw report lines from a directory, including files that start with ``_`` or ``.``."""
    path = F.col("file_path")
    report_files = list_files(spark, folder).filter(
        path.endswith(SUFFIX) & ~path.contains("/")
    )
    return read_plain_lines(report_files, folder).withColumnRenamed(
        "file_path", "report_name"
    )


def count_by_flat_report(
    lines: DataFrame, rules: Rules, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``file_name, line`` rows into ``report_name, word, cnt`` per `within` group.

    Files labelled ``all`` get no separate report and are counted once in the corpus report.
    """
    # A code point is at most two UTF-16 code units, so this prefilter never drops a valid word.
    stop_words = rules.stop_words if rules.stop_table is None else rules.stop_table
    prefilter_rules = Rules(rules.patterns, stop_words, math.ceil(rules.min_length / 2))
    labelled = lines.withColumn("grp", flat_label(F.col("file_name")))
    utf16_length = F.length(F.encode("word", "UTF-16LE")) / 2
    counts = count_words(labelled, prefilter_rules, *within, "grp").filter(
        (F.length("word") >= rules.min_length) | (utf16_length >= rules.min_length)
    )
    has_report = (F.col("scope") == CORPUS_SCOPE) | (F.col("grp") != CORPUS_NAME)
    report_counts = rollup_counts(counts, within).filter(has_report)
    return report_counts.select(
        *within, F.concat("grp", F.lit(SUFFIX)).alias("report_name"), "word", "cnt"
    )


def validate_report_lines(
    report_lines: DataFrame,
    counts: DataFrame,
    k: int = DEFAULT_K,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``report_name, n_lines, n_right, verdict`` for every report with lines or counts.

    `n_right` is the number of words reported with the expected count and a rank equal to the line
    number. Malformed lines count as incorrect rather than raising. `verdict` is the first match
    among ``missing`` (no lines), ``orphan`` (no counts), ``wrong`` (fewer correct words than
    lines), ``agrees`` (the top `k` counts in order, with ties in any order) and ``incomplete``.
    """
    require_positive("k", k)
    report_key = [*within, "report_name"]
    parsed = report_lines.select(*report_key, "line_no", *_parse_word_and_count())
    entries = (
        parsed.unionByName(
            counts.withColumn("truth", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*report_key, "word", "cnt")
        .agg(
            F.count("line_no").alias("n_lines"),
            F.min("line_no").alias("line_no"),
            (F.count("truth") > 0).alias("is_true"),
        )
    )
    is_expected = F.col("is_true")
    is_reported = F.col("n_lines") > 0
    top_k_entry = F.when(F.col("line_no").between(1, k), F.struct("line_no", "cnt"))
    report_stats = entries.groupBy(*report_key).agg(
        F.sum("n_lines").alias("n_lines"),
        F.max("line_no").alias("last_line"),
        F.count_if(is_expected & is_reported).alias("n_right"),
        F.least(F.count_if(is_expected), F.lit(k)).alias("n_due"),
        F.max(F.when(~is_reported, F.col("cnt")).otherwise(0)).alias("best_left_out"),
        F.sort_array(F.collect_list(top_k_entry))["cnt"].alias("listed"),
    )
    n_lines = F.col("n_lines")
    n_expected = F.col("n_due")
    reported_counts = F.col("listed")
    is_complete = (
        (n_lines == n_expected)
        & (F.size(reported_counts) == n_expected)
        & (F.col("last_line") == n_expected)
    )
    has_top_counts = F.array_min(reported_counts) >= F.col("best_left_out")
    is_sorted = reported_counts == F.sort_array(reported_counts, asc=False)
    status = (
        F.when(n_lines == 0, "missing")
        .when(n_expected == 0, "orphan")
        .when(F.col("n_right") < n_lines, "wrong")
        .when(is_complete & has_top_counts & is_sorted, "agrees")
        .otherwise("incomplete")
    )
    return report_stats.select(
        *report_key, "n_lines", "n_right", status.alias("verdict")
    )


class ReportArchive:
    """A table of reports from legacy runs whose source text and counts are no longer available."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path)

    def read(self) -> DataFrame:
        """Return ``run_id, scope, grp, rnk, word, cnt`` with the original ranks and tie order."""
        schema = (
            "run_id long, scope string, grp string, rnk long, word string, cnt long"
        )
        return self.log.read("entries", schema).drop("batch_no")

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their rejection `reason`."""
        schema = f"{SCHEMAS['archive_reports']}, reason string"
        return self.log.read("quarantine", schema).drop("batch_no")

    @temporary_pins()
    def load(self, report_lines: DataFrame) -> None:
        """Import the report lines of complete runs, skipping any `run_id` already loaded."""
        loaded_runs = self.log.read("runs", "run_id long").select("run_id")
        name, line = F.col("report_name"), F.col("line")
        reason = (
            F.when(~name.endswith(SUFFIX), "not_a_report")
            .when(line.isNull(), "null_line")
            .when(~line.rlike(_LINE_REGEX), "malformed_line")
            .when(F.col("word").isNull(), "rank_is_not_line_number")
        )
        label = F.left(name, F.length(name) - len(SUFFIX))
        new_lines = join_lookup(report_lines, loaded_runs, ["run_id"], "left_anti")
        validated = new_lines.select("*", *_parse_word_and_count()).withColumn(
            "reason", reason
        )
        entry_cols = [
            *list_key_columns(label == CORPUS_NAME, label),
            F.col("line_no").alias("rnk"),
        ]
        tables = {
            "entries": validated.filter("reason is null").select(
                "run_id", *entry_cols, "word", "cnt"
            ),
            "quarantine": validated.filter("reason is not null").drop("word", "cnt"),
            "runs": new_lines.select("run_id").distinct(),
        }
        with self.log.writing() as batch:
            for table, df in tables.items():
                df.write.parquet(self.log.location(batch, table))


def _parse_word_and_count() -> list[Column]:
    """Parse `word` and `cnt`; both are null if `line` is malformed or its rank is not `line_no`."""
    rank, word, cnt = (
        F.regexp_extract("line", _LINE_REGEX, group) for group in (1, 2, 3)
    )
    is_valid = rank == F.col("line_no").cast("string")
    return [
        F.when(is_valid, word).alias("word"),
        F.when(is_valid, cnt).cast("long").alias("cnt"),
    ]
