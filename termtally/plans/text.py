"""Text ingestion, tokenization and filtering steps, each exposed as a standalone query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.analysis.audits import find_label_collisions
from termtally.jobs.exports import export_scrubbed
from termtally.operators.words import (
    posexplode_tokens,
    with_filter_outcome,
    remove_integers,
    remove_short_tokens,
    remove_stop_words,
)
from termtally.plans import inputs, sql
from termtally.rules import DEFAULT_MIN_LENGTH, Rules
from termtally.sources.rule_files import read_rules
from termtally.sources.tables import Tables
from termtally.sources.text_files import file_inventory, read_numbered_lines
from termtally.storage import new_work_dir, save_table


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load folders of text files into a table of lines, with source file and line number.

    Downstream jobs can then scan one columnar table instead of reopening every file.

    Returns ``file_path, line_no, file_name, line``.
    """
    lines = read_numbered_lines(
        spark, inputs.create_text_folder(Tables(spark, data_dir))
    )
    return save_table(lines, new_work_dir(spark, "lines"))


TEXT_SCAN_SQL = f"SELECT file_path, line_no, file_name, line FROM {sql.FILE_LINES}"


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the input folders with its ingestion status and size statistics.

    This includes hidden and empty files, which never appear in the reports. `status` is
    ``skipped``, ``empty`` or ``read``.

    Returns ``file_path, file_name, status, n_lines, n_chars, max_line_chars``.
    """
    return file_inventory(spark, inputs.create_text_folder(Tables(spark, data_dir)))


FILE_PROVENANCE_SQL = f"""
SELECT file_path, {sql.BASE_NAME} AS file_name,
       CASE WHEN NOT ({sql.IS_VISIBLE}) THEN 'skipped'
            WHEN count(line) = 0 THEN 'empty' ELSE 'read' END AS status,
       count(line) AS n_lines,
       coalesce(sum(length(line)), 0)::BIGINT AS n_chars,
       coalesce(max(length(line)), 0) AS max_line_chars
FROM text_files LEFT JOIN {sql.FILE_LINES} USING (file_path)
GROUP BY file_path"""


def file_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map file names to report labels and detect label collisions.

    Labels drop hyphens, so different files can be silently aggregated into one report.

    Returns ``file_name, label, n_lines, n_names, named_all``.
    """
    return find_label_collisions(Tables(spark, data_dir).read("text_lines"))


FILE_LABEL_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY label) AS n_names, label = 'all' AS named_all
FROM (SELECT file_name, {sql.label()} AS label, count(*) AS n_lines
      FROM {sql.NAMED_LINES} GROUP BY file_name)"""


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every line, as is done before matching patterns and stop words.

    Returns ``line_id, file_name, line``.
    """
    lines = Tables(spark, data_dir).read("text_lines")
    return lines.select("line_id", "file_name", F.lower("line").alias("line"))


LOWERCASE_SQL = "SELECT line_id, file_name, lower(line) AS line FROM text_lines"


def regex_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lowercased copy of the lines, scrubbed with the markup and punctuation patterns.

    Each match is replaced with one space and nothing else changes, so the copy shows the exact
    input to the tokenizer.

    Returns ``line_id, file_name, clean_line``.
    """
    tables = Tables(spark, data_dir)
    rules = read_rules(spark, inputs.pattern_files(tables, "markup", "punctuation"))
    lines = tables.texts().select("line_id", "file_name", "line")
    return export_scrubbed(lines, rules, new_work_dir(spark, "scrubbed"))


REGEX_SCRUB_SQL = f"""
SELECT line_id, file_name, line AS clean_line FROM {sql.scrubbed_lines("markup", "punctuation")}"""


def _tokens_with_positions(tables: Tables) -> DataFrame:
    return posexplode_tokens(tables.distinct_lines(), Rules(), "line_id")


_PLACED_TOKENS = f"SELECT line_id, pos, word FROM {sql.token_rows(sql.DISTINCT_LINES)}"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every token with its position in the line and its filter outcome.

    Use it to debug why a word was or was not counted: `fate` is ``stop_word``, ``integer``,
    ``short`` or ``kept``. Redelivered lines are deduplicated.

    Returns ``line_id, pos, word, fate``.
    """
    tables = Tables(spark, data_dir)
    return with_filter_outcome(_tokens_with_positions(tables), tables.default_rules)


TOKENIZE_SQL = f"""
SELECT *, CASE WHEN word IN ({sql.GENERAL_STOP_WORDS}) THEN 'stop_word'
               WHEN regexp_full_match(word, '[0-9]+') THEN 'integer'
               WHEN length(word) < 3 THEN 'short' ELSE 'kept' END AS fate
FROM ({_PLACED_TOKENS})"""


def drop_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the integer filter and list the remaining tokens.

    Years and page numbers are removed; ``1st`` and Roman numerals are kept.

    Returns ``line_id, pos, word``.
    """
    return remove_integers(_tokens_with_positions(Tables(spark, data_dir)))


DROP_INTEGERS_SQL = f"{_PLACED_TOKENS} WHERE NOT regexp_full_match(word, '[-+]?[0-9]*')"


def min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the length filter and list the remaining tokens.

    A token must have at least three code points, regardless of its byte length.

    Returns ``line_id, pos, word``.
    """
    return remove_short_tokens(
        _tokens_with_positions(Tables(spark, data_dir)), DEFAULT_MIN_LENGTH
    )


MIN_LENGTH_SQL = f"{_PLACED_TOKENS} WHERE length(word) >= 3"


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the stop-word filter, loaded from a file, and list the remaining tokens.

    Matching is exact, so entries with uppercase letters or surrounding whitespace have no effect.

    Returns ``line_id, pos, word``.
    """
    tables = Tables(spark, data_dir)
    rules = read_rules(spark, stop_word_files=inputs.stop_word_files(tables, "general"))
    return remove_stop_words(_tokens_with_positions(tables), rules)


DROP_STOP_WORDS_SQL = f"{_PLACED_TOKENS} WHERE word NOT IN ({sql.GENERAL_STOP_WORDS})"
