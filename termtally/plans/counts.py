"""Word count and ranking queries."""

from pyspark.sql import DataFrame, SparkSession

from termtally.jobs.exports import export_sorted
from termtally.operators.counting import count_words, compute_counters
from termtally.operators.ranking import (
    rank_corpus_words,
    rank_all,
    top_k_per_row,
    top_k_with_ties,
)
from termtally.operators.words import word_sequences
from termtally.plans import inputs, sql
from termtally.rules import Rules
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir, save_table


def group_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per file.

    Lines with a null file name form their own group.

    Returns ``file_name, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    return count_words(tables.texts(), tables.default_rules, "file_name")


GROUP_WORD_COUNTS_SQL = f"SELECT * FROM {sql.counts(sql.WORDS, 'file_name')}"


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word across all files.

    Returns ``word, cnt``.
    """
    return inputs.corpus_counts(Tables(spark, data_dir))


CORPUS_WORD_COUNTS_SQL = f"SELECT * FROM {sql.CORPUS_COUNTS}"


def scoped_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per file and across all files in a single scan.

    Every report is derived from this count table.

    Returns ``scope, grp, word, cnt``.
    """
    return inputs.file_count_table(Tables(spark, data_dir))


SCOPED_WORD_COUNTS_SQL = f"SELECT * FROM {sql.SCOPED_COUNTS}"


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run's two counters: words that pass the filters and rows in the count table.

    Both are derived from the count table, so task retries cannot inflate them and they are
    comparable across runs.

    Returns ``input_words, output_words``.
    """
    return compute_counters(scoped_word_counts(spark, data_dir))


RUN_COUNTERS_SQL = f"""
SELECT count(*) AS input_words,
       count(DISTINCT (file_name, word)) + count(DISTINCT word) AS output_words
FROM {sql.WORDS}"""


def rank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary of each file and of the corpus.

    Use this to look up the rank of any word, not just the top k. Large lists are ranked in chunks.

    Returns ``scope, grp, word, cnt, rnk``.
    """
    return rank_all(scoped_word_counts(spark, data_dir))


RANK_WORDS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY scope, grp ORDER BY cnt DESC, word) AS rnk
FROM {sql.SCOPED_COUNTS}"""


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full count table of `documents`, globally sorted by descending frequency.

    Reading the files in name order yields sorted rows, so a consumer can stop at any point. Stop
    words are not removed.

    Returns ``pos, scope, grp, word, cnt``.
    """
    counts = inputs.source_count_table(Tables(spark, data_dir), stop_words=())
    return export_sorted(counts, new_work_dir(spark, "sorted"))


SORT_BY_FREQUENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word, scope, grp NULLS FIRST) AS pos, *
FROM {sql.scoped_counts(sql.word_rows(sql.DOCUMENT_LINES, "''"), "source")}"""


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the top 100 words of each document to a single table.

    Use this when there are too many groups to write one report file per group.

    Returns ``doc_id, rnk, word, cnt``.
    """
    rules = Rules(stop_words=inputs.DOCUMENT_STOP_WORDS)
    documents = word_sequences(
        inputs.document_lines(Tables(spark, data_dir)), rules, "doc_id"
    )
    return save_table(top_k_per_row(documents), new_work_dir(spark, "ranked"))


TOP_K_PER_GROUP_SQL = f"""
SELECT doc_id, rnk, word, cnt FROM {sql.top(sql.counts(sql.DOCUMENT_WORDS, "doc_id"), "doc_id")}"""


def top_k_corpus(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    """Rank the top `k` corpus words, with each word's file count and rate per million.

    The file count distinguishes widely used words from those repeated in a single text.

    Returns ``rnk, word, cnt, n_files, per_million``.
    """
    return rank_corpus_words(group_word_counts(spark, data_dir), k)


TOP_K_CORPUS_SQL = f"""
WITH totals AS (
    SELECT word, count(*) AS cnt, count(DISTINCT file_name) AS n_files,
           1e6 * count(*) / sum(count(*)) OVER () AS per_million
    FROM {sql.WORDS} GROUP BY word)
SELECT rnk, word, cnt, n_files, per_million FROM {sql.top("totals", "", 5000)}"""


def top_words_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-100 lists of `documents`, including ties. Equal counts share a rank.

    Ties are not broken alphabetically, so a list may exceed 100 rows.

    Returns ``scope, grp, word, cnt, rnk, n_tied``.
    """
    return top_k_with_ties(inputs.source_count_table(Tables(spark, data_dir)))


TOP_WORDS_WITH_TIES_SQL = f"""
SELECT *, rank() OVER (PARTITION BY scope, grp ORDER BY cnt DESC) AS rnk,
       count(*) OVER (PARTITION BY scope, grp, cnt) AS n_tied
FROM {sql.SOURCE_COUNTS} QUALIFY rnk <= 100"""
