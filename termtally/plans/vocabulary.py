"""Vocabulary statistics for `text_lines`."""

from pyspark.sql import DataFrame, SparkSession

from termtally.analysis import vocabulary
from termtally.plans import inputs, sql
from termtally.sources.tables import Tables


def vocabulary_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexical richness metrics for each file and for the corpus.

    Low entropy and few single-occurrence words indicate repetitive text. `zipf_slope` is the slope
    of a log-log regression of count on rank.

    Returns ``scope, grp, n_words, n_distinct, n_once, entropy_bits, zipf_slope``.
    """
    return vocabulary.compute_lexical_richness(
        inputs.file_count_table(Tables(spark, data_dir))
    )


VOCABULARY_RICHNESS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scope, grp ORDER BY cnt DESC) AS rnk,
           cnt / sum(cnt) OVER (PARTITION BY scope, grp) AS p
    FROM {sql.SCOPED_COUNTS})
SELECT scope, grp, sum(cnt)::BIGINT AS n_words, count(*) AS n_distinct,
       count(*) FILTER (cnt = 1) AS n_once, 0 - sum(p * log2(p)) AS entropy_bits,
       CASE WHEN min(cnt) < max(cnt) THEN regr_slope(ln(cnt), ln(rnk)) END AS zipf_slope
FROM ranked GROUP BY scope, grp"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency.

    This shows how much of the vocabulary and of the text a minimum count threshold would retain.

    Returns ``cnt, n_words, n_words_at_least, share_at_least``.
    """
    return vocabulary.compute_frequency_spectrum(
        inputs.corpus_counts(Tables(spark, data_dir))
    )


FREQUENCY_SPECTRUM_SQL = f"""
SELECT *, (sum(n_words) OVER higher)::BIGINT AS n_words_at_least,
       sum(cnt * n_words) OVER higher / sum(cnt * n_words) OVER () AS share_at_least
FROM (SELECT cnt, count(*) AS n_words FROM {sql.CORPUS_COUNTS} GROUP BY cnt)
WINDOW higher AS (ORDER BY cnt DESC)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative vocabulary size as files are added in publication order.

    A flattening curve indicates that additional texts would contribute few new words.

    Returns ``pos, file_name, pub_year, n_words, n_new, total_words, total_distinct``.
    """
    tables = Tables(spark, data_dir)
    return vocabulary.compute_vocabulary_growth(
        tables.texts(), tables.read("file_catalog"), tables.default_rules
    )


VOCABULARY_GROWTH_SQL = f"""
WITH works AS (
    SELECT row_number() OVER (ORDER BY pub_year, file_name, file_id) AS pos, file_name, pub_year
    FROM file_catalog WHERE pub_year IS NOT NULL),
uses AS (
    SELECT pos, cnt, pos = min(pos) OVER (PARTITION BY word) AS is_new
    FROM works JOIN {sql.FILE_COUNTS} USING (file_name))
SELECT *, (sum(n_words) OVER so_far)::BIGINT AS total_words,
       (sum(n_new) OVER so_far)::BIGINT AS total_distinct
FROM (SELECT pos, file_name, pub_year, coalesce(sum(cnt), 0)::BIGINT AS n_words,
             count(*) FILTER (is_new) AS n_new
      FROM works LEFT JOIN uses USING (pos) GROUP BY ALL)
WINDOW so_far AS (ORDER BY pos)"""


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each word is distributed across files.

    `dispersion` ranges from 0 (even) to 1 (concentrated in a few files). Only words with at least
    five occurrences are included.

    Returns ``word, cnt, n_files, top_file, dispersion``.
    """
    return vocabulary.compute_dispersion(inputs.file_counts(Tables(spark, data_dir)))


WORD_DISPERSION_SQL = f"""
WITH cells AS {sql.FILE_COUNTS},
files AS (SELECT file_name, sum(cnt) / sum(sum(cnt)) OVER () AS expected FROM cells GROUP BY 1),
words AS (
    SELECT word, sum(cnt)::BIGINT AS total, count(*) AS n_files,
           first(file_name ORDER BY cnt DESC, file_name) AS top_file
    FROM cells GROUP BY word HAVING total >= 5)
SELECT word, total AS cnt, n_files, top_file,
       sum(abs(coalesce(cells.cnt, 0) / total - expected)) / 2 AS dispersion
FROM (FROM words, files) LEFT JOIN cells USING (word, file_name)
GROUP BY word, total, n_files, top_file"""
