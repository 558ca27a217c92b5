"""N-gram, collocation and co-occurrence queries over `text_lines`."""

from pyspark.sql import DataFrame, SparkSession

from termtally.analysis import phrases
from termtally.plans import sql
from termtally.sources.tables import Tables


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bigrams and trigrams, including those that span a line break.

    Line breaks in verse and wrapped prose are not phrase boundaries. N-grams are built after token
    filtering, and the top 100 of each length are kept.

    Returns ``n, rnk, phrase, cnt, n_files``.
    """
    tables = Tables(spark, data_dir)
    lines = tables.texts().dropna(subset=["file_name"])
    return phrases.frequent_phrases(lines, tables.default_rules)


TOP_PHRASES_SQL = f"""
WITH runs AS (
    SELECT file_name, word || ' ' || lead(word) OVER reading AS two,
           word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM {sql.word_rows(sql.DISTINCT_LINES)} WHERE file_name IS NOT NULL
    WINDOW reading AS (PARTITION BY file_name ORDER BY line_no, line_id, pos)),
phrases AS (
    SELECT n, phrase, count(*) AS cnt, count(DISTINCT file_name) AS n_files
    FROM (SELECT 2 AS n, two AS phrase, file_name FROM runs
          UNION ALL SELECT 3, three, file_name FROM runs)
    WHERE phrase IS NOT NULL GROUP BY ALL)
SELECT n, rnk, phrase, cnt, n_files FROM {sql.top("phrases", "n", 100, "cnt DESC, phrase")}"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score adjacent word pairs by pointwise mutual information (PMI).

    Names and fixed expressions score high even if their words are rare. A pair must occur at least
    five times.

    Returns ``first_word, second_word, cnt, pmi``.
    """
    tables = Tables(spark, data_dir)
    return phrases.associated_pairs(tables.texts(), tables.default_rules)


COLLOCATIONS_SQL = f"""
WITH adjacent AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY row_id ORDER BY pos) AS second_word
    FROM {sql.token_rows(sql.NUMBERED_LINES)}),
pairs AS (
    SELECT first_word, second_word, count(*) AS cnt FROM adjacent
    WHERE {sql.is_word("first_word")} AND {sql.is_word("second_word")} GROUP BY ALL)
SELECT *, log2(cnt * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY first_word)
                                         * sum(cnt) OVER (PARTITION BY second_word))) AS pmi
FROM pairs QUALIFY cnt >= 5"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's top ten co-occurring words within five positions on either side.

    Positions are assigned per line after filtering. A pair must co-occur at least three times.

    Returns ``word, rnk, neighbor, cnt``.
    """
    tables = Tables(spark, data_dir)
    return phrases.frequent_neighbors(tables.texts(), tables.default_rules)


WORD_COOCCURRENCE_SQL = f"""
WITH words AS MATERIALIZED {sql.WORD_SEQUENCES},
reach AS (SELECT row_id, word, place + unnest(range(-5, 6)) AS place FROM words),
pairs AS (
    SELECT a.word, b.word AS neighbor, count(*) AS cnt
    FROM reach a JOIN words b USING (row_id, place)
    WHERE a.word <> b.word GROUP BY ALL HAVING cnt >= 3)
SELECT word, rnk, neighbor, cnt FROM {sql.top("pairs", "word", 10, "cnt DESC, neighbor")}"""
