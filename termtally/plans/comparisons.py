"""Comparisons of word usage in `text_lines` across `file_catalog` dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.analysis import comparisons
from termtally.operators.catalog import join_catalog
from termtally.operators.counting import count_words
from termtally.plans import inputs, sql
from termtally.rules import Rules
from termtally.sources.tables import DEFAULT_STOP_LIST, Tables


def catalog_rollup_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words per author within genre, per genre, and for the whole corpus.

    Each rollup level takes its top 100 words from its own full counts. Null genres and authors form
    separate groups; `grain` distinguishes them from the totals.

    Returns ``grain, genre, author, rnk, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    lines = join_catalog(tables.texts(), tables.read("file_catalog"), "genre", "author")
    counts = count_words(lines, tables.default_rules, "genre", "author")
    return comparisons.rollup_top_words(counts)


CATALOG_ROLLUP_TOP_WORDS_SQL = f"""
WITH words AS {sql.CATALOGED_WORDS},
levels AS (
    SELECT 'author' AS grain, genre, author, word, count(*) AS cnt FROM words GROUP BY ALL
    UNION ALL SELECT 'genre', genre, NULL, word, count(*) FROM words GROUP BY ALL
    UNION ALL SELECT 'corpus', NULL, NULL, word, count(*) FROM words GROUP BY ALL)
SELECT grain, genre, author, rnk, word, cnt FROM {sql.top("levels", "grain, genre, author")}"""


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words per language, using each language's own stop-word list.

    One language's stop word can be another's content word. Languages without a list fall back to
    the default list.

    Returns ``lang, rnk, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    lines = join_catalog(tables.texts(), tables.read("file_catalog"), "lang")
    counts = count_words(lines, Rules(), "lang")
    return comparisons.top_words_per_language(
        counts, tables.read("stop_words"), DEFAULT_STOP_LIST
    )


TOP_WORDS_BY_LANGUAGE_SQL = f"""
WITH assigned AS (
    SELECT lang, word,
           if(lang IN (SELECT list_name FROM stop_words), lang, 'general') AS list_name
    FROM {sql.word_rows(sql.CATALOGED_LINES, "''")}),
kept AS (SELECT * FROM assigned ANTI JOIN stop_words USING (list_name, word))
SELECT lang, rnk, word, cnt FROM {sql.top(sql.counts("kept", "lang"), "lang")}"""


def _author_counts(tables: Tables) -> DataFrame:
    return count_words(
        inputs.lines_with_catalog_column(tables, "author"),
        tables.default_rules,
        "author",
    )


_AUTHOR_COUNTS = (
    f"(FROM {sql.counts(sql.CATALOGED_WORDS, 'author')} WHERE author IS NOT NULL)"
)


def author_keyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that each author uses far more often than other authors.

    Keeps the top 25 by log-likelihood among words that the author uses at least five times.

    Returns ``author, rnk, word, cnt, rest_cnt, keyness``.
    """
    return comparisons.rank_by_keyness(
        _author_counts(Tables(spark, data_dir)), "author"
    )


AUTHOR_KEYNESS_SQL = f"""
WITH margins AS (
    SELECT *, sum(cnt) OVER (PARTITION BY word) AS t, sum(cnt) OVER (PARTITION BY author) AS own,
           sum(cnt) OVER () AS everyone
    FROM {_AUTHOR_COUNTS}),
scored AS (
    SELECT author, word, cnt, (t - cnt)::BIGINT AS rest_cnt, own / everyone AS p,
           2 * (cnt * ln(cnt / (t * p))
                + if(t = cnt, 0, (t - cnt) * ln((t - cnt) / (t * (1 - p))))) AS keyness
    FROM margins WHERE cnt >= 5 AND cnt * everyone > t * own)
SELECT author, rnk, word, cnt, rest_cnt, keyness
FROM {sql.top("scored", "author", 25, "round(keyness, 6) DESC, word")}"""


def top_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of the top 100 words for every pair of authors.

    Many shared words at similar ranks indicate a similar writing style.

    Returns ``author_a, author_b, n_shared, jaccard, mean_rank_gap``.
    """
    return comparisons.compute_list_overlap(_author_counts(Tables(spark, data_dir)))


TOP_LIST_OVERLAP_SQL = f"""
WITH lists AS {sql.top(_AUTHOR_COUNTS, "author")},
sizes AS (SELECT author, count(*) AS n FROM lists GROUP BY author),
pairs AS (
    SELECT a.author AS author_a, b.author AS author_b, a.n + b.n AS n_both
    FROM sizes a JOIN sizes b ON a.author < b.author),
shared AS (
    SELECT a.author AS author_a, b.author AS author_b, abs(a.rnk - b.rnk) AS gap
    FROM lists a JOIN lists b USING (word))
SELECT author_a, author_b, count(gap) AS n_shared, n_shared / (n_both - n_shared) AS jaccard,
       avg(gap) AS mean_rank_gap
FROM pairs LEFT JOIN shared USING (author_a, author_b) GROUP BY author_a, author_b, n_both"""


def nearest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each author's five nearest neighbors by similarity of their top 100 words.

    Unlike the all-pairs comparison, the result grows linearly with the number of authors.

    Returns ``author, other_author, rnk, n_shared, jaccard, mean_rank_gap``.
    """
    return comparisons.find_nearest_lists(_author_counts(Tables(spark, data_dir)))


def word_trends_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends for the 100 most frequent words by publication decade.

    Rates are normalized per million words in each decade, so decades with different amounts of text
    are comparable.

    Returns ``word, decade, cnt, per_million, prev_per_million``.
    """
    tables = Tables(spark, data_dir)
    decade = F.col("pub_year") - F.pmod("pub_year", F.lit(10))
    lines = inputs.lines_with_catalog_column(tables, "pub_year").withColumn(
        "decade", decade
    )
    return comparisons.compute_word_trends(
        count_words(lines, tables.default_rules, "decade"), "decade"
    )


WORD_TRENDS_BY_DECADE_SQL = f"""
WITH words AS (
    SELECT (floor(pub_year / 10) * 10)::INTEGER AS decade, word
    FROM {sql.CATALOGED_WORDS} WHERE pub_year IS NOT NULL),
grid AS (
    FROM (SELECT word FROM {sql.top(sql.counts("words"), "")}),
         (SELECT decade, count(*) AS size FROM words GROUP BY decade)),
rates AS (
    SELECT word, decade, coalesce(c.cnt, 0) AS cnt, 1e6 * coalesce(c.cnt, 0) / size AS per_million
    FROM grid LEFT JOIN {sql.counts("words", "decade")} c USING (word, decade))
SELECT *, lag(per_million) OVER (PARTITION BY word ORDER BY decade) AS prev_per_million
FROM rates"""
