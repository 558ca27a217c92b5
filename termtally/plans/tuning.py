"""Queries for tuning stop words, patterns, the minimum word length and the top-k cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.analysis import tuning
from termtally.operators.counting import count_words
from termtally.plans import inputs, sql
from termtally.rules import DEFAULT_PATTERNS, Rules
from termtally.sources.reports import write_grouped_text
from termtally.sources.rule_files import write_stop_words
from termtally.sources.tables import DEFAULT_STOP_LIST, Tables
from termtally.storage import new_work_dir, pin


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the typographic patterns and the extra stop list would change each ranking.

    `movement` is ``entered`` or ``left``; words that remain in a top 100 are omitted.

    Returns ``scope, grp, word, movement, old_cnt, new_cnt``.
    """
    tables = Tables(spark, data_dir)
    proposed_rules = Rules(
        patterns=[*tables.patterns("typographic"), *DEFAULT_PATTERNS],
        stop_words=tables.stop_words(DEFAULT_STOP_LIST, "extra"),
    )
    current_rules = tables.default_rules
    return tuning.compare_rules(
        tables.texts(), current_rules, proposed_rules, F.col("file_name")
    )


_PROPOSED_WORDS = sql.word_rows(
    sql.scrubbed_lines("typographic"), sql.select_stop_words("general", "extra")
)
RULE_CHANGE_IMPACT_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_new, scope, grp ORDER BY cnt DESC, word) AS rnk
    FROM (SELECT false AS is_new, * FROM {sql.SCOPED_COUNTS}
          UNION ALL SELECT true, * FROM {sql.scoped_counts(_PROPOSED_WORDS)}))
SELECT scope, grp, word, if(bool_or(is_new AND rnk <= 100), 'entered', 'left') AS movement,
       max(if(is_new, 0, cnt)) AS old_cnt, max(if(is_new, cnt, 0)) AS new_cnt
FROM ranked GROUP BY scope, grp, word HAVING count(*) FILTER (rnk <= 100) = 1"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stop words for each language, and write them as one file per language.

    A candidate appears in at least 25% of a language's files and in at least two files, so it does
    little to distinguish between them.

    Returns ``lang, word, n_files, cnt, file_share``.
    """
    tables = Tables(spark, data_dir)
    lines = inputs.lines_with_catalog_column(tables, "lang")
    counts = count_words(lines, tables.default_rules, "lang", "file_name")
    # Each language's candidate list is at most four times the average vocabulary size per file.
    candidates = pin(tuning.suggest_stop_words(counts, "lang"))
    output_dir = new_work_dir(spark, "stop-words")
    write_grouped_text(candidates, output_dir, ["lang"], "word", F.col("word"))
    return candidates


STOP_WORD_CANDIDATES_SQL = f"""
WITH words AS (SELECT * FROM {sql.CATALOGED_WORDS} WHERE lang IS NOT NULL),
sizes AS (SELECT lang, count(DISTINCT file_name) AS all_files FROM words GROUP BY lang)
SELECT lang, word, count(DISTINCT file_name) AS n_files, count(*) AS cnt,
       n_files / all_files AS file_share
FROM words JOIN sizes USING (lang)
GROUP BY lang, word, all_files HAVING n_files >= 2 AND file_share >= 0.25"""


def stop_list_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively build a stop-word file from words common in the per-file top-ten rankings.

    A word is added if it appears in at least 5% of the rankings and in at least three. Removing it
    promotes lower-ranked words, so the check repeats until no word qualifies.

    Returns ``word, round_no, n_lists``.
    """
    stop_words = tuning.grow_stop_list(inputs.file_counts(Tables(spark, data_dir)))
    write_stop_words(stop_words, new_work_dir(spark, "stop-words"))
    return stop_words


def min_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and distinct words that each minimum length would retain.

    The `kept_` columns are cumulative over words of that length or longer.

    Returns ``word_length, cnt, n_words, kept_cnt, kept_words``.
    """
    tables = Tables(spark, data_dir)
    any_length_rules = Rules(
        stop_words=tables.stop_words(DEFAULT_STOP_LIST), min_length=1
    )
    return tuning.profile_word_lengths(count_words(tables.texts(), any_length_rules))


MIN_LENGTH_PROFILE_SQL = f"""
SELECT *, (sum(cnt) OVER longer)::BIGINT AS kept_cnt,
       (sum(n_words) OVER longer)::BIGINT AS kept_words
FROM (SELECT length(word) AS word_length, count(*) AS cnt, count(DISTINCT word) AS n_words
      FROM {sql.token_rows()} WHERE {sql.is_word(min_length=1)} GROUP BY ALL)
WINDOW longer AS (ORDER BY word_length DESC)"""


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of occurrences covered by the top 100 words, per file and for the corpus.

    `k_half` and `k_ninety` are the smallest values of k that cover 50% and 90% of the occurrences.

    Returns ``scope, grp, n_words, n_distinct, top_share, k_half, k_ninety``.
    """
    return tuning.compute_top_k_coverage(
        inputs.file_count_table(Tables(spark, data_dir))
    )


REPORT_COVERAGE_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER ranks AS rnk, sum(cnt) OVER ranks AS covered,
           sum(cnt) OVER (PARTITION BY scope, grp) AS whole
    FROM {sql.SCOPED_COUNTS}
    WINDOW ranks AS (PARTITION BY scope, grp ORDER BY cnt DESC, word))
SELECT scope, grp, sum(cnt)::BIGINT AS n_words, count(*) AS n_distinct,
       sum(cnt) FILTER (rnk <= 100) / sum(cnt) AS top_share,
       min(rnk) FILTER (2 * covered >= whole) AS k_half,
       min(rnk) FILTER (10 * covered >= 9 * whole) AS k_ninety
FROM ranked GROUP BY scope, grp"""
