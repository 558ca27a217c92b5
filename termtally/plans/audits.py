"""Audits of the rule tables against `text_lines`."""

from pyspark.sql import DataFrame, SparkSession

from termtally.analysis import audits
from termtally.plans import inputs, sql
from termtally.rules import Rules
from termtally.sources.tables import Tables


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each filter, per file.

    A file with `n_kept` of 0 produces no report; the other columns show why.

    Returns ``file_name, n_lines, n_tokens, n_stop, n_integer, n_short, n_kept``.
    """
    tables = Tables(spark, data_dir)
    return audits.count_filtered_tokens(tables.texts(), tables.default_rules)


FILTER_FUNNEL_SQL = f"""
WITH files AS (SELECT file_name, count(*) AS n_lines FROM text_lines GROUP BY ALL),
fates AS (
    SELECT file_name AS name,
           CASE WHEN word IN ({sql.GENERAL_STOP_WORDS}) THEN 'stop'
                WHEN regexp_full_match(word, '[0-9]+') THEN 'integer'
                WHEN length(word) < 3 THEN 'short' ELSE 'kept' END AS fate
    FROM {sql.token_rows()})
SELECT file_name, n_lines, count(fate) AS n_tokens,
       count(*) FILTER (fate = 'stop') AS n_stop, count(*) FILTER (fate = 'integer') AS n_integer,
       count(*) FILTER (fate = 'short') AS n_short, count(*) FILTER (fate = 'kept') AS n_kept
FROM files LEFT JOIN fates ON file_name IS NOT DISTINCT FROM name GROUP BY ALL"""


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per stop-word entry and flag malformed, duplicate or unused entries.

    Matching is exact, so an uppercase letter or extra space silently disables an entry. `status` is
    ``empty``, ``repeat``, ``unmatchable``, ``unused`` or ``used``.

    Returns ``list_name, line_no, word, status, hits, n_files``.
    """
    tables = Tables(spark, data_dir)
    return audits.audit_stop_words(tables.texts(), tables.read("stop_words"), Rules())


STOP_WORD_HITS_SQL = f"""
WITH found AS (
    SELECT word, count(*) AS cnt, count(DISTINCT file_name) AS files
    FROM {sql.token_rows()} GROUP BY word)
SELECT list_name, line_no, word,
       CASE WHEN coalesce(word, '') = '' THEN 'empty'
            WHEN line_no > min(line_no) OVER (PARTITION BY list_name, word) THEN 'repeat'
            WHEN word <> lower(word) OR NOT regexp_full_match(word, '{sql.PUNCTUATED_TOKEN}')
            THEN 'unmatchable'
            WHEN cnt IS NULL THEN 'unused' ELSE 'used' END AS status,
       coalesce(cnt, 0) AS hits, coalesce(files, 0) AS n_files
FROM stop_words LEFT JOIN found USING (word)"""


def skip_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per regex, applied in order, and flag invalid or duplicate patterns.

    An applied regex with no matches is unnecessary or shadowed by an earlier one. `status` is
    ``empty``, ``repeat``, ``invalid`` or ``applied``.

    Returns ``list_name, line_no, status, n_lines, n_matches``.
    """
    tables = Tables(spark, data_dir)
    return audits.audit_patterns(tables.texts(), tables.read("skip_patterns"))


SKIP_PATTERN_HITS_SQL = f"""
WITH entries AS MATERIALIZED (
    SELECT *, CASE WHEN coalesce(skip_regex, '') = '' THEN 'empty'
                   WHEN line_no > min(line_no) OVER (PARTITION BY list_name, skip_regex)
                   THEN 'repeat'
                   WHEN TRY(regexp_matches('', skip_regex)) IS NULL THEN 'invalid'
                   ELSE 'applied' END AS status
    FROM skip_patterns),
steps AS MATERIALIZED (
    SELECT *, list(skip_regex) OVER (PARTITION BY list_name ORDER BY line_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM entries WHERE status = 'applied'),
matches AS (
    SELECT list_name, line_no,
           len(regexp_extract_all({sql.replace_each("lowered", "earlier")}, skip_regex)) AS n
    FROM steps, (SELECT lower(line) AS lowered FROM text_lines))
SELECT list_name, line_no, status, count(*) FILTER (n > 0) AS n_lines,
       coalesce(sum(n), 0)::BIGINT AS n_matches
FROM entries LEFT JOIN matches USING (list_name, line_no) GROUP BY ALL"""


def leftover_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the punctuation, symbols and invisible characters that remain after cleaning.

    These characters split a word's count across variants, so each is a candidate for a new pattern.

    Returns ``code_point, cnt, n_words, top_word``.
    """
    return audits.count_non_alphanumeric_characters(
        inputs.corpus_counts(Tables(spark, data_dir))
    )


LEFTOVER_CHARACTERS_SQL = rf"""
SELECT unicode(stray) AS code_point, sum(n)::BIGINT AS cnt, count(DISTINCT word) AS n_words,
       first(word ORDER BY n DESC, word) AS top_word
FROM (SELECT word, cnt AS n, unnest(regexp_extract_all(word, '[^\pL\pM\pN]')) AS stray
      FROM {sql.CORPUS_COUNTS})
GROUP BY ALL"""


def case_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's case variants and find the most frequent one.

    A word that is rarely lowercase is likely a name or a speaker label.

    Returns ``word, cnt, n_forms, lower_cnt, top_form``.
    """
    tables = Tables(spark, data_dir)
    return audits.find_case_variants(tables.texts(), tables.default_rules)


CASE_VARIANT_COUNTS_SQL = f"""
WITH forms AS (
    SELECT form, lower(form) AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(line, '{sql.PUNCTUATED_TOKEN}')) AS form FROM text_lines)
    GROUP BY form)
SELECT word, sum(n)::BIGINT AS cnt, count(*) AS n_forms,
       sum(if(form = word, n, 0))::BIGINT AS lower_cnt,
       first(form ORDER BY n DESC, form) AS top_form
FROM forms WHERE {sql.is_word()} GROUP BY word"""
