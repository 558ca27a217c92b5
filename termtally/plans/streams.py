"""Queries that replay a stored table through each streaming job.

The table is replayed in several batches. The job stops after each batch and resumes from its
checkpoint for the next. Each query returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from termtally.plans import sql
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir
from termtally.streaming.counts import (
    ChangingCorpusTotals,
    DistinctLineCounts,
    RunningCounts,
)
from termtally.streaming.rankings import FolderReports, WindowedTopWords
from termtally.streaming.replay import replay_files, replay_rows
from termtally.streaming.trending import TrendingWords


def stream_folder_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update reports incrementally as the files of `text_files` arrive in a folder.

    Full counts are retained, so a word below the cutoff can still enter a ranking later.

    Returns ``scope, grp, rnk, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    job = FolderReports(spark, new_work_dir(spark, "stream"), tables.default_rules)
    replay_files(job, tables.read("text_files"), new_work_dir(spark, "inbox"))
    return job.read()


STREAM_FOLDER_REPORTS_SQL = f"""
SELECT scope, grp, rnk, word, cnt
FROM {sql.top(sql.scoped_counts(sql.word_rows(sql.FILE_LINES), sql.label()))}"""


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each word's running count and its first and last event time.

    Late and duplicate records are all counted. Each batch writes only the words that it updated.

    Returns ``word, cnt, first_written, last_written``.
    """
    tables = Tables(spark, data_dir)
    job = RunningCounts(spark, new_work_dir(spark, "stream"), tables.default_rules)
    replay_rows(job, tables.texts(), new_work_dir(spark, "inbox"))
    return job.read()


STREAM_RUNNING_COUNTS_SQL = f"""
SELECT word, count(*) AS cnt, min(written_at) AS first_written, max(written_at) AS last_written
FROM {sql.WORDS} GROUP BY word"""


def stream_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per file after deduplicating redelivered lines.

    Intended for at-least-once sources. Lines are deduplicated by ID, not by text.

    Returns ``file_name, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    job = DistinctLineCounts(spark, new_work_dir(spark, "stream"), tables.default_rules)
    replay_rows(job, tables.read("text_lines"), new_work_dir(spark, "inbox"))
    return job.read()


STREAM_REDELIVERED_LINES_SQL = f"""
SELECT * FROM {sql.counts(sql.word_rows(sql.DISTINCT_LINES), "file_name")}"""


def stream_windowed_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten words per 24-hour sliding window, with a six-hour slide.

    Windows use event time (`written_at`). A line is routed to a side table if it has no event time,
    arrives before its event time, or arrives more than two hours late.

    Returns ``window_start, rnk, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    job = WindowedTopWords(spark, new_work_dir(spark, "stream"), tables.default_rules)
    replay_rows(job, tables.texts(), new_work_dir(spark, "inbox"))
    return job.read()


STREAM_WINDOWED_TOP_WORDS_SQL = f"""
WITH windowed AS (
    SELECT to_timestamp((floor(epoch(written_at) / 21600) - unnest(range(4))) * 21600)
           AS window_start, line
    FROM text_lines WHERE epoch_us(arrived_at) - epoch_us(written_at) BETWEEN 0 AND 7200000000)
SELECT window_start, rnk, word, cnt
FROM {sql.top(sql.counts(sql.word_rows("windowed"), "window_start"), "window_start", 10)}"""


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a word's daily relative frequency reaches five times that of the prior week.

    Days are based on arrival time. A word needs at least ten occurrences that day, so that rare
    words do not trigger false positives.

    Returns ``day_utc, word, cnt, prior_cnt, lift``.
    """
    tables = Tables(spark, data_dir)
    job = TrendingWords(spark, new_work_dir(spark, "stream"), tables.default_rules)
    replay_rows(job, tables.texts(), new_work_dir(spark, "inbox"))
    job.finish()
    return job.read()


STREAM_TRENDING_WORDS_SQL = f"""
WITH daily AS {sql.counts(sql.WORDS, sql.utc_date("arrived_at") + " AS day_utc")},
compared AS (
    SELECT *, sum(cnt) OVER (PARTITION BY day_utc) AS d,
           sum(cnt) OVER (ORDER BY day_utc RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS p,
           coalesce(sum(cnt) OVER (PARTITION BY word ORDER BY day_utc
                                   RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM daily)
SELECT day_utc, word, cnt, earlier::BIGINT AS prior_cnt, (cnt / d) / ((earlier + 1) / p) AS lift
FROM compared WHERE cnt >= 10 AND cnt * p >= 5 * (earlier + 1) * d"""


def stream_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain corpus totals from out-of-order put and delete events.

    Counts from a replaced or deleted version are retracted, and stale changes are ignored.

    Returns ``word, cnt, n_files``.
    """
    tables = Tables(spark, data_dir)
    job = ChangingCorpusTotals(
        spark, new_work_dir(spark, "stream"), tables.default_rules
    )
    replay_rows(job, tables.read("file_changes"), new_work_dir(spark, "inbox"))
    return job.read()


STREAM_FILE_CHANGES_SQL = f"""
SELECT word, count(*) AS cnt, count(DISTINCT file_path) AS n_files
FROM {sql.word_rows(sql.latest(sql.CHANGES))} GROUP BY word"""
