"""Incremental updates to counts and reports, and queries over the change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.analysis.history import daily_top_words, compute_word_deltas
from termtally.jobs.daily_counts import DailyCounts
from termtally.jobs.file_counts import FileCountTable
from termtally.jobs.refresh import refresh_reports
from termtally.operators.counting import GROUP_SCOPE
from termtally.operators.versions import changed_versions, original_versions
from termtally.plans import sql
from termtally.sources.report_shelf import VersionedReportStore
from termtally.sources.reports import read_reports
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir
from termtally.streaming.replay import DEFAULT_DELIVERIES, split_by_time


def _stored_originals(tables: Tables) -> FileCountTable:
    path = new_work_dir(tables.spark, "file-counts")
    table = FileCountTable(tables.spark, path, tables.default_rules)
    table.merge("originals", original_versions(tables.texts("text_files")))
    return table


def count_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the counts of `text_files`, then upsert `file_changes` in batches by arrival time.

    Only changed files are tokenized, and the final table matches a full recount regardless of
    arrival order.

    Returns ``file_path, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    table = _stored_originals(tables)
    for batch_id, changes in enumerate(
        split_by_time(tables.read("file_changes"), "arrived_at")
    ):
        table.merge(f"changes{batch_id}", changed_versions(changes))
    table.compact()
    return table.counts()


COUNT_TABLE_UPSERT_SQL = f"""
SELECT * FROM {sql.counts(sql.word_rows(sql.latest(sql.VERSIONS)), "file_path")}"""


def report_refresh_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reports, apply `file_changes`, and return the refresh outcome for each label.

    Only reports whose content changed are rewritten, so consumers need to fetch only those.
    `outcome` is ``added``, ``removed``, ``rewritten`` or ``unchanged``.

    Returns ``label, outcome, n_lines``.
    """
    tables = Tables(spark, data_dir)
    table = _stored_originals(tables)
    store = VersionedReportStore(
        spark, new_work_dir(spark, "shelf"), new_work_dir(spark, "current")
    )
    refresh_reports(table, store)
    table.merge("changes", changed_versions(tables.read("file_changes")))
    outcomes = refresh_reports(table, store).filter(F.col("scope") == GROUP_SCOPE)
    return outcomes.select(F.col("grp").alias("label"), "outcome", "n_lines")


def _label_reports_sql(versions: str) -> str:
    counts = sql.counts(sql.word_rows(versions), f"{sql.label(sql.BASE_NAME)} AS label")
    return f"""(
    SELECT label, list((word, cnt) ORDER BY rnk) AS report
    FROM {sql.top(counts, "label")} GROUP BY label)"""


REPORT_REFRESH_CHANGED_FILES_SQL = f"""
SELECT label,
       CASE WHEN old.report IS NULL THEN 'added' WHEN new.report IS NULL THEN 'removed'
            WHEN old.report <> new.report THEN 'rewritten' ELSE 'unchanged' END AS outcome,
       coalesce(len(new.report), 0) AS n_lines
FROM {_label_reports_sql(sql.ORIGINALS)} old
FULL JOIN {_label_reports_sql(sql.latest(sql.VERSIONS))} new USING (label)"""


def current_reports_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a report folder after each batch of `file_changes`, then read the final reports.

    A report's path is derived from its label, so any tool can fetch it without an index lookup.

    Returns ``scope, grp, rnk, line``.
    """
    tables = Tables(spark, data_dir)
    publish_dir = new_work_dir(spark, "current")
    table = _stored_originals(tables)
    store = VersionedReportStore(
        spark, new_work_dir(spark, "shelf"), publish_to=publish_dir
    )
    refresh_reports(table, store)
    for batch_id, changes in enumerate(
        split_by_time(tables.read("file_changes"), "arrived_at")
    ):
        table.merge(f"changes{batch_id}", changed_versions(changes))
        refresh_reports(table, store)
    return read_reports(spark, publish_dir).drop("word", "cnt")


_CURRENT_COUNTS = sql.scoped_counts(
    sql.word_rows(sql.latest(sql.VERSIONS)), sql.label(sql.BASE_NAME)
)

CURRENT_REPORTS_FOLDER_SQL = (
    f"SELECT scope, grp, rnk, line FROM ({sql.report(_CURRENT_COUNTS)})"
)


def daily_counts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts by event date from all of `text_lines`, batched by arrival date.

    Late-arriving lines are counted under their `written_at` date. Redelivered lines are
    deduplicated, and lines with no event time are quarantined.

    Returns ``day_utc, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    table = DailyCounts(spark, new_work_dir(spark, "daily"), tables.default_rules)
    table.backfill(tables.read("text_lines"), DEFAULT_DELIVERIES)
    return table.read()


DAILY_COUNTS_LOAD_SQL = f"""
SELECT {sql.utc_date("written_at")} AS day_utc, word, count(*) AS cnt
FROM {sql.word_rows(sql.DISTINCT_LINES)} WHERE written_at IS NOT NULL GROUP BY ALL"""


def corpus_top_words_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the corpus top 100 as of the end of each day with a change.

    This reproduces historical reports from the change log, without storing corpus snapshots.

    Returns ``day_utc, rnk, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    files = tables.read("text_files")
    changes = tables.read("file_changes")
    return daily_top_words(files, changes, tables.default_rules)


CORPUS_TOP_WORDS_AS_OF_SQL = f"""
WITH days AS (SELECT DISTINCT {sql.utc_date("changed_at")} AS day_utc FROM file_changes),
known AS (
    SELECT * FROM days JOIN {sql.VERSIONS}
    ON changed_at IS NULL OR {sql.utc_date("changed_at")} <= day_utc),
daily AS {sql.counts(sql.word_rows(sql.latest("known", "day_utc, file_path")), "day_utc")}
SELECT day_utc, rnk, word, cnt FROM {sql.top("daily", "day_utc")}"""


def revision_word_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word count changes caused by each put or delete.

    Use the result to trace a jump in a word's count to the edit that caused it.

    Returns ``change_id, word, file_path, old_cnt, new_cnt``.
    """
    tables = Tables(spark, data_dir)
    files = tables.texts("text_files")
    changes = tables.read("file_changes")
    return compute_word_deltas(files, changes, tables.default_rules)


REVISION_WORD_DELTAS_SQL = f"""
WITH previous AS (
    SELECT change_id, file_path,
           lag(line) OVER (PARTITION BY file_path ORDER BY changed_at NULLS FIRST, change_id)
           AS line
    FROM {sql.VERSIONS} QUALIFY change_id IS NOT NULL)
SELECT change_id, word, file_path, coalesce(old.cnt, 0) AS old_cnt, coalesce(new.cnt, 0) AS new_cnt
FROM {sql.counts(sql.word_rows("previous"), "change_id", "file_path")} old
FULL JOIN {sql.counts(sql.word_rows(sql.CHANGES), "change_id", "file_path")} new
USING (change_id, file_path, word)
WHERE old_cnt <> new_cnt"""
