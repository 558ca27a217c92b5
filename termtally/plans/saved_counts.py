"""Jobs that process legacy count records, whose keys combine a word and a file name."""

from pyspark.sql import DataFrame, SparkSession

from termtally.jobs.reports import rank_saved_counts
from termtally.jobs.saved_counts import MergedCorpusTable, reconcile_totals, refilter
from termtally.operators.versions import count_version_words, original_versions
from termtally.plans import sql
from termtally.rules import Rules
from termtally.sources.reports import read_reports
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir, save_table


def saved_counts_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the ranking stage on `legacy_counts` and read the resulting reports.

    Counts are summed across all runs. Records with an invalid key or count are quarantined.

    Returns ``scope, grp, rnk, word, cnt, line``.
    """
    work_dir = new_work_dir(spark, "rerank")
    rank_saved_counts(
        spark, Tables(spark, data_dir).path("legacy_counts"), f"{work_dir}/reports"
    )
    return read_reports(spark, f"{work_dir}/reports")


SAVED_COUNTS_RERANK_SQL = sql.report(f"""(
    SELECT if(file_name = 'all', 'corpus', 'group') AS scope, {sql.label()} AS grp, word,
           sum(cnt)::BIGINT AS cnt
    FROM {sql.SAVED_RECORDS} WHERE cnt >= 1 GROUP BY ALL)""")


def saved_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the legacy totals, then merge the counts of `text_files` into them.

    The source text of legacy runs is no longer available, so overall totals must start from their
    count records. Each source is tracked by name to prevent double counting.

    Returns ``word, legacy_cnt, fresh_cnt, cnt``.
    """
    tables = Tables(spark, data_dir)
    corpus = MergedCorpusTable(spark, new_work_dir(spark, "corpus"))
    corpus.merge_records("legacy_counts", tables.read("legacy_counts"))
    new_counts = count_version_words(
        original_versions(tables.texts("text_files")), tables.default_rules
    )
    corpus.merge_counts("text_files", new_counts)
    return corpus.read()


SAVED_COUNTS_MERGE_SQL = f"""
WITH legacy AS (
    SELECT word, sum(cnt)::BIGINT AS cnt FROM {sql.SAVED_RECORDS}
    WHERE cnt >= 1 AND file_name <> 'all' GROUP BY word),
fresh AS {sql.counts(sql.word_rows(sql.ORIGINALS))}
SELECT word, coalesce(legacy.cnt, 0) AS legacy_cnt, coalesce(fresh.cnt, 0) AS fresh_cnt,
       legacy_cnt + fresh_cnt AS cnt
FROM legacy FULL JOIN fresh USING (word)"""


def saved_counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose run total differs from the sum of their per-file counts.

    Run this before using legacy records to detect missing records and 32-bit integer overflow.

    Returns ``run_id, word, total_cnt, files_cnt, fault``.
    """
    return reconcile_totals(Tables(spark, data_dir).read("legacy_counts"))


SAVED_COUNTS_RECONCILE_SQL = f"""
SELECT *, CASE WHEN total_cnt IS NULL THEN 'no_total' WHEN files_cnt IS NULL THEN 'no_files'
               WHEN (total_cnt - files_cnt) % 4294967296 = 0 THEN 'overflow'
               ELSE 'mismatch' END AS fault
FROM (SELECT run_id, word, sum(cnt) FILTER (file_name = 'all')::BIGINT AS total_cnt,
             sum(cnt) FILTER (file_name <> 'all')::BIGINT AS files_cnt
      FROM {sql.SAVED_RECORDS} GROUP BY run_id, word)
WHERE total_cnt IS DISTINCT FROM files_cnt"""


def saved_counts_refilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the legacy counts filtered by two stop lists and a minimum length of 4.

    Stricter filters only remove words, so the source text is not needed. Each run's totals are
    recomputed from the remaining records.

    Returns ``run_id, scope, grp, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    stricter_rules = Rules(
        stop_words=tables.stop_words("general", "extra"), min_length=4
    )
    counts = refilter(tables.read("legacy_counts"), stricter_rules)
    return save_table(counts, new_work_dir(spark, "counts"))


SAVED_COUNTS_REFILTER_SQL = f"""
WITH kept AS (
    SELECT * FROM {sql.SAVED_RECORDS}
    WHERE cnt >= 1 AND file_name <> 'all' AND length(word) >= 4
      AND word NOT IN ({sql.select_stop_words("general", "extra")}))
SELECT run_id, 'group' AS scope, file_name AS grp, word, sum(cnt)::BIGINT AS cnt
FROM kept GROUP BY ALL
UNION ALL
SELECT run_id, 'corpus', 'all', word, sum(cnt)::BIGINT FROM kept GROUP BY ALL"""
