"""Migration from a legacy MapReduce word count job: its reports, saved counts and consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.jobs.flat_reports import (
    ReportArchive,
    export_flat_reports,
    count_by_flat_report,
    validate_report_lines,
    read_flat_reports,
)
from termtally.jobs.old_runs import RUN_LIST_KEY, rerank_old_runs
from termtally.plans import inputs, sql
from termtally.rules import DEFAULT_PATTERNS
from termtally.sources.folders import unpack_files
from termtally.sources.reports import read_reports
from termtally.sources.rule_files import write_patterns
from termtally.sources.tables import DEFAULT_STOP_LIST, Tables
from termtally.sources.text_files import read_lines
from termtally.storage import new_work_dir


def flat_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `text_files` reports to a flat directory as ``<label>-r-00000`` and read them back.

    The output stays compatible with downstream consumers of the MapReduce job.

    Returns ``report_name, line_no, line``.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "flat")
    write_patterns(spark, DEFAULT_PATTERNS, f"{work_dir}/marks.txt")
    export_flat_reports(
        spark,
        inputs.create_text_folder(tables),
        f"{work_dir}/reports",
        pattern_files=[f"{work_dir}/marks.txt"],
        stop_word_files=inputs.stop_word_files(tables, DEFAULT_STOP_LIST),
    )
    return read_flat_reports(spark, f"{work_dir}/reports")


_FLAT_WORDS = rf"""(
    SELECT * FROM {sql.token_rows(sql.FILE_LINES)} WHERE {sql.is_word(min_length=2)}
    AND length(regexp_replace(word, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) >= 3)"""

_FLAT_COUNTS = sql.scoped_counts(
    _FLAT_WORDS, "replace(regexp_replace(file_name, '.txt', '', 'gs'), '-', '')"
)

FLAT_REPORT_EXPORT_SQL = f"""
SELECT grp || '-r-00000' AS report_name, rnk AS line_no, line
FROM ({sql.report(_FLAT_COUNTS)}) WHERE scope = 'corpus' OR grp <> 'all'"""


def flat_report_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each legacy run's flat reports in `archive_reports` against its text files.

    `verdict` is ``agrees``, ``wrong``, ``incomplete``, ``missing`` or ``orphan``, and indicates
    which legacy results are reliable.

    Returns ``run_id, report_name, n_lines, n_right, verdict``.
    """
    tables = Tables(spark, data_dir)
    archive_dir = new_work_dir(spark, "archive")
    unpack_files(
        tables.read("archive_texts").select(*_run_file_columns("file_name")),
        archive_dir,
    )
    run_id = F.substring_index("file_path", "/", 1).cast("long")
    lines = read_lines(spark, archive_dir).withColumn("run_id", run_id)
    counts = count_by_flat_report(lines, tables.default_rules, ["run_id"])
    return validate_report_lines(
        tables.read("archive_reports"), counts, within=["run_id"]
    )


def old_report_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report lines of `archive_reports` into a single stored table.

    Historical results remain queryable after their source texts are deleted. Invalid lines are
    quarantined.

    Returns ``run_id, scope, grp, rnk, word, cnt``.
    """
    archive = ReportArchive(spark, new_work_dir(spark, "old-reports"))
    archive.load(Tables(spark, data_dir).read("archive_reports"))
    return archive.read()


OLD_REPORT_IMPORT_SQL = """
SELECT run_id, if(report_name = 'all-r-00000', 'corpus', 'group') AS scope,
       left(report_name, -8) AS grp, line_no AS rnk,
       regexp_extract(line, '(?s): (.+),', 1) AS word, string_split(line, ',')[-1]::BIGINT AS cnt
FROM archive_reports
WHERE ends_with(report_name, '-r-00000') AND starts_with(line, line_no || ': ')
  AND regexp_full_match(line, '(?s)[1-9][0-9]{0,17}: .+,[1-9][0-9]{0,17}')"""


def sequence_file_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the SequenceFiles in `sequence_files` to a table and rebuild each run's reports.

    No source text is read. Truncated files and invalid records go to a quarantine table.

    Returns ``run_id, scope, grp, rnk, word, cnt, line``.
    """
    work_dir = new_work_dir(spark, "old-runs")
    files = (
        Tables(spark, data_dir)
        .read("sequence_files")
        .select(*_run_file_columns("file_path"))
    )
    unpack_files(files, f"{work_dir}/runs", compress=False)
    rerank_old_runs(
        spark, f"{work_dir}/runs", f"{work_dir}/records", f"{work_dir}/reports"
    )
    reports = read_reports(spark, f"{work_dir}/reports", RUN_LIST_KEY)
    return reports.withColumn("run_id", F.col("run_id").cast("long"))


def _run_file_columns(name: str) -> list[Column]:
    return [
        F.concat_ws("/", "run_id", name).alias("file_path"),
        F.col("content").alias("body"),
    ]
