"""Word-frequency reports built from files and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.names import label
from termtally.functions.report_format import format_report_line
from termtally.jobs.reports import count_files, report_files, report_table
from termtally.operators.counting import LIST_KEY, build_count_table
from termtally.operators.ranking import top_k
from termtally.plans import inputs, sql
from termtally.sources.reports import read_reports, write_reports
from termtally.sources.rule_files import read_rules
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir, read_table, save_table


def word_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on text files with two rule files, and read the reports back.

    `text_files` is unpacked into directories, and the ``punctuation`` and ``general`` lists are
    written to rule files. Reports contain the 100 most frequent words per label and for the corpus.

    Returns ``scope, grp, rnk, word, cnt, line``.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_work_dir(spark, "reports")
    report_files(
        spark,
        inputs.create_text_folder(tables),
        output_dir,
        pattern_files=inputs.pattern_files(tables, "punctuation"),
        stop_word_files=inputs.stop_word_files(tables, "general"),
    )
    return read_reports(spark, output_dir)


_FILE_WORDS = sql.word_rows(
    sql.scrubbed_lines("punctuation", lines=sql.FILE_LINES), token=sql.SPACED_TOKEN
)
WORD_FREQUENCY_REPORT_SQL = sql.report(sql.scoped_counts(_FILE_WORDS, sql.label()))


def count_files_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the counting stage on text files and read the saved count table back.

    Counting is the expensive stage, so the table can be kept and re-ranked with any k. Groups are
    keyed by file base name; labels are derived during ranking.

    Returns ``scope, grp, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_work_dir(spark, "counts")
    count_files(
        spark,
        inputs.create_text_folder(tables),
        output_dir,
        pattern_files=inputs.pattern_files(tables, "punctuation"),
        stop_word_files=inputs.stop_word_files(tables, "general"),
    )
    return read_table(spark, output_dir)


COUNT_FILES_TO_TABLE_SQL = f"SELECT * FROM {sql.scoped_counts(_FILE_WORDS)}"


def report_without_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a corpus by running the full job without text cleaning or stop-word removal.

    Punctuation stays attached to words, which shows which patterns the corpus needs.

    Returns ``scope, grp, rnk, word, cnt, line``.
    """
    output_dir = new_work_dir(spark, "reports")
    report_files(spark, inputs.create_text_folder(Tables(spark, data_dir)), output_dir)
    return read_reports(spark, output_dir)


REPORT_WITHOUT_RULES_SQL = sql.report(
    sql.scoped_counts(
        sql.word_rows(sql.FILE_LINES, "''", sql.SPACED_TOKEN), sql.label()
    )
)


def report_with_many_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a table of the top `text_lines` words using three pattern files and two stop-word files.

    Markup is removed first, then typographic marks, then punctuation. Order matters because the
    markup patterns rely on brackets that the punctuation patterns would remove.

    Returns ``scope, grp, rnk, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    rules = read_rules(
        spark,
        pattern_files=inputs.pattern_files(
            tables, "markup", "typographic", "punctuation"
        ),
        stop_word_files=inputs.stop_word_files(tables, "general", "extra"),
    )
    ranked = top_k(build_count_table(tables.texts(), rules, label(F.col("file_name"))))
    return save_table(ranked, new_work_dir(spark, "ranked"))


_THOROUGHLY_CLEANED_WORDS = sql.word_rows(
    sql.scrubbed_lines("markup", "typographic", "punctuation"),
    sql.select_stop_words("general", "extra"),
    sql.SPACED_TOKEN,
)
REPORT_WITH_MANY_RULE_FILES_SQL = f"""
SELECT scope, grp, rnk, word, cnt
FROM {sql.top(sql.scoped_counts(_THOROUGHLY_CLEANED_WORDS, sql.label()))}"""


def report_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on `documents`, grouped by `source`.

    Use this when the texts are already in a table. No files are written.

    Returns ``scope, grp, rnk, word, cnt, line``.
    """
    documents = Tables(spark, data_dir).texts("documents")
    return report_table(
        documents, "text", "source", stop_words=inputs.DOCUMENT_STOP_WORDS
    )


REPORT_FROM_TABLE_SQL = sql.report(sql.SOURCE_COUNTS)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top words of `text_lines`, per file name and overall, as report lines.

    Use this to get the report text without writing files.

    Returns ``scope, grp, line``.
    """
    ranked = top_k(inputs.file_count_table(Tables(spark, data_dir)))
    return ranked.select(*LIST_KEY, format_report_line().alias("line"))


REPORT_LINES_SQL = f"SELECT scope, grp, line FROM ({sql.report(sql.SCOPED_COUNTS)})"


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each `documents` report to its own text file and read the lines back.

    Returns ``scope, grp, line``.
    """
    output_dir = new_work_dir(spark, "reports")
    write_reports(report_from_table(spark, data_dir), output_dir)
    return read_reports(spark, output_dir).select(*LIST_KEY, "line")


REPORT_SINK_SQL = f"SELECT scope, grp, line FROM ({REPORT_FROM_TABLE_SQL})"
