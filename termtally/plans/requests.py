"""Validation and processing of the requests in `run_requests`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.jobs.requests import RequestBatch
from termtally.plans import sql
from termtally.sources.reports import read_reports
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir


def _request_batch(tables: Tables, lines: DataFrame) -> RequestBatch:
    return RequestBatch(
        tables.read("run_requests"),
        lines,
        tables.read("skip_patterns"),
        tables.read("stop_words"),
    )


_NAME_MATCHES = """file_name LIKE
    replace(replace(regexp_replace(name_glob, '[%_!]', '!\\0', 'g'), '*', '%'), '?', '_')
    ESCAPE '!'"""


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's k, rule lists and regexes, and count the files and lines it selects.

    No text is read, so validation is cheap. `verdict` is ``ok``, ``bad_k``,
    ``unknown_list``, ``bad_regex`` or ``no_input``.

    Returns ``request_id, verdict, n_files, n_lines``.
    """
    tables = Tables(spark, data_dir)
    validation_results = _request_batch(tables, tables.read("text_lines")).verdicts
    return validation_results.select("request_id", "verdict", "n_files", "n_lines")


RUN_REQUEST_VALIDATION_SQL = f"""
WITH sizes AS (
    SELECT request_id, count(DISTINCT file_name) AS n_files, count(file_name) AS n_lines
    FROM run_requests LEFT JOIN text_lines ON {_NAME_MATCHES} GROUP BY request_id),
broken AS (
    SELECT list_name FROM skip_patterns
    WHERE skip_regex <> '' AND TRY(regexp_matches('', skip_regex)) IS NULL)
SELECT request_id,
       CASE WHEN top_k < 1 THEN 'bad_k'
            WHEN pattern_list NOT NULL AND pattern_list NOT IN (SELECT list_name FROM skip_patterns)
              OR stop_list NOT NULL AND stop_list NOT IN (SELECT list_name FROM stop_words)
            THEN 'unknown_list'
            WHEN pattern_list IN (FROM broken) THEN 'bad_regex'
            WHEN n_files = 0 THEN 'no_input' ELSE 'ok' END AS verdict,
       n_files, n_lines
FROM run_requests JOIN sizes USING (request_id)"""


def requested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each valid request, record rejected requests, and read the reports back.

    Each request has its own files, rules and k, but all share a single scan of the text.

    Returns ``request_id, rnk, word, cnt``.
    """
    tables = Tables(spark, data_dir)
    output_dir = new_work_dir(spark, "requests")
    _request_batch(tables, tables.texts()).serve(output_dir)
    reports = read_reports(spark, f"{output_dir}/reports", ["request_id"])
    return reports.select(F.col("request_id").cast("long"), "rnk", "word", "cnt")


REQUESTED_REPORTS_SQL = f"""
WITH lists AS (
    SELECT list_name AS pattern_list, list(skip_regex ORDER BY line_no) AS regexes
    FROM (SELECT list_name, skip_regex, min(line_no) AS line_no FROM skip_patterns
          WHERE skip_regex <> '' GROUP BY ALL)
    GROUP BY ALL),
served AS MATERIALIZED (
    SELECT * FROM run_requests JOIN ({RUN_REQUEST_VALIDATION_SQL}) USING (request_id)
    LEFT JOIN lists USING (pattern_list) WHERE verdict = 'ok'),
cleaned AS (
    SELECT request_id, stop_list, coalesce(top_k, 100) AS k,
           {sql.replace_each("lower(line)", "regexes")} AS line
    FROM served JOIN text_lines ON {_NAME_MATCHES}),
kept AS (
    SELECT * FROM {sql.word_rows("cleaned", "''", sql.SPACED_TOKEN)} w
    ANTI JOIN stop_words s ON s.list_name = w.stop_list AND s.word = w.word)
SELECT request_id, rnk, word, cnt
FROM {sql.top(sql.counts("kept", "request_id", "k"), "request_id", "k")}"""
