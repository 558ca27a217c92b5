"""Build ranked reports from the SequenceFiles written by the count stage of legacy runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import LINE_ENDING
from termtally.jobs.reports import merge_labels
from termtally.operators.counting import LIST_KEY
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.sources.reports import write_reports
from termtally.sources.saved_counts import split_keys
from termtally.sources.sequence_files import read_sequence_files
from termtally.storage import require_new_paths, save_table, temporary_pins
from termtally.validation import require_positive

RUN_LIST_KEY = ("run_id", *LIST_KEY)


@temporary_pins()
def rerank_old_runs(
    spark: SparkSession,
    runs_folder: str,
    table_path: str,
    output_path: str,
    *,
    k: int = DEFAULT_K,
    quarantine_path: str | None = None,
) -> None:
    """Convert ``<runs_folder>/<run id>/...`` into a table of packed records and rank each run.

    Reports are written to ``<output_path>/<run id>/<scope>/<label>.txt``. Records are not
    deduplicated. Invalid files and records are written with a rejection reason to a new table at
    `quarantine_path`, which defaults to ``<output_path>-quarantine``.
    """
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}-quarantine"
    require_positive("k", k)
    require_new_paths(spark, table_path, output_path, quarantine_path)
    records, read_errors = map(_with_run_id, read_sequence_files(spark, runs_folder))
    reason = (
        F.when(F.col("run_id").isNull(), "outside_any_run")
        .when(F.col("count_key").rlike(LINE_ENDING), "line_break_in_key")
        .otherwise(F.col("reason"))
    )
    validated = split_keys(save_table(records, table_path)).withColumn("reason", reason)
    rejected = validated.filter("reason is not null").select(*records.columns, "reason")
    rejected.unionByName(read_errors, allowMissingColumns=True).write.parquet(
        quarantine_path
    )
    counts = merge_labels(validated.filter("reason is null"), ["run_id"])
    write_reports(top_k(counts, k, RUN_LIST_KEY), output_path, RUN_LIST_KEY)


def _with_run_id(rows: DataFrame) -> DataFrame:
    run_dir = F.regexp_extract("file_path", r"\A(-?[0-9]+)/", 1)
    return rows.select(run_dir.try_cast("long").alias("run_id"), "*")
