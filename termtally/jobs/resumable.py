"""A report job that can resume after an interruption at any point."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from termtally.fingerprints import fingerprint
from termtally.jobs.reports import count_text_files, merge_labels
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.rules import DEFAULT_MIN_LENGTH
from termtally.sources.batches import BatchLog
from termtally.sources.report_folder import ReportFolder
from termtally.sources.reports import read_reports, write_reports
from termtally.sources.rule_files import read_rules
from termtally.storage import read_table
from termtally.validation import require_positive


class ResumableReport:
    """A two-stage count and rank job that commits each completed stage to `stages`.

    A restart skips committed stages and reruns the rest in new directories under `run_path`, so
    partial output from an interrupted attempt is never read. Stages are keyed by their settings:
    changing `k` reuses the counts, while changing the input path or a rule file recomputes them.
    Changes to the contents of the input files are not detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        run_path: str,
        *,
        pattern_files: Sequence[str] = (),
        stop_word_files: Sequence[str] = (),
        min_length: int = DEFAULT_MIN_LENGTH,
    ):
        self.spark = spark
        self.stages = BatchLog(spark, run_path)
        self._input_path = input_path
        self._rules = read_rules(spark, pattern_files, stop_word_files, min_length)
        self._settings = fingerprint(input_path, self._rules.fingerprint)

    def count(self) -> str:
        """Run the count stage unless it is already complete, and return the table path."""
        name = f"counts-{self._settings}"
        stage = self.stages.find(name)
        if stage is None:
            counts = count_text_files(
                self.spark, self._input_path, self._rules, raw_names=True
            )
            with self.stages.writing(name) as stage:
                counts.write.parquet(self.stages.location(stage, "counts"))
        return self.stages.location(stage, "counts")

    def run(self, k: int = DEFAULT_K, publish_to: str | None = None) -> str:
        """Build the reports if needed, publish to `publish_to` if set, and return their path."""
        require_positive("k", k)
        name = f"reports-{self._settings}-top{k}"
        stage = self.stages.find(name)
        if stage is None:
            ranked = top_k(merge_labels(read_table(self.spark, self.count())), k)
            with self.stages.writing(name) as stage:
                write_reports(ranked, self.stages.location(stage, "reports"))
        reports_path = self.stages.location(stage, "reports")
        if publish_to:
            ReportFolder(self.spark, publish_to).publish(
                read_reports(self.spark, reports_path)
            )
        return publish_to or reports_path
