"""A plain directory containing exactly the current reports, for non-Spark consumers."""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.report_format import encode_report_line
from termtally.operators.counting import CORPUS_SCOPE, GROUP_SCOPE, LIST_KEY
from termtally.sources.folders import open_folder, write_files
from termtally.sources.reports import COMPLETE, concat_ordered_lines, report_path
from termtally.sources.text_files import read_whole_files
from termtally.storage import exists, list_names, pin, temporary_pins, write_small_file

_CLAIM = "_CURRENT_REPORTS"
_REPORT_FILE = rf"(?s)\A({GROUP_SCOPE}|{CORPUS_SCOPE})/.*\.txt\z"


@dataclass(frozen=True)
class ReportFolder:
    """Maintains the current reports at ``<path>/group/<label>.txt`` and ``<path>/corpus/all.txt``.

    Each report is staged and then moved over the previous version, so readers never see a partial
    file. Removed reports are archived under ``<path>-history`` rather than deleted. The directory
    must be new, empty or previously published to, so unrelated files are never overwritten.
    Publishing is safe to retry after a failure at any point.
    """

    spark: SparkSession
    path: str

    @temporary_pins()
    def publish(self, ranked: DataFrame) -> None:
        """Sync the directory to exactly these top-k lists, skipping unchanged files."""
        self._claim()
        files = read_whole_files(self.spark, self.path).withColumnRenamed("text", "old")
        existing = files.filter(F.col("file_path").rlike(_REPORT_FILE))
        joined = _texts(ranked).join(existing, "file_path", "full")
        self._apply(joined.filter(~F.col("text").eqNullSafe(F.col("old"))))

    @temporary_pins()
    def update(self, ranked: DataFrame, withdrawn: DataFrame) -> None:
        """Upsert `ranked` and remove the ``scope, grp`` in `withdrawn`, without reading files."""
        self._claim()
        removed_paths = withdrawn.select(report_path().alias("file_path"))
        self._apply(_texts(ranked).unionByName(removed_paths, allowMissingColumns=True))

    def _claim(self) -> None:
        if _CLAIM not in (names := list_names(self.spark, self.path)):
            if names:
                raise FileExistsError(
                    f"{self.path} holds files that were not published there"
                )
            write_small_file(self.spark, f"{self.path}/{_CLAIM}")

    def _apply(self, changes: DataFrame) -> None:
        """Write ``file_path, text`` rows, archiving the files whose `text` is null."""
        changes = pin(changes.select("file_path", "text"))
        history_dir = f"{self.path.rstrip('/')}-history"
        write_files(changes.dropna(), self.path, drafts_in=history_dir)
        file_system, root = open_folder(self.spark, self.path)
        _, archive_dir = open_folder(
            self.spark, f"{history_dir}/withdrawn-{uuid4().hex}"
        )

        def archive_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for path in (
                path for batch in batches for path in batch["file_path"].to_pylist()
            ):
                file_system.create_dir(f"{archive_dir}/{path}".rpartition("/")[0])
                # An earlier attempt may have moved the file already.
                with suppress(FileNotFoundError):
                    file_system.move(f"{root}/{path}", f"{archive_dir}/{path}")
            return iter(())

        archived = changes.filter("text is null").mapInArrow(
            archive_files, "file_path string"
        )
        archived.write.format("noop").mode("append").save()
        if not exists(self.spark, f"{self.path}/{COMPLETE}"):
            write_small_file(self.spark, f"{self.path}/{COMPLETE}")


def _texts(ranked: DataFrame) -> DataFrame:
    texts = ranked.groupBy(*LIST_KEY).agg(
        concat_ordered_lines("rnk", encode_report_line()).alias("text")
    )
    return texts.select(report_path().alias("file_path"), "text")
