"""Append-only batch storage with idempotent writes.

Each write attempt creates new directories, ``<path>/<table>/batch=<id>``, and then an empty commit
marker. Readers see only committed batches, so partial writes are harmless, and a batch whose name
is already committed is not written again. Nothing is overwritten, renamed or deleted, which also
suits object stores. Concurrent writers to the same path are not supported.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.joins import join_lookup
from termtally.storage import escape_glob, list_names, write_small_file

logger = logging.getLogger(__name__)

DEFAULT_FAN_IN = 16

Merge = Callable[[DataFrame], DataFrame]

_MARKERS = "_finished"


@dataclass(frozen=True)
class Batch:
    """A single write. It supersedes any earlier batches numbered `first` or higher."""

    number: int
    attempt: str
    first: int
    name: str

    @property
    def id(self) -> str:
        """The ID used in the batch's directory names; IDs sort in write order."""
        return f"{self.number:010d}-{self.attempt}"


@dataclass(frozen=True)
class BatchLog:
    """Commit log of the batches under a path; one batch may write multiple tables."""

    spark: SparkSession
    path: str

    def finished(self) -> list[Batch]:
        """List the committed batches, oldest first."""
        markers = list_names(self.spark, f"{self.path}/{_MARKERS}")
        return [
            Batch(int(number), attempt, int(first), unquote(name))
            for number, attempt, first, name in (
                marker.split("-", 3) for marker in markers
            )
        ]

    def live(self) -> list[Batch]:
        """List the committed batches that have not been superseded, oldest first."""
        live: list[Batch] = []
        for batch in reversed(self.finished()):
            if not live or batch.number < live[-1].first:
                live.append(batch)
        return live[::-1]

    def names(self) -> list[str]:
        """List the names of committed batches, oldest first, skipping unnamed batches."""
        return [batch.name for batch in self.finished() if batch.name]

    def find(self, name: str) -> Batch | None:
        """Return the committed batch with the given name, or None."""
        return next((batch for batch in self.finished() if batch.name == name), None)

    def location(self, batch: Batch, table: str) -> str:
        """Return the directory for the given batch and table."""
        return f"{self.path}/{table}/batch={batch.id}"

    @contextmanager
    def writing(
        self, name: str = "", *, replaces: Sequence[Batch] = ()
    ) -> Iterator[Batch]:
        """Start a batch and commit it if the block exits without an error.

        `replaces` lists the batches to supersede. They must be the most recent live batches, and
        the new batch must contain all of their data.
        """
        number = len(self.finished())
        batch = Batch(
            number, uuid4().hex, replaces[0].first if replaces else number, name
        )
        yield batch
        if len(self.finished()) != number:
            raise RuntimeError(
                f"Another writer changed {self.path}; this batch was not recorded"
            )
        marker = f"{batch.id}-{batch.first}-{quote(name, safe='')}"
        write_small_file(self.spark, f"{self.path}/{_MARKERS}/{marker}")
        logger.info(
            "Finished batch %d (%s) of %s", number, name or "compaction", self.path
        )

    def read(
        self, table: str, schema: str, batches: Sequence[Batch] | None = None
    ) -> DataFrame:
        """Read a Parquet table from `batches` (default: all live batches), adding `batch_no`."""
        selected = self.live() if batches is None else batches
        paths = [escape_glob(self.location(batch, table)) for batch in selected]
        reader = self.spark.read.schema(f"{schema}, batch string")
        if paths:
            reader = reader.option("basePath", f"{self.path}/{table}")
        batch_no = F.substring_index("batch", "-", 1).cast("long")
        return reader.parquet(*paths).withColumn("batch_no", batch_no).drop("batch")

    def due_for_compaction(self, fan_in: int = DEFAULT_FAN_IN) -> list[Batch]:
        """Return the latest `fan_in` live batches if they are in the same tier, else an empty list.

        Batches are in the same tier if they span the same number of writes. Tiered compaction keeps
        the live batch count low and rewrites each row O(log n) times instead of repeatedly
        rewriting the whole table.
        """
        candidates = self.live()[-fan_in:]
        spans = {batch.number - batch.first for batch in candidates}
        return candidates if len(candidates) == fan_in > 1 and len(spans) == 1 else []

    def unused_folders(self) -> list[str]:
        """List the directories of superseded batches and failed attempts.

        They are safe to delete only while no job is reading or writing this path.
        """
        live_folders = {f"batch={batch.id}" for batch in self.live()}
        return [
            f"{self.path}/{table}/{folder}"
            for table in list_names(self.spark, self.path)
            for folder in list_names(self.spark, f"{self.path}/{table}")
            if folder.startswith("batch=") and folder not in live_folders
        ]


def summed_by(*keys: str) -> Merge:
    """Return a merge function that groups by `keys` and sums the value columns."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = rows.drop(*keys, "batch_no").columns
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in value_cols))

    return merge


def latest_by(*keys: str) -> Merge:
    """Return a merge function that upserts, keeping the most recent row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = rows.drop(*keys, "batch_no").columns
        return rows.groupBy(*keys).agg(
            *(F.max_by(c, "batch_no").alias(c) for c in value_cols)
        )

    return merge


def appended(rows: DataFrame) -> DataFrame:
    """Merge batches by keeping every row."""
    return rows.drop("batch_no")


class StoredTable:
    """A merge-on-read Parquet table in which each batch stores only changes.

    Args:
        merge: Strategy for merging rows across batches: `summed_by`, `latest_by` or `appended`.
        partition_by: Partition columns within each batch.
        sort_by: Sort columns within each file, which enable data skipping for filters on them.
        fan_in: Number of batches in the same tier that are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Merge,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        fan_in: int = DEFAULT_FAN_IN,
    ):
        self.log = BatchLog(spark, path)
        self._schema = schema
        self._merge = merge
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._fan_in = fan_in

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally prefiltered to `keys` to avoid shuffling the rest."""
        rows = self.log.read("rows", self._schema)
        if keys is not None:
            rows = join_lookup(rows, keys, keys.columns, "left_semi", null_safe=True)
        return self._merge(rows)

    def read_batch(self, name: str) -> DataFrame:
        """Return the rows of the batch with the given name."""
        batches = [batch for batch in self.log.finished() if batch.name == name]
        return appended(self.log.read("rows", self._schema, batches))

    def add(self, name: str, rows: DataFrame) -> bool:
        """Append a batch and return True, or return False if `name` is already committed."""
        if self.log.find(name):
            return False
        with self.log.writing(name) as batch:
            self._write(batch, rows)
        while to_compact := self.log.due_for_compaction(self._fan_in):
            self._fold(to_compact)
        return True

    def compact(self) -> None:
        """Compact all live batches into one."""
        self._fold(self.log.live())

    def _fold(self, batches: Sequence[Batch]) -> None:
        with self.log.writing(replaces=batches) as batch:
            self._write(
                batch, self._merge(self.log.read("rows", self._schema, batches))
            )

    def _write(self, batch: Batch, rows: DataFrame) -> None:
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self._sort_by)
        rows.write.partitionBy(*self._partition_by).parquet(
            self.log.location(batch, "rows")
        )
