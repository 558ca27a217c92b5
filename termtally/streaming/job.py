"""Shared checkpointing and exactly-once batch writes for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termtally.fingerprints import require_same_settings
from termtally.rules import Rules
from termtally.session import listing_settings, temporary_settings
from termtally.storage import temporary_pins

logger = logging.getLogger(__name__)

# No job waits for a watermark to emit rows, so no-data micro-batches would only add overhead.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoints and results under `path`.

    Restarting a job on the same path resumes it. After a crash Spark replays the last batch, and
    writes are idempotent by batch id, so nothing is lost or counted twice. A restart fails if the
    rules or the `settings` that affect the result have changed.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules, *settings: object):
        self.spark = spark
        self.path = path
        self.rules = rules
        self._settings = settings

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    @abstractmethod
    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the job; `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        self.rules.validate(self.spark)
        require_same_settings(
            self.spark, self.path, self.rules.fingerprint, *self._settings
        )
        with temporary_settings(self.spark, _STREAM_SETTINGS):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option("checkpointLocation", f"{self.path}/checkpoints/{name}")
                .start()
                for name, writer in self._writers(stream_df).items()
            ]

    def run(self, stream_df: DataFrame, **trigger: str | bool) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        with temporary_settings(self.spark, listing_settings(self.spark)):
            queries = self.start(stream_df, **trigger)
            try:
                running = queries
                while running:
                    running = [
                        query for query in running if not query.awaitTermination(1)
                    ]
            finally:
                for query in queries:
                    query.stop()
                    _log_progress(self.path, query)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.run(stream_df, availableNow=True)


def _log_progress(path: str, query: StreamingQuery) -> None:
    batches = query.recentProgress
    logger.info(
        "%s: %d rows in the last batches",
        path,
        sum(batch.numInputRows for batch in batches),
    )


def foreach_batch_writer(
    updates_df: DataFrame, sink: Callable[[str, DataFrame], bool]
) -> DataStreamWriter:
    """Pass each batch's new or updated rows to `sink`, which returns False if already committed."""

    @temporary_pins()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not sink(f"batch{batch_id}", batch_df):
            # State is saved only when the rows are computed, so a replayed batch must still run.
            batch_df.write.format("noop").mode("append").save()

    return updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
