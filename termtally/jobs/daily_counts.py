"""Word counts partitioned by event date and loaded incrementally by arrival date."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.fingerprints import require_same_settings
from termtally.functions.dates import utc_date, utc_midnight
from termtally.operators.counting import count_words
from termtally.rules import Rules
from termtally.sources.batches import BatchLog, summed_by
from termtally.sources.tables import SCHEMAS
from termtally.validation import require_positive

_COUNTS_SCHEMA = "word string, cnt long, day_utc date"
_QUARANTINE_SCHEMA = f"{SCHEMAS['text_lines']}, reason string"


class DailyCounts:
    """A table of ``day_utc, word, cnt``, partitioned by the UTC date of `written_at`.

    A load appends files only to the partitions its lines belong to, so a late-arriving line
    updates only its own day. Loads are tracked by arrival date range, and a date is never
    loaded twice, so load a date only after it has ended.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules):
        self.log = BatchLog(spark, path)
        self._rules = rules

    def read(self) -> DataFrame:
        """Return the counts; filtering on `day_utc` prunes partitions."""
        return summed_by("day_utc", "word")(self.log.read("counts", _COUNTS_SCHEMA))

    def quarantined(self) -> DataFrame:
        """Return the lines quarantined for a null `written_at`, with the `reason`."""
        return self.log.read("quarantine", _QUARANTINE_SCHEMA).drop("batch_no")

    def load(self, lines: DataFrame, start_date: date, end_date: date) -> bool:
        """Load the lines that arrived from `start_date` to `end_date` (UTC, inclusive).

        Dates covered by earlier loads are skipped. Returns False if this exact range was loaded.
        """
        if end_date < start_date:
            raise ValueError(f"The range from {start_date} to {end_date} is empty")
        require_same_settings(self.log.spark, self.log.path, self._rules.fingerprint)
        loaded_ranges = [
            tuple(map(date.fromisoformat, name.split("..")))
            for name in self.log.names()
        ]
        if (start_date, end_date) in loaded_ranges:
            return False
        new_lines = lines.filter(_arrived_between(start_date, end_date))
        for loaded_start, loaded_end in loaded_ranges:
            if loaded_start <= end_date and start_date <= loaded_end:
                new_lines = new_lines.filter(
                    ~_arrived_between(loaded_start, loaded_end)
                )

        # Duplicates of a line share its first arrival time, so they all fall in the same load.
        has_written_at = F.col("written_at").isNotNull()
        event_date = utc_date(F.col("written_at")).alias("day_utc")
        deduplicated = (
            new_lines.filter(has_written_at)
            .select("line_id", event_date, "line")
            .distinct()
        )
        counts = count_words(deduplicated, self._rules, "day_utc").hint(
            "rebalance", "day_utc"
        )
        undated = (
            new_lines.filter(~has_written_at)
            .distinct()
            .withColumn("reason", F.lit("no_written_at"))
        )
        with self.log.writing(f"{start_date}..{end_date}") as batch:
            counts.write.partitionBy("day_utc").parquet(
                self.log.location(batch, "counts")
            )
            undated.write.parquet(self.log.location(batch, "quarantine"))
        return True

    def backfill(self, lines: DataFrame, loads: int) -> None:
        """Load all arrival dates in up to `loads` batches, so a failure loses at most one batch."""
        require_positive("loads", loads)
        arrival_date = utc_date(F.col("arrived_at"))
        min_date, max_date = lines.agg(F.min(arrival_date), F.max(arrival_date)).first()
        if min_date is None:
            return
        n_days = (max_date - min_date).days + 1
        boundaries = sorted({n_days * index // loads for index in range(loads + 1)})
        for start, end in pairwise(boundaries):
            self.load(
                lines,
                min_date + timedelta(days=start),
                min_date + timedelta(days=end - 1),
            )


def _arrived_between(start_date: date, end_date: date) -> Column:
    arrived_at = F.col("arrived_at")
    return (arrived_at >= utc_midnight(start_date)) & (
        arrived_at < utc_midnight(end_date, days_later=1)
    )
