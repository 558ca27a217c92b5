"""Top-k rankings updated incrementally from streams."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termtally.functions.names import label
from termtally.functions.numbers import floor_divide
from termtally.operators.counting import LIST_KEY, build_count_table, count_words
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.rules import Rules
from termtally.sources.batches import StoredTable, appended, latest_by, summed_by
from termtally.sources.report_shelf import (
    ENTRIES_FIELD,
    VersionedReportStore,
    collect_ranked_entries,
)
from termtally.sources.tables import SCHEMAS
from termtally.storage import pin
from termtally.streaming.job import StreamJob, foreach_batch_writer
from termtally.validation import require_positive

_MICROSECOND = timedelta(microseconds=1)


class FolderReports(StreamJob):
    """Maintains top-k reports per file label and for the corpus as files arrive.

    Full counts are kept in Spark's state store, which emits only the counts that a batch changed.
    Counts never decrease, so a list's new top k is drawn from its previous top k and the updated
    words. Each batch therefore ranks only those rows, and the result is still exact. `publish_to`
    is a plain folder that is kept in sync with the current reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules,
        k: int = DEFAULT_K,
        publish_to: str | None = None,
    ):
        super().__init__(spark, path, rules, k)
        require_positive("k", k)
        self._k = k
        self.shelf = VersionedReportStore(spark, f"{path}/reports", publish_to)

    def read(self) -> DataFrame:
        return self.shelf.read()

    def start(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        self.shelf.align_folder()
        return super().start(stream_df, **trigger)

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        counts_df = build_count_table(stream_df, self.rules, label(F.col("file_name")))
        return {"reports": foreach_batch_writer(counts_df, self._store)}

    def _store(self, batch_name: str, updates_df: DataFrame) -> bool:
        if batch_name in self.shelf.publications():
            return False
        batch_top_k_df = pin(top_k(updates_df, self._k))
        previous_top_k_df = self.shelf.read(
            batch_top_k_df.filter(F.col("rnk") == 1).select(*LIST_KEY)
        )
        # A list has at most 2k rows here, so one shuffle can serve both merging and ranking.
        candidates_df = previous_top_k_df.unionByName(batch_top_k_df).repartition(
            *LIST_KEY
        )
        counts_df = candidates_df.groupBy(*LIST_KEY, "word").agg(
            F.max("cnt").alias("cnt")
        )
        return self.shelf.publish(batch_name, top_k(counts_df, self._k))


class WindowedTopWords(StreamJob):
    """Maintains ``window_start, rnk, word, cnt`` for sliding windows over `written_at`.

    Open windows are included. A line is counted if its arrival delay is between zero and
    `lateness`, and is quarantined otherwise. This is decided per row, so the result is independent
    of batch boundaries and stream order. Counts are stored per *pane*, the longest interval that no
    window boundary splits, and each batch re-ranks only the windows containing its panes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules,
        k: int = 10,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        lateness: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, path, rules, k, length, slide, lateness)
        require_positive("k", k)
        if not timedelta(0) < slide <= length:
            raise ValueError(
                f"slide must be positive and at most {length}, got {slide}"
            )
        self._k = k
        self._lateness = lateness // _MICROSECOND
        self._pane_micros = math.gcd(length // _MICROSECOND, slide // _MICROSECOND)
        pane_duration = self._pane_micros * _MICROSECOND
        self._length = length // pane_duration
        self._slide = slide // pane_duration
        self._panes = StoredTable(
            spark,
            f"{path}/panes",
            "word string, cnt long, pane long",
            summed_by("pane", "word"),
            sort_by=["pane"],
        )
        schema = f"window_start timestamp, {ENTRIES_FIELD}"
        self._lists = StoredTable(
            spark, f"{path}/windows", schema, latest_by("window_start")
        )
        schema = f"{SCHEMAS['text_lines']}, reason string"
        self._set_aside = StoredTable(spark, f"{path}/set_aside", schema, appended)

    def read(self) -> DataFrame:
        return self._lists.read().select("window_start", F.inline("entries"))

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines, with the `reason` they were not counted."""
        return self._set_aside.read()

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
        reason = (
            F.when(F.col("written_at").isNull(), "no_written_at")
            .when(delay < 0, "early")
            .when(delay > self._lateness, "late")
        )
        return {
            "windows": foreach_batch_writer(
                stream_df.withColumn("reason", reason), self._store
            )
        }

    def _store(self, batch_name: str, lines_df: DataFrame) -> bool:
        is_on_time = F.col("reason").isNull()
        self._set_aside.add(batch_name, lines_df.filter(~is_on_time))
        pane = floor_divide(F.unix_micros("written_at"), self._pane_micros)
        on_time_df = lines_df.filter(is_on_time).withColumn("pane", pane)
        self._panes.add(batch_name, count_words(on_time_df, self.rules, "pane"))
        return self._lists.add(
            batch_name, self._rank(self._panes.read_batch(batch_name).select("pane"))
        )

    def _rank(self, changed_panes_df: DataFrame) -> DataFrame:
        """Return an array of top-k entries for each window that contains a changed pane."""
        pane, first_pane = F.col("pane"), F.col("first")
        window_ids = F.sequence(
            floor_divide(pane - self._length, self._slide) + 1,
            floor_divide(pane, self._slide),
        )
        windows_df = (
            changed_panes_df.distinct()
            .select(F.explode(window_ids).alias("number"))
            .distinct()
        )
        window_panes_df = pin(
            windows_df.select(
                (F.col("number") * self._slide).alias("first")
            ).withColumn(
                "pane", F.explode(F.sequence(first_pane, first_pane + self._length - 1))
            )
        )
        min_pane, max_pane = window_panes_df.agg(F.min(pane), F.max(pane)).first()
        pane_counts_df = self._panes.read().filter(pane.between(min_pane, max_pane))
        window_start = F.timestamp_micros(first_pane * self._pane_micros).alias(
            "window_start"
        )
        joined_df = join_lookup(pane_counts_df, window_panes_df, ["pane"])
        counts_df = joined_df.groupBy(window_start, "word").agg(
            F.sum("cnt").alias("cnt")
        )
        return collect_ranked_entries(
            top_k(counts_df, self._k, ["window_start"]), "window_start"
        )
