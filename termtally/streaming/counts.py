"""Count tables updated incrementally from streams of lines or file changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termtally.jobs.file_counts import FileCountTable
from termtally.operators.counting import count_words
from termtally.operators.versions import changed_versions
from termtally.operators.words import explode_words
from termtally.rules import Rules
from termtally.sources.batches import StoredTable, appended, latest_by, summed_by
from termtally.storage import pin
from termtally.streaming.job import StreamJob, foreach_batch_writer


class RunningCounts(StreamJob):
    """Maintains ``word, cnt, first_written, last_written`` from a stream of lines."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules):
        super().__init__(spark, path, rules)
        schema = (
            "word string, cnt long, first_written timestamp, last_written timestamp"
        )
        self._table = StoredTable(
            spark, f"{path}/dictionary", schema, latest_by("word")
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        word_stats_df = (
            explode_words(stream_df, self.rules, "written_at")
            .groupBy("word")
            .agg(
                F.count("*").alias("cnt"),
                F.min("written_at").alias("first_written"),
                F.max("written_at").alias("last_written"),
            )
        )
        return {"dictionary": foreach_batch_writer(word_stats_df, self._table.add)}


class DistinctLineCounts(StreamJob):
    """Maintains ``file_name, word, cnt`` from a stream of lines, deduplicated by `line_id`.

    Every id is persisted, so a line is counted once no matter how late it or its duplicates
    arrive. Duplicates carry the `arrived_at` of the first delivery, so each batch only needs to
    scan the stored ids within its own time range.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules):
        super().__init__(spark, path, rules)
        schema = "file_name string, word string, cnt long"
        self._table = StoredTable(
            spark, f"{path}/counts", schema, summed_by("file_name", "word")
        )
        self._seen = StoredTable(
            spark, f"{path}/seen", "line_id long, arrived long", appended
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": foreach_batch_writer(stream_df, self._store)}

    def _store(self, batch_name: str, lines_df: DataFrame) -> bool:
        if not self._seen.log.find(batch_name):
            arrived = F.unix_micros("arrived_at").alias("arrived")
            ids_df = pin(lines_df.select("line_id", arrived).distinct())
            min_arrived, max_arrived = ids_df.agg(
                F.min("arrived"), F.max("arrived")
            ).first()
            seen_ids_df = self._seen.read().filter(
                F.col("arrived").between(min_arrived, max_arrived)
            )
            self._seen.add(batch_name, ids_df.join(seen_ids_df, "line_id", "left_anti"))
        deduplicated_df = lines_df.select(
            "line_id", "file_name", "line"
        ).dropDuplicates(["line_id"])
        new_lines_df = deduplicated_df.join(
            self._seen.read_batch(batch_name), "line_id", "left_semi"
        )
        return self._table.add(
            batch_name, count_words(new_lines_df, self.rules, "file_name")
        )


class ChangingCorpusTotals(StreamJob):
    """Maintains ``word, cnt, n_files`` from a stream of file upserts and deletes in any order.

    State is kept in the per-file count table, which is used to retract the counts of a
    superseded version, so no text has to be kept in the state store.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules):
        super().__init__(spark, path, rules)
        self._table = FileCountTable(spark, f"{path}/files", rules)

    def read(self) -> DataFrame:
        return self._table.totals()

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "files": foreach_batch_writer(
                changed_versions(stream_df), self._table.merge
            )
        }
