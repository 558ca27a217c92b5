"""A persistent table of per-file word counts, maintained through upserts and deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.fingerprints import require_same_settings
from termtally.operators.joins import join_lookup, null_safe_join
from termtally.operators.versions import (
    STAMP,
    VERSION,
    count_distinct_versions,
    get_latest_metadata,
    get_version_metadata,
)
from termtally.rules import Rules
from termtally.sources.batches import DEFAULT_FAN_IN, Batch, BatchLog, summed_by
from termtally.storage import pin, temporary_pins
from termtally.validation import require_positive

_VERSIONS_SCHEMA = "file_path string, changed_at timestamp, change_id long, shard int"
_COUNTS_SCHEMA = "file_path string, word string, cnt long, shard int"
_TOTALS_SCHEMA = "word string, cnt long, n_files long"


class FileCountTable:
    """Word counts for the latest version of each path, along with corpus totals.

    Each batch tokenizes only the files it changes. It stores their version metadata, their new
    counts, which supersede all earlier rows for those paths, and the deltas to the totals.
    A deleted file keeps its metadata as a tombstone so that an older upsert cannot restore it.
    Every `fan_in` batches at the same level are compacted into one, dropping superseded rows.

    Metadata and counts are hash-partitioned by path into `shards` directories, and a batch reads
    only the shards containing its paths. Use about one shard per gigabyte of expected counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules,
        fan_in: int = DEFAULT_FAN_IN,
        shards: int = 8,
    ):
        require_positive("shards", shards)
        self.log = BatchLog(spark, path)
        self._rules = rules
        self._fan_in = fan_in
        self._shards = shards

    def versions(self) -> DataFrame:
        """Return the current `changed_at`, `change_id` and `batch_no` for each path."""
        return self._versions(self.log.live())

    def counts(self) -> DataFrame:
        """Return ``file_path, word, cnt`` for the current file versions."""
        return self._counts(self.log.live())

    def totals(self) -> DataFrame:
        """Return ``word, cnt, n_files`` aggregated over the current file versions."""
        return self._totals(self.log.live())

    @temporary_pins()
    def merge(self, name: str, versions: DataFrame) -> bool:
        """Merge a batch of possibly out-of-order versions; return False if already applied.

        Batches are identified by `name`. `versions` is scanned twice: once for metadata and once
        for the contents of the latest versions.
        """
        require_same_settings(
            self.log.spark, self.log.path, self._rules.fingerprint, self._shards
        )
        if self.log.find(name):
            return False
        metadata = pin(get_version_metadata(versions))
        shard_filter = F.col("shard").isin(
            metadata.agg(F.collect_set(self._shard())).first()[0]
        )
        updates = pin(
            self._newer_than_stored(get_latest_metadata(metadata), shard_filter)
        )
        superseded_keys = updates.select("file_path", "batch_no").dropna()
        stored_counts = self.log.read("counts", _COUNTS_SCHEMA).filter(shard_filter)
        replaced = join_lookup(
            stored_counts, superseded_keys, superseded_keys.columns, "left_semi"
        )
        with self.log.writing(name) as batch:
            counts = count_distinct_versions(
                _select_latest_version_rows(updates, versions, metadata),
                self._rules,
                "file_path",
            )
            self._write_shards(counts, batch, "counts")
            added = self.log.read("counts", _COUNTS_SCHEMA, [batch])
            deltas = summed_by("word")(
                _to_signed_deltas(added, 1).union(_to_signed_deltas(replaced, -1))
            )
            deltas.write.parquet(self.log.location(batch, "totals"))
            self._write_shards(updates.select(*VERSION), batch, "versions")
        while batches_to_compact := self.log.due_for_compaction(self._fan_in):
            self._fold(batches_to_compact)
        return True

    def compact(self) -> None:
        """Rewrite the table as one batch, dropping counts for superseded and deleted versions."""
        self._fold(self.log.live())

    def _fold(self, batches: Sequence[Batch]) -> None:
        with self.log.writing(replaces=batches) as batch:
            self._write_shards(self._counts(batches), batch, "counts")
            self._totals(batches).write.parquet(self.log.location(batch, "totals"))
            self._write_shards(
                self._versions(batches).drop("batch_no"), batch, "versions"
            )

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("file_path"), F.lit(self._shards)).cast("int")

    def _write_shards(self, df: DataFrame, batch: Batch, table: str) -> None:
        sharded = df.withColumn("shard", self._shard()).hint("rebalance", "shard")
        ordered = sharded.sortWithinPartitions("shard", "file_path")
        ordered.write.partitionBy("shard").parquet(self.log.location(batch, table))

    def _versions(
        self, batches: Sequence[Batch], shards: Column | str = "true"
    ) -> DataFrame:
        stored = self.log.read("versions", _VERSIONS_SCHEMA, batches).filter(shards)
        version_aggs = [F.max_by(name, "batch_no").alias(name) for name in STAMP]
        return stored.groupBy("file_path").agg(
            *version_aggs, F.max("batch_no").alias("batch_no")
        )

    def _counts(self, batches: Sequence[Batch]) -> DataFrame:
        counts = self.log.read("counts", _COUNTS_SCHEMA, batches)
        # Only paths written after the oldest batch can have superseded rows.
        if later_batches := batches[1:]:
            latest = self._versions(later_batches).select(
                "file_path", F.col("batch_no").alias("newest")
            )
            counts = join_lookup(counts, latest, ["file_path"], "left").filter(
                F.col("newest").isNull() | (F.col("batch_no") == F.col("newest"))
            )
        return counts.select("file_path", "word", "cnt")

    def _totals(self, batches: Sequence[Batch]) -> DataFrame:
        totals = summed_by("word")(self.log.read("totals", _TOTALS_SCHEMA, batches))
        return totals.filter((F.col("cnt") != 0) | (F.col("n_files") != 0))

    def _newer_than_stored(self, metadata: DataFrame, shards: Column) -> DataFrame:
        current = self._versions(self.log.live(), shards)
        stored = current.select(
            "file_path", "batch_no", _version_stamp().alias("stored")
        )
        is_newer = F.col("stored").isNull() | (_version_stamp() > F.col("stored"))
        return (
            metadata.join(stored, "file_path", "left").filter(is_newer).drop("stored")
        )


def _select_latest_version_rows(
    latest: DataFrame, versions: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the rows of `versions` that match `latest`, with their `copies` count.

    The lookup contains only superseded or duplicated versions. An initial load has none, so file
    contents are not shuffled regardless of input size.
    """
    copies = F.col("copies")
    copy_counts = null_safe_join(
        metadata.drop("copies"), latest.drop("batch_no"), VERSION, "left"
    )
    stale_or_duplicate = copy_counts.fillna({"copies": 0}).filter(copies != 1)
    joined = join_lookup(versions, stale_or_duplicate, VERSION, "left", null_safe=True)
    return joined.fillna({"copies": 1}).filter(copies > 0)


def _version_stamp() -> Column:
    return F.struct(*STAMP)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        "word", (F.col("cnt") * sign).alias("cnt"), F.lit(sign).alias("n_files")
    )
