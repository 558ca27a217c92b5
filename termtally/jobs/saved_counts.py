"""Maintenance jobs for packed count records whose source text is no longer available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.counting import CORPUS_SCOPE, rollup_counts
from termtally.operators.words import remove_short_tokens, remove_stop_words
from termtally.rules import Rules
from termtally.sources.batches import BatchLog, summed_by
from termtally.sources.saved_counts import unpack_records, valid_file_records

_INT32_MODULUS = 1 << 32


def reconcile_totals(records: DataFrame) -> DataFrame:
    """Return the words in each run whose total differs from the sum of their per-file counts.

    `fault` is ``no_total``, ``no_files``, ``overflow`` (32-bit wraparound) or ``mismatch``.
    """
    is_total = F.col("scope") == CORPUS_SCOPE
    is_parseable = F.col("reason").isNull() | (F.col("reason") == "count_below_one")
    sums = (
        unpack_records(records)
        .filter(is_parseable)
        .groupBy("run_id", "word")
        .agg(
            F.sum(F.when(is_total, F.col("cnt"))).alias("total_cnt"),
            F.sum(F.when(~is_total, F.col("cnt"))).alias("files_cnt"),
        )
    )
    total = F.col("total_cnt")
    per_file_sum = F.col("files_cnt")
    error_type = (
        F.when(total.isNull(), "no_total")
        .when(per_file_sum.isNull(), "no_files")
        .when((total - per_file_sum) % _INT32_MODULUS == 0, "overflow")
        .otherwise("mismatch")
    )
    return sums.filter(~total.eqNullSafe(per_file_sum)).withColumn("fault", error_type)


def refilter(records: DataFrame, rules: Rules) -> DataFrame:
    """Apply stricter stop word and minimum length filters, and recompute each run's totals.

    Stored words are used as is: they are not lowercased, scrubbed or checked for digits.
    """
    length_filtered = remove_short_tokens(valid_file_records(records), rules.min_length)
    return rollup_counts(remove_stop_words(length_filtered, rules), within=["run_id"])


class MergedCorpusTable:
    """Persistent corpus totals with idempotent merges of legacy records and new collections."""

    _SCHEMA = "word string, legacy_cnt long, fresh_cnt long, cnt long"

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path)

    def read(self) -> DataFrame:
        """Return ``word, legacy_cnt, fresh_cnt, cnt``."""
        return self.log.read("totals", self._SCHEMA).drop("batch_no")

    def merge_records(self, name: str, records: DataFrame) -> bool:
        """Add the valid per-file records; return False if `name` was already merged."""
        return self._merge(name, valid_file_records(records), "legacy_cnt")

    def merge_counts(self, name: str, counts: DataFrame) -> bool:
        """Add a collection's ``word, cnt`` rows; return False if `name` was already merged."""
        return self._merge(name, counts, "fresh_cnt")

    def _merge(self, name: str, counts: DataFrame, target_column: str) -> bool:
        if self.log.find(name):
            return False
        new_counts = counts.select("word", "cnt", F.col("cnt").alias(target_column))
        combined = self.read().unionByName(new_counts, allowMissingColumns=True)
        merged = summed_by("word")(combined.fillna(0))
        with self.log.writing(name, replaces=self.log.live()) as batch:
            merged.write.parquet(self.log.location(batch, "totals"))
        return True
