"""Incrementally refresh text reports from a stored count table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.functions.names import base_name, label
from termtally.jobs.file_counts import FileCountTable
from termtally.operators.counting import LIST_KEY, list_key_columns
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.sources.report_shelf import VersionedReportStore
from termtally.storage import temporary_pins
from termtally.validation import require_positive


class _Refresh(NamedTuple):
    """Refresh state, encoded in the publication name."""

    number: int = 0
    k: int = 0
    batches_seen: int = 0

    @classmethod
    def latest(cls, store: VersionedReportStore) -> "_Refresh":
        names = store.publications()
        return cls(*map(int, names[-1].split("."))) if names else cls()

    @property
    def name(self) -> str:
        return ".".join(map(str, self))


def refresh_reports(
    table: FileCountTable, store: VersionedReportStore, k: int = DEFAULT_K
) -> DataFrame:
    """Recompute rankings for the corpus and for labels whose files changed since the last refresh.

    Only reports whose content changed are written. All labels are ranked on the first refresh
    and whenever `k` changes. Returns the rows of `VersionedReportStore.outcomes`.
    """
    require_positive("k", k)
    previous = _Refresh.latest(store)
    current = _Refresh(previous.number + 1, k, len(table.log.finished()))
    if (current.k, current.batches_seen) == (previous.k, previous.batches_seen):
        store.align_folder()
        return store.outcomes(None)
    start_batch_no = previous.batches_seen if k == previous.k else 0
    changed_files = table.versions().filter(F.col("batch_no") >= start_batch_no)

    group_key = list_key_columns(F.lit(False), label(base_name(F.col("file_path"))))
    corpus_key = list_key_columns(F.lit(True), F.lit(None))
    report_keys = F.inline(F.array(F.struct(*group_key), F.struct(*corpus_key)))
    affected_keys = changed_files.select(report_keys).distinct()
    with temporary_pins():
        group_counts = (
            join_lookup(
                table.counts().select(*group_key, "word", "cnt"),
                affected_keys,
                LIST_KEY,
                "left_semi",
            )
            .groupBy(*LIST_KEY, "word")
            .agg(F.sum("cnt").alias("cnt"))
        )
        corpus_counts = table.totals().select(*corpus_key, "word", "cnt")
        store.publish(
            current.name, top_k(group_counts.union(corpus_counts), k), affected_keys
        )
    return store.outcomes(current.name)
