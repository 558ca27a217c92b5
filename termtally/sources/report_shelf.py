"""Versioned text reports, updated incrementally as their collection changes."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.counting import LIST_KEY
from termtally.operators.joins import null_safe_join
from termtally.sources.batches import StoredTable, latest_by
from termtally.sources.report_folder import ReportFolder
from termtally.sources.reports import report_path, write_reports
from termtally.storage import pin, temporary_pins

ENTRIES_FIELD = "entries array<struct<rnk: long, word: string, cnt: long>>"

_INDEX_SCHEMA = (
    f"scope string, grp string, {ENTRIES_FIELD}, n_lines long,"
    " outcome string, publication string, edition string"
)


def collect_ranked_entries(ranked: DataFrame, *by: str) -> DataFrame:
    """Aggregate each top-k list into one row with an `entries` array sorted by rank."""
    entries = F.sort_array(F.collect_list(F.struct("rnk", "word", "cnt")))
    return ranked.groupBy(*by).agg(entries.alias("entries"))


class VersionedReportStore:
    """Versioned reports with an index that maps each report to its current version.

    Each version (`edition`) is a report directory containing only the lists that changed, so
    unchanged reports are never rewritten. A report is removed by marking it as such in the index.
    The index is committed last, so readers always see a consistent snapshot.

    For consumers that cannot read the index, `publish_to` is the path of a `ReportFolder` that is
    synced on every publication.
    """

    def __init__(self, spark: SparkSession, path: str, publish_to: str | None = None):
        self._path = path
        self._folder = ReportFolder(spark, publish_to) if publish_to else None
        self._aligned = False
        self._index = StoredTable(
            spark, f"{path}/index", _INDEX_SCHEMA, latest_by(*LIST_KEY)
        )

    def publications(self) -> list[str]:
        """List the names of committed publications, oldest first."""
        return self._index.log.names()

    def files(self) -> DataFrame:
        """Return ``scope, grp, path`` for the text file of each current report."""
        path = F.concat_ws("/", F.lit(self._path), "edition", report_path())
        return (
            self._index.read()
            .filter(F.col("n_lines") > 0)
            .select(*LIST_KEY, path.alias("path"))
        )

    def read(self, list_keys: DataFrame | None = None) -> DataFrame:
        """Return ``scope, grp, rnk, word, cnt`` for all current reports or only `list_keys`."""
        return self._index.read(list_keys).select(*LIST_KEY, F.inline("entries"))

    def outcomes(self, name: str | None) -> DataFrame:
        """Summarize the latest publication, identified by `name` (None if nothing was published).

        Returns ``scope, grp, outcome, n_lines`` for every list with a report before or after it,
        where `outcome` is ``added``, ``removed``, ``rewritten`` or ``unchanged``.
        """
        is_changed = F.col("publication") == F.lit(name)
        outcome = F.when(is_changed, F.col("outcome")).otherwise("unchanged")
        reports = self._index.read().filter(is_changed | (F.col("n_lines") > 0))
        return reports.select(*LIST_KEY, outcome.alias("outcome"), "n_lines")

    def align_folder(self) -> None:
        """Reconcile the `publish_to` directory with the index, unless it is known to be in sync."""
        if self._folder and not self._aligned and self.publications():
            self._folder.publish(self.read())
            self._aligned = True

    @temporary_pins()
    def publish(
        self, name: str, ranked: DataFrame, affected_keys: DataFrame | None = None
    ) -> bool:
        """Write the lists in `ranked` that differ from their current versions.

        Args:
            name: Idempotency key of the publication. Reusing one writes nothing and returns False.
            ranked: New top-k lists.
            affected_keys: Distinct ``scope, grp`` of lists to remove if absent from `ranked`.
        """
        if name in self.publications():
            return False
        incoming = collect_ranked_entries(ranked, *LIST_KEY)
        if affected_keys is not None:
            combined = incoming.unionByName(affected_keys, allowMissingColumns=True)
            incoming = combined.groupBy(*LIST_KEY).agg(
                F.max("entries").alias("entries")
            )
        changed = pin(self._differences(pin(incoming)))
        version_dir = f"editions/{uuid4().hex}"
        entries = changed.select(*LIST_KEY, F.inline("entries"))
        write_reports(entries, f"{self._path}/{version_dir}")
        metadata_cols = {"publication": F.lit(name), "edition": F.lit(version_dir)}
        was_aligned, self._aligned = self._aligned, False
        self._index.add(name, changed.withColumns(metadata_cols))
        if was_aligned:
            self._folder.update(entries, withdrawn=changed.filter("n_lines = 0"))
            self._aligned = True
        self.align_folder()
        return True

    def _differences(self, incoming: DataFrame) -> DataFrame:
        existing = self._index.read(incoming.select(*LIST_KEY)).select(
            *LIST_KEY, "entries"
        )
        joined = null_safe_join(
            incoming, existing.toDF(*LIST_KEY, "old_entries"), LIST_KEY, "left"
        )
        old, new = F.col("old_entries"), F.col("entries")
        outcome = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("rewritten")
        )
        n_lines = F.coalesce(F.array_size(new), F.lit(0)).cast("long")
        return joined.filter(~old.eqNullSafe(new)).select(
            *LIST_KEY, new, n_lines.alias("n_lines"), outcome.alias("outcome")
        )
