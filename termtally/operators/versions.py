"""File versions built from an initial snapshot and a change log of puts and deletes.

A *version* has the columns ``file_path, changed_at, change_id, body``. Versions of a path are
ordered by `changed_at`, then `change_id`. Both are null for an original, so it sorts before every
change. A delete is a tombstone: a version with an empty body. Rows with the same `VERSION` key are
duplicates. Jobs select versions using metadata only, then fetch the bodies they need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.names import is_hidden
from termtally.functions.text import drop_byte_order_mark
from termtally.operators.counting import count_words
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import top_k
from termtally.operators.spreading import spread, tasks_by_input
from termtally.operators.words import texts_to_lines
from termtally.rules import Rules

STAMP = ("changed_at", "change_id")
VERSION = ("file_path", *STAMP)

_BODY_BYTES_PER_TASK = 4 << 20


def original_versions(files: DataFrame) -> DataFrame:
    """Convert ``file_path, body`` rows to versions, excluding hidden paths."""
    return files.filter(~is_hidden(F.col("file_path"))).select(
        "file_path",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        "body",
    )


def changed_versions(changes: DataFrame) -> DataFrame:
    """Convert puts and deletes to versions, excluding other change kinds and hidden paths."""
    kind = F.col("change_kind")
    body = F.coalesce(F.when(kind == "put", F.col("body")), F.lit(""))
    valid_changes = changes.filter(
        kind.isin("put", "delete") & ~is_hidden(F.col("file_path"))
    )
    return valid_changes.select("file_path", *STAMP, body.alias("body"))


def newest_first() -> list[Column]:
    """Return a sort order with the latest change first and the original version last."""
    return [F.desc_nulls_last(name) for name in STAMP]


def get_version_metadata(versions: DataFrame) -> DataFrame:
    """Return each distinct version key with its row count as `copies`, without the body."""
    return versions.groupBy(*VERSION).agg(F.count("*").alias("copies"))


def get_latest_metadata(metadata: DataFrame, *by: str) -> DataFrame:
    """Return the latest version for each combination of path and optional `by` columns."""
    return top_k(metadata, 1, ["file_path", *by], newest_first()).drop("rnk")


def estimate_count_tasks(versions: DataFrame) -> int:
    """Return the number of tasks needed to keep each task's per-version word aggregation small."""
    return tasks_by_input(versions, _BODY_BYTES_PER_TASK)


def count_selected_versions(
    versions: DataFrame, metadata: DataFrame, rules: Rules, *by: str
) -> DataFrame:
    """Count words in the versions listed in `metadata`, with a bounded amount of text per task."""
    selected = join_lookup(versions, metadata, VERSION, null_safe=True)
    return count_distinct_versions(
        spread(selected, estimate_count_tasks(versions)), rules, *by
    )


def count_distinct_versions(versions: DataFrame, rules: Rules, *by: str) -> DataFrame:
    """Like `count_version_words`, but divide by `copies` so that duplicate rows count once.

    Dividing after aggregation avoids a shuffle to deduplicate. Versions with different `copies`
    values are not summed together, even if their `by` columns match.
    """
    counts = count_version_words(versions, rules, *by, "copies")
    return counts.select(*by, "word", F.expr("cnt div copies").alias("cnt"))


def count_version_words(versions: DataFrame, rules: Rules, *by: str) -> DataFrame:
    """Count the words in `body` as `cnt`, grouped by the `by` columns and `word`."""
    lines = texts_to_lines(versions, drop_byte_order_mark(F.col("body")), rules, *by)
    return count_words(lines, rules, *by)
