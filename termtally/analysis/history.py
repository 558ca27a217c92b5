"""Word count history for a versioned corpus. Each version is tokenized once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtally.functions.dates import utc_date
from termtally.operators.counting import global_aggregate
from termtally.operators.ordering import with_preceding_items
from termtally.operators.ranking import DEFAULT_K, top_k
from termtally.operators.spreading import pin_spread
from termtally.operators.versions import (
    changed_versions,
    count_selected_versions,
    estimate_count_tasks,
    get_latest_metadata,
    newest_first,
    original_versions,
    get_version_metadata,
)
from termtally.rules import Rules
from termtally.storage import pin


def compute_word_deltas(
    files: DataFrame, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Return ``change_id, word, file_path, old_cnt, new_cnt`` for each count a change modifies."""
    versions = original_versions(files).union(changed_versions(changes))
    metadata = get_version_metadata(versions).withColumn("own", F.array("change_id"))
    affected_versions = (
        with_preceding_items(metadata, ["file_path"], newest_first(), "own", 1, "newer")
        .withColumn("next_id", F.get("newer", 0))
        .filter(F.coalesce("change_id", "next_id").isNotNull())
        .drop("own", "newer")
    )

    # A version's counts are `new_cnt` for its own change and `old_cnt` for the next change.
    zero = F.lit(0).cast("long")
    stacked_counts = F.stack(F.lit(2), "change_id", zero, "cnt", "next_id", "cnt", zero)
    deltas = (
        count_selected_versions(
            versions, affected_versions, rules, "file_path", "change_id", "next_id"
        )
        .select(
            "file_path", "word", stacked_counts.alias("change_id", "old_cnt", "new_cnt")
        )
        .filter(F.col("change_id").isNotNull())
        .groupBy("change_id", "word", "file_path")
        .agg(F.sum("old_cnt").alias("old_cnt"), F.sum("new_cnt").alias("new_cnt"))
        .filter(F.col("old_cnt") != F.col("new_cnt"))
    )
    return pin_spread(deltas, estimate_count_tasks(versions))


def daily_top_words(
    files: DataFrame, changes: DataFrame, rules: Rules, k: int = DEFAULT_K
) -> DataFrame:
    """Return ``day_utc, rnk, word, cnt``: the top `k` words at the end of each day with a change.

    Each word's count is stored as intervals of days over which it is constant. Only intervals that
    could reach the top `k` are exploded into days, which avoids a vocabulary-by-days cross product.
    """
    dates = changes.select(utc_date(F.col("changed_at")).alias("day")).distinct()
    days = global_aggregate(pin(dates), F.sort_array(F.collect_list("day")))
    versions = original_versions(files).union(changed_versions(changes))
    # Days are numbered from 1. Original versions are valid from day 1 unless replaced that day.
    day_no = F.coalesce(F.array_position(days, utc_date(F.col("changed_at"))), F.lit(1))
    latest_per_day = get_latest_metadata(
        get_version_metadata(versions).withColumn("since", day_no.cast("int")), "since"
    )
    valid_until = F.lead("since").over(Window.partitionBy("file_path").orderBy("since"))
    counts = count_selected_versions(
        versions,
        latest_per_day.withColumn("until", valid_until),
        rules,
        "since",
        "until",
    )

    deltas = F.stack(F.lit(2), "since", "cnt", "until", -F.col("cnt")).alias(
        "since", "change"
    )
    word_window = Window.partitionBy("word").orderBy("since")
    intervals = pin(
        counts.select("word", deltas)
        .filter(F.col("since").isNotNull())
        .groupBy("word", "since")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
        .select(
            "word",
            "since",
            F.coalesce(F.lead("since").over(word_window) - 1, F.size(days)).alias(
                "through"
            ),
            F.sum("change").over(word_window).alias("cnt"),
        )
    )
    interval_days = F.slice(days, F.col("since"), F.col("through") - F.col("since") + 1)
    candidates = intervals.filter(F.col("cnt") >= _top_k_lower_bound(intervals, k))
    daily_counts = candidates.select(
        F.explode(interval_days).alias("day_utc"), "word", "cnt"
    )
    return top_k(daily_counts, k, ["day_utc"])


def _top_k_lower_bound(intervals: DataFrame, k: int) -> int:
    """Return a count that at least `k` words reach on every day, or 1 if there is none."""
    min_counts = (
        intervals.groupBy("word")
        .agg(F.min("since").alias("since"), F.min("cnt").alias("cnt"))
        .filter((F.col("since") == 1) & (F.col("cnt") > 0))
    )
    kth_row = top_k(min_counts, k, by=()).filter(F.col("rnk") == k).first()
    return kth_row.cnt if kth_row else 1
