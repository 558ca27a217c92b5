"""Alerts for words whose relative frequency surges, by day of arrival."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termtally.functions.dates import utc_date
from termtally.functions.numbers import exact_product
from termtally.operators.counting import count_words
from termtally.operators.joins import join_lookup
from termtally.rules import Rules
from termtally.sources.batches import StoredTable, latest_by, summed_by
from termtally.streaming.job import StreamJob, foreach_batch_writer

BASELINE_DAYS = 7


def detect_surges(
    daily_counts_df: DataFrame, min_count: int, min_lift: int
) -> DataFrame:
    """Return ``day_utc, word, cnt, prior_cnt, lift`` for the surges in ``day_utc, word, cnt``.

    `lift` is a word's relative frequency on a day divided by that in the preceding baseline days.
    Its baseline count is smoothed by adding one, so lift is also defined for new words. Days
    without a baseline have no surges.
    """
    cnt, day_offset = F.col("cnt"), F.col("ahead")
    totals_df = (
        daily_counts_df.groupBy("day_utc")
        .agg(F.sum(cnt).alias("cnt"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .groupBy(F.date_add("day_utc", day_offset).alias("day_utc"))
        .agg(
            F.sum(F.when(day_offset == 0, cnt)).alias("size"),
            F.sum(F.when(day_offset > 0, cnt)).alias("prior_size"),
        )
    )
    baseline = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("day_utc"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_prior_df = daily_counts_df.withColumn(
        "prior_cnt", F.coalesce(F.sum(cnt).over(baseline), F.lit(0))
    )
    day_total = F.col("size")
    prior_total = F.col("prior_size")
    smoothed_prior = F.col("prior_cnt") + 1
    lift = ((cnt / day_total) / (smoothed_prior / prior_total)).alias("lift")
    meets_min_lift = exact_product(cnt, prior_total) >= exact_product(
        smoothed_prior * min_lift, day_total
    )
    return (
        join_lookup(with_prior_df.filter(cnt >= min_count), totals_df, ["day_utc"])
        .filter(meets_min_lift)
        .select("day_utc", "word", "cnt", "prior_cnt", lift)
    )


class TrendingWords(StreamJob):
    """Detects trending words in a stream of lines, writing each alert once.

    Counts are partitioned by arrival date. A day is evaluated once a line from a later day shows
    that it is complete, reading only the partitions for that day and its baseline. Late data for
    an evaluated day triggers re-evaluation, and only the alerts that change are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules,
        min_count: int = 10,
        min_lift: int = 5,
    ):
        super().__init__(spark, path, rules, min_count, min_lift)
        self._min_count = min_count
        self._min_lift = min_lift
        self._daily = StoredTable(
            spark,
            f"{path}/daily",
            "word string, cnt long, day_utc date",
            summed_by("day_utc", "word"),
            partition_by=["day_utc"],
        )
        schema = "day_utc date, word string, alert struct<cnt: long, prior_cnt: long, lift: double>"
        self._alerts = StoredTable(
            spark, f"{path}/alerts", schema, latest_by("day_utc", "word")
        )

    def read(self) -> DataFrame:
        return (
            self._alerts.read()
            .dropna(subset="alert")
            .select("day_utc", "word", "alert.*")
        )

    def finish(self) -> None:
        """Evaluate the final day. Call this only after the stream has ended."""
        if last_day := self._daily.read().agg(F.max("day_utc")).first()[0]:
            self._judge("end", last_day, last_day)

    def _writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        lines_df = stream_df.select(
            utc_date(F.col("arrived_at")).alias("day_utc"), "line"
        )
        return {"alerts": foreach_batch_writer(lines_df, self._store)}

    def _store(self, batch_name: str, lines_df: DataFrame) -> bool:
        counts_df = count_words(lines_df, self.rules, "day_utc")
        is_new = self._daily.add(batch_name, counts_df.hint("rebalance", "day_utc"))
        day_bounds = F.min("day_utc"), F.date_sub(F.max("day_utc"), 1)
        first_changed_day, last_complete_day = (
            self._daily.read_batch(batch_name).agg(*day_bounds).first()
        )
        if first_changed_day:
            self._judge(batch_name, first_changed_day, last_complete_day)
        return is_new

    def _judge(
        self, batch_name: str, first_changed_day: date, last_complete_day: date
    ) -> None:
        """Update alerts for complete days that are new or whose counts or baseline changed."""
        last_evaluated = [
            date.fromisoformat(name.split()[0])
            for name in self._alerts.log.names()[-1:]
        ]
        last_day = max([last_complete_day, *last_evaluated])
        day = F.col("day_utc")
        in_scan_range = in_alert_range = day <= last_day
        if last_evaluated:
            first_day = F.least(
                F.lit(first_changed_day), F.date_add(F.lit(last_evaluated[0]), 1)
            )
            in_scan_range &= day >= F.date_sub(first_day, BASELINE_DAYS)
            in_alert_range &= day >= first_day
        surges_df = detect_surges(
            self._daily.read().filter(in_scan_range), self._min_count, self._min_lift
        )
        alert = F.struct("cnt", "prior_cnt", "lift").alias("alert")
        new_alerts_df = surges_df.filter(in_alert_range).select(
            "day_utc", "word", alert
        )
        old_alerts_df = (
            self._alerts.read().filter(in_alert_range).withColumnRenamed("alert", "old")
        )
        joined_df = new_alerts_df.join(old_alerts_df, ["day_utc", "word"], "full")
        changed_df = joined_df.filter(~F.col("alert").eqNullSafe(F.col("old"))).drop(
            "old"
        )
        self._alerts.add(f"{last_day} {batch_name}", changed_df)
