"""Tests for streaming jobs across restarts and failures."""

import gzip
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termtally import Rules
from termtally.plans import streams
from termtally.rules import MAX_INLINE_STOP_WORDS
from termtally.session import local_table, temporary_settings
from termtally.sources import batches
from termtally.sources.folders import unpack_files
from termtally.sources.tables import SCHEMAS, Tables
from termtally.sources.text_files import stream_lines
from termtally.streaming.counts import (
    ChangingCorpusTotals,
    DistinctLineCounts,
    RunningCounts,
)
from termtally.streaming.rankings import FolderReports, WindowedTopWords
from termtally.streaming.replay import replay_rows, split_by_time
from termtally.streaming.trending import TrendingWords
from tests.awkward_tables import START
from tests.support import (
    assert_matches_sql,
    report_texts,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("job_type", "table_name", "expected"),
    [
        (RunningCounts, "text_lines", streams.STREAM_RUNNING_COUNTS_SQL),
        (DistinctLineCounts, "text_lines", streams.STREAM_REDELIVERED_LINES_SQL),
        (WindowedTopWords, "text_lines", streams.STREAM_WINDOWED_TOP_WORDS_SQL),
        (TrendingWords, "text_lines", streams.STREAM_TRENDING_WORDS_SQL),
        (ChangingCorpusTotals, "file_changes", streams.STREAM_FILE_CHANGES_SQL),
        (FolderReports, "text_files", streams.STREAM_FOLDER_REPORTS_SQL),
    ],
    ids=["running", "distinct", "windowed", "trending", "changes", "folder"],
)
def test_exactly_once_with_crashes_before_and_after_commit(
    spark, tmp_path, awkward_dir, monkeypatch, job_type, table_name, expected
):
    tables = Tables(spark, awkward_dir)
    input_dir = str(tmp_path / "inbox")
    source_df = tables.read(table_name)
    job = job_type(spark, str(tmp_path / "job"), tables.default_rules)
    write_marker = batches.write_small_file

    def stage_batch(batch_df):
        if table_name == "text_files":
            unpack_files(batch_df, input_dir)
            return stream_lines(spark, input_dir)
        batch_df.write.mode("append").parquet(input_dir)
        return spark.readStream.schema(source_df.schema).parquet(input_dir)

    def crash_before_commit(*_):
        raise OSError("made-up crash")

    def crash_after_commit(*args):
        write_marker(*args)
        raise OSError("made-up crash")

    *failing_dfs, final_df = split_by_time(source_df, source_df.columns[-1])
    for batch_df, crash in zip(
        failing_dfs, [crash_before_commit, crash_after_commit], strict=True
    ):
        stream_df = stage_batch(batch_df)
        with monkeypatch.context() as patch:
            patch.setattr(batches, "write_small_file", crash)
            with pytest.raises(StreamingQueryException, match="made-up"):
                job.catch_up(stream_df)
        job.catch_up(stream_df)
    job.catch_up(stage_batch(final_df))
    if job_type is TrendingWords:
        job.finish()
        job.finish()
    assert_matches_sql(job.read(), expected, awkward_dir)


def test_deduplicates_lines_redelivered_weeks_later(spark, tmp_path):
    rows = [(day, "f", day, "oak", None, START + timedelta(day)) for day in range(30)]
    lines_df = local_table(spark, rows, SCHEMAS["text_lines"])
    job = DistinctLineCounts(spark, str(tmp_path / "job"), Rules())
    replay_rows(job, lines_df, str(tmp_path / "inbox"))
    replay_rows(job, lines_df, str(tmp_path / "inbox"), n=1)
    assert collect_sorted_rows(job.read()) == [("f", "oak", 30)]


def send_batches_in_order(job, input_dir, *input_batches):
    """Send batches of ``(line_id, line, written_at, arrived_at)`` in the given order."""
    for batch in input_batches:
        rows = [(line_id, "f", 1, *rest) for line_id, *rest in batch]
        replay_rows(
            job,
            local_table(job.spark, rows, SCHEMAS["text_lines"]),
            str(input_dir),
            n=1,
        )


def test_counts_new_line_arriving_five_days_late(spark, tmp_path):
    job = DistinctLineCounts(spark, str(tmp_path / "job"), Rules())
    input_batches = [[(day, "oak", None, START + timedelta(day))] for day in (5, 6, 1)]
    send_batches_in_order(job, tmp_path / "inbox", *input_batches)
    assert collect_sorted_rows(job.read()) == [("f", "oak", 3)]


def test_each_line_is_in_four_windows_or_quarantined_regardless_of_age(spark, tmp_path):
    pre_epoch = datetime(1965, 3, 1, 7, tzinfo=timezone.utc)
    job = WindowedTopWords(spark, str(tmp_path / "job"), Rules())
    first_batch = [
        (1, "oak", START, START),
        (2, "oak", None, START),
        (3, "elm", pre_epoch, pre_epoch),
    ]
    send_batches_in_order(
        job, tmp_path / "inbox", first_batch, [(4, "elm", pre_epoch, pre_epoch)]
    )
    actual = collect_sorted_rows(job.read())
    assert actual[:4] == [
        (pre_epoch - timedelta(hours=offset), 1, "elm", 2) for offset in (19, 13, 7, 1)
    ]
    assert sum(cnt for *_, cnt in actual) / 4 + job.set_aside().count() == 4


def test_out_of_order_lines_trigger_and_retract_alerts(spark, tmp_path):
    days = [START + timedelta(day) for day in range(3)]
    job = TrendingWords(spark, str(tmp_path / "job"), Rules(), min_count=2, min_lift=4)
    texts = ["oak " * 20, "elm elm", "fir"]
    ordered_rows = [
        (index, text, None, days[index]) for index, text in enumerate(texts)
    ]
    send_batches_in_order(job, tmp_path / "inbox", ordered_rows)
    assert collect_sorted_rows(job.read()) == [(days[1].date(), "elm", 2, 0, 20.0)]
    send_batches_in_order(job, tmp_path / "inbox", [(4, "ash " * 14, None, days[1])])
    assert collect_sorted_rows(job.read()) == [(days[1].date(), "ash", 14, 0, 17.5)]


def test_deduplicates_many_rows_with_epoch_zero_timestamp(spark, tmp_path):
    duplicates_df = spark.range(50_000).selectExpr(
        "7L AS line_id",
        "timestamp_seconds(0) AS arrived_at",
        "'f' AS file_name",
        "'oak' AS line",
    )
    job = DistinctLineCounts(spark, str(tmp_path / "job"), Rules())
    replay_rows(job, duplicates_df, str(tmp_path / "inbox"))
    assert collect_sorted_rows(job.read()) == [("f", "oak", 1)]


def test_quarantines_lines_outside_allowed_lateness(spark, tmp_path):
    delays = [timedelta(seconds=seconds) for seconds in (0, 7200, 7201, -1)]
    event_times = [START - delay for delay in delays] + [None]
    rows = [
        (line_id, "f", 1, "oak", ts, START) for line_id, ts in enumerate(event_times)
    ]
    job = WindowedTopWords(spark, str(tmp_path / "job"), Rules())
    replay_rows(
        job, local_table(spark, rows, SCHEMAS["text_lines"]), str(tmp_path / "in"), n=1
    )
    expected_reasons = [(2, "late"), (3, "early"), (4, "no_written_at")]
    assert collect_sorted_rows(job.set_aside()["line_id", "reason"]) == expected_reasons
    assert [cnt for *_, cnt in collect_sorted_rows(job.read())] == [1, 2, 2, 2, 1]


def test_file_with_old_mtime_updates_top_k(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_files(input_dir, {"a/x.txt": "oak oak elm", "a/idle.txt": "ash"})
    job = FolderReports(spark, str(tmp_path / "job"), Rules(), k=1)
    job.catch_up(stream_lines(spark, str(input_dir), files_per_batch=1))
    assert len(job.shelf.publications()) == 2

    write_files(input_dir, {"b/x.txt": "elm elm", "b/y.gz": gzip.compress(b"yew")})
    os.utime(input_dir / "b/x.txt", (0, 0))
    job.catch_up(stream_lines(spark, str(input_dir)))
    version_dirs = {
        name: Path(path).parents[1]
        for _, name, path in collect_sorted_rows(job.shelf.files())
    }
    assert report_texts(version_dirs["x"]) == {
        "corpus/all": ["1: elm,3"],
        "group/x": ["1: elm,3"],
        "group/y.gz": ["1: yew,1"],
    }
    assert version_dirs["idle"] != version_dirs["x"]

    for rules, k in [(Rules(), 2), (Rules(stop_words=["oak"]), 1)]:
        with pytest.raises(ValueError, match="other rules or settings"):
            FolderReports(spark, job.path, rules, k).catch_up(
                stream_lines(spark, str(input_dir))
            )


def test_stream_supports_large_stop_word_list_and_large_k(spark, tmp_path, either_join):
    numbers_df = spark.range(MAX_INLINE_STOP_WORDS + 1)
    rules = Rules(
        stop_words=numbers_df.select(F.concat(F.lit("w"), "id").alias("word"))
    )
    job = FolderReports(spark, str(tmp_path / "job"), rules, k=2000)
    for subdir in "ab":
        input_dir = write_files(
            tmp_path / "inbox", {f"{subdir}/x.txt": f"oak w123 {subdir * 3}"}
        )
        job.catch_up(stream_lines(spark, input_dir))
    expected = [(1, "oak", 2), (2, "aaa", 1), (3, "bbb", 1)]
    assert collect_sorted_rows(job.read().drop("scope")) == [
        (grp, *row) for grp in ("all", "x") for row in expected
    ]
