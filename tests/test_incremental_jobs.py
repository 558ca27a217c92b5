"""Tests for incremental updates to persisted tables and reports."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from termtally import Rules
from termtally.jobs.daily_counts import DailyCounts
from termtally.jobs.file_counts import FileCountTable
from termtally.jobs.refresh import refresh_reports
from termtally.jobs.saved_counts import MergedCorpusTable
from termtally.session import local_table
from termtally.sources import report_folder
from termtally.sources.report_folder import ReportFolder
from termtally.sources.report_shelf import VersionedReportStore
from termtally.sources.tables import SCHEMAS
from tests.awkward_tables import START
from tests.support import (
    get_file_mtimes,
    recorded_plans,
    report_texts,
    collect_sorted_rows,
    write_files,
)


def versions(spark, *changes):
    """Create a DataFrame of file versions from ``(path, hour, body)``; an empty body is a delete."""
    rows = [
        (path, START + timedelta(hours=hour), hour, body)
        for path, hour, body in changes
    ]
    schema = "file_path string, changed_at timestamp, change_id long, body string"
    return local_table(spark, rows, schema)


def test_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, crash_before_marker
):
    table = FileCountTable(spark, str(tmp_path), Rules())
    first_batch_df = versions(
        spark, ("a", 1, "oak elm"), ("b", 1, "oak"), ("c", 1, "ash")
    )
    table.merge("first", first_batch_df)
    second_batch_df = versions(spark, ("a", 5, "oak oak"), ("b", 5, ""))
    crash_before_marker()
    with pytest.raises(OSError, match="made-up"):
        table.merge("second", second_batch_df)
    assert collect_sorted_rows(table.totals()) == [
        ("ash", 1, 1),
        ("elm", 1, 1),
        ("oak", 2, 2),
    ]

    table.merge("second", second_batch_df)
    table.compact()
    table.merge("late", versions(spark, ("a", 3, "stale"), ("b", 3, "stale")))
    table.merge("second under another name", second_batch_df)
    mtimes_before = get_file_mtimes(tmp_path)
    assert not table.merge("first", first_batch_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(table.counts()) == [("a", "oak", 2), ("c", "ash", 1)]
    assert collect_sorted_rows(table.totals()) == [("ash", 1, 1), ("oak", 2, 1)]
    with pytest.raises(ValueError, match="other rules"):
        FileCountTable(spark, str(tmp_path), Rules(min_length=4)).merge(
            "stricter", second_batch_df
        )


def test_compacting_recent_batches_preserves_retractions(spark, tmp_path):
    table = FileCountTable(spark, str(tmp_path), Rules(), fan_in=3)
    table.merge(
        "first", versions(spark, ("a", 1, "oak oak"), ("b", 1, "elm"), ("c", 1, "ash"))
    )
    table.compact()
    for hour, (path, body) in enumerate([("a", "oak"), ("b", ""), ("d", "oak")], 2):
        table.merge(f"hour {hour}", versions(spark, (path, hour, body)))
    assert len(table.log.live()) == 2
    assert collect_sorted_rows(table.counts()) == [
        ("a", "oak", 1),
        ("c", "ash", 1),
        ("d", "oak", 1),
    ]
    assert collect_sorted_rows(table.totals()) == [("ash", 1, 1), ("oak", 2, 2)]


def test_refresh_writes_only_changed_reports(spark, tmp_path):
    table = FileCountTable(spark, str(tmp_path / "counts"), Rules())
    store = VersionedReportStore(spark, str(tmp_path / "shelf"))
    names = ["edited", "gone", "idle", "reordered"]
    table.merge("first", versions(spark, *((name, 1, "oak elm") for name in names)))
    refresh_reports(table, store)
    first_mtimes = get_file_mtimes(tmp_path / "shelf")

    changes = [
        ("edited", 2, "oak"),
        ("gone", 2, ""),
        ("new", 2, "ash"),
        ("reordered", 2, "elm oak"),
    ]
    table.merge("second", versions(spark, *changes))
    assert collect_sorted_rows(refresh_reports(table, store).drop("scope")) == [
        ("all", "rewritten", 3),
        ("edited", "rewritten", 1),
        ("gone", "removed", 0),
        ("idle", "unchanged", 2),
        ("new", "added", 1),
        ("reordered", "unchanged", 2),
    ]
    second_mtimes = get_file_mtimes(tmp_path / "shelf")
    written_reports = {
        path.stem
        for path in second_mtimes.keys() - first_mtimes
        if path.suffix == ".txt"
    }
    assert written_reports == {"all", "edited", "new"}
    assert first_mtimes.items() <= second_mtimes.items()
    assert {
        name: Path(path).read_text()
        for _, name, path in collect_sorted_rows(store.files())
    } == {
        "all": "1: oak,3\n2: elm,2\n3: ash,1\n",
        "edited": "1: oak,1\n",
        "idle": "1: elm,1\n2: oak,1\n",
        "new": "1: ash,1\n",
        "reordered": "1: elm,1\n2: oak,1\n",
    }

    assert collect_sorted_rows(
        refresh_reports(table, store).select("outcome").distinct()
    ) == [("unchanged",)]
    assert get_file_mtimes(tmp_path / "shelf") == second_mtimes
    for k, max_lines in [(1, 1), (100, 3)]:
        assert (
            max(
                row[-1] for row in collect_sorted_rows(refresh_reports(table, store, k))
            )
            == max_lines
        )
        assert max(row[2] for row in collect_sorted_rows(store.read())) == max_lines


def test_small_batch_merge_prunes_shard_partitions(spark, tmp_path):
    table = FileCountTable(spark, str(tmp_path), Rules())
    table.merge("first", versions(spark, *((f"f{i}", 1, "oak") for i in range(40))))
    with recorded_plans() as plans:
        table.merge("second", versions(spark, *[("f7", 2, "elm elm")] * 3))
    scans = [node for plan in plans for node in plan.splitlines() if "FileScan" in node]
    pruned_scans = [
        scan
        for scan in scans
        if ",shard#" in scan and "PartitionFilters: []" not in scan
    ]
    assert len(pruned_scans) >= 2
    assert collect_sorted_rows(table.totals()) == [("elm", 2, 1), ("oak", 39, 39)]


def test_publish_directory_stays_in_sync_with_current_reports(
    spark, tmp_path, monkeypatch
):
    table = FileCountTable(spark, str(tmp_path / "counts"), Rules())
    publish_dir = tmp_path / "current"
    store = VersionedReportStore(spark, str(tmp_path / "shelf"), str(publish_dir))
    table.merge(
        "first",
        versions(spark, ("a", 1, "oak"), ("gone", 1, "elm"), ("idle", 1, "ash")),
    )
    refresh_reports(table, store, k=1)
    idle_mtime = get_file_mtimes(publish_dir)[publish_dir / "group/idle.txt"]
    table.merge("second", versions(spark, ("a", 2, "yew yew"), ("gone", 2, "")))
    refresh_reports(table, store, k=1)
    yew_report = ["1: yew,2"]
    ash_report = ["1: ash,1"]
    assert report_texts(publish_dir) == {
        "corpus/all": yew_report,
        "group/a": yew_report,
        "group/idle": ash_report,
    }
    assert list(report_texts(tmp_path / "current-history").values()) == [["1: elm,1"]]

    table.merge("third", versions(spark, ("a", 3, "")))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        # Inject a failure between writing the new reports and removing the stale ones.
        patch.setattr(report_folder, "open_folder", None)
        refresh_reports(table, store, k=1)
    refresh_reports(table, store, k=1)
    assert report_texts(publish_dir) == {
        "corpus/all": ash_report,
        "group/idle": ash_report,
    }
    assert get_file_mtimes(publish_dir)[publish_dir / "group/idle.txt"] == idle_mtime


def test_publish_rejects_directory_with_unmanaged_files(spark, tmp_path):
    publish_dir = write_files(tmp_path / "mine", {"group/notes.txt": "keep"})
    with pytest.raises(FileExistsError, match="not published there"):
        ReportFolder(spark, publish_dir).publish(
            VersionedReportStore(spark, str(tmp_path / "shelf")).read()
        )
    assert report_texts(publish_dir) == {"group/notes": ["keep"]}


def test_backfill_loads_line_with_max_arrival_date(spark, tmp_path):
    far_future_ts = datetime(9999, 12, 31, 12, tzinfo=timezone.utc)
    rows = [(1, "f", 1, "oak", START, START), (2, "f", 2, "oak", START, far_future_ts)]
    table = DailyCounts(spark, str(tmp_path), Rules())
    table.backfill(local_table(spark, rows, SCHEMAS["text_lines"]), loads=2)
    assert collect_sorted_rows(table.read()) == [(START.date(), "oak", 2)]


def test_corpus_merge_is_idempotent(spark, tmp_path):
    corpus = MergedCorpusTable(spark, str(tmp_path))
    records = [(run_id, "oak------a", 2**31 - 1) for run_id in (1, 2)]
    corpus.merge_records("old", local_table(spark, records, SCHEMAS["legacy_counts"]))
    new_counts_df = local_table(
        spark, [("oak", 2), ("elm", 1)], "word string, cnt long"
    )
    assert corpus.merge_counts("new", new_counts_df)
    assert not corpus.merge_counts("new", new_counts_df)
    assert collect_sorted_rows(corpus.read()) == [
        ("elm", 0, 1, 1),
        ("oak", 2**32 - 2, 2, 2**32),
    ]


def test_daily_loads_apply_late_data_without_double_counting(
    spark, tmp_path, crash_before_marker
):
    def make_row(line_id, written_day, arrived_day):
        written_at = written_day and START + timedelta(written_day - 1)
        return (
            line_id,
            "f",
            line_id,
            "oak",
            written_at,
            START + timedelta(arrived_day - 1),
        )

    rows = [
        make_row(1, 1, 1),
        make_row(2, 2, 2),
        make_row(3, 1, 3),
        make_row(3, 1, 3),
        make_row(4, None, 2),
    ]
    lines_df = local_table(spark, rows, SCHEMAS["text_lines"])
    march = [None, *(date(2025, 3, day) for day in (1, 2, 3))]
    table = DailyCounts(spark, str(tmp_path), Rules())
    table.load(lines_df, march[1], march[2])
    mtimes_before = get_file_mtimes(tmp_path)

    crash_before_marker()
    with pytest.raises(OSError, match="made-up"):
        table.load(lines_df, march[2], march[3])
    assert table.load(lines_df, march[2], march[3])
    assert not table.load(lines_df, march[2], march[3])

    assert collect_sorted_rows(table.read()) == [
        (march[1], "oak", 2),
        (march[2], "oak", 1),
    ]
    assert collect_sorted_rows(table.quarantined()["line_id", "reason"]) == [
        (4, "no_written_at")
    ]
    updated_dirs = {
        Path(path).parent.name
        for path in get_file_mtimes(tmp_path).keys() - mtimes_before
    }
    assert {name for name in updated_dirs if name.startswith("day")} == {
        "day_utc=2025-03-01"
    }
