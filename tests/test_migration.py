"""Tests for migrating legacy flat reports and SequenceFiles, using partly corrupt synthetic data."""

from collections import Counter

import pytest

from termtally.jobs.flat_reports import ReportArchive, export_flat_reports
from termtally.jobs.old_runs import rerank_old_runs
from termtally.plans import migration
from termtally.sources.sequence_files import read_sequence_files
from termtally.sources.tables import Tables
from tests.awkward_tables import make_edge_case_rows
from tests.support import report_texts, collect_sorted_rows, write_files


def test_flat_reports_use_legacy_file_names_and_word_lengths(spark, tmp_path):
    texts = {
        "x/mytxt-1.txt": "a😀 ox oak",
        "y/m-1.txt": "oak",
        "all.txt": "elm",
        "none.txt": "12",
    }
    export_flat_reports(
        spark, write_files(tmp_path / "texts", texts), str(tmp_path / "out")
    )
    assert {
        path.name: path.read_text() for path in (tmp_path / "out").glob("[!.]*")
    } == {
        "m1-r-00000": "1: oak,2\n2: a😀,1\n",
        "all-r-00000": "1: oak,2\n2: a😀,1\n3: elm,1\n",
        "_SUCCESS": "",
    }
    with pytest.raises(FileExistsError):
        export_flat_reports(spark, str(tmp_path / "texts"), str(tmp_path / "out"))


def test_flat_report_verification_classifies_each_report(spark, awkward_dir):
    rows = collect_sorted_rows(migration.flat_report_verification(spark, awkward_dir))
    assert {
        (run_id, name.removesuffix("-r-00000")): tuple(rest)
        for run_id, name, *rest in rows
    } == {
        (-3, ""): (1, 0, "orphan"),
        (1, "right"): (3, 3, "agrees"),
        (1, "tied"): (3, 3, "agrees"),
        (1, "short"): (2, 2, "incomplete"),
        (1, "gap"): (3, 3, "incomplete"),
        (1, "unsorted"): (3, 3, "incomplete"),
        (1, "stale"): (3, 2, "wrong"),
        (1, "twice"): (3, 2, "wrong"),
        (1, "garbled"): (7, 0, "wrong"),
        (1, "lost"): (0, 0, "missing"),
        (1, "all"): (0, 0, "missing"),
        (2, "all"): (3, 3, "agrees"),
        (2, "m1.gz"): (0, 0, "missing"),
        (2, "notes"): (1, 0, "orphan"),
    }


def test_reimporting_run_is_idempotent(spark, awkward_dir, output):
    lines_df = Tables(spark, awkward_dir).read("archive_reports")
    archive = ReportArchive(spark, output)
    archive.load(lines_df.filter("run_id = 1"))
    archive.load(lines_df)
    loaded_rows = collect_sorted_rows(archive.read())
    reason_counts = Counter(row.reason for row in archive.quarantined().collect())
    assert loaded_rows[0] == (-3, "group", "", 1, '"a, b": 1,2', 7)
    assert reason_counts == Counter(
        malformed_line=5, null_line=1, not_a_report=1, rank_is_not_line_number=1
    )
    assert len(loaded_rows) + reason_counts.total() == lines_df.count()


def test_reads_sequence_files_written_by_hadoop(spark, output):
    records = [(f"{'é' * size}------all", size - 9) for size in range(700)]
    spark.sparkContext.parallelize(records, 1).saveAsSequenceFile(output)
    records_df, errors_df = read_sequence_files(spark, output)
    assert (
        collect_sorted_rows(records_df.drop("file_path")) == sorted(records)
        and errors_df.isEmpty()
    )


def test_truncated_files_and_invalid_records_are_quarantined(spark, tmp_path, output):
    files = {
        f"{run_id}/{path}": content
        for run_id, path, content in make_edge_case_rows()["sequence_files"]
    }
    rerank_old_runs(
        spark, write_files(tmp_path / "runs", files), f"{output}-table", output, k=1
    )
    assert report_texts(output) == {
        "1/corpus/all": [f"1: {'x' * 300},4"],
        "1/group/ab": [f"1: flood,{2**32}"],
        "1/group/all": ["1: caf\N{REPLACEMENT CHARACTER},1"],
        "-2/group/ab": ["1: flood,1"],
    }
    reason_counts = Counter(
        row.reason for row in spark.read.parquet(f"{output}-quarantine").collect()
    )
    assert reason_counts == Counter(
        bad_key=3,
        line_break_in_key=2,
        count_below_one=2,
        cut_short=1,
        not_a_count_file=2,
    )
