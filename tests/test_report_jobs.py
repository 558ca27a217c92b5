"""End-to-end and input validation tests for the report jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termtally import (
    ResumableReport,
    Rules,
    RunCounters,
    count_files,
    rank_saved_counts,
    read_reports,
    report_files,
    report_table,
)
from termtally.jobs.exports import export_index, export_scrubbed, export_sorted
from termtally.jobs.requests import RequestBatch
from termtally.jobs.verification import verify_reports
from termtally.session import local_table
from termtally.sources.tables import SCHEMAS
from tests.small_corpus import TEXTS, EXPECTED_TOP_THREE
from tests.support import (
    get_file_mtimes,
    make_lines_df,
    report_texts,
    collect_sorted_rows,
    write_files,
)

WORD_COUNTS_SCHEMA = "scope string, grp string, word string, cnt long"


def test_report_files_end_to_end(spark, texts, rule_files, output):
    assert report_files(spark, texts, output, k=3, **rule_files) == RunCounters(16, 18)
    assert report_texts(output) == EXPECTED_TOP_THREE


def test_supports_special_characters_in_paths(spark, tmp_path, rule_files):
    root = tmp_path / "_é [1] {a,b}* 100%25+#?"
    input_dir = write_files(root / "texts", TEXTS)
    reports_dir = ResumableReport(
        spark, input_dir, str(root / "run"), **rule_files
    ).run(3)
    assert report_texts(reports_dir) == EXPECTED_TOP_THREE
    assert read_reports(spark, reports_dir).count() == 9


def test_two_stage_job_matches_report_table(spark, texts, rule_files, output):
    assert count_files(spark, texts, f"{output}/counts", **rule_files) == RunCounters(
        16, 18
    )
    rank_saved_counts(spark, f"{output}/counts", f"{output}/reports", k=3)
    assert report_texts(f"{output}/reports") == EXPECTED_TOP_THREE

    labelled_rows = [(name[:-4].replace("-", ""), text) for name, text in TEXTS.items()]
    df = local_table(spark, labelled_rows, "`a.label` string, grp string")
    ranked_df = report_table(df, "grp", "a.label", stop_words=["the", "and"], k=3)
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        read_reports(spark, f"{output}/reports")
    )


def test_equal_labels_are_aggregated_and_file_named_all_is_separate(
    spark, tmp_path, output
):
    input_dir = write_files(
        tmp_path / "in", {"a-b.txt": "oak", "x/ab.txt": "oak", "all.txt": "elm"}
    )
    report_files(spark, input_dir, f"{output}/labels")
    assert report_texts(f"{output}/labels") == {
        "corpus/all": ["1: oak,2", "2: elm,1"],
        "group/ab": ["1: oak,2"],
        "group/all": ["1: elm,1"],
    }
    report_files(spark, input_dir, f"{output}/names", raw_names=True)
    assert report_texts(f"{output}/names")["group/a-b.txt"] == ["1: oak,1"]


def test_large_reports_are_complete_and_sorted_by_rank(spark, tmp_path, output):
    text = " ".join(f"w{n:04} " * (1 + n % 5) for n in range(1500))
    input_dir = write_files(tmp_path / "in", {f"{i}.txt": text for i in range(12)})
    report_files(spark, input_dir, output, k=1200)
    top_word_ids = sorted(range(1500), key=lambda n: (-(n % 5), n))[:1200]
    expected = [
        f"{rank}: w{n:04},{1 + n % 5}" for rank, n in enumerate(top_word_ids, 1)
    ]
    assert list(report_texts(f"{output}/group").values()) == [expected] * 12


@pytest.mark.parametrize(
    ("change", "error"),
    [
        ({"k": 0}, ValueError),
        ({"input_path": "absent"}, FileNotFoundError),
        ({"pattern_files": ["absent"]}, FileNotFoundError),
        ({"stop_word_files": ["absent"]}, FileNotFoundError),
        ({"pattern_files": ["rules/bad"]}, ValueError),
    ],
)
def test_invalid_arguments_fail_before_writing(
    spark, tmp_path, texts, rule_files, output, change, error
):
    kwargs = {"input_path": texts, "output_path": output} | rule_files | change
    for name in rule_files:
        kwargs[name] = [str(tmp_path / path) for path in kwargs[name]]
    with pytest.raises(error):
        report_files(spark, **kwargs)
    assert not Path(output).exists()


@pytest.mark.parametrize("job", [report_files, count_files, rank_saved_counts])
def test_existing_output_raises_and_is_not_modified(spark, texts, job):
    mtimes_before = get_file_mtimes(texts)
    with pytest.raises(FileExistsError):
        job(spark, texts, texts)
    assert get_file_mtimes(texts) == mtimes_before


def test_report_table_accepts_non_string_group_keys_and_scrubs_per_line(spark):
    df = local_table(
        spark, [(7, "foo one\r\nfoo two"), (None, "one")], "n long, text string"
    )
    assert collect_sorted_rows(
        report_table(df, "text", "n", patterns=["^foo"])["grp", "line"]
    ) == [
        (None, "1: one,1"),
        ("7", "1: one,1"),
        ("7", "2: two,1"),
        ("all", "1: one,2"),
        ("all", "2: two,1"),
    ]
    with pytest.raises(ValueError, match="Missing columns"):
        report_table(df, "body", "n")
    with pytest.raises(ValueError, match="k must"):
        report_table(df, "text", "n", k=0)


def test_invalid_records_are_quarantined_with_reason(spark, output):
    records = [
        (1, "oak------a", 2),
        (1, None, 1),
        (1, "elm------a", None),
        (1, "ash------a", -4),
    ]
    local_table(spark, records, SCHEMAS["legacy_counts"]).write.parquet(
        f"{output}/saved"
    )
    rank_saved_counts(spark, f"{output}/saved", f"{output}/reports")
    assert report_texts(f"{output}/reports") == {"group/a": ["1: oak,2"]}
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/reports-quarantine")["count_key", "reason"]
    ) == [
        (None, "bad_key"),
        ("ash------a", "count_below_one"),
        ("elm------a", "null_count"),
    ]


def test_saved_word_with_line_break_preserves_rank(spark, output):
    records = [(1, "a\rb +%\n------x", 9), (1, "a%0Db:\tc------x", 2)]
    local_table(spark, records, SCHEMAS["legacy_counts"]).write.parquet(
        f"{output}/saved"
    )
    rank_saved_counts(spark, f"{output}/saved", f"{output}/reports")
    assert collect_sorted_rows(
        read_reports(spark, f"{output}/reports")["rnk", "word", "line"]
    ) == [
        (1, "a\rb +%\n", "1: a\rb +%\n,9"),
        (2, "a%0Db:\tc", "2: a%0Db:\tc,2"),
    ]
    assert len(report_texts(f"{output}/reports")["group/x"]) == 2


def test_rank_saved_counts_rejects_schema_mismatch(spark, output):
    local_table(spark, [], "run_id long, count_key string, cnt double").write.parquet(
        output
    )
    with pytest.raises(ValueError, match="schema"):
        rank_saved_counts(spark, output, f"{output}-reports")


def test_run_resumed_after_each_stage_failure_matches_uninterrupted_run(
    spark, texts, rule_files, output, crash_before_marker
):
    def create_job():
        return ResumableReport(spark, texts, output, **rule_files)

    # Change the input between stages so that reading the wrong version fails the test.
    write_files(Path(texts), {"log-2.txt": "unfinished"})
    crash_before_marker()
    with pytest.raises(OSError, match="made-up"):
        create_job().run(3)
    write_files(Path(texts), TEXTS)
    create_job().count()
    write_files(Path(texts), {"log-2.txt": "afterwards"})
    crash_before_marker()
    with pytest.raises(OSError, match="made-up"):
        create_job().run(3)

    reports_dir = create_job().run(3)
    assert report_texts(reports_dir) == EXPECTED_TOP_THREE
    mtimes_before = get_file_mtimes(output)
    assert create_job().run(3) == reports_dir
    assert get_file_mtimes(output) == mtimes_before
    assert report_texts(create_job().run(1))["corpus/all"] == ["1: stone,5"]

    Path(*rule_files["stop_word_files"]).write_text("the\nand\nriver")
    assert report_texts(create_job().run(1))["group/log2"] == ["1: afterwards,1"]


def test_verification_allows_only_tie_order_differences(spark):
    reports = {
        "tie": [(1, "a", 3), (2, "c", 2)],
        "miscounted": [(1, "a", 3), (2, "d", 2)],
        "invented": [(1, "a", 3), (2, "z", 2)],
        "unsorted": [(1, "b", 2), (2, "a", 3)],
        "skipping": [(1, "a", 3), (2, "d", 1)],
        "short": [(1, "a", 3)],
        "long": [(1, "a", 3), (2, "b", 2), (3, "c", 2)],
        "doubled": [(1, "a", 3), (2, "b", 2), (2, "b", 2)],
        "missing": [],
    }
    counts = {"a": 3, "b": 2, "c": 2, "d": 1}
    reference_rows = [
        ("group", name, *word_count)
        for name in reports
        for word_count in counts.items()
    ]
    report_rows = [
        ("group", name, *line) for name, report in reports.items() for line in report
    ]
    verification_df = verify_reports(
        local_table(
            spark,
            report_rows,
            "scope string, grp string, rnk long, word string, cnt long",
        ),
        local_table(spark, reference_rows, WORD_COUNTS_SCHEMA),
        k=2,
    )
    assert collect_sorted_rows(verification_df.drop("scope")) == sorted(
        (name, len(report), int(name in ("miscounted", "invented")), name == "tie")
        for name, report in reports.items()
    )


def test_rejected_requests_are_recorded_without_failing_batch(spark, output):
    requests = [
        (request_id, f"f{request_id}", None, None, 1) for request_id in range(250)
    ]
    requests += [(-1, "*", None, None, 0), (-2, "f?4*", None, None, None)]
    RequestBatch(
        local_table(spark, requests, SCHEMAS["run_requests"]),
        make_lines_df(spark, "oak elm oak", file_name="f249"),
        local_table(spark, [], SCHEMAS["skip_patterns"]),
        local_table(spark, [], SCHEMAS["stop_words"]),
    ).serve(output)
    assert report_texts(f"{output}/reports") == {
        "249": ["1: oak,2"],
        "-2": ["1: oak,2", "2: elm,1"],
    }
    rejected_counts_df = (
        spark.read.parquet(f"{output}/rejected").groupBy("verdict").count()
    )
    assert collect_sorted_rows(rejected_counts_df) == [("bad_k", 1), ("no_input", 249)]


def test_sorted_export_is_globally_ordered_across_files(spark, output):
    counts = [("group", "g", f"w{n}", n % 9) for n in range(3000)]
    export_sorted(local_table(spark, counts, WORD_COUNTS_SCHEMA), output)
    part_files = sorted(Path(output).glob("part-*"))
    actual = [
        tuple(row.values())
        for file in part_files
        for row in pq.read_table(file).to_pylist()
    ]
    sorted_counts = sorted(counts, key=lambda row: (-row[3], row[2]))
    assert len(part_files) > 1
    assert actual == [(pos, *row) for pos, row in enumerate(sorted_counts, 1)]


def test_index_blocks_are_full_except_last(spark, output, either_join):
    counts = [(f"f{n:02}", "oak", n) for n in range(25)]
    counts_df = local_table(spark, counts, "file_name string, word string, cnt long")
    blocks = [list(range(start, min(start + 10, 25))) for start in (0, 10, 20)]
    assert collect_sorted_rows(export_index(counts_df, output, block_size=10)) == [
        ("oak", block_no, 25, [f"f{n:02}" for n in block], block)
        for block_no, block in enumerate(blocks, 1)
    ]


def test_export_scrubbed_rejects_invalid_pattern_before_writing(spark, output):
    with pytest.raises(ValueError, match="Invalid pattern"):
        export_scrubbed(make_lines_df(spark, "text"), Rules(["[z-a]"]), output)
    assert not Path(output).exists()
