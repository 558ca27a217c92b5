"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from termtally import cli
from termtally.jobs.flat_reports import ReportArchive
from termtally.plans import text
from termtally.plans.registry import QUERIES
from tests.small_corpus import EXPECTED_TOP_THREE
from tests.support import (
    assert_matches_sql,
    report_texts,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(args)
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def rules(rule_files):
    [patterns_path], [stop_words_path] = rule_files.values()
    return ["--patterns", patterns_path, "--stop-words", stop_words_path]


def test_report(run, texts, rules, output):
    counters = run("report", texts, output, "-k", "3", *rules)
    assert json.loads(counters) == {"input_words": 16, "output_words": 18}
    assert report_texts(output) == EXPECTED_TOP_THREE
    assert "agree" in run("verify", texts, output, "-k", "3", *rules)


def test_count_then_rank(run, texts, rules, output):
    run("count", texts, f"{output}/counts", *rules)
    run("rank", f"{output}/counts", f"{output}/reports", "-k", "3")
    assert report_texts(f"{output}/reports") == EXPECTED_TOP_THREE


def test_resume_prints_reports_path(run, texts, rules, output):
    assert (
        report_texts(run("resume", texts, output, "-k", "3", *rules))
        == EXPECTED_TOP_THREE
    )
    run("resume", texts, output, "-k", "3", "--publish", f"{output}-current", *rules)
    assert report_texts(f"{output}-current") == EXPECTED_TOP_THREE


def test_convert_then_rank(run, spark, output):
    records = [("oak------a-b.txt", 2), ("oak------all", 2)]
    spark.sparkContext.parallelize(records, 1).saveAsSequenceFile(f"{output}/old")
    run("convert", f"{output}/old", f"{output}/records")
    run("rank", f"{output}/records", f"{output}/new")
    assert report_texts(f"{output}/new") == {
        "corpus/all": ["1: oak,2"],
        "group/ab": ["1: oak,2"],
    }


def test_verify_rejects_incorrect_report_but_ignores_tie_order(
    run, texts, rules, tmp_path
):
    # Synthetic reports from another tool; the log2 report is deliberately incorrect.
    reports = {
        "all-r-00000": "1: stone,5\n2: river,4\n",
        "fieldnotes1-r-00000": "1: river,3\n2: stone,2\n",
        "log2-r-00000": "1: stone,4\n2: wall,1\n",
    }
    with pytest.raises(SystemExit, match="disagree with the texts: 1"):
        run(
            "verify",
            texts,
            write_files(tmp_path / "old", reports),
            "--flat",
            "-k",
            "2",
            *rules,
        )


def test_watch_and_publish(run, texts, rules, output):
    run(
        "watch",
        texts,
        f"{output}/state",
        "-k",
        "3",
        "--publish",
        f"{output}/current",
        *rules,
    )
    run("publish", f"{output}/state/reports", f"{output}/copy")
    assert (
        report_texts(f"{output}/current")
        == report_texts(f"{output}/copy")
        == EXPECTED_TOP_THREE
    )


def test_flat_reports_verify_and_import(run, spark, texts, rules, output):
    run("flat", texts, f"{output}/flat", "-k", "3", *rules)
    assert (
        Path(output, "flat/all-r-00000").read_text().splitlines()
        == EXPECTED_TOP_THREE["corpus/all"]
    )
    assert "agree" in run(
        "verify", texts, f"{output}/flat", "--flat", "-k", "3", *rules
    )
    run("import", f"{output}/flat", f"{output}/archive", "--run-id", "4")
    archived_rows = collect_sorted_rows(
        ReportArchive(spark, f"{output}/archive").read()
    )
    assert archived_rows[0] == (4, "corpus", "all", 1, "stone", 5)


def test_query(run, spark, awkward_dir, output):
    run("query", "file_label", awkward_dir, output)
    assert_matches_sql(spark.read.parquet(output), text.FILE_LABEL_SQL, awkward_dir)


def test_every_query_is_described_and_documented(run):
    assert [line.split()[0] for line in run("describe").splitlines()] == list(QUERIES)
    assert "line_id, pos, word, fate" in run("describe", "tokenize")
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []


def test_invalid_argument_exits_with_usage_error(run, texts, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("report", texts, texts)
    assert "already exists" in capsys.readouterr().err
