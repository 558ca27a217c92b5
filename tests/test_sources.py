"""Tests for reading and writing text files, rule files, reports and stored tables.

The corrupt bytes and unsafe paths in this module are synthetic test data.
"""

import bz2
import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termtally import read_lines, read_reports, read_rules
from termtally.session import local_table, temporary_settings
from termtally.sources import folders, reports
from termtally.sources.batches import BatchLog, StoredTable, latest_by, summed_by
from termtally.sources.folders import unpack_files
from termtally.sources.reports import write_grouped_text, write_reports
from termtally.sources.rule_files import write_stop_words
from termtally.sources.tables import TEXT_PARTITIONS_KEY, Tables
from termtally.sources.text_files import file_inventory, read_numbered_lines
from termtally.storage import new_work_dir, pin, pin_result, temporary_pins
from tests.support import make_lines_df, collect_sorted_rows, write_files

RANKED_WORDS_SCHEMA = "scope string, grp string, rnk long, word string, cnt long"


def test_handles_line_endings_bom_compression_and_invalid_utf8(spark, tmp_path):
    contents = {
        "mixed.txt": "a\r\nb\rc\n\nd",
        "sub/a b+c%41.txt.gz": gzip.compress(b"\xef\xbb\xbfcaf\xe9 ok\n"),
        "_h.txt": "hidden",
        ".dir/h.txt": "hidden",
    }
    gzip_row = (
        "sub/a b+c%41.txt.gz",
        1,
        "a b+c%41.txt.gz",
        "caf\N{REPLACEMENT CHARACTER} ok",
    )
    mixed_rows = [
        ("mixed.txt", n, "mixed.txt", line)
        for n, line in enumerate([*"abc", "", "d"], 1)
    ]
    assert collect_sorted_rows(
        read_numbered_lines(spark, write_files(tmp_path, contents))
    ) == [*mixed_rows, gzip_row]


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("", ["a/one.txt", "a/two.md", "b/[x].txt"]),
        ("/a/", ["one.txt", "two.md"]),
        ("/a/one.txt", ["one.txt"]),
        ("/b/[x].txt", ["[x].txt"]),
        ("/*/*.txt", ["a/one.txt", "b/[x].txt"]),
        ("/a/t*", ["two.md"]),
    ],
)
def test_read_lines_accepts_file_directory_or_glob(spark, tmp_path, path, expected):
    names = ["a/one.txt", "a/two.md", "b/[x].txt", "_skip/three.txt"]
    root = write_files(
        tmp_path / ".under hidden é" / "in", dict.fromkeys(names, "text")
    )
    assert [
        row[0] for row in collect_sorted_rows(read_lines(spark, root + path))
    ] == expected


@pytest.mark.parametrize("path", ["absent", "*.absent"])
def test_missing_input_raises_file_not_found(spark, tmp_path, path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/{path}")


@pytest.mark.parametrize(
    "folders_alone", ["32", "1"], ids=["few folders", "many folders"]
)
def test_reads_plain_text_files_with_misleading_extensions(
    spark, tmp_path, folders_alone
):
    names = [
        "s/b._COPYING_",
        "s/NOTES.GZ",
        "s/notes.gzip",
        "t/u/a b+%.deflate",
        "t/x.bz2",
        "t/y",
    ]
    contents = dict.fromkeys(names, "\N{ZERO WIDTH NO-BREAK SPACE}lost\r\n\rwords\x85")
    contents["t/real.bz2"] = bz2.compress("lost\n\nwords\x85".encode())
    root = write_files(
        tmp_path / "texts", contents | {"s/_h.GZ": "hidden", "s/none.GZ": ""}
    )
    conf = {"spark.sql.sources.parallelPartitionDiscovery.threshold": folders_alone}
    with temporary_settings(spark, conf):
        actual = collect_sorted_rows(read_numbered_lines(spark, root).drop("file_name"))
        statuses = dict(
            collect_sorted_rows(file_inventory(spark, root)["file_path", "status"])
        )
    expected = [(1, "lost"), (2, ""), (3, "words\x85")]
    assert actual == [(name, *line) for name in sorted(contents) for line in expected]
    unread_statuses = {"s/_h.GZ": "skipped", "s/none.GZ": "empty"}
    assert statuses == dict.fromkeys(contents, "read") | unread_statuses
    for path in (f"{root}/s/b._COPYING_", f"{root}/*/NOTES.*"):
        assert read_lines(spark, path).count() == 3


def test_reads_files_with_colons_in_path(spark, tmp_path):
    root = write_files(tmp_path, {"log 12:30.txt": "oak", "a:b/c:d": "elm"})
    assert collect_sorted_rows(read_lines(spark, root).drop("file_name")) == [
        ("a:b/c:d", "elm"),
        ("log 12:30.txt", "oak"),
    ]


def test_line_numbers_are_consecutive_across_partitions(spark, tmp_path, either_join):
    root = write_files(
        tmp_path, {"big.txt": "".join(f"{n}\r\n" for n in range(1, 5001))}
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        assert read_lines(spark, root).rdd.getNumPartitions() > 20
        actual = collect_sorted_rows(
            read_numbered_lines(spark, root).select("line_no", "line")
        )
    assert actual == [(n, str(n)) for n in range(1, 5001)]


@pytest.mark.parametrize(
    "path", ["../escape.txt", "a/../../escape.txt", "/escape.txt", ""]
)
def test_unpack_files_rejects_path_traversal(spark, tmp_path, path):
    files_df = pin(
        local_table(spark, [(path, "text")], "file_path string, body string")
    )
    with pytest.raises(PySparkException, match="Not a plain relative path"):
        unpack_files(files_df, str(tmp_path / "out"))
    assert not list(tmp_path.rglob("escape.txt"))


def test_read_rules_preserves_order_case_and_whitespace(spark, tmp_path):
    contents = {
        "z.txt": b"\xef\xbb\xbfbc\r\n\r\nab\r\n",
        "a.txt": "bc\n\\.",
        "stop1.txt": "the\r\nRiver\r\n pad",
        "stop2.txt": "and\n",
    }
    paths = [f"{write_files(tmp_path, contents)}/{name}" for name in contents]
    rules = read_rules(spark, paths[:2], paths[2:])
    assert rules.patterns == ("bc", "ab", r"\.")
    assert rules.stop_words == {"the", "River", " pad", "and"}


def test_read_rules_rejects_hidden_stop_word_file(spark, tmp_path):
    with pytest.raises(ValueError, match="would skip"):
        read_rules(spark, [], [write_files(tmp_path, {".stop": "the"}) + "/.stop"])


def test_small_stop_word_list_is_written_as_one_sorted_file(spark, tmp_path):
    words_df = make_lines_df(spark, "pear", None, "apple", "two\nlines").select(
        F.col("line").alias("word")
    )
    write_stop_words(words_df, str(tmp_path / "list"))
    assert [file.read_text() for file in tmp_path.rglob("part-*")] == ["apple\npear\n"]


def test_reports_round_trip_edge_case_group_names(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        "%null",
        "%empty",
        "007",
        "a/b=c%",
        ".",
        "..",
        "_x",
        "a:b\\",
        "%/%",
    ]
    names += [
        "?" * 100,
        "мост" * 100,
        "_" * 300,
        "%" * 100,
        "x._COPYING_",
        "tab\there\n",
        "a+b.gz",
    ]
    ranked_df = local_table(
        spark,
        [("group", name, 1, '1: "a",2', 3) for name in names],
        RANKED_WORDS_SCHEMA,
    )
    write_reports(ranked_df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_reports(spark, str(tmp_path / "out")).drop("line")
    ) == collect_sorted_rows(ranked_df)


def test_read_reports_rejects_output_of_failed_run(spark, tmp_path):
    word = F.when(F.col("id") < 50, "oak").otherwise(
        F.raise_error(F.lit("made-up failure"))
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        write_grouped_text(spark.range(60), str(tmp_path / "out"), ["id"], "id", word)
    with pytest.raises(FileNotFoundError, match="No finished reports"):
        read_reports(spark, str(tmp_path / "out"), ["id"])


def test_task_retry_leaves_no_partial_output(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 7 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "failed").touch()
                raise OSError("made-up crash")
            yield batch

    chunks_df = spark.range(40, numPartitions=1).selectExpr(
        "concat(id div 20, '.txt') AS file_path", "concat(id, '\\n') AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        flaky_df = chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema)
        folders.write_files(flaky_df, str(tmp_path / "out"))
    assert (tmp_path / "failed").exists()
    assert {
        path.name: path.read_text().split() for path in (tmp_path / "out").iterdir()
    } == {
        "0.txt": [str(n) for n in range(20)],
        "1.txt": [str(n) for n in range(20, 40)],
    }


def test_text_partitions_setting_avoids_skew_from_duplicate_lines(spark, tmp_path):
    line_id = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(0)
    skewed_df = spark.range(120_000, numPartitions=1).select(
        line_id.alias("line_id"), F.sha2(line_id.cast("string"), 256).alias("line")
    )
    skewed_df.write.parquet(str(tmp_path / "text_lines.parquet"))
    with temporary_settings(spark, {TEXT_PARTITIONS_KEY: "8"}):
        partition_sizes = collect_sorted_rows(
            Tables(spark, str(tmp_path)).texts().groupBy(F.spark_partition_id()).count()
        )
    assert max(row_count for _, row_count in partition_sizes) < 1.2 * 120_000 / 8


def test_file_spanning_arrow_batches_is_written_completely(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "_LINES_PER_CHUNK", 2)
    numbers_df = spark.range(25).withColumn("half", F.col("id") % 2)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        write_grouped_text(
            numbers_df, str(tmp_path / "out"), ["half"], "id", F.col("id")
        )
    assert sorted(path.name for path in (tmp_path / "out").glob("[!.]*")) == [
        "0.txt",
        "1.txt",
        "_SUCCESS",
    ]
    assert (tmp_path / "out/1.txt").read_text().split() == [
        str(n) for n in range(1, 25, 2)
    ]


@pytest.mark.parametrize(
    "line", ["", "word,3", "1: word", "0: word,3", "1: ,3", "1: word,-3"]
)
def test_read_reports_rejects_malformed_line(spark, tmp_path, line):
    root = write_files(
        tmp_path, {"group/x.txt": f"1: fine,4\n{line}\n", "_SUCCESS": ""}
    )
    with pytest.raises(PySparkException, match="Malformed report line"):
        read_reports(spark, root).collect()


@pytest.mark.parametrize(("merge", "expected"), [(summed_by, 15), (latest_by, 5)])
def test_stored_table_batch_writes_are_idempotent(
    spark, tmp_path, crash_before_marker, merge, expected
):
    schema = "key string, value long"
    table = StoredTable(spark, str(tmp_path), schema, merge("key"), fan_in=2)
    assert collect_sorted_rows(table.read()) == []
    for batch_no in range(1, 6):
        batch_df = local_table(spark, [(None, batch_no)], schema)
        crash_before_marker()
        with pytest.raises(OSError, match="made-up"):
            table.add(f"odd/name-{batch_no}", batch_df)
        assert table.add(f"odd/name-{batch_no}", batch_df)
        assert not table.add("odd/name-1", batch_df)
    assert collect_sorted_rows(table.read()) == [(None, expected)]
    assert len(table.log.live()) == 2
    assert len(table.log.unused_folders()) == len(list(tmp_path.glob("rows/*"))) - 2


def test_batch_log_rejects_concurrent_commit(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another writer"), log.writing("slow"):
        with log.writing("fast"):
            pass
    assert log.names() == ["fast"]


def test_cleanup_removes_only_temporary_pins(spark):
    def get_data_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    before_dir = get_data_dir(pin(spark.range(1)))
    with temporary_pins():
        temp_dir = get_data_dir(pin(spark.range(1)))
        assert temp_dir.exists()
    after_dir = get_data_dir(pin(spark.range(1)))
    assert before_dir.exists() and after_dir.exists() and not temp_dir.exists()

    @pin_result
    def double_ids():
        staged_df = pin(spark.range(2))
        return staged_df.select(
            staged_df.id * 2, F.lit(str(get_data_dir(staged_df))).alias("step")
        )

    values, staging_dirs = zip(*collect_sorted_rows(double_ids()))
    assert values == (0, 2) and not Path(staging_dirs[0]).exists()


def _make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dir_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = _make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_work_dir(cluster_session, "x").startswith("hdfs:///shared/termtally-x-")
    assert Path(new_work_dir(_make_fake_session("local[2]", {}), "x")).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(_make_fake_session("yarn", {}), "x")
