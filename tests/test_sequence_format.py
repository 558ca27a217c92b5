"""Tests for reading valid and corrupted SequenceFiles produced by Hadoop's own writer."""

import io
import random
from contextlib import suppress
from pathlib import Path

import pytest

from termtally.sources.sequence_files import read_sequence_files
from termtally.sources.sequence_format import (
    InvalidSequenceFileError,
    read_count_records,
)
from tests.support import collect_sorted_rows

# Synthetic records. The long key needs a three-byte length prefix and spans several Snappy chunks.
SHORT_RECORDS = [
    ("stone------a.txt", 3),
    ("", 0),
    ("é" * 100, -7),
    ("река------all", 2**31 - 1),
]
RECORDS = [*SHORT_RECORDS, ("long" * 150_000, 1), *SHORT_RECORDS]
CODECS = ["Default", "Deflate", "Gzip", "BZip2", "Snappy"]


def write_with_hadoop(
    spark, path: Path, records, mode: str, codec: str = "Default"
) -> bytes:
    """Write a SequenceFile with metadata and a sync marker (new block) after every third record."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_io = hadoop.io
    text_cls = hadoop_io.Text
    int_cls = hadoop_io.IntWritable
    sequence_file = hadoop_io.SequenceFile
    metadata = sequence_file.Metadata()
    metadata.set(text_cls("job"), text_cls("count"))
    writer = sequence_file.createWriter(
        hadoop.fs.FileSystem.getLocal(hadoop_conf),
        hadoop_conf,
        hadoop.fs.Path(str(path)),
        text_cls().getClass(),
        int_cls().getClass(),
        sequence_file.CompressionType.valueOf(mode),
        hadoop_io.compress.CompressionCodecFactory(hadoop_conf).getCodecByName(codec),
        None,
        metadata,
    )
    for record_no, (key, count) in enumerate(records, 1):
        writer.append(text_cls(key), int_cls(count))
        if record_no % 3 == 0:
            writer.sync()
    writer.close()
    return path.read_bytes()


def parse_records(content: bytes) -> list[tuple[str, int]]:
    return [
        (key.decode(errors="replace"), n)
        for key, n in read_count_records(io.BytesIO(content))
    ]


@pytest.mark.parametrize(
    "mode, codec",
    [("NONE", "Default"), *((m, c) for m in ("RECORD", "BLOCK") for c in CODECS)],
)
def test_records_round_trip_for_each_compression_type_and_codec(
    spark, tmp_path, mode, codec
):
    assert (
        parse_records(write_with_hadoop(spark, tmp_path / "full", RECORDS, mode, codec))
        == RECORDS
    )
    assert (
        parse_records(write_with_hadoop(spark, tmp_path / "empty", [], mode, codec))
        == []
    )


@pytest.mark.parametrize(
    "mode, codec",
    [("NONE", "Default"), ("RECORD", "Gzip"), ("BLOCK", "BZip2"), ("BLOCK", "Snappy")],
)
def test_corruption_raises_only_invalid_sequence_file_error(
    spark, tmp_path, mode, codec
):
    content = write_with_hadoop(spark, tmp_path / "f", SHORT_RECORDS, mode, codec)
    rng = random.Random(0)
    with pytest.raises(InvalidSequenceFileError, match="cut_short"):
        parse_records(content[:-1])
    for offset in range(len(content)):
        with suppress(InvalidSequenceFileError):
            partial_records = parse_records(content[:offset])
            assert partial_records == SHORT_RECORDS[: len(partial_records)]
        with suppress(InvalidSequenceFileError):
            parse_records(content[:offset] + rng.randbytes(1) + content[offset + 1 :])


def test_directory_read_loads_compressed_files_and_rejects_invalid_files_entirely(
    spark, tmp_path
):
    content = write_with_hadoop(
        spark, tmp_path / "sound", SHORT_RECORDS, "BLOCK", "Gzip"
    )
    (tmp_path / "torn").write_bytes(content[:-3])
    (tmp_path / "foreign").write_bytes(content.replace(b"GzipCodec", b"LzopCodec"))
    records_df, errors_df = read_sequence_files(spark, str(tmp_path))
    assert collect_sorted_rows(records_df) == sorted(
        ("sound", *record) for record in SHORT_RECORDS
    )
    assert collect_sorted_rows(errors_df) == [
        ("foreign", "unknown_codec"),
        ("torn", "cut_short"),
    ]
