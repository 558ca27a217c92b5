"""Reader for SequenceFiles of text keys and integer counts written by a MapReduce word count.

Spark reads this format only as an RDD of Python objects, omits the file name, and fails the job
on a single truncated file. This reader instead streams whole files into Arrow batches in tasks.
"""

import io
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.names import is_hidden
from termtally.operators.joins import join_lookup
from termtally.session import task_count
from termtally.shipping import ship_library
from termtally.sources.folders import list_files, open_folder
from termtally.sources.sequence_format import (
    InvalidSequenceFileError,
    read_count_records,
)
from termtally.storage import pin

_RECORDS_PER_BATCH = 50_000
_RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "key": pa.binary(),
        "cnt": pa.int64(),
        "reason": pa.string(),
    }
)


def read_sequence_files(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Recursively read non-hidden files: uncompressed, record-compressed or block-compressed.

    Returns:
        ``file_path, count_key, cnt`` for the records of valid files, with undecodable bytes
        replaced by U+FFFD; and ``file_path, reason`` for rejected files, whose records are all
        dropped. The reason is ``not_a_count_file``, ``unknown_codec``, ``cut_short`` or
        ``corrupt_record``.
    """
    files = list_files(spark, folder).filter(~is_hidden(F.col("file_path")))
    file_system, root = open_folder(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with file_system.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                yield from _read_record_batches(
                    path, io.BufferedReader(stream, 1 << 20)
                )

    ship_library(spark)
    repartitioned = files.repartition(task_count(spark), "file_path")
    df = pin(
        repartitioned.mapInArrow(
            read, "file_path string, key binary, cnt long, reason string"
        )
    )
    rejected_files = df.select("file_path", "reason").dropna()
    key = F.make_valid_utf8(F.col("key").cast("string")).alias("count_key")
    records = join_lookup(
        df, rejected_files.select("file_path"), ["file_path"], "left_anti"
    )
    return records.select("file_path", key, "cnt"), rejected_files


def _read_record_batches(path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    records = read_count_records(stream)
    try:
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            columns = [
                pa.repeat(path, len(chunk)),
                *zip(*chunk),
                pa.nulls(len(chunk), pa.string()),
            ]
            yield pa.record_batch(columns, schema=_RECORD_SCHEMA)
    except InvalidSequenceFileError as error:
        yield pa.record_batch(
            [[path], [None], [None], [str(error)]], schema=_RECORD_SCHEMA
        )
