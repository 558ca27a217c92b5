"""Distributed directory listing and file writing.

Spark's built-in readers skip hidden and empty files, and its writers choose the file names and
commit every file from a single machine. These jobs therefore use Arrow file systems inside tasks,
which support local and mounted directories, HDFS, S3, GCS and Azure.
"""

import re
import string
from collections.abc import Iterator
from contextlib import suppress
from functools import cache, reduce
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtally.session import task_count
from termtally.storage import pin, require_folder, to_uri

_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)"
_ENTRY_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("is_folder", "boolean")
    .add("n_bytes", "long")
)


def unpack_files(files: DataFrame, folder: str, compress: bool = True) -> None:
    """Write ``file_path, body`` rows as files, raising an error on path traversal."""
    path = F.col("file_path")
    path_error = F.raise_error(F.concat(F.lit("Not a plain relative path: "), path))
    safe_path = F.when(path.rlike(_UNSAFE_PATH_PATTERN), path_error).otherwise(path)
    write_files(
        files.select(safe_path, "body").toDF("file_path", "text"), folder, compress
    )


def write_files(
    chunks: DataFrame, folder: str, compress: bool = True, drafts_in: str | None = None
) -> None:
    """Write ``file_path, text`` rows (string or binary), gzipping ``.gz`` paths by default.

    The rows of each file must be contiguous within one partition. They are streamed, so a file
    need not fit in memory. Each file is written to a staging directory and moved into place when
    complete, so failed, retried or speculative tasks never expose partial files to readers.
    """
    file_system, root = open_folder(chunks.sparkSession, folder)
    _, staging = open_folder(
        chunks.sparkSession, f"{drafts_in or folder}/_drafts-{uuid4().hex}"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{staging}/{uuid4().hex}"
        create_folder = cache(file_system.create_dir)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, key=lambda row: row[0]):
            codec = "gzip" if compress and path.endswith(".gz") else None
            with file_system.open_output_stream(
                temp_path, codec, buffer_size=1 << 16
            ) as stream:
                stream.writelines(content for _, content in file_rows)
            target = f"{root}/{path}"
            create_folder(target.rpartition("/")[0])
            file_system.move(temp_path, target)
        return iter(())

    file_system.create_dir(staging)
    try:
        contents = chunks.select("file_path", F.col("text").cast("binary"))
        contents.mapInArrow(write, "file_path string").write.format("noop").mode(
            "append"
        ).save()
    finally:
        # Cleanup can race with a task that is still being killed; readers ignore leftover files.
        with suppress(OSError):
            file_system.delete_dir(staging)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return every file's relative `file_path` and `n_bytes`, using one job per directory level."""
    require_folder(spark, folder)
    file_system, root = open_folder(spark, folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parent in batch["path"].to_pylist():
                if entries := file_system.get_file_info(fs.FileSelector(parent)):
                    is_folder = [
                        entry.type == fs.FileType.Directory for entry in entries
                    ]
                    paths = [entry.path for entry in entries]
                    sizes = [entry.size or 0 for entry in entries]
                    yield pa.record_batch(
                        [paths, is_folder, sizes], _ENTRY_SCHEMA.fieldNames()
                    )

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    while True:
        level = pin(folders.mapInArrow(list_children, _ENTRY_SCHEMA))
        levels.append(level.filter(~F.col("is_folder")))
        subfolders = level.filter("is_folder")
        if subfolders.isEmpty():
            break
        folders = subfolders.repartition(task_count(spark), "path")
    relative_path = F.substr("path", F.lit(len(root.rstrip("/")) + 2))
    return reduce(DataFrame.union, levels).select(
        relative_path.alias("file_path"), "n_bytes"
    )


def open_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory to an Arrow file system usable in tasks and a path within it."""
    # Hadoop leaves non-ASCII characters unescaped and uses its own S3 schemes (s3a, s3n).
    uri = quote(to_uri(spark, folder), safe=string.punctuation)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
