"""Fallback reader for plain text files that Spark's scan would skip or try to decompress.

Spark skips file names ending in ``._COPYING_`` and treats any file with a compression extension
(case-insensitive) as compressed.
"""

import io
import logging
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from termtally.session import local_table, task_count
from termtally.shipping import ship_library
from termtally.sources.folders import open_folder

logger = logging.getLogger(__name__)

COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

_COPYING_SUFFIX = "._COPYING_"
# Magic bytes for gzip, bzip2, Zstandard, zlib and Hadoop's block formats.
_SIGNATURE = re.compile(
    rb"\x1f\x8b|BZh[1-9][1\x17]|\x28\xb5\x2f\xfd|\x78[\x01\x9c\xda]|\x00"
)
_SIGNATURE_BYTES = 5
_LINES_PER_BATCH = 10_000
_PARALLEL_LISTING_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)


def find_fallback_files(
    spark: SparkSession, folder: str, start_paths: list[str]
) -> list[str]:
    """List the non-hidden files at or below `start_paths` that need the fallback reader.

    All paths are relative to `folder`. As in Spark, listing moves to the executors once the number
    of directories exceeds the parallel listing threshold. Files ending in ``.gz`` are assumed to
    be compressed.
    """
    try:
        file_system, root = open_folder(spark, folder)
    except (OSError, pa.ArrowInvalid):
        logger.warning(
            "Arrow cannot open %s, so its files are read as their names suggest", folder
        )
        return []
    root = root.rstrip("/")
    entries = file_system.get_file_info(
        [f"{root}/{path}".rstrip("/") for path in start_paths]
    )
    fallback_files, folders = _classify_entries(file_system, entries)
    while 0 < len(folders) <= int(spark.conf.get(_PARALLEL_LISTING_THRESHOLD_KEY)):
        files, folders = _classify_entries(
            file_system, _list_visible_children(file_system, folders)
        )
        fallback_files += files

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = batch["path"].to_pylist()
            while pending:
                paths, pending = _classify_entries(
                    file_system, _list_visible_children(file_system, pending)
                )
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

    if folders:
        ship_library(spark)
        folders_df = local_table(spark, [(path,) for path in folders], "path string")
        fallback_files += [
            row.path for row in folders_df.mapInArrow(search, "path string").collect()
        ]
    return [path[len(root) + 1 :] for path in fallback_files]


def read_plain_lines(files: DataFrame, folder: str) -> DataFrame:
    """Return ``file_path, line_no, line`` for a column of relative paths, streaming each file."""
    spark = files.sparkSession
    file_system, root = open_folder(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered_lines = (
            (path, line_no, line)
            for batch in batches
            for path in batch["file_path"].to_pylist()
            for line_no, line in enumerate(_lines(file_system, f"{root}/{path}"), 1)
        )
        while rows := list(islice(numbered_lines, _LINES_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), ["file_path", "line_no", "line"])

    ship_library(spark)
    repartitioned = files.select("file_path").repartition(
        task_count(spark), "file_path"
    )
    return repartitioned.mapInArrow(read, "file_path string, line_no long, line string")


def _lines(file_system: fs.FileSystem, path: str) -> Iterator[str]:
    with file_system.open_input_stream(path, compression=None) as stream:
        for line in io.TextIOWrapper(stream, "utf-8-sig", errors="replace"):
            yield line.removesuffix("\n")


def _list_visible_children(
    file_system: fs.FileSystem, folders: list[str]
) -> Iterator[fs.FileInfo]:
    for folder in folders:
        for entry in file_system.get_file_info(fs.FileSelector(folder)):
            if not entry.base_name.startswith(("_", ".")):
                yield entry


def _classify_entries(
    file_system: fs.FileSystem, entries: Iterable[fs.FileInfo]
) -> tuple[list[str], list[str]]:
    """Return the paths of files that need the fallback reader and the paths of directories."""
    fallback_files, folders = [], []
    for entry in entries:
        if entry.type == fs.FileType.Directory:
            folders.append(entry.path)
        elif entry.path.endswith(_COPYING_SUFFIX):
            fallback_files.append(entry.path)
        elif re.search(
            COMPRESSED_SUFFIX_PATTERN, entry.path
        ) and not entry.path.endswith(".gz"):
            with file_system.open_input_file(entry.path) as file:
                if not _SIGNATURE.match(file.read(_SIGNATURE_BYTES)):
                    fallback_files.append(entry.path)
    return fallback_files, folders
