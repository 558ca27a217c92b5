"""Read lines of text from a file, a folder tree or a glob.

Files are UTF-8, plain or compressed. LF, CRLF and CR end a line, a leading byte-order mark is
dropped, and undecodable bytes become U+FFFD. Paths with a segment that starts with ``_`` or ``.``
are skipped. Large uncompressed files are split across tasks.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.names import base_name, is_hidden, percent_decode
from termtally.functions.text import BYTE_ORDER_MARK
from termtally.operators.ordering import add_row_numbers_from_slices
from termtally.session import listing_settings, local_table, temporary_settings
from termtally.sources.folders import list_files
from termtally.sources.plain_files import (
    COMPRESSED_SUFFIX_PATTERN,
    find_fallback_files,
    read_plain_lines,
)
from termtally.storage import (
    GLOB_METACHARACTER,
    escape_glob,
    exists,
    glob_matches,
    is_folder,
    pin,
    require_folder,
    require_input,
    to_uri,
)

_MAX_FILE_AGE = "365000d"
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    # Hadoop's default local file system looks for checksum files, and fails on names with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path, file_name, line``; `file_path` is relative to the input's folder."""
    return _read_lines_with_splits(spark, path).drop("piece")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, with a 1-based `line_no` within each file.

    Lines are numbered within each input split and offset by the line counts of the preceding
    splits, so no file has to be sorted or fit into a single task.
    """
    lines_df = pin(
        _read_lines_with_splits(spark, path).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    numbered_df = add_row_numbers_from_slices(
        lines_df, ["file_path"], "piece", "row", "line_no"
    )
    return numbered_df.select("file_path", "line_no", "file_name", "line")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path, file_name, text``, with one row per uncompressed file.

    For files of a few hundred lines this is several times faster than `read_lines`.
    """
    text = F.make_valid_utf8(F.col("content").cast("string")).alias("text")
    return _select_with_file_metadata(_scan(spark, path, "binaryFile"), path, text)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_lines`, but stream files as they arrive, regardless of modification time.

    Streaming relies on file names: it ignores a ``._COPYING_`` file until it is renamed, and
    decompresses any file with a compression suffix.
    """
    require_folder(spark, folder)
    reader = spark.readStream.options(**_READ_OPTIONS).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with temporary_settings(spark, listing_settings(spark)):
        return _select_with_file_metadata(
            reader.text(escape_glob(folder)), folder, _line_column()
        )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return line statistics per file, with a `status` of ``skipped``, ``empty`` or ``read``.

    A non-empty plain file that produced no lines, e.g. because it arrived later, is ``unread``.
    """
    line_length = F.length("line").cast("long")
    stats_df = (
        read_lines(spark, folder)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(line_length).alias("n_chars"),
            F.max(line_length).alias("max_line_chars"),
        )
    )
    path = F.col("file_path")
    has_content = (F.col("n_bytes") > len(BYTE_ORDER_MARK.encode())) & ~path.rlike(
        COMPRESSED_SUFFIX_PATTERN
    )
    status = (
        F.when(is_hidden(path), "skipped")
        .when(F.col("n_lines").isNotNull(), "read")
        .when(has_content, "unread")
        .otherwise("empty")
    )
    return (
        list_files(spark, folder)
        .join(stats_df, "file_path", "left")
        .withColumns({"file_name": base_name(path), "status": status})
        .select(
            "file_path", "file_name", "status", "n_lines", "n_chars", "max_line_chars"
        )
        .fillna(0)
    )


def _read_lines_with_splits(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path, file_name, line`` and `piece`, the start offset of the input split."""
    split_start = F.col("_metadata.file_block_start").alias("piece")
    lines_df = _select_with_file_metadata(
        _scan(spark, path, "text"), path, _line_column(), split_start
    )
    folder = _root_folder(spark, path)
    matched_paths = glob_matches(
        spark, escape_glob(path) if exists(spark, path) else path, folder
    )
    fallback_paths = find_fallback_files(spark, folder, matched_paths)
    if not fallback_paths:
        return lines_df
    fallback_files_df = local_table(
        spark, [(name,) for name in fallback_paths], "file_path string"
    )
    fallback_lines_df = read_plain_lines(fallback_files_df, folder).select(
        "file_path", base_name(F.col("file_path")), "line", F.lit(0)
    )
    # This filter uses only file metadata, so the scan prunes these files without opening them.
    return lines_df.filter(~F.col("file_path").isin(fallback_paths)).union(
        fallback_lines_df
    )


def _line_column() -> Column:
    return F.make_valid_utf8("value").alias("line")


def _scan(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    require_input(spark, path)
    if exists(spark, path):
        path = escape_glob(path)
    with temporary_settings(spark, listing_settings(spark)):
        return spark.read.load(path, file_format, **_READ_OPTIONS)


def _select_with_file_metadata(df: DataFrame, path: str, *columns: Column) -> DataFrame:
    """Select the relative file path, the file name and `columns`, excluding hidden files."""
    root = urlsplit(to_uri(df.sparkSession, _root_folder(df.sparkSession, path)))
    prefix = f"{'//' if root.netloc else ''}{root.netloc}{root.path.rstrip('/')}/"
    uri = F.col("_metadata.file_path")
    relative_path = F.substr(uri, F.instr(uri, prefix) + len(prefix))
    return df.filter(~is_hidden(relative_path)).select(
        percent_decode(relative_path).alias("file_path"),
        percent_decode(F.col("_metadata.file_name")).alias("file_name"),
        *columns,
    )


def _root_folder(spark: SparkSession, path: str) -> str:
    """Return the input root: the folder, a file's parent, or the last folder before a wildcard."""
    if is_folder(spark, path):
        return path
    literal_prefix = path if exists(spark, path) else GLOB_METACHARACTER.split(path)[0]
    return literal_prefix[: literal_prefix.rfind("/") + 1] or "."
