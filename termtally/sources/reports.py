"""Ranked lists as text files: ``<folder>/group/<name>.txt`` and ``<folder>/corpus/all.txt``.

An empty ``_SUCCESS`` marker file indicates that a directory is complete.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.functions.names import names_to_path, path_to_names
from termtally.functions.report_format import (
    parse_report_line,
    decode_report_line,
    encode_report_line,
)
from termtally.operators.counting import LIST_KEY
from termtally.session import task_count
from termtally.sources.folders import write_files
from termtally.sources.text_files import read_whole_files
from termtally.storage import exists, require_new_paths, write_small_file

COMPLETE = "_SUCCESS"

_LINES_PER_CHUNK = 10_000


def report_path(by: Sequence[str] = LIST_KEY) -> Column:
    """Return a ranked list's file path, relative to the report directory."""
    return names_to_path(*(F.col(column).cast("string") for column in by))


def write_reports(ranked: DataFrame, path: str, by: Sequence[str] = LIST_KEY) -> None:
    """Write ``rnk, word, cnt`` rows as one file per list, in rank order and without a header."""
    write_grouped_text(ranked, path, by, "rnk", encode_report_line())


def concat_ordered_lines(order_by: str, line: Column) -> Column:
    """Aggregate rows into one string of newline-terminated lines, sorted by `order_by`."""
    terminated_line = F.concat(line, F.lit("\n")).alias("line")
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, terminated_line)))["line"], ""
    )


def write_grouped_text(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    order_by: str,
    line: Column,
    file_path: Column | None = None,
) -> None:
    """Write one text file per group to a new directory, by default at the group's `report_path`.

    Each file is written by a single task, so groups should be bounded in size, like top-k lists.
    Lines are concatenated into chunks in the JVM, so Python handles about one value per file.
    """
    spark = df.sparkSession
    require_new_paths(spark, path)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    chunks = (
        df.repartition(task_count(spark), *by)
        .withColumn("chunk", F.ceil(row_number / _LINES_PER_CHUNK))
        .groupBy(*by, "chunk")
        .agg(concat_ordered_lines(order_by, line).alias("text"))
        .sortWithinPartitions(*by, "chunk")
    )
    file_path = report_path(by) if file_path is None else file_path
    write_files(chunks.withColumn("file_path", file_path), path)
    write_small_file(spark, f"{path}/{COMPLETE}")


def read_reports(
    spark: SparkSession, path: str, by: Sequence[str] = LIST_KEY
) -> DataFrame:
    """Read reports into the `by` columns (as strings) and ``rnk, word, cnt, line``.

    A missing ``_SUCCESS`` marker or a malformed line raises an error.
    """
    if not exists(spark, f"{path}/{COMPLETE}"):
        raise FileNotFoundError(f"No finished reports at {path}")
    key_cols = dict(zip(by, path_to_names(F.col("file_path"), len(by))))
    # Strip only the final line ending to avoid a trailing empty element but preserve blank lines.
    split = F.split(F.regexp_replace("text", r"\r?\n\z", ""), r"\r?\n")
    lines = (
        read_whole_files(spark, path)
        .withColumns(key_cols)
        .withColumn("line", F.explode(split))
    )
    decoded = lines.withColumn("line", decode_report_line(F.col("line")))
    return decoded.select(*by, *parse_report_line(F.col("line")), "line")
