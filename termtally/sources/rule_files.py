"""Pattern files and stop-word files: UTF-8, one entry per line, any line ending."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import LINE_ENDING
from termtally.rules import DEFAULT_MIN_LENGTH, Rules
from termtally.sources.text_files import read_lines
from termtally.storage import (
    is_folder,
    read_small_file,
    require_new_paths,
    write_small_file,
)
from termtally.validation import collect_bounded

MAX_PATTERN_FILE_BYTES = 1 << 20
MAX_PATTERN_ROWS = 100_000


def read_rules(
    spark: SparkSession,
    pattern_files: Sequence[str] = (),
    stop_word_files: Sequence[str] = (),
    min_length: int = DEFAULT_MIN_LENGTH,
) -> Rules:
    """Load rules from any number of files; without pattern files, no text is scrubbed.

    Patterns are applied in file order, then line order. A missing file or an invalid regex
    fails fast, before any input text is read.
    """
    if isinstance(pattern_files, str) or isinstance(stop_word_files, str):
        raise TypeError(
            "pattern_files and stop_word_files are lists of paths, not one path"
        )
    patterns = [line for path in pattern_files for line in _read_patterns(spark, path)]
    stop_lists = [_read_stop_words(spark, path) for path in stop_word_files]
    rules = Rules(
        patterns, reduce(DataFrame.union, stop_lists) if stop_lists else (), min_length
    )
    rules.validate(spark)
    return rules


def _read_patterns(spark: SparkSession, path: str) -> list[str]:
    content = read_small_file(spark, path, MAX_PATTERN_FILE_BYTES)
    return re.split(LINE_ENDING, content.decode("utf-8-sig", errors="replace"))


def _read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines(spark, path)
    if path.rpartition("/")[2].startswith(("_", ".")) and not is_folder(spark, path):
        raise ValueError(f"Spark would skip {path}: its name starts with '_' or '.'")
    return lines.select(F.col("line").alias("word"))


def write_patterns(
    spark: SparkSession, patterns: Iterable[str | None], path: str
) -> None:
    """Write a new pattern file. A line break inside a pattern is written as its regex escape."""
    escapes = {"\n": r"\n", "\r": r"\r"}

    def escape_line_breaks(pattern: str) -> str:
        return re.sub(
            r"(?s)\\?(.)", lambda match: escapes.get(match[1], match[0]), pattern
        )

    text = "".join(f"{escape_line_breaks(pattern or '')}\n" for pattern in patterns)
    write_small_file(spark, path, text.encode())


def write_stop_words(words: DataFrame, path: str) -> None:
    """Write the `word` column as a new sorted stop-word list; a small list produces one file."""
    require_new_paths(words.sparkSession, path)
    # Drop entries with line breaks: they match no token, but could once read back as two lines.
    entries = words.select("word").filter(~F.col("word").rlike(LINE_ENDING))
    entries.hint("rebalance", "word").sortWithinPartitions("word").write.text(path)


def load_pattern_lists(patterns: DataFrame) -> dict[str, dict[int, str | None]]:
    """Collect ``list_name, line_no, skip_regex`` rows as ``{list: {line_no: regex}}``, in order."""
    rows = collect_bounded(patterns, MAX_PATTERN_ROWS, "patterns")
    pattern_lists: dict[str, dict[int, str | None]] = {}
    for row in sorted(rows, key=lambda row: (row.list_name, row.line_no)):
        pattern_lists.setdefault(row.list_name, {})[row.line_no] = row.skip_regex
    return pattern_lists
