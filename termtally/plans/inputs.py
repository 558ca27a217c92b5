"""Shared query inputs: common word counts and tables exported as files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.catalog import join_catalog_non_null
from termtally.operators.counting import (
    build_count_table,
    count_words_per_file,
    count_words,
)
from termtally.rules import Rules
from termtally.sources.folders import unpack_files
from termtally.sources.rule_files import write_patterns, write_stop_words
from termtally.sources.tables import Tables
from termtally.storage import new_work_dir

# Function words for the languages in `documents`: English, German, French and Spanish.
DOCUMENT_STOP_WORDS = tuple(
    "the and for with that this from are was der die und les des que los las para".split()
)


def corpus_counts(tables: Tables) -> DataFrame:
    """Count words in `text_lines` using the default rules, returning ``word, cnt``."""
    return count_words(tables.texts(), tables.default_rules)


def file_counts(tables: Tables) -> DataFrame:
    """Count words per named file in `text_lines`, materialized as ``file_name, word, cnt``."""
    return count_words_per_file(tables.texts(), tables.default_rules)


def file_count_table(tables: Tables) -> DataFrame:
    """Build the count table of `text_lines`, grouped by `file_name`."""
    return build_count_table(tables.texts(), tables.default_rules, F.col("file_name"))


def lines_with_catalog_column(tables: Tables, column: str) -> DataFrame:
    """Join the catalog's `column` onto `text_lines`, keeping rows where it is not null."""
    return join_catalog_non_null(tables.texts(), tables.read("file_catalog"), column)


def document_lines(tables: Tables) -> DataFrame:
    """Return `documents` with the `text` column renamed to `line`."""
    return tables.texts("documents").withColumnRenamed("text", "line")


def source_count_table(
    tables: Tables, stop_words: tuple[str, ...] = DOCUMENT_STOP_WORDS
) -> DataFrame:
    """Build the count table of `documents`, grouped by `source`."""
    return build_count_table(
        document_lines(tables), Rules(stop_words=stop_words), F.col("source")
    )


def create_text_folder(tables: Tables) -> str:
    """Unpack `text_files` into a new directory tree and return its path."""
    output_dir = new_work_dir(tables.spark, "texts")
    unpack_files(tables.read("text_files"), output_dir)
    return output_dir


def pattern_files(tables: Tables, *list_names: str) -> list[str]:
    """Write each pattern list to a new file and return the paths."""
    output_dir = new_work_dir(tables.spark, "patterns")
    paths = [f"{output_dir}/{name}.txt" for name in list_names]
    for name, path in zip(list_names, paths):
        write_patterns(tables.spark, tables.patterns(name), path)
    return paths


def stop_word_files(tables: Tables, *list_names: str) -> list[str]:
    """Write each stop-word list to a new file and return the paths."""
    output_dir = new_work_dir(tables.spark, "stop-words")
    paths = [f"{output_dir}/{name}" for name in list_names]
    for name, path in zip(list_names, paths):
        write_stop_words(tables.stop_words(name), path)
    return paths
