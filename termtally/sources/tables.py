"""Read the Parquet tables of a text corpus, each stored at ``<folder>/<name>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.rules import Rules
from termtally.sources.rule_files import load_pattern_lists
from termtally.storage import read_table

SCHEMAS = {
    "text_lines": "line_id long, file_name string, line_no long, line string,"
    " written_at timestamp, arrived_at timestamp",
    "text_files": "file_path string, body string, modified_at timestamp",
    "file_changes": "change_id long, file_path string, change_kind string, body string,"
    " changed_at timestamp, arrived_at timestamp",
    "file_catalog": "file_id long, file_name string, author string, genre string, lang string,"
    " pub_year int",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "legacy_counts": "run_id long, count_key string, cnt int",
    "stop_words": "list_name string, line_no long, word string",
    "skip_patterns": "list_name string, line_no long, skip_regex string",
    "run_requests": "request_id long, name_glob string, pattern_list string, stop_list string,"
    " top_k int",
    "watch_terms": "term_id long, term string",
    "archive_texts": "run_id long, file_name string, content binary",
    "archive_reports": "run_id long, report_name string, line_no long, line string",
    "sequence_files": "run_id long, file_path string, content binary",
}
DEFAULT_STOP_LIST = "general"
TEXT_PARTITIONS_KEY = "spark.termtally.textPartitions"

_UNIQUE_KEYS = {"documents": "doc_id", "text_files": "file_path"}


@dataclass(frozen=True)
class Tables:
    """A folder of tables, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def texts(self, name: str = "text_lines") -> DataFrame:
        """Read a table for tokenization.

        The table is repartitioned only if the session sets `TEXT_PARTITIONS_KEY`. This helps when
        it has a single row group, which would otherwise be tokenized on one core.
        """
        df = self.read(name)
        n_partitions = self.spark.conf.get(TEXT_PARTITIONS_KEY, None)
        if n_partitions is None:
            return df
        # Duplicate rows share a key but have different row indexes within the file.
        partition_key = _UNIQUE_KEYS.get(name, "_metadata.row_index")
        return df.repartition(int(n_partitions), partition_key)

    def distinct_lines(self, *columns: str) -> DataFrame:
        """Return `line_id`, `line` and the given columns of `text_lines`, deduplicated."""
        return self.read("text_lines").select("line_id", *columns, "line").distinct()

    def stop_words(self, *list_names: str) -> DataFrame:
        """Return the entries of the named stop lists as a `word` column."""
        return (
            self.read("stop_words")
            .filter(F.col("list_name").isin(*list_names))
            .select("word")
        )

    def patterns(self, *list_names: str) -> list[str | None]:
        """Return the patterns of the named lists, concatenated in the given order."""
        pattern_lists = self._pattern_lists
        return [
            pattern
            for name in list_names
            for pattern in pattern_lists.get(name, {}).values()
        ]

    @cached_property
    def default_rules(self) -> Rules:
        """Rules that split on ASCII punctuation and remove the default stop words."""
        return Rules(stop_words=self.stop_words(DEFAULT_STOP_LIST))

    @cached_property
    def _pattern_lists(self) -> dict[str, dict[int, str | None]]:
        return load_pattern_lists(self.read("skip_patterns"))
