"""Validate a batch of report requests over one collection and process them in a single scan.

A *request* has the columns ``request_id, name_glob, pattern_list, stop_list, top_k``. A null list
disables that type of rule, and a null `top_k` uses the default.
"""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.patterns import (
    deduplicate_patterns,
    glob_to_regex,
    get_regex_error,
)
from termtally.operators.joins import join_lookup
from termtally.operators.ranking import DEFAULT_K, top_k, window_group_limit_threshold
from termtally.operators.words import remove_integers
from termtally.rules import DEFAULT_MIN_LENGTH, Rules
from termtally.sources.reports import write_reports
from termtally.sources.rule_files import load_pattern_lists
from termtally.storage import pin, require_new_paths
from termtally.validation import collect_bounded

MAX_SELECTIONS = 20_000
_GLOBS_PER_PASS = 200
_SELECTION_KEY = ("name_glob", "pattern_list")


class RequestBatch:
    """A batch of requests with the input lines and rule tables they reference."""

    def __init__(
        self,
        requests: DataFrame,
        lines: DataFrame,
        patterns: DataFrame,
        stop_words: DataFrame,
    ):
        self._requests = requests
        self._lines = lines
        self._stop_words = stop_words
        self._patterns = {
            name: deduplicate_patterns(entries.values())
            for name, entries in load_pattern_lists(patterns).items()
        }

    @cached_property
    def verdicts(self) -> DataFrame:
        """The requests with `n_files`, `n_lines` and `verdict` (``ok`` or the first error).

        Errors are checked in order: ``bad_k``, ``unknown_list``, ``bad_regex``, ``no_input``.
        """
        spark = self._requests.sparkSession
        invalid_pattern_lists = [
            name
            for name, patterns in self._patterns.items()
            if any(get_regex_error(spark, pattern) for pattern in patterns)
        ]
        stop_lists = self._stop_words.select(
            F.col("list_name").alias("stop_list")
        ).distinct()
        glob_stats = self._selected_files.groupBy("name_glob").agg(
            F.count("*").alias("n_files"), F.sum("n_lines").alias("n_lines")
        )
        pattern_list = F.col("pattern_list")
        unknown_patterns = pattern_list.isNotNull() & ~pattern_list.isin(
            list(self._patterns)
        )
        unknown_stop_words = F.col("stop_list").isNotNull() & F.col("known").isNull()
        status = (
            F.when(F.col("top_k") < 1, "bad_k")
            .when(unknown_patterns | unknown_stop_words, "unknown_list")
            .when(pattern_list.isin(invalid_pattern_lists), "bad_regex")
            .when(F.col("n_files") == 0, "no_input")
            .otherwise("ok")
        )
        return pin(
            self._requests.join(glob_stats, "name_glob", "left")
            .join(stop_lists.withColumn("known", F.lit(True)), "stop_list", "left")
            .fillna({"n_files": 0, "n_lines": 0, "top_k": DEFAULT_K})
            .select(
                *self._requests.columns, status.alias("verdict"), "n_files", "n_lines"
            )
        )

    def ranked(self) -> DataFrame:
        """Return ``request_id, rnk, word, cnt`` for every valid request."""
        valid = self.verdicts.filter(F.col("verdict") == "ok")
        max_requested_k, used_lists = valid.agg(
            F.max("top_k"), F.collect_set("pattern_list")
        ).first()
        # Requests with the same glob and pattern list share counts, keyed by the lowest request ID.
        selections = valid.groupBy(*_SELECTION_KEY).agg(
            F.min("request_id").alias("selection")
        )
        settings = join_lookup(
            valid, selections, _SELECTION_KEY, null_safe=True
        ).select("selection", "request_id", "stop_list", "top_k")
        counts = join_lookup(
            self._count(selections, sorted(used_lists)), settings, ["selection"]
        )
        stop_words = self._stop_words.select(
            F.col("list_name").alias("stop_list"), "word"
        ).distinct()
        words = join_lookup(counts, stop_words, ["stop_list", "word"], "left_anti")
        # Large limits cannot be pushed below the shuffle, so rank those requests separately to
        # preserve the pushdown for the rest.
        max_k = max_requested_k or DEFAULT_K
        threshold = window_group_limit_threshold(valid.sparkSession)
        is_large_k = F.col("top_k") > threshold
        ranked = top_k(
            words.filter(~is_large_k), max(1, min(max_k, threshold)), ["request_id"]
        )
        if max_k > threshold:
            ranked = ranked.union(
                top_k(words.filter(is_large_k), max_k, ["request_id"])
            )
        return ranked.filter("rnk <= top_k").select("request_id", "rnk", "word", "cnt")

    def serve(self, output_path: str) -> None:
        """Write ``reports/request_id=<id>`` for each valid request, plus the ``rejected`` table."""
        require_new_paths(self._requests.sparkSession, output_path)
        self.verdicts.filter(F.col("verdict") != "ok").write.parquet(
            f"{output_path}/rejected"
        )
        write_reports(self.ranked(), f"{output_path}/reports", ["request_id"])

    @cached_property
    def _selected_files(self) -> DataFrame:
        """Glob matches as ``name_glob, file_name, n_lines``, evaluated per file, not per line."""
        distinct_globs = self._requests.select("name_glob").dropna().distinct()
        globs = [
            row[0]
            for row in collect_bounded(distinct_globs, MAX_SELECTIONS, "name globs")
        ]
        files = self._lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
        match_batches = [
            files.withColumn(
                "name_glob",
                F.explode(_matching_globs(globs[start : start + _GLOBS_PER_PASS])),
            )
            for start in range(0, len(globs) or 1, _GLOBS_PER_PASS)
        ]
        return pin(reduce(DataFrame.union, match_batches))

    def _count(self, selections: DataFrame, used_lists: list[str]) -> DataFrame:
        """Count words per selection, tokenizing each line only once per applicable pattern list."""
        selections_by_file = (
            join_lookup(self._selected_files, selections, ["name_glob"])
            .groupBy("file_name", "pattern_list")
            .agg(F.sort_array(F.collect_list("selection")).alias("audience"))
        )
        tokens = F.when(F.col("pattern_list").isNull(), _tokens(()))
        for name in used_lists:
            tokens = tokens.when(
                F.col("pattern_list") == name, _tokens(self._patterns[name])
            )
        lines = join_lookup(
            self._lines.select("file_name", "line"), selections_by_file, ["file_name"]
        )
        return (
            remove_integers(lines.select("audience", F.explode(tokens).alias("word")))
            .groupBy("audience", "word")
            .agg(F.count("*").alias("cnt"))
            .select(F.explode("audience").alias("selection"), "word", "cnt")
            .groupBy("selection", "word")
            .agg(F.sum("cnt").alias("cnt"))
        )


def _matching_globs(globs: list[str]) -> Column:
    matches = (
        F.when(F.col("file_name").rlike(glob_to_regex(glob)), glob) for glob in globs
    )
    return F.array_compact(F.array(*matches).cast("array<string>"))


def _tokens(patterns: tuple[str, ...]) -> Column:
    return Rules(patterns).tokens(min_length=DEFAULT_MIN_LENGTH)
