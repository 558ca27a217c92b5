"""Audits of how the current tokenization and filter rules affect a corpus."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.functions.names import label
from termtally.functions.numbers import most_frequent
from termtally.functions.patterns import (
    extract_literal_prefix,
    matched_characters,
    get_regex_error,
)
from termtally.functions.text import split_tokens
from termtally.operators.counting import CORPUS_NAME, word_totals
from termtally.operators.joins import join_lookup
from termtally.operators.words import (
    explode_tokens,
    apply_word_filters,
    with_filter_outcome,
)
from termtally.rules import Rules
from termtally.session import local_table
from termtally.sources.rule_files import load_pattern_lists
from termtally.storage import pin

_PATTERNS_PER_PASS = 40
_MAX_PREFIX_CHARACTERS = 8


def find_label_collisions(lines: DataFrame) -> DataFrame:
    """Label each file name and report collisions with other names or the corpus label "all"."""
    line_counts = (
        lines.filter(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.count("*").alias("n_lines"))
    )
    labelled = pin(
        line_counts.select(
            "file_name", label(F.col("file_name")).alias("label"), "n_lines"
        )
    )
    label_counts = labelled.groupBy("label").agg(F.count("*").alias("n_names"))
    is_corpus_label = F.col("label") == CORPUS_NAME
    return join_lookup(labelled, label_counts, ["label"]).withColumn(
        "named_all", is_corpus_label
    )


def count_filtered_tokens(lines: DataFrame, rules: Rules) -> DataFrame:
    """Count lines, tokens, and tokens removed by each filter, per `file_name`."""
    tokens = lines.select(
        "file_name", F.posexplode_outer(rules.tokens()).alias("pos", "word")
    )
    outcomes = {
        "n_stop": "stop_word",
        "n_integer": "integer",
        "n_short": "short",
        "n_kept": "kept",
    }
    is_token = F.col("word").isNotNull()
    return (
        with_filter_outcome(tokens, rules)
        .groupBy("file_name")
        .agg(
            F.count_if(~is_token | (F.col("pos") == 0)).alias("n_lines"),
            F.count_if(is_token).alias("n_tokens"),
            *(
                F.count_if(is_token & (F.col("fate") == outcome)).alias(name)
                for name, outcome in outcomes.items()
            ),
        )
    )


def audit_stop_words(lines: DataFrame, entries: DataFrame, rules: Rules) -> DataFrame:
    """Add `status`, `hits` and `n_files` to ``list_name, line_no, word`` entries.

    `status` is the first that applies of ``empty``, ``repeat``, ``unmatchable`` (the patterns in
    `rules` can never produce this token), ``unused`` and ``used``.
    """
    tokens = explode_tokens(lines, rules, "file_name")
    stop_tokens = join_lookup(
        tokens, entries.select("word").distinct(), ["word"], "left_semi"
    )
    hits = word_totals(
        stop_tokens.groupBy("file_name", "word").agg(F.count("*").alias("cnt"))
    )
    word = F.col("word")
    first_line = F.min("line_no").over(Window.partitionBy("list_name", "word"))
    status = (
        F.when(word.isNull() | (word == ""), "empty")
        .when(F.col("line_no") > first_line, "repeat")
        .when(rules.tokens(word) != F.array(word), "unmatchable")
        .when(F.col("hits") == 0, "unused")
        .otherwise("used")
    )
    return (
        entries.join(hits.withColumnRenamed("cnt", "hits"), "word", "left")
        .fillna(0, ["hits", "n_files"])
        .select(
            "list_name", "line_no", "word", status.alias("status"), "hits", "n_files"
        )
    )


@dataclass(frozen=True)
class _ClassifiedPattern:
    list_name: str
    line_no: int
    regex: str | None
    status: str


def audit_patterns(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``list_name, line_no, status, n_lines, n_matches`` per pattern, applied in order.

    Each list is applied independently to the lowercased lines. `status` is ``empty``, ``repeat``,
    ``invalid`` or ``applied``; an applied pattern with no matches is unused or shadowed.
    """
    spark = lines.sparkSession
    entries = _classify_patterns(spark, patterns)
    applied = {
        step: entry for step, entry in enumerate(entries) if entry.status == "applied"
    }
    hits = _count_pattern_hits(lines, applied)
    statuses = local_table(
        spark,
        [
            (step, entry.list_name, entry.line_no, entry.status)
            for step, entry in enumerate(entries)
        ],
        "step int, list_name string, line_no long, status string",
    )
    return (
        statuses.join(hits, "step", "left")
        .fillna(0, ["n_lines", "n_matches"])
        .drop("step")
    )


def _classify_patterns(
    spark: SparkSession, patterns: DataFrame
) -> list[_ClassifiedPattern]:
    entries = []
    for list_name, regexes in load_pattern_lists(patterns).items():
        seen = set()
        for line_no, regex in regexes.items():
            if not regex:
                status = "empty"
            elif regex in seen:
                status = "repeat"
            else:
                status = "invalid" if get_regex_error(spark, regex) else "applied"
            seen.add(regex)
            entries.append(_ClassifiedPattern(list_name, line_no, regex, status))
    return entries


def _count_pattern_hits(
    lines: DataFrame, applied: dict[int, _ClassifiedPattern]
) -> DataFrame:
    """Return ``step, n_lines, n_matches`` for every pattern.

    Each pass applies a batch of patterns. The partially cleaned text is materialized between
    batches to keep query plans shallow.
    """
    texts = lines.select(F.lower("line").alias("original")).dropna()
    results = local_table(
        lines.sparkSession, [], "step int, n_lines long, n_matches long"
    )
    steps, current_list = list(applied), None
    while steps:
        batch, steps = steps[:_PATTERNS_PER_PASS], steps[_PATTERNS_PER_PASS:]
        for step in batch:
            entry = applied[step]
            text = F.col("text" if entry.list_name == current_list else "original")
            current_list = entry.list_name
            matches_col = f"matches_{step}"
            cleaned = F.when(
                F.col(matches_col) > 0, F.regexp_replace(text, entry.regex, " ")
            )
            texts = texts.withColumn(matches_col, _count_matches(text, entry.regex))
            texts = texts.withColumn("text", cleaned.otherwise(text))
        if steps:
            texts = pin(texts)
        # Aggregate before unpivoting to avoid creating a row per line and pattern.
        totals = (
            F.struct(
                F.lit(step).alias("step"),
                F.count_if(F.col(f"matches_{step}") > 0).alias("n_lines"),
                F.sum(f"matches_{step}").alias("n_matches"),
            )
            for step in batch
        )
        batch_totals = texts.agg(F.array(*totals).alias("totals"))
        results = results.union(batch_totals.select(F.inline_outer("totals")))
        texts = texts.select("original", "text")
    return results


def _count_matches(text: Column, regex: str) -> Column:
    """Count regex matches, using a literal prefix check to skip text that cannot match."""
    matches = F.regexp_count(text, F.lit(regex))
    prefixes = list(matched_characters(regex)) or [extract_literal_prefix(regex)]
    if not all(prefixes) or len(prefixes) > _MAX_PREFIX_CHARACTERS:
        return matches
    return F.when(reduce(or_, map(text.contains, prefixes)), matches).otherwise(0)


def count_non_alphanumeric_characters(word_counts: DataFrame) -> DataFrame:
    """Count the code points in words that are not Unicode letters, marks or numbers."""
    special_chars = F.regexp_extract_all("word", F.lit(r"[^\p{L}\p{M}\p{N}]"), 0)
    return (
        word_counts.select("word", "cnt", F.explode(special_chars).alias("character"))
        .groupBy(F.ascii("character").alias("code_point"), "word", "cnt")
        .agg(F.count("*").alias("times"))
        .groupBy("code_point")
        .agg(
            F.sum(F.col("cnt") * F.col("times")).alias("cnt"),
            F.count("*").alias("n_words"),
            most_frequent("word").alias("top_word"),
        )
    )


def find_case_variants(lines: DataFrame, rules: Rules) -> DataFrame:
    """Summarise each word's case variants as ``word, cnt, n_forms, lower_cnt, top_form``."""
    forms = (
        lines.select(
            F.explode(split_tokens(F.col("line"), rules.patterns)).alias("form")
        )
        .groupBy("form")
        .agg(F.count("*").alias("cnt"))
    )
    lowercase_count = F.when(F.col("form") == F.col("word"), F.col("cnt")).otherwise(0)
    return (
        apply_word_filters(forms.withColumn("word", F.lower("form")), rules)
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_forms"),
            F.sum(lowercase_count).alias("lower_cnt"),
            most_frequent("form").alias("top_form"),
        )
    )
