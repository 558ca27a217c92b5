"""Removes repeated runs of lines from a corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.documents import (
    DOC_KEY,
    covered_positions,
    join_findings,
    select_keyed_texts,
    merge_into_spans,
    positions,
    unique_column_name,
)
from termtally.operators.joins import join_lookup
from termtally.storage import pin, pin_result
from termtally.validation import require_positive

_HASH_COLUMNS = ("hash_a", "hash_b")
_TRIM_CHARACTERS = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, spans_column: str | None = None
) -> DataFrame:
    """Cut from every text the lines of `repeated_spans`, and keep all rows and columns.

    A text without such lines stays as it is, even if null, and one that loses all its lines
    becomes empty. A column `n_chars` is brought up to date where the text changed.

    Args:
        window: How many lines in a row must repeat.
        spans_column: A column to add or replace with the removed spans.
    """
    name = unique_column_name(docs, "repeats")
    spans = F.col(name)["spans"]
    changed = spans.isNotNull()
    text = F.when(changed, _remove_line_spans(F.col("text"), spans)).otherwise(
        F.col("text")
    )
    edited = join_findings(docs, repeated_spans(docs, window), name).withColumn(
        "text", text
    )
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        edited = edited.withColumn("n_chars", n_chars)
    if spans_column is None:
        return edited.drop(name)
    edited = edited.withColumn(spans_column, F.coalesce(spans, F.array()))
    return edited if spans_column == name else edited.drop(name)


@pin_result
def repeated_spans(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return ``doc_id, text_hash, spans`` for the documents that repeat earlier lines.

    Every `window` consecutive lines form a window. Lines end at line feeds and are compared
    without the white space around them, and blank lines are passed over. A window's first
    occurrence is the one with the least `doc_id`, null first, and then the earliest in its text.
    The lines that all later occurrences cover, in the same document too, are merged into spans
    of ``first, last`` line numbers from 0. Rows equal in id and text are one document.

    Only 128-bit hashes of the windows are shuffled. A window that most documents share is
    combined before the shuffle, and salted or broadcast in the join.
    """
    require_positive("window", window)
    windows = pin(_hash_line_windows(select_keyed_texts(docs), window))
    place = F.struct(*DOC_KEY, "first")
    originals = (
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(place).alias("original"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    later = join_lookup(windows, originals, _HASH_COLUMNS).filter(
        place > F.col("original")
    )
    covered = covered_positions(F.collect_set(F.struct("first", "last")))
    lines = later.groupBy(*DOC_KEY).agg(covered.alias("covered"))
    return lines.select(*DOC_KEY, merge_into_spans(F.col("covered")).alias("spans"))


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the `KEY`, the `first` and `last` line and the two hashes of every window."""
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, at: F.struct(
            at.alias("at"), F.btrim(line, F.lit(_TRIM_CHARACTERS)).alias("text")
        ),
    )
    lines = F.col("lines")

    def describe(start: Column) -> Column:
        members = [lines[start + offset] for offset in range(window)]
        content = [line["text"] for line in members]
        hashes = [
            F.xxhash64(F.lit(name), *content).alias(name) for name in _HASH_COLUMNS
        ]
        return F.struct(
            members[0]["at"].alias("first"), members[-1]["at"].alias("last"), *hashes
        )

    filled = texts.select(
        *DOC_KEY, F.filter(numbered, lambda line: line["text"] != "").alias("lines")
    )
    starts = positions(F.size(lines) - window + 1)
    return filled.select(*DOC_KEY, F.inline(F.transform(starts, describe)))


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Join the lines in the gaps between sorted spans."""

    def join_gaps(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span["last"] + 1), 0)
        ends = F.array_append(spans["first"], F.size(lines))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(gaps), "\n")

    # Passing the lines as an array's only item splits the text once and not once per gap.
    return F.array_join(F.transform(F.array(F.split(text, "\n")), join_gaps), "")
