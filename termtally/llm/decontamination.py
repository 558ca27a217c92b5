"""Finds benchmark passages in a corpus by a prefix-filtered set join, with built-in functions only.

Words are runs of digits, ASCII letters and anything outside ASCII, with A to Z lowercased.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.documents import (
    ALPHANUMERIC_WORD,
    DOC_KEY,
    covered_positions,
    select_keyed_texts,
    lower_words,
    merge_into_spans,
    shingles,
    text_or_empty,
    exclude_documents,
    word_count,
)
from termtally.llm.set_index import BROADCAST_BYTES, SetIndex, build_index
from termtally.operators.joins import join_lookup, null_safe_join
from termtally.storage import pin, pin_result
from termtally.validation import require_positive


@pin_result
def find_passages(
    docs: DataFrame,
    items: DataFrame,
    passage_words: int = 13,
    threshold: float = 1.0,
    shingle_words: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return every window of a document that contains a passage of ``item_id, text`` rows.

    A passage is `passage_words` consecutive words of an item, or the whole of a shorter item.
    A window is as long as the passage, and contains it if it holds at least `threshold` of the
    passage's distinct shingles. No such window is missed. Items and documents without words
    match nothing, and repeated rows on either side count once.

    Returns:
        ``doc_id, text_hash, n_words, item_id``, the window's `first` and `last` word from 0, its
        `containment`, and whether it is the passage `verbatim`.
    """
    require_positive("passage_words", passage_words)
    words, width = F.col("words"), F.col("width")
    passages = pin(
        items.select(
            "item_id", lower_words(text_or_empty(), ALPHANUMERIC_WORD).alias("words")
        )
        .withColumn("width", F.least(F.size(words), F.lit(passage_words)))
        .select("item_id", F.explode(shingles(words, width)).alias("pattern"))
        .distinct()
    )
    index = build_index(docs, passages, shingle_words, threshold, broadcast_bytes)
    candidates = join_lookup(
        _build_probes(index), index.prefixes, ["token"], broadcast_bytes=broadcast_bytes
    )
    windows = _verify_candidate_windows(candidates)
    return join_lookup(
        windows, passages, ["pattern"], broadcast_bytes=broadcast_bytes
    ).drop("pattern")


def contamination_report(
    docs: DataFrame, windows: DataFrame, one_in: int = 20
) -> DataFrame:
    """Sum up windows from `find_passages` for every row of the documents.

    Returns:
        ``doc_id, n_words``, `n_hit` words inside any window, their merged `spans`, the sorted
        `item_ids`, and `contaminated`: whether there is a hit and one word in `one_in` is hit.
        An item with a null id hits words but is not listed.
    """
    sizes = select_keyed_texts(docs).select(
        *DOC_KEY, word_count(F.col("text"), ALPHANUMERIC_WORD).alias("n_words")
    )
    report = null_safe_join(
        sizes, _aggregate_by_document(windows).drop("n_words"), DOC_KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return report.withColumn("contaminated", _is_contaminated(one_in))


def drop_contaminated(
    docs: DataFrame, windows: DataFrame, one_in: int = 20
) -> DataFrame:
    """Keep the rows, with all their columns, that `contamination_report` would not flag."""
    flagged = _aggregate_by_document(windows).filter(_is_contaminated(one_in))
    return exclude_documents(docs, pin(flagged.select(*DOC_KEY)))


def _build_probes(index: SetIndex) -> DataFrame:
    """Return each hit with the hits `near` it, which are all that a window around it can hold."""
    longest, least_needed = index.prefixes.agg(
        F.max(F.size("sequence")), F.min("needed")
    ).first()
    reach = (longest or 1) - 1
    hits = F.col("hits")
    surrounded = F.transform(
        hits,
        lambda hit, i: hit.withField(
            "near", F.slice(hits, F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1)
        ),
    )
    return (
        index.hits.groupBy(*DOC_KEY, "n_words", "width")
        .agg(F.sort_array(F.collect_set(F.struct("at", "token"))).alias("hits"))
        .filter(F.size(hits) >= (least_needed or 1))
        .select(*DOC_KEY, "n_words", "width", F.inline(surrounded))
    )


def _verify_candidate_windows(candidates: DataFrame) -> DataFrame:
    """Try the windows around each prefix hit that the bounds leave, and keep those that match."""
    at = F.col("at")
    near = F.col("near")
    needed = F.col("needed")
    reach = F.size("sequence") - 1
    length = reach + F.col("width")

    def between(first: Column, last: Column) -> Column:
        return F.filter(near, lambda hit: hit["at"].between(first, last))["token"]

    def measure(first: Column) -> Column:
        inside = between(first, first + reach)
        return F.struct(first.alias("first"), inside.alias("tokens"))

    def overlap(window: Column) -> Column:
        return F.size(F.array_intersect("members", window["tokens"]))

    def matches(window: Column) -> Column:
        return (F.size(window["tokens"]) >= needed) & (overlap(window) >= needed)

    long_enough = F.col("n_words") >= length
    dense_enough = F.size(between(at - reach, at + reach)) >= needed
    starts = F.sequence(
        F.greatest(at - reach, F.lit(0)), F.least(at, F.col("n_words") - length)
    )
    window = F.col("window")
    return (
        candidates.filter(long_enough & dense_enough)
        .withColumn(
            "window", F.explode(F.filter(F.transform(starts, measure), matches))
        )
        .select(
            *DOC_KEY,
            "n_words",
            "pattern",
            window["first"].alias("first"),
            (window["first"] + length - 1).alias("last"),
            (overlap(window) / F.size("members")).alias("containment"),
            (window["tokens"] == F.col("sequence")).alias("verbatim"),
        )
        .distinct()
    )


def _aggregate_by_document(windows: DataFrame) -> DataFrame:
    merged = windows.groupBy(*DOC_KEY, "n_words").agg(
        covered_positions(F.collect_set(F.struct("first", "last"))).alias("covered"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    covered = F.col("covered")
    figures = {
        "n_hit": F.size(covered).cast("long"),
        "spans": merge_into_spans(covered),
    }
    return merged.withColumns(figures).drop("covered")


def _is_contaminated(one_in: int) -> Column:
    require_positive("one_in", one_in)
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
