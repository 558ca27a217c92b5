"""Column expressions for tokenizing documents, and helpers for joining findings back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word patterns: a run of anything except ASCII whitespace, or a run of digits, ASCII letters
# and non-ASCII characters.
WHITESPACE_DELIMITED_WORD = r"\S+"
ALPHANUMERIC_WORD = r"[\p{Alnum}\P{ASCII}]+"

# Composite document key. The text hash only matters when ids are null or duplicated.
DOC_KEY = ("doc_id", "text_hash")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum number of 64-bit rows in the id bitmap, regardless of the number of ids.
_BITMAP_SLOTS = 1 << 21


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text`, with null text replaced by an empty string."""
    text = text_or_empty()
    return docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version."""
    # For pure ASCII text, `lower` is equivalent and several times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def lower_words(text: Column, word_pattern: str) -> Column:
    """Tokenize the text into an array of words, with A-Z lowercased."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(word_pattern), 0)


def word_count(text: Column, word_pattern: str) -> Column:
    """Count the words in the text."""
    return F.regexp_count(text, F.lit(word_pattern)).cast("long")


def positions(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if `count` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def shingles(words: Column, width: Column) -> Column:
    """Return space-joined `width`-word shingles in order. Both arguments must be plain columns."""
    starts = positions(F.when(width > 0, F.size(words) - width + 1).otherwise(0))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, width))
    )


def covered_positions(spans: Column) -> Column:
    """Return the sorted, distinct positions covered by an array of ``first, last`` spans."""
    span_positions = F.transform(
        spans, lambda span: F.sequence(span["first"], span["last"])
    )
    return F.sort_array(F.array_distinct(F.flatten(span_positions)))


def merge_into_spans(covered: Column) -> Column:
    """Merge a plain column of sorted, distinct positions into maximal ``first, last`` spans."""
    starts = F.filter(
        covered, lambda pos, i: ~F.get(covered, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(covered, lambda pos, i: ~F.get(covered, i + 1).eqNullSafe(pos + 1))
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame, findings: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join findings, one row per `DOC_KEY`, to the documents as a single struct column.

    All document columns are preserved. Most documents have no finding, so a bounded-size broadcast
    bitmap prefilters the candidates and only their texts are shuffled. As the bitmap fills up,
    more texts pass the filter. Both inputs are read twice, so pin the findings.

    Args:
        how: ``left``, ``left_anti`` or ``inner``.
    """
    struct_col = F.col(output_col)
    id_hash = F.xxhash64("doc_id")
    slot = F.pmod(F.shiftright(id_hash, 6), F.lit(_BITMAP_SLOTS))
    bit = F.pmod(id_hash, F.lit(64))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
    bitmap = findings.groupBy(slot.alias("slot")).agg(F.bit_or(bit_mask).alias("flags"))
    prefilter = F.broadcast(bitmap.select(F.struct("*").alias(output_col)))
    in_bitmap = (struct_col["slot"] == slot) & (
        struct_col["flags"].bitwiseAND(bit_mask) != 0
    )

    same_id = F.col("doc_id").eqNullSafe(struct_col["doc_id"])
    same_key = same_id & (F.xxhash64(text_or_empty()) == struct_col["text_hash"])
    finding_structs = findings.select(F.struct("*").alias(output_col))
    joined = docs.join(prefilter, in_bitmap, "left_semi").join(
        finding_structs, same_key, how
    )
    if how == "inner":
        return joined
    return joined.unionByName(
        docs.join(prefilter, in_bitmap, "left_anti"), allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents against `excluded` on `DOC_KEY`."""
    return join_findings(
        docs,
        excluded.select(*DOC_KEY),
        unique_column_name(docs, "unwanted"),
        "left_anti",
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
