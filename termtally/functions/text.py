"""Text cleaning and tokenization."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtally.functions.patterns import (
    merge_single_char_patterns,
    matched_characters,
    quote,
)

# Token delimiters. Vertical tab and no-break space are not included.
WHITESPACE = " \t\n\r\f"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_ENDING = r"\r\n|\r|\n"

_MAX_NESTED_PATTERNS = 50


def drop_byte_order_mark(text: Column) -> Column:
    """Remove one leading U+FEFF."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def scrub(text: Column, patterns: Sequence[str]) -> Column:
    """Apply the patterns sequentially, replacing every match with one space."""
    merged_patterns = merge_single_char_patterns(patterns)
    if len(merged_patterns) <= _MAX_NESTED_PATTERNS:
        return _replace_sequentially(text, merged_patterns)

    # Nesting thousands of calls would overflow the JVM stack, so long lists run as a loop.
    chunk_starts = list(range(0, len(merged_patterns), _MAX_NESTED_PATTERNS))

    def apply_chunk(acc: Column, offset: Column) -> Column:
        chunks = (
            (start, merged_patterns[start : start + _MAX_NESTED_PATTERNS])
            for start in chunk_starts
        )
        return F.coalesce(
            *(
                F.when(offset == start, _replace_sequentially(acc, chunk))
                for start, chunk in chunks
            )
        )

    return F.aggregate(F.lit(chunk_starts), text, apply_chunk)


def _replace_sequentially(text: Column, patterns: Sequence[str]) -> Column:
    return reduce(
        lambda acc, pattern: F.regexp_replace(acc, pattern, " "), patterns, text
    )


def split_tokens(
    text: Column, patterns: Sequence[str] = (), min_length: int = 1
) -> Column:
    """Scrub text and return its tokens of at least `min_length` code points as an array.

    Trailing single-character patterns become additional delimiters, so the usual
    punctuation rules need a single regex pass and no scrubbed copy of the text.
    """
    scrub_patterns = list(patterns)
    delimiters = WHITESPACE
    while scrub_patterns and matched_characters(scrub_patterns[-1]):
        delimiters += matched_characters(scrub_patterns.pop())
    token_regex = f"[^{quote(delimiters)}]{{{min_length},}}"
    return F.regexp_extract_all(scrub(text, scrub_patterns), F.lit(token_regex), 0)


def is_integer(token: Column) -> Column:
    """Test for an optional sign followed by zero or more ASCII digits and nothing else."""
    # Signs and digits sort before ':', so the comparison short-circuits the regex for most words.
    return (token < ":") & token.rlike(r"\A[-+]?[0-9]*\z")
