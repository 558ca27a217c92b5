"""Tokenization and filtering rules that define what counts as a word."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.fingerprints import fingerprint
from termtally.functions.patterns import (
    ASCII_PUNCTUATION,
    deduplicate_patterns,
    matched_characters,
    get_regex_error,
)
from termtally.functions.text import split_tokens
from termtally.validation import require_positive

DEFAULT_PATTERNS = (ASCII_PUNCTUATION,)
DEFAULT_MIN_LENGTH = 3
MAX_INLINE_STOP_WORDS = 5_000


class Rules:
    """Configuration for tokenizing lines and filtering tokens.

    Each line is lowercased, the patterns are applied in order to replace matches with a space, and
    the result is split on whitespace. A token is a word unless it is a stop word, an integer, or
    shorter than `min_length`.

    Args:
        patterns: Java regexes, applied in order. An empty list disables scrubbing.
        stop_words: Words to drop, as strings or as a DataFrame with a `word` column. They are
            matched exactly, without trimming or lowercasing. A table of up to
            `MAX_INLINE_STOP_WORDS` rows is inlined in the query plan; a larger one is joined.
        min_length: Minimum word length in code points.
    """

    def __init__(
        self,
        patterns: Iterable[str | None] = DEFAULT_PATTERNS,
        stop_words: Iterable[str | None] | DataFrame = (),
        min_length: int = DEFAULT_MIN_LENGTH,
    ):
        if isinstance(patterns, str) or isinstance(stop_words, str):
            raise TypeError(
                "patterns and stop_words are collections of strings, not one string"
            )
        require_positive("min_length", min_length)
        self.patterns = deduplicate_patterns(patterns)
        self.min_length = min_length
        self.stop_table: DataFrame | None = None
        if isinstance(stop_words, DataFrame):
            stop_words_df = stop_words.select("word").dropna()
            stop_words = [
                row.word for row in stop_words_df.take(MAX_INLINE_STOP_WORDS + 1)
            ]
            if len(stop_words) > MAX_INLINE_STOP_WORDS:
                self.stop_table, stop_words = stop_words_df.distinct(), ()
        self.stop_words = frozenset(word for word in stop_words if word)

    @property
    def needs_lines(self) -> bool:
        """Whether any pattern could match differently on a whole text than on individual lines."""
        return not all(map(matched_characters, self.patterns))

    @cached_property
    def fingerprint(self) -> str:
        """A hash used to check whether stored counts were computed with these rules."""
        stop_words = sorted(self.stop_words)
        if self.stop_table is not None:
            stop_words = self.stop_table.agg(F.bit_xor(F.xxhash64("word"))).first()[0]
        return fingerprint(self.patterns, stop_words, self.min_length)

    def validate(self, spark: SparkSession) -> None:
        """Raise `ValueError` if any pattern is not a valid Java regex."""
        for pattern in self.patterns:
            if error := get_regex_error(spark, pattern):
                raise ValueError(f"Invalid pattern {pattern!r}: {error}")

    def tokens(self, line: Column | str = "line", min_length: int = 1) -> Column:
        """Return a line's tokens in order, without filtering out stop words or integers."""
        return split_tokens(F.lower(line), self.patterns, min_length)
