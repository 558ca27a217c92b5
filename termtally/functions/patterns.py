"""Helpers to validate, optimise and build Java regular expressions for query plans."""

import re
import string
from collections.abc import Iterable
from itertools import groupby

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

ASCII_PUNCTUATION = r"\p{Punct}"

_ESCAPED_MARK = rf"\\[{re.escape(string.punctuation)}]"
_SINGLE_CHARACTER = re.compile(rf"({_ESCAPED_MARK}|[^\\^$.|?*+()\[\]{{}}])")
_LITERAL_PREFIX = re.compile(rf"(?:{_SINGLE_CHARACTER.pattern}(?![?*]|\{{0))*")
_SIMPLE_CHARACTER_CLASS = re.compile(
    rf"\[(?!\^)((?:{_ESCAPED_MARK}|(?!&&)[^\\\[\]-])+)\]"
)


def deduplicate_patterns(patterns: Iterable[str | None]) -> tuple[str, ...]:
    """Drop null, empty and duplicate patterns, preserving order."""
    return tuple(dict.fromkeys(pattern for pattern in patterns if pattern))


def get_regex_error(spark: SparkSession, pattern: str) -> str | None:
    """Return the JVM's error message for a pattern, or None if it compiles."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        return str(error).splitlines()[0]
    return None


def matched_characters(pattern: str) -> str:
    """Return the characters matched by a simple single-character pattern, otherwise ''.

    Only literals and simple classes are recognised. Ranges, negation and everything else are
    left to the regex engine.
    """
    if pattern == ASCII_PUNCTUATION:
        return string.punctuation
    match = _SINGLE_CHARACTER.fullmatch(pattern) or _SIMPLE_CHARACTER_CLASS.fullmatch(
        pattern
    )
    return re.sub(r"\\(.)", r"\1", match.group(1)) if match else ""


def extract_literal_prefix(pattern: str) -> str:
    """Return a literal prefix shared by all matches of a pattern, or '' if none is detected."""
    if "|" in pattern or r"\Q" in pattern:
        return ""
    return re.sub(r"\\(.)", r"\1", _LITERAL_PREFIX.match(pattern).group())


def merge_single_char_patterns(patterns: Iterable[str]) -> list[str]:
    """Merge consecutive single-character patterns into one character class.

    Replacing single characters with spaces is order-independent, so a file with one
    punctuation mark per line costs one pass over the text instead of one pass per mark.
    """
    merged = []
    for is_single_char, group in groupby(
        patterns, key=lambda pattern: bool(matched_characters(pattern))
    ):
        if is_single_char:
            merged.append(f"[{quote(''.join(map(matched_characters, group)))}]")
        else:
            merged.extend(group)
    return merged


def quote(text: str) -> str:
    """Escape text so that it matches literally both inside and outside a character class."""
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


def glob_to_regex(glob: str) -> str:
    """Convert a glob to an anchored regex; only ``*`` and ``?`` are wildcards."""
    first, *rest = (".".join(map(quote, part.split("?"))) for part in glob.split("*"))
    # Atomic groups keep a glob with many stars from backtracking exponentially.
    middle = "".join(f"(?>.*?{part})" for part in rest[:-1])
    last = f".*{rest[-1]}" if rest else ""
    return rf"(?s)\A{first}{middle}{last}\z"
