"""Text measures used by quality rules. Each takes a block of texts and returns one count per text.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termtally.llm.blocks import (
    dictionary_encode,
    split_words,
    utf8_bytes,
    sanitize_utf8,
)

Measure = Callable[[pa.Array], np.ndarray]

# Characters that are rare in prose and common in markup, menus and spam.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_SPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PUNCTUATION = r"[^\pL\pM\pN]+"


def n_words(texts: pa.Array) -> np.ndarray:
    """Count words."""
    data, offsets = utf8_bytes(texts)
    is_space = _is_one_of(data, _SPACE)
    after_boundary = np.append(True, is_space)
    after_boundary[offsets] = True
    return _count_per_text(after_boundary[:-1] & ~is_space, offsets)


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count the code points inside words."""
    return pc.binary_length(texts).to_numpy() - _count_matching_bytes(
        texts, _SPACE + _CONTINUATION_BYTES
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count occurrences of the characters in `SYMBOLS`."""
    return _count_matching_bytes(texts, SYMBOLS.encode())


def n_capitals(texts: pa.Array) -> np.ndarray:
    """Count ASCII uppercase letters."""
    return _count_matching_bytes(texts, string.ascii_uppercase.encode())


def n_digits(texts: pa.Array) -> np.ndarray:
    """Count ASCII digits."""
    return _count_matching_bytes(texts, string.digits.encode())


def n_listed(texts: pa.Array, listed: pa.Array) -> np.ndarray:
    """Count the words from `extract_normalized_words` that appear in `listed`."""
    words, text_indices = extract_normalized_words(texts)
    is_listed = pc.is_in(words, listed).to_numpy(zero_copy_only=False)
    return np.bincount(text_indices[is_listed], minlength=len(texts))


def extract_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased runs of Unicode letters, marks and digits, with each run's text index."""
    words, text_indices = split_words(texts)
    # Dictionary-encode so each distinct word is normalized only once.
    ids, vocabulary = dictionary_encode(words)
    lowercased = pc.utf8_lower(sanitize_utf8(vocabulary))
    cleaned = pc.replace_substring_regex(lowercased, _PUNCTUATION, " ")
    normalized, word_indices = split_words(cleaned.take(ids))
    return normalized, text_indices[word_indices]


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    text_indices, char_counts = _find_repeated_lines(texts)
    return np.bincount(text_indices[char_counts > 0], minlength=len(texts))


def dup_line_chars(texts: pa.Array) -> np.ndarray:
    """Count the code points in words on lines that duplicate an earlier line in the same text."""
    text_indices, char_counts = _find_repeated_lines(texts)
    return np.bincount(text_indices, char_counts, len(texts)).astype(np.int64)


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count the words covered by `REPEAT_WINDOW`-word windows that repeat within the same text.

    Window ids are assigned by prefix doubling: a 2n-word window is encoded as the pair of ids of
    its halves. The ids are not hashes, so the count is exact. Word ids are scoped to their text,
    which makes any window that crosses a text boundary unique.
    """
    words, text_indices = split_words(texts)
    ids, _ = dictionary_encode(text_indices << 32 | dictionary_encode(words)[0])
    width = 1
    while width < REPEAT_WINDOW:
        ids, _ = dictionary_encode(ids[:-width] << 32 | ids[width:])
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return np.bincount(text_indices[covered], minlength=len(texts))


def _find_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and `word_chars` of each line already seen in the same text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()
    _, first_indices = np.unique(
        text_indices << 32 | dictionary_encode(lines)[0], return_index=True
    )
    duplicate_indices = np.delete(np.arange(len(lines)), first_indices)
    return text_indices[duplicate_indices], word_chars(lines.take(duplicate_indices))


def _count_matching_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    return _count_per_text(_is_one_of(data, target_bytes), offsets)


def _is_one_of(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _count_per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))
