"""Synthetic documents, including edge cases, and plain-Python helpers for checking results."""

import random
import re
import string
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.session import local_table

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at",
    "count",
    "first",
    "fingerprint",
    "group",
    "hits",
    "leader",
    "length",
    "lines",
    "n_words",
    "offset",
    "removed",
    "repeats",
    "row",
    "score",
    "shard",
    "spans",
    "text_hash",
    "token",
    "unwanted",
    "verdict",
    "width",
    "words",
    "a.b",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, per_line: int = 12, letters: str = "abcdefghiklmnop"
) -> str:
    """Generate lines of random words from a seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


# Synthetic documents that are deliberately malformed or unusual.
EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "ÉCOLE École ΣΑΣ İ K 😀 日本語 x\x00y \x1c z\x85"),
    (905, "12 34 !? #*$%&|<>"),
    (906, "\n\nsame line\r\nsame line\r\n\nsame line\nsame line\n"),
    (907, "echo " * 40),
    (None, generate_text(908, 30, 5)),
    (None, generate_text(909, 30, 5)),
    (910, generate_text(910, 30, 5)),
    (910, generate_text(910, 30, 5)),
    (910, generate_text(911, 30, 5)),
    (-(2**63), "  padded  text  "),
    (912, generate_text(912, 60_000)),
]


# A placeholder word represents toxic language. Only the first five documents are labeled.
TOXIC_DOCS: list[Doc] = [
    (n, generate_text(n, 30) + " Zörké! zörké" * (n not in (4, 6))) for n in range(7)
]
TOXIC_LABELS = [(n, 1, int(n < 4)) for n in range(5)]


def documents(spark: SparkSession, docs: list[Doc], partitions: int = 2) -> DataFrame:
    """Create a documents DataFrame with an extra string column per `CONFLICTING_COLUMNS` name."""
    docs_df = local_table(spark, docs, "doc_id long, text string").coalesce(partitions)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows as `tests.support.rows` does."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_on_whitespace(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if lower else text
    )


def alphanumeric_words(text: str | None) -> list[str]:
    """Return tokens made of digits, lowercased ASCII letters and any non-ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def runs(items: list, length: int) -> list[tuple]:
    """Return all n-grams of the given length."""
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def fold_for_id(doc_id: int | None, n_folds: int) -> int | None:
    """Assign a document ID to a fold by its CRC32 hash, or return None for a null ID."""
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds
