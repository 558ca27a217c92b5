"""Tests for tokenization and word filtering."""

import re
import string
from fnmatch import fnmatchcase
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally import Rules
from termtally.functions.names import label
from termtally.functions.patterns import (
    merge_single_char_patterns,
    glob_to_regex,
    matched_characters,
)
from termtally.functions.text import scrub, split_tokens
from termtally.operators.words import explode_words, with_filter_outcome, word_sequences
from termtally.rules import MAX_INLINE_STOP_WORDS
from termtally.session import local_table
from tests.support import make_lines_df, collect_sorted_rows

NO_SCRUBBING_OPTIONS = {"patterns": []}


# The edge-case and malformed inputs are synthetic test data.
@pytest.mark.parametrize(
    ("text", "options", "expected"),
    [
        ("ÉÑÜß ΟΔΟΣ İZMİR", {}, ["éñüß", "οδος", "İZMİR".lower()]),
        (
            "stone_wall didn't café",
            {"min_length": 1},
            ["stone", "wall", "didn", "t", "café"],
        ),
        ("abc\vdef abc\xa0def abc\fdef", {}, ["abc\vdef", "abc\xa0def", "abc", "def"]),
        (
            "- +12 -500 3.14 1st ١٢٣",
            NO_SCRUBBING_OPTIONS | {"min_length": 1},
            ["3.14", "1st", "١٢٣"],
        ),
        ("123\N{LINE SEPARATOR} 3.14 2024", {}, ["123\N{LINE SEPARATOR}"]),
        ("ox été a😀 ab😀", {}, ["été", "ab😀"]),
        ("aaa------bbb one,", NO_SCRUBBING_OPTIONS, ["aaa------bbb", "one,"]),
        ("abc", {"patterns": ["bc", "ab"], "min_length": 1}, ["a"]),
        ("abc", {"patterns": ["ab", "bc"], "min_length": 1}, ["c"]),
        ("abc def", {"patterns": [None, ""]}, ["abc", "def"]),
        (
            "The River bend",
            {"stop_words": ["the", "River", " bend", None]},
            ["river", "bend"],
        ),
        (
            "it's a\\n ${x} fine",
            NO_SCRUBBING_OPTIONS | {"stop_words": ["it's", "a\\n", "${x}"]},
            ["fine"],
        ),
        (None, {}, []),
        pytest.param("a😀" * 50_000, {}, ["a😀" * 50_000], id="very long token"),
    ],
)
def test_tokenizes_line_into_words(spark, text, options, expected):
    rules = Rules(**options)
    lines_df = make_lines_df(spark, text)
    assert [row.word for row in explode_words(lines_df, rules).collect()] == expected
    assert collect_sorted_rows(word_sequences(lines_df, rules)) == (
        [(expected,)] if expected else []
    )


PATTERNS = [
    "a",
    "b",
    "-",
    r"\.",
    r"\\",
    "[ab]",
    r"[\]^]",
    "[^a]",
    "[a-c]",
    "[&.]",
    "😀",
]
PATTERNS += ["ab", " +", "^a", "c$", "a b"]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    patterns=st.lists(st.sampled_from(PATTERNS), max_size=6),
    texts=st.lists(st.text("abc .-^]&\\😀", max_size=12), min_size=5, max_size=20),
)
def test_merged_patterns_match_sequential_replacement(spark, patterns, texts):
    expected = []
    for text in texts:
        for pattern in patterns:
            text = re.sub(pattern, " ", text)
        expected.append((text, text.split()))
    line = F.col("line")
    result_df = make_lines_df(spark, *texts).select(
        scrub(line, patterns), split_tokens(line, patterns)
    )
    assert [tuple(row) for row in result_df.collect()] == expected


def test_punctuation_patterns_merge_into_one_pattern():
    assert (
        len(merge_single_char_patterns(f"\\{char}" for char in string.punctuation)) == 1
    )


@pytest.mark.parametrize(
    "pattern", [".", "^", r"\d", r"\b", "[^a]", "[a-c]", "[a&&b]", "[[a]]"]
)
def test_non_literal_patterns_are_not_merged(pattern):
    assert matched_characters(pattern) == ""


def test_large_pattern_list_is_applied_in_order(spark):
    patterns = [f"^ *w{number} " for number in range(1001)]
    text = " ".join(f"w{number}" for number in range(1003))
    assert collect_sorted_rows(
        explode_words(make_lines_df(spark, text), Rules(patterns))
    ) == [("w1001",), ("w1002",)]


def test_large_stop_word_table_filters_via_join(spark, either_join):
    numbers_df = spark.range(MAX_INLINE_STOP_WORDS + 1)
    stop_words_df = numbers_df.select(F.concat(F.lit("w"), "id").alias("word"))
    rules = Rules(stop_words=stop_words_df)
    assert rules.stop_table is not None
    lines_df = make_lines_df(spark, "zeta w10 alpha 123", "zeta w10 alpha 123", "w11")
    assert collect_sorted_rows(explode_words(lines_df, rules)) == [
        ("alpha",),
        ("alpha",),
        ("zeta",),
        ("zeta",),
    ]
    assert (
        collect_sorted_rows(word_sequences(lines_df, rules))
        == [(["zeta", "alpha"],)] * 2
    )
    tokens_df = local_table(spark, [("w1",), ("12",), ("ox",), ("oak",)], "word string")
    expected_outcomes = {
        "w1": "stop_word",
        "12": "integer",
        "ox": "short",
        "oak": "kept",
    }
    assert (
        dict(collect_sorted_rows(with_filter_outcome(tokens_df, rules)))
        == expected_outcomes
    )


def test_rules_reject_invalid_arguments(spark):
    with pytest.raises(TypeError):
        Rules(stop_words="the")
    with pytest.raises(ValueError, match="min_length"):
        Rules(min_length=0)
    with pytest.raises(ValueError, match="Unclosed group"):
        Rules(["(open"]).validate(spark)


def test_derives_labels_from_file_names(spark):
    labels = {
        "field-notes-1.txt": "fieldnotes1",
        "mytxt-1.txt": "mytxt1",
        "a.txt.txt": "a.txt",
        "A.TXT": "A.TXT",
        "a.txt.gz": "a.txt.gz",
        "a.t-xt": "a.txt",
        "-.txt": "",
    }
    assert (
        dict(
            collect_sorted_rows(
                make_lines_df(spark, *labels).select("line", label(F.col("line")))
            )
        )
        == labels
    )


def test_glob_to_regex_matches_fnmatch(spark):
    globs = [
        "".join(parts) for size in range(4) for parts in product("a.*?", repeat=size)
    ]
    names = [
        "".join(parts) for size in range(4) for parts in product("a.\n😀", repeat=size)
    ]
    matches = F.array(*(F.col("line").rlike(glob_to_regex(glob)) for glob in globs))
    for name, actual in collect_sorted_rows(
        make_lines_df(spark, *names).select("line", matches)
    ):
        assert actual == [fnmatchcase(name, glob) for glob in globs]
