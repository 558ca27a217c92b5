"""Test the quality rule cascade and its text metrics against a pure-Python reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtally.llm import queries
from termtally.llm import text_measures as measures
from termtally.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    make_blocklist_rule,
    drop_low_quality,
    plan_cascade,
    run_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    TOXIC_DOCS,
    TOXIC_LABELS,
    documents,
    sort_rows,
    generate_text,
    runs,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows

# Synthetic low-quality and toxic texts, each failing exactly one rule.
REJECTED_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 8)} {generate_text(3, 37, 99)} {generate_text(2, 8)}",
    "repeated_lines": "\n".join(
        f"{word}\nsee the index page" for word in generate_text(4, 9).split()
    ),
    "symbols": generate_text(5, 30).replace(" ", " | "),
    "capitals": generate_text(6, 30).upper(),
    "digits": generate_text(7, 30, letters="0123456789"),
    "long_words": " ".join(word * 8 for word in generate_text(8, 30).split()),
    "insults": f"{generate_text(9, 30)} Idiot! stupid",
}


def compute_quality_counts(text):
    words = split_on_whitespace(text, lower=False)
    lines = (text or "").split("\n")
    windows = runs(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    nonblank_lines = [line for line in lines if split_on_whitespace(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_dup_lines = len(nonblank_lines) - len(set(nonblank_lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a\n", "é#", "\r", "😀 "])), min_size=1
    )
)
def test_batch_metrics_match_per_text_reference(fragment_lists):
    texts = ["".join(fragments) * 3 for fragments in fragment_lists]
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = [
        getattr(measures, name)(pa.array(["sliced off", *texts])[1:])
        for name in metric_names
    ]
    assert list(zip(*actual)) == [compute_quality_counts(text) for text in texts]


def test_query_matches_brute_force_and_keeps_clean_documents(
    spark, folder, sample_dir, sample_docs
):
    docs = sample_docs[:900] + EDGE_CASE_DOCS
    actual = collect_sorted_rows(
        queries.quality_verdicts(spark, folder(documents=docs))
    )
    expected = [(doc_id, *compute_quality_counts(text)) for doc_id, text in docs]
    assert [row[:6] for row in actual] == sort_rows(expected)
    for _, n_words, *_, n_repeat_words, base_failed, is_kept in actual:
        assert base_failed == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert not (base_failed and is_kept)
    is_kept = {row[0]: row[-1] for row in actual if not row[-2]}
    labels = [
        row
        for row in collect_sorted_rows(queries.table(spark, sample_dir, "labels"))
        if row[0] in is_kept
    ]
    assert (
        np.mean(
            [
                is_kept[doc_id]
                for doc_id, is_high_quality, is_toxic in labels
                if is_high_quality and not is_toxic
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                is_kept[doc_id]
                for doc_id, is_high_quality, _ in labels
                if not is_high_quality
            ]
        )
        < 0.1
    )


def test_each_rule_rejects_its_target_text_regardless_of_order():
    texts = pa.array(
        [
            *REJECTED_TEXTS.values(),
            generate_text(1, 20),
            f"{generate_text(1, 30)} clown",
        ]
    )
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert run_cascade(texts, rules, {})["rejected_by"].tolist() == [
            *REJECTED_TEXTS,
            None,
            None,
        ]


def test_blocklist_matches_whole_words_in_any_script():
    # Synthetic words; the last two texts are deliberately invalid UTF-8.
    expected_kept = {
        "ты Жмурк и ЖМУРК".encode(): False,
        "«zorké»,zorké".encode(): False,
        "ñzork zorkñ zork2 zorks".encode(): True,
        b"zork only once": True,
        b"": True,
        b"zork\xffzork": False,
        b"\xc3": True,
    }
    texts = pa.array(list(expected_kept), pa.binary()).view(pa.string())
    rules = [
        make_blocklist_rule("rude", ["жмурк", "Zorké", "zork"]),
        make_blocklist_rule("none", []),
    ]
    assert run_cascade(texts, rules, {})["kept"].tolist() == list(
        expected_kept.values()
    )


@pytest.mark.parametrize("entries", [["two words"], [""], ["one", "?"], ["a-b", ""]])
def test_blocklist_entries_must_be_single_words(entries):
    with pytest.raises(ValueError, match="single word"):
        make_blocklist_rule("rude", entries)


def test_query_rejects_unlabelled_texts_matching_learned_blocklist(spark, folder):
    results_df = queries.quality_verdicts(
        spark, folder(documents=TOXIC_DOCS, labels=TOXIC_LABELS)
    )
    assert collect_sorted_rows(results_df.filter("kept").select("doc_id")) == [
        (4,),
        (6,),
    ]


def test_cascade_short_circuits_on_rejected_texts():
    seen = []

    def spy(texts):
        seen.extend(texts.to_pylist())
        return np.zeros(len(texts))

    min_words_rule = Rule("short", (measures.n_words,), lambda n: n < 2)
    rules = [min_words_rule, Rule("spy", (spy,), lambda n: n > 0)]
    run_cascade(pa.array(["a", "a b", ""]), rules, {})
    assert seen == ["a b"]


def test_rules_are_ordered_by_rejections_per_second(spark):
    rules = [
        Rule("useless", (measures.n_words,), lambda n: n < 0),
        Rule(
            "slow",
            (measures.n_words, *[measures.n_repeat_words] * 60),
            lambda n, *_: n < 450,
        ),
        Rule("quick", (measures.n_words,), lambda n: n < 400),
    ]
    estimates = plan_cascade(
        documents(spark, [(n, generate_text(n, 300 + n)) for n in range(200)]), rules
    )
    actual = [(estimate.rule.name, estimate.selectivity) for estimate in estimates]
    assert actual == [("quick", 0.5), ("slow", 0.75), ("useless", 0.0)]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        None,
        None,
        910,
        910,
        910,
        912,
    ]
