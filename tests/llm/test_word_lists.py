"""Test blocklists learned from labels against a pure-Python reference and on held-out documents."""

import random
from collections import Counter

import numpy as np
import regex

from termtally.llm import queries
from termtally.llm.documents import in_fold
from termtally.llm.quality_rules import (
    DEFAULT_RULES,
    make_blocklist_rule,
    evaluate_quality,
)
from termtally.llm.word_lists import learn_blocked_words
from termtally.session import local_table
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, label int"


def test_learned_blocklist_matches_brute_force(spark):
    # Placeholders for toxic words. "mild" also appears in one clean text and "often" in several.
    rng = random.Random(0)
    toxic_words = ["Zörk!", "ЖМУРК", "(zorké)", "mild", "often"]
    toxic_docs = [
        (n, f"{generate_text(n, 20)} {' '.join(rng.choices(toxic_words, k=6))}")
        for n in range(40)
    ]
    clean_docs = [
        (n, generate_text(n, 20) + " often" * (n < 44) + " mild" * (n == 50))
        for n in range(40, 90)
    ]
    duplicate_docs = [(n, "copied " * 9) for n in range(100, 120)]
    docs = toxic_docs + clean_docs + duplicate_docs + EDGE_CASE_DOCS
    labels = {doc_id: 1 for doc_id, _ in docs} | {doc_id: 0 for doc_id, _ in clean_docs}
    doc_frequencies = {0: Counter(), 1: Counter()}
    examples = {
        (labels[doc_id], text or "") for doc_id, text in docs if doc_id is not None
    }
    for label, text in examples:
        doc_frequencies[label].update(set(regex.findall(r"[\pL\pM\pN]+", text.lower())))
    expected = sorted(
        (-n, word)
        for word, n in doc_frequencies[1].items()
        if n >= 4 * (doc_frequencies[0][word] + 1)
        and 25 * doc_frequencies[0][word] <= len(clean_docs)
    )
    labels_df = local_table(
        spark, [*labels.items(), (0, 1), (1, None), (2, 7), (5000, 0)], LABEL_SCHEMA
    )
    actual = learn_blocked_words(documents(spark, docs), labels_df, clean_one_in=25)
    assert actual == [word for _, word in expected]
    assert set(actual) == {"zörk", "жмурк", "zorké", "mild"}


def test_learns_no_words_when_clean_texts_or_labels_are_missing(spark, tmp_path):
    docs_df = documents(spark, [(n, f"the {generate_text(n, 5)}") for n in range(9)])
    assert (
        learn_blocked_words(
            docs_df, local_table(spark, [(n, 1) for n in range(9)], LABEL_SCHEMA)
        )
        == []
    )
    assert queries.build_quality_rules(docs_df, str(tmp_path)) is DEFAULT_RULES


def test_learned_blocklist_alone_filters_held_out_toxic_documents(spark, sample_dir):
    docs_df, labels_df = (
        queries.table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "toxic AS label")
    is_held_out = in_fold(4, 0)
    rule = make_blocklist_rule(
        "learned", learn_blocked_words(docs_df, labels_df.filter(~is_held_out))
    )
    results_df = evaluate_quality(docs_df.filter(is_held_out), [rule]).join(
        labels_df, "doc_id"
    )
    is_toxic, is_kept = np.array(
        collect_sorted_rows(results_df.select("label", "kept")), bool
    ).T
    assert is_kept[~is_toxic].all() and is_kept[is_toxic].mean() < 0.5
