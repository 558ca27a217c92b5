"""Test license notice detection against hand-written cases and brute-force template matching."""

import random

import pytest

from termtally.llm import queries
from termtally.llm.license_notices import PHRASES
from termtally.llm.licenses import find_notices
from termtally.session import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    alphanumeric_words,
    documents,
    sort_rows,
    generate_text,
    runs,
)
from tests.support import collect_sorted_rows

TEMPLATE_SCHEMA = "label string, text string"

# Synthetic texts mapped to their expected labels and score.
LICENSE_NOTICE_CASES = {
    "# Licensed under the Apache\n# License, Version 2.0": ("apache-2.0", 1.0),
    "Provided under the Apache License, Version 2.0": ("apache-2.0", 6 / 7),
    "Released under the MIT License. ALL RIGHTS-RESERVED": ("mit,reserved", 1.0),
    "Released under the Acme License": ("", 0.0),
    "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc-4.0", 1.0),
    "GNU General Public License, version 3": ("gpl,gpl-3.0", 1.0),
    "all rights are reserved by cc": ("", 0.0),
}


def expected_phrase_matches(doc_id, text):
    words = alphanumeric_words(text)
    matches = [
        (offset, label)
        for label, phrase in PHRASES
        for offset, window in enumerate(runs(words, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    offsets = [offset for offset, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    offset_bounds = min(offsets, default=None), max(offsets, default=None)
    return doc_id, len(words), len(matches), *offset_bounds, labels


def test_query_finds_every_phrase_and_labels_notices(spark, folder, sample_docs):
    offset_docs = [
        (2000 + n, f"{generate_text(n, n)} all rights reserved") for n in range(25, 70)
    ]
    large_docs = [
        (2100, f"{generate_text(1, 50_000)} cc by"),
        (2101, "cc by general public license " * 2000),
    ]
    notice_docs = list(enumerate(LICENSE_NOTICE_CASES, 3000))
    docs = (
        sample_docs[:800]
        + EDGE_CASE_DOCS
        + offset_docs
        + large_docs
        + notice_docs
        + notice_docs[:3]
    )
    actual = collect_sorted_rows(queries.license_labels(spark, folder(documents=docs)))
    assert [row[:6] for row in actual] == sort_rows(
        [expected_phrase_matches(*doc) for doc in docs]
    )
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in actual
    )
    results_by_id = {row[0]: row[6:] for row in actual}
    assert {
        text: results_by_id[doc_id] for doc_id, text in notice_docs
    } == LICENSE_NOTICE_CASES


@pytest.mark.parametrize(
    "tenths, shortest, broadcast_bytes", [(5, 1, 1 << 20), (8, 4, -1)]
)
def test_candidate_filters_keep_all_matching_blocks(
    spark, tenths, shortest, broadcast_bytes
):
    rng = random.Random(tenths)
    docs = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 50)))) for n in range(30)
    ]
    sizes = [shortest, *(rng.randint(shortest, 8) for _ in range(9))]
    templates = [
        (f"t{n}", " ".join(rng.choices("abcdef", k=k))) for n, k in enumerate(sizes)
    ]
    expected = []
    for label, template in templates:
        ngram_size = min(2, len(template.split()))
        template_ngrams = set(runs(template.split(), ngram_size))
        for doc_id, text in docs:
            for start in range(0, len(text.split()), 8):
                overlap = len(
                    template_ngrams
                    & set(runs(text.split()[start : start + 16], ngram_size))
                )
                if 10 * overlap >= tenths * len(template_ngrams):
                    expected.append(
                        (doc_id, label, start, overlap / len(template_ngrams))
                    )
    templates_df = local_table(
        spark,
        [*templates, templates[0], ("none", None), ("marks", "!")],
        TEMPLATE_SCHEMA,
    )
    notices_df = find_notices(
        documents(spark, docs + docs[:5]), templates_df, tenths / 10, 8, broadcast_bytes
    )
    assert len(expected) > 5
    assert collect_sorted_rows(
        notices_df.select("doc_id", "label", "block_start", "containment")
    ) == sorted(expected)


def test_rejects_template_longer_than_step(spark):
    templates_df = local_table(spark, [("long", generate_text(1, 33))], TEMPLATE_SCHEMA)
    with pytest.raises(ValueError, match="step_words"):
        find_notices(documents(spark, []), templates_df)
