"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import hashlib
import random
from collections import defaultdict

import pytest

from termtally.llm import queries
from termtally.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_passages,
)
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

ITEM_SCHEMA = "item_id long, text string"


def brute_force(docs, items):
    items_by_passage = defaultdict(set)
    for item_id, text in items:
        if words := alphanumeric_words(text):
            for passage in runs(words, min(13, len(words))):
                items_by_passage[passage].add(item_id)
    report = []
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_passage)):
            for start, window in enumerate(runs(words, length)):
                if window in items_by_passage:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_passage[window] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                contaminated,
            )
        )
    return sort_rows(report)


def test_query_matches_brute_force(spark, folder, sample_dir, sample_docs):
    question = generate_text(1, 30)
    words = question.split()
    items = collect_sorted_rows(queries.table(spark, sample_dir, "benchmark")) + [
        (100, question),
        (100, question),
        (99, " ".join(words[5:20])),
        (101, "Same, LINE"),
        (102, "echo " * 14),
        (103, "ÉCOLE"),
        (104, "a b c d e f a b c d e"),
        (None, "one"),
        (105, None),
        (106, "?!"),
    ]
    docs = sample_docs[:400] + EDGE_CASE_DOCS
    docs += [
        (2000, question.upper().replace(" ", " - ")),
        (2001, " ".join(words[:12])),
        (2002, " ".join([*words[:12], "gap", *words[8:20]])),
        (2003, f"{generate_text(2, 60_000)} {' '.join(words[-13:])}"),
        (2004, "b c d e f a b c d e f"),
        (2005, "echo " * 12 + "x " + "echo " * 3000),
    ]
    overlap_df = queries.benchmark_overlap(
        spark, folder(documents=docs, benchmark=items)
    )
    assert collect_sorted_rows(overlap_df) == brute_force(docs, items)


@pytest.mark.parametrize("tenths, broadcast_bytes", [(6, 1 << 20), (8, -1)])
def test_filters_have_no_false_negatives_at_partial_containment(
    spark, tenths, broadcast_bytes
):
    rng = random.Random(tenths)
    docs = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 40)))) for n in range(30)
    ]
    items = [
        (n, " ".join(rng.choices("abcdef", k=rng.randint(3, 9)))) for n in range(8)
    ]
    for new_doc_id, (_, item) in enumerate(items * 3, 100):
        edited = [word if rng.random() < 0.9 else "x" for word in item.split()]
        docs.append(
            (new_doc_id, " ".join(edited + rng.choices("abcde", k=new_doc_id % 3)))
        )
    expected = set()
    for item_id, item in items:
        for passage in runs(item.split(), min(7, len(item.split()))):
            shingles = set(runs(passage, 2))
            for doc_id, text in docs:
                for start, window in enumerate(runs(text.split(), len(passage))):
                    n_shared = len(shingles & set(runs(window, 2)))
                    if 10 * n_shared >= tenths * len(shingles):
                        span = start, start + len(passage) - 1
                        metrics = n_shared / len(shingles), window == passage
                        expected.add((doc_id, item_id, *span, *metrics))
    windows_df = find_passages(
        documents(spark, docs),
        local_table(spark, items, ITEM_SCHEMA),
        7,
        tenths / 10,
        2,
        broadcast_bytes,
    )
    actual = collect_sorted_rows(
        windows_df.select(
            "doc_id", "item_id", "first", "last", "containment", "verbatim"
        )
    )
    assert len(expected) > 5 and set(actual) == expected


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = generate_text(1, 13)
    texts = [(n, f"{generate_text(2, n - 13)} {passage}") for n in (260, 261)]
    docs_df = documents(
        spark, [*texts, texts[0], (None, passage), (3, None), (260, "clean")]
    )
    windows_df = find_passages(docs_df, local_table(spark, [(1, passage)], ITEM_SCHEMA))
    report_df = contamination_report(docs_df, windows_df).filter("n_hit > 0").distinct()
    assert collect_sorted_rows(
        report_df.select("doc_id", "spans.first", "spans.last", "contaminated")
    ) == [
        (None, [0], [12], True),
        (260, [247], [259], True),
        (261, [248], [260], False),
    ]
    clean_df = drop_contaminated(docs_df, windows_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (3, None),
        (260, "clean"),
        texts[1],
    ]
