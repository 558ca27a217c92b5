"""Test line deduplication against hand-written cases and a brute-force reference."""

import random

from pyspark.sql import functions as F

from termtally.llm import queries
from termtally.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_DOCS, documents, sort_rows, generate_text, runs
from tests.support import collect_sorted_rows


def brute_force(docs):
    seen, deduplicated = set(), {}
    for doc_id, text in sort_rows(list(set(docs))):
        lines = (text or "").split("\n")
        stripped_lines = [
            (index, line.strip(" \t\r\x0b\x0c")) for index, line in enumerate(lines)
        ]
        removed = set()
        for window in runs([line for line in stripped_lines if line[1]], 3):
            indices, content = zip(*window)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        remaining_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        deduplicated[doc_id, text] = (
            doc_id,
            remaining_text if removed else text,
            len(removed),
        )
    return sort_rows([deduplicated[doc] for doc in docs])


def test_removes_later_duplicate_windows_and_merges_overlaps(spark, either_join):
    docs = [
        (2, "x\na\n\n b\r\nc\nd\ny\n"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "b\nc\nd"),
        (5, "p\nq\nr\n-\np\nq\nr\n+\na\nb\nc"),
        (6, None),
    ]
    docs_df = documents(spark, docs).withColumn("n_chars", F.lit(-1).cast("long"))
    deduplicated_df = remove_repeated_lines(docs_df, spans_column="cut")
    assert deduplicated_df.dtypes[:-1] == docs_df.dtypes
    assert collect_sorted_rows(
        deduplicated_df.select(
            "doc_id", "text", "n_chars", "cut.first", "cut.last", "repeats"
        )
    ) == [
        (1, "a\nb\nc\nd", -1, [], [], "extra"),
        (2, "x\ny\n", 4, [1], [5], "extra"),
        (3, "a\nb", -1, [], [], "extra"),
        (4, "", 0, [0], [2], "extra"),
        (5, "p\nq\nr\n-\n+", 9, [4, 8], [6, 10], "extra"),
        (6, None, -1, [], [], "extra"),
    ]


def test_query_matches_brute_force(spark, folder, sample_docs):
    rng = random.Random(1)
    lines = ["a", "b", " a", "c\r", "", " ", "d"]
    random_docs = [
        (2000 + n, "\n".join(rng.choices(lines, k=n % 12))) for n in range(80)
    ]
    repetitive_text = "\n".join(
        f"a\nb\nc\n{line}" for line in generate_text(5, 20_000, 1).split("\n")
    )
    docs = sample_docs[:800] + random_docs + EDGE_CASE_DOCS + [(3000, repetitive_text)]
    assert collect_sorted_rows(
        queries.deduplicated_lines(spark, folder(documents=docs))
    ) == brute_force(docs)
