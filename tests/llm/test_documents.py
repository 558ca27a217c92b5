"""Tests for joining findings back to documents and summing across partitions."""

import numpy as np
import pytest
from pyspark import TaskContext

from termtally.llm.blocks import sum_over_partitions
from termtally.llm.documents import join_findings, select_keyed_texts, exclude_documents
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("slots", [1, 1 << 21], ids=["full bitmap", "sparse bitmap"])
def test_bitmap_filter_does_not_affect_results(spark, monkeypatch, slots):
    monkeypatch.setattr("termtally.llm.documents._BITMAP_SLOTS", slots)
    texts = list(zip([None, None, *range(900)], ["found", "other"] * 451))
    docs_df = documents(spark, texts)
    findings_df = select_keyed_texts(docs_df).filter("text = 'found'")
    joined_df = join_findings(docs_df, findings_df, "finding").select(
        "doc_id", "text", "finding.text"
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, "found" if row[1] == "found" else None) for row in texts
    ]
    assert (
        collect_sorted_rows(exclude_documents(docs_df, findings_df)["doc_id", "text"])
        == texts[1::2]
    )


def test_retried_task_is_not_double_counted(spark):
    def fail_first_attempt(batches):
        n_rows = sum(map(len, batches))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up crash")
        return np.array([n_rows, 1])

    total = sum_over_partitions(spark.range(100, numPartitions=9), fail_first_attempt)
    assert total.tolist() == [100, 9]
