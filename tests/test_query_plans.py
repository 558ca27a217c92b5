"""Tests for physical plan properties that the jobs rely on at scale."""

import re
import string

import pytest
from pyspark.sql import functions as F

from termtally import Rules, report_table
from termtally.operators.counting import build_count_table, count_words
from termtally.operators.ranking import top_k
from termtally.plans import counts, phrases, updates
from termtally.sources.tables import Tables
from tests.support import get_physical_plan, recorded_plans


def test_report_uses_one_pruned_scan_and_two_shuffles(spark, sample_dir):
    documents_df = Tables(spark, sample_dir).read("documents")
    plan = get_physical_plan(
        report_table(documents_df, "text", "source", stop_words=["the"])
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<text:string,source:string>" in plan
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_partial_aggregation_and_group_limit_run_before_shuffles(spark, sample_dir):
    lines_df = Tables(spark, sample_dir).read("text_lines")
    nodes = get_physical_plan(
        top_k(build_count_table(lines_df, Rules(), F.col("file_name")))
    ).splitlines()
    limit_node, aggregate_node = (
        nodes[i + 1] for i, node in enumerate(nodes) if "Exchange" in node
    )
    assert "WindowGroupLimit" in limit_node and "Partial" in limit_node
    assert "partial_count" in aggregate_node


def test_punctuation_patterns_use_one_regex_pass(spark, sample_dir):
    lines_df = Tables(spark, sample_dir).read("text_lines")
    plan = get_physical_plan(
        count_words(lines_df, Rules([f"\\{char}" for char in string.punctuation]))
    )
    assert plan.count("regexp_") == 1


def test_large_global_top_k_avoids_full_sort(spark, sample_dir):
    lines_df = Tables(spark, sample_dir).read("text_lines")
    plan = get_physical_plan(top_k(count_words(lines_df, Rules()), 5000, by=()))
    assert "TakeOrderedAndProject(limit=5000" in plan
    assert plan.count("Exchange") == 1


def capture_query_plans(query, spark, data_dir):
    with recorded_plans() as plans:
        query(spark, data_dir).toArrow()
    return plans


def test_top_k_per_document_avoids_shuffle(spark, sample_dir):
    assert "Exchange" not in "".join(
        capture_query_plans(counts.top_k_per_group, spark, sample_dir)
    )


def test_sorted_export_uses_one_range_shuffle(spark, awkward_dir):
    plan = "".join(capture_query_plans(counts.sort_by_frequency, spark, awkward_dir))
    assert plan.count("Exchange rangepartitioning") == 1


def test_top_phrases_shuffles_lines_once_and_never_word_arrays(spark, awkward_dir):
    plan = "".join(capture_query_plans(phrases.top_phrases, spark, awkward_dir))
    assert len(re.findall(r"Exchange.*\bline#", plan)) == 1
    assert not re.search(r"(Exchange|FileScan).*\bwords#", plan)


@pytest.mark.parametrize(
    "query",
    [
        updates.count_table_upsert,
        updates.revision_word_deltas,
        updates.corpus_top_words_as_of,
    ],
)
def test_body_column_is_never_used_as_key_or_written(spark, awkward_dir, query):
    plan = "".join(capture_query_plans(query, spark, awkward_dir))
    assert not re.search(r"(Exchange|Aggregate|Window|InsertInto).*\bbody\b", plan)
