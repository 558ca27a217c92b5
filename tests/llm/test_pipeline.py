"""Test the end-to-end pipeline and the properties shared by all queries."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from termtally.llm import queries
from termtally.storage import pin
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    TOXIC_DOCS,
    TOXIC_LABELS,
    documents,
    generate_text,
)
from tests.support import PYTHON_OPERATOR_KEYWORDS, recorded_plans, collect_sorted_rows

NATIVE_QUERIES = [
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.license_labels,
]
NON_NATIVE_QUERIES = [
    queries.packed_sequences,
    queries.language_model_scores,
    queries.predicted_languages,
    queries.near_duplicates,
    queries.quality_scores,
    queries.quality_verdicts,
    corpus_pipeline.run,
]


def test_each_stage_removes_its_target_documents(spark, folder):
    footer = generate_text(1, 18, 6)
    single_line = generate_text(2, 3000, 3000)
    question = generate_text(3, 20)
    docs = [
        (1, f"{generate_text(11, 40)}\n{footer}"),
        (2, "too short"),
        (3, f"{generate_text(13, 40)}\n{footer}"),
        (4, f"{generate_text(11, 40)}\n{footer}"),
        (5, single_line),
        (6, f"{single_line} more"),
        (7, f"{generate_text(17, 40)} {question}"),
    ]
    docs_df, data_dir = documents(spark, docs + EDGE_CASE_DOCS), folder(
        benchmark=[(1, question)]
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = pin(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for doc_id, *_ in collect_sorted_rows(docs_df)])
    assert doc_ids_by_stage == [
        [None, None, 1, 3, 4, 5, 6, 7, 910, 910, 910, 912],
        [None, None, 1, 3, 5, 6, 7, 910, 910, 910, 912],
        [None, None, 1, 3, 5, 7, 910, 910, 912],
        [None, None, 1, 3, 5, 910, 910, 912],
    ]
    assert docs_df.filter("doc_id = 3").first().text == generate_text(13, 40)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert [
        doc_id for doc_id, *_ in collect_sorted_rows(packed_df.filter("piece = 0"))
    ] == doc_ids_by_stage[-1]


def test_first_stage_drops_documents_matching_learned_blocklist(spark, folder):
    filtered_df = corpus_pipeline.quality_rules(
        spark, documents(spark, TOXIC_DOCS), folder(labels=TOXIC_LABELS)
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(4,), (6,)]


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + NON_NATIVE_QUERIES, ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_input_and_avoids_cross_joins(
    spark, folder, query
):
    with recorded_plans() as plans:
        assert (
            collect_sorted_rows(query(spark, folder(benchmark=[(1, "some question")])))
            == []
        )
    forbidden_operators = [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        *(PYTHON_OPERATOR_KEYWORDS * (query in NATIVE_QUERIES)),
    ]
    assert plans and not [
        operator
        for operator in forbidden_operators
        for plan in plans
        if operator in plan
    ]


def test_cli_writes_assembled_sequences(spark, folder, output, monkeypatch):
    data_dir = folder(
        documents=[
            (1, generate_text(1, 30)),
            (2, generate_text(1, 30)),
            (3, generate_text(3, 50)),
            (4, None),
        ]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", data_dir, output])
    corpus_pipeline.main()
    assert collect_sorted_rows(spark.read.parquet(output).select("doc_ids")) == [
        ([3, 1],)
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, output, monkeypatch
):
    data_dir = folder(
        documents=[
            (1, generate_text(1, 30)),
            (2, generate_text(1, 30)),
            (3, generate_text(3, 50)),
            (4, None),
        ]
    )
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []
    state_dir = f"{output}-state"

    def instrument_stage(name, stage):
        def run_stage(spark, docs_df, data_dir):
            started_stages.append(name)
            if started_stages == stage_names[:3]:
                return docs_df.selectExpr(
                    "*", "string(raise_error('made-up crash')) AS fault"
                )
            return stage(spark, docs_df, data_dir)

        return name, run_stage

    stages = [instrument_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, output, "--state", state_dir]
    )
    with pytest.raises(PySparkException, match="made-up crash"):
        corpus_pipeline.main()
    corpus_pipeline.main()
    assert collect_sorted_rows(spark.read.parquet(output).select("doc_ids")) == [
        ([3, 1],)
    ]
    pieces_df = corpus_pipeline.resume(spark, data_dir, state_dir)
    assert (
        collect_sorted_rows(pieces_df.select("doc_id")) == [(1,), (3,)]
        and "batch" not in pieces_df.columns
    )
    assert started_stages == stage_names[:3] + stage_names[2:]
    with pytest.raises(ValueError, match="other rules or settings"):
        corpus_pipeline.resume(spark, folder(), state_dir)


def test_empty_benchmark_flags_no_documents(spark, folder):
    overlap_df = queries.benchmark_overlap(spark, folder(documents=[(1, "two words")]))
    assert collect_sorted_rows(overlap_df.drop("items_sha256")) == [(1, 2, 0, 0, False)]
