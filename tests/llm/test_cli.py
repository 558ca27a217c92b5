"""End-to-end tests for every CLI command on small input tables."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from termtally.llm.cli import main
from tests.llm.corpus import TOXIC_DOCS, TOXIC_LABELS, generate_text
from tests.support import arrow_to_sorted_rows, write_files

# Synthetic documents: two duplicates, one that quotes the benchmark, and a bare license notice.
QUESTION = generate_text(9, 20, letters="stuvw")
DOCS = [
    (1, generate_text(1, 40), "aa"),
    (2, generate_text(1, 40), "aa"),
    (3, f"{generate_text(3, 30, letters='stuvw')} {QUESTION}", "bb"),
    (4, "Released under the MIT License", "en"),
]
LABELS = [(1, 1), (2, 1), (3, 0), (4, 0)]


@pytest.fixture
def tables(folder):
    return folder(documents=DOCS, benchmark=[(1, QUESTION)], labels=LABELS)


@pytest.fixture
def run(spark, tables, tmp_path):
    def run_command(name, *options, source=f"{tables}/documents.parquet"):
        main([name, source, str(tmp_path / name), *options])
        return str(tmp_path / name)

    return run_command


def read_saved_rows(path, *columns):
    return arrow_to_sorted_rows(pq.read_table(path, columns=list(columns)))


def test_filter_and_dedup_commands(run, tables):
    assert read_saved_rows(run("filter-quality"), "doc_id", "text", "lang") == DOCS[:3]
    assert read_saved_rows(run("dedup-lines"), "doc_id", "text")[:2] == [
        DOCS[0][:2],
        (2, ""),
    ]
    assert read_saved_rows(run("dedup-documents"), "doc_id") == [(1,), (3,), (4,)]
    output_dir = run("decontaminate", "--benchmark", f"{tables}/benchmark.parquet")
    assert read_saved_rows(output_dir, "doc_id") == [(1,), (2,), (4,)]


def test_quality_filter_learns_toxic_words_from_labels(run, folder):
    toxic_dir = folder(documents=TOXIC_DOCS, labels=TOXIC_LABELS)
    labels = f"{toxic_dir}/labels.parquet"
    source = f"{toxic_dir}/documents.parquet"
    assert read_saved_rows(
        run("filter-quality", "--labels", labels, source=source), "doc_id"
    ) == [(4,), (6,)]


def test_scan_licenses_detects_mit_license(run):
    assert read_saved_rows(run("scan-licenses"), "doc_id", "label") == [(4, "mit")]


def test_packing_and_counting_tokens(run, tmp_path):
    sequences = [
        ids for (ids,) in read_saved_rows(run("pack", "--max-tokens", "256"), "ids")
    ]
    assert len(sequences) > 1 and max(map(len, sequences)) <= 256 * 4
    tokens_dir = write_files(tmp_path / "tokens", {"all.bin": b"".join(sequences)})
    counts_dir = run(
        "count-tokens", "--separator", "1", "--dtype", "<u4", source=tokens_dir
    )
    lengths = [n + 1 for (n,) in read_saved_rows(counts_dir, "n_tokens")]
    assert len(lengths) == len(DOCS) and 4 * sum(lengths) == sum(map(len, sequences))


def test_inference_commands_load_fitted_models(run, tables):
    predictions = read_saved_rows(
        run("identify", "--model", run("fit-languages")), "doc_id", "lang_pred"
    )
    assert predictions == [(doc_id, lang) for doc_id, _, lang in DOCS]
    classifier = run("fit-classifier", "--labels", f"{tables}/labels.parquet")
    probabilities = read_saved_rows(
        run("classify", "--model", classifier), "doc_id", "probabilities"
    )
    assert [
        (doc_id, np.argmax(class_probs)) for doc_id, class_probs in probabilities
    ] == LABELS
    scores = read_saved_rows(
        run("score", "--model", run("fit-scorer")), "doc_id", "n_tokens", "n_known"
    )
    assert scores == [(1, 41, 41), (2, 41, 41), (3, 51, 51), (4, 6, 6)]


def test_rejects_missing_input_and_existing_output(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("filter-quality", source=str(tmp_path / "missing"))
    assert "No such table" in capsys.readouterr().err
    (tmp_path / "pack").mkdir()
    with pytest.raises(SystemExit, match="2"):
        run("pack")
    assert "already exists" in capsys.readouterr().err
