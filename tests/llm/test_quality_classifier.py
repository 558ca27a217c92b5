"""Test the subword classifier against its definition and on held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from termtally.llm import queries
from termtally.llm.quality_classifier import (
    ClassifierSettings,
    SubwordClassifier,
    extract_hashed_features,
)
from termtally.session import local_table
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, fold_for_id
from tests.support import get_physical_plan, collect_sorted_rows


def get_feature_buckets(text, bucket_bits=17):
    return np.concatenate(
        [
            buckets
            for buckets, _ in extract_hashed_features(
                pa.array([text or ""]), bucket_bits
            )
        ]
    )


def test_held_out_accuracy(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    rows = scores_df.join(
        queries.table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(row.held_out == (fold_for_id(row.doc_id, 5) == 0) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        is_correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_scores_are_softmax_of_per_document_mean_embedding(spark):
    settings = ClassifierSettings(classes=3, bucket_bits=8)
    model = SubwordClassifier(settings)
    model.embeddings[:] = np.random.default_rng(0).normal(0, 5, model.embeddings.shape)
    docs = list(enumerate(text for _, text in EDGE_CASE_DOCS))
    predictions = collect_sorted_rows(model.predict(documents(spark, docs)))
    for (_, text), (_, probabilities) in zip(docs, predictions, strict=True):
        mean_embedding = model.embeddings[get_feature_buckets(text, 8)].mean(
            axis=0, dtype=float
        )
        exp_logits = np.exp(mean_embedding @ model.output)
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_classifies_unseen_words_by_subwords_with_capped_training_sample(spark):
    alphabets = ["abcde", "fghij", "KLMNO"]
    docs = [(n, generate_text(n, 30, letters=alphabets[n % 3])) for n in range(300)]
    labels = [(n, n % 3) for n in range(200)]
    labels += [(250, None), (251, 7), (None, 1), (0, 0), (910, 1)]
    labels_df = local_table(spark, labels, "doc_id long, label int")
    settings = ClassifierSettings(classes=3, max_examples=40)
    model = SubwordClassifier.fit(
        documents(spark, docs + EDGE_CASE_DOCS), labels_df, settings
    )
    predictions = collect_sorted_rows(model.predict(documents(spark, docs[200:])))
    assert all(
        np.argmax(probabilities) == doc_id % 3 for doc_id, probabilities in predictions
    )


def test_held_out_labels_are_excluded_from_training(spark, folder):
    docs = [(n, generate_text(n, 20)) for n in range(30)]
    labels = [(n, 1) for n in range(30) if fold_for_id(n, 5) == 0]
    scores_df = queries.quality_scores(
        spark, folder(documents=docs + EDGE_CASE_DOCS, labels=labels)
    )
    assert [row.score for row in scores_df.collect()] == [0.5] * len(
        docs + EDGE_CASE_DOCS
    )
