"""Test hyperdimensional language profiles against their definition and on held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termtally.llm import queries
from termtally.llm.language_id import HypervectorEncoder, LanguageProfiles
from termtally.session import local_table
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, fold_for_id, runs
from tests.support import get_physical_plan, collect_sorted_rows


def bind_trigram(encoder, trigram):
    first, second, third = map(ord, trigram)
    return encoder.bind(np.array([first << 42 | second << 21 | third]))[0]


def test_profile_is_normalized_weighted_sum_of_trigram_vectors():
    encoder = HypervectorEncoder(256)
    text = generate_text(1, 400)
    counts = Counter(
        trigram for word in text.split() for trigram in runs(f" {word} ", 3)
    )
    bundle = sum(
        count**0.5 * bind_trigram(encoder, trigram) for trigram, count in counts.items()
    )
    profiles = encoder.profiles(
        pa.array(["other text", text.upper().replace(" ", ", 7 "), ""])
    )
    assert profiles[1] == pytest.approx(bundle / np.linalg.norm(bundle), abs=1e-5)
    assert not profiles[2].any()


def test_binding_is_sensitive_to_character_order():
    encoder = HypervectorEncoder()
    trigrams = ["abc", "bca", "cba", "aab", "aaa", "日本語"]
    vectors = np.array([bind_trigram(encoder, trigram) for trigram in trigrams])
    assert set(vectors.ravel()) == {-1, 1}
    assert vectors @ vectors.T / encoder.dimensions == pytest.approx(np.eye(6), abs=0.1)


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(predictions_df)
    rows = predictions_df.join(queries.table(spark, sample_dir), "doc_id").collect()
    assert all(row.held_out == (fold_for_id(row.doc_id, 3) == 1) for row in rows)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.97


def test_held_out_rows_are_excluded_from_training(spark, folder):
    docs = [
        (n, generate_text(n, 20), "hidden" if fold_for_id(n, 3) == 1 else "shown")
        for n in range(20)
    ]
    predictions_df = queries.predicted_languages(spark, folder(documents=docs))
    assert {row.lang_pred for row in predictions_df.collect()} == {"shown"}


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        ("abc", "b"),
        ("abc", "a"),
        ("где", "ru"),
        ("12", "n"),
        (None, "x"),
        ("y", None),
    ]
    training_df = local_table(spark, training_rows, "text string, lang string")
    model = LanguageProfiles.fit(training_df.coalesce(2))
    assert model.languages == ("a", "b", "ru")
    actual = collect_sorted_rows(
        model.predict(
            documents(spark, [(1, "ABC"), (2, "Где?"), (3, "́"), *EDGE_CASE_DOCS])
        )
    )
    assert len(actual) == 3 + len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for *_, score in actual
    )
    assert {doc_id for doc_id, language, _ in actual if language == "und"} == {
        3,
        900,
        901,
        902,
        905,
    }
    assert {(1, "a"), (2, "ru")} <= {row[:2] for row in actual}


def test_predicts_undetermined_without_language_labels(spark):
    docs_df = documents(spark, [(1, "some text")]).withColumn("lang", F.lit(None))
    assert collect_sorted_rows(LanguageProfiles.fit(docs_df).predict(docs_df)) == [
        (1, "und", 0.0)
    ]
