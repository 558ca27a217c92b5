"""Test that saved and reloaded models produce the same results as the fitted originals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtally.llm.gru import GruSettings
from termtally.llm.language_id import HypervectorEncoder, LanguageProfiles
from termtally.llm.lm_scoring import RecurrentLanguageModel
from termtally.llm.quality_classifier import ClassifierSettings, SubwordClassifier
from termtally.storage import temporary_pins
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows, collect_sorted_rows

SHORT_EDGE_CASE_DOCS = EDGE_CASE_DOCS[:-1]


def test_language_profiles_round_trip(spark, output):
    docs_df = documents(spark, SHORT_EDGE_CASE_DOCS)
    labelled_df = docs_df.withColumn(
        "lang", F.when(F.col("doc_id") < 907, "añ").otherwise("b")
    )
    model = LanguageProfiles.fit(labelled_df, HypervectorEncoder(256, seed=5))
    model.save(spark, output)
    assert collect_sorted_rows(
        LanguageProfiles.load(spark, output).predict(docs_df)
    ) == collect_sorted_rows(model.predict(docs_df))


def test_classifier_round_trip(spark, output):
    model = SubwordClassifier(ClassifierSettings(classes=3, bucket_bits=8, seed=2))
    model.embeddings[:] = np.random.default_rng(0).normal(0, 5, model.embeddings.shape)
    model.save(spark, output)
    loaded_model = SubwordClassifier.load(spark, output)
    docs_df = documents(spark, SHORT_EDGE_CASE_DOCS)
    assert loaded_model.settings == model.settings
    assert collect_sorted_rows(loaded_model.predict(docs_df)) == collect_sorted_rows(
        model.predict(docs_df)
    )


@pytest.mark.parametrize("training", [SHORT_EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_language_model_loads_after_training_tables_are_released(
    spark, output, training
):
    docs_df = documents(spark, SHORT_EDGE_CASE_DOCS)
    settings = GruSettings(classes=4, members=4)
    with temporary_pins():
        model = RecurrentLanguageModel.fit(
            documents(spark, training), settings, 1, common_words=20
        )
        assert model.rare_counts.isEmpty() == (not training)
        expected = collect_sorted_rows(model.score(docs_df))
        model.save(spark, output)
    assert_same_rows(
        collect_sorted_rows(RecurrentLanguageModel.load(spark, output).score(docs_df)),
        expected,
    )


def test_raises_on_missing_model_overwrite_or_wrong_model_type(spark, output):
    with pytest.raises(FileNotFoundError):
        SubwordClassifier.load(spark, output)
    model = SubwordClassifier(ClassifierSettings(bucket_bits=4))
    model.save(spark, output)
    with pytest.raises(FileExistsError):
        model.save(spark, output)
    with pytest.raises(ValueError, match="holds a subword classifier"):
        LanguageProfiles.load(spark, output)
