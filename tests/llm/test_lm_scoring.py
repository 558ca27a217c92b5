"""Test the recurrent language model against a step-by-step reference GRU and unigram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from termtally.llm import queries
from termtally.llm.gru import END_SYMBOL, Gru, GruSettings, Trainer
from termtally.llm.lm_scoring import RecurrentLanguageModel
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    fold_for_id,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted_rows

TINY_GRU_SETTINGS = GruSettings(embedding=3, hidden=4, classes=3, members=4, window=5)


@pytest.fixture
def network():
    return Gru(
        TINY_GRU_SETTINGS,
        np.random.default_rng(0).normal(0, 0.7, len(Gru(TINY_GRU_SETTINGS).weights)),
    )


def reference_gru_score(network, symbols, previous=END_SYMBOL, state=None):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    log_likelihood = 0.0
    for symbol in symbols:
        state = np.zeros(4) if previous == END_SYMBOL else state
        input_proj = np.split(
            network.entry @ np.append(network.embeddings[previous], 1), 3
        )
        hidden_proj = np.split(network.recurrence @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, 4)
        log_likelihood += log_softmax(network.class_layer @ np.append(state, 1))[
            class_id
        ]
        log_likelihood += log_softmax(
            network.member_layers[class_id] @ np.append(state, 1)
        )[member_id]
        previous = symbol
    return log_likelihood


def expected_unigram_rows(training_docs, docs):
    counts = Counter(
        token
        for _, text in training_docs
        for token in [*split_on_whitespace(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(count > 0 for count in token_counts), score)
        )
    return sort_rows(expected), counts.total()


def test_hidden_state_persists_through_each_document(network):
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, 12, size), END_SYMBOL]
        for size in (0, 1, 2500, 7, 0, 2300, 900)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.array([len(doc) for doc in docs])
    )
    assert actual == pytest.approx([reference_gru_score(network, doc) for doc in docs])


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    batch = rng.integers(0, 12, (6, 3))
    state = rng.normal(0, 0.5, (4, 3))
    batch[2, 1] = END_SYMBOL

    def compute_loss(weights):
        examples = zip(batch.T, state.T)
        return -sum(
            reference_gru_score(
                Gru(TINY_GRU_SETTINGS, weights), symbols[1:], symbols[0], initial_state
            )
            for symbols, initial_state in examples
        )

    perturbations = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert network.gradient(batch, state)[0] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_training_learns_long_range_dependency():
    settings = GruSettings(
        embedding=8, hidden=8, classes=3, members=4, learning_rate=0.05
    )
    network = Gru.initial(settings, np.full(12, 1 / 12))
    first_symbols = np.random.default_rng(3).integers(1, 4, 6000)
    trainer = Trainer(network)
    for _ in range(6):
        trainer.learn(
            np.concatenate(
                [[symbol, 9, 9, 9, symbol + 4, END_SYMBOL] for symbol in first_symbols]
            )
        )
    docs = np.array([[1, 9, 9, 9, 5, END_SYMBOL], [1, 9, 9, 9, 6, END_SYMBOL]])
    match_score, mismatch_score = network.log_likelihoods(
        docs.ravel(), np.array([6, 6])
    )
    assert match_score > math.log(0.25) and mismatch_score < match_score - 3


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, folder, sample_docs
):
    docs = sample_docs + [
        (doc_id and doc_id // 2 + 5000, text) for doc_id, text in EDGE_CASE_DOCS
    ]
    scored_rows = queries.language_model_scores(spark, folder(documents=docs)).collect()
    expected, n_tokens = expected_unigram_rows(
        [doc for doc in docs if fold_for_id(doc[0], 5) != 1], docs
    )
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(sort_rows(actual), expected)
    assert {row.train_tokens for row in scored_rows} == {n_tokens}
    assert all(row.held_out == (fold_for_id(row.doc_id, 5) == 1) for row in scored_rows)
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.95
    )


def test_scores_depend_on_word_order_and_joined_words_score_like_broadcast_words(
    spark, either_join
):
    rng = random.Random(4)
    training_docs = [
        (doc_id, " ".join(f"the w{rng.randrange(300)}x saw a cat" for _ in range(20)))
        for doc_id in range(200)
    ]
    docs = [
        (1, "the w7x saw a cat " * 9),
        (2, "cat the saw w7x a " * 9),
        (3, "unseen"),
        (4, None),
    ]
    settings = GruSettings(classes=4, members=4, learning_rate=0.1)
    model = RecurrentLanguageModel.fit(
        documents(spark, training_docs), settings, 2, common_words=20
    )
    assert len(model.lexicon.value.words) <= 20
    actual = collect_sorted_rows(model.score(documents(spark, docs)))
    assert_same_rows(
        [row[:4] for row in actual], expected_unigram_rows(training_docs, docs)[0]
    )
    assert actual[0][4] > actual[0][3] > actual[1][4]
