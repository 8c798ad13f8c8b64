"""Tests for document scoring with the log-bilinear language model."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedtide.llm.log_bilinear import LogBilinear
from feedtide.llm.queries import document_scores
from feedtide.llm.queries_sql import UNIGRAM_SCORES_SQL
from feedtide.llm.scoring import ModelConfig, score_documents
from tests.llm.support import assert_equals_sql, documents, with_conflicting_columns
from tests.support import data_dir, rows


def random_model():
    model = LogBilinear(np.array([0.5, 0.3, 0.15, 0.05]), context=2, dimension=3)
    return model.with_weights(
        np.random.default_rng(1).normal(0, 0.7, len(model.weights))
    )


def reference_logits(weights, history):
    """Compute the logit added to each symbol's log-frequency directly from the weights."""
    embeddings = weights[:15].reshape(3, 5)
    matrices = weights[15:33].reshape(3, 6)
    biases = weights[33:]
    predicted = (
        matrices[:, :3] @ embeddings[:, history[0]]
        + matrices[:, 3:] @ embeddings[:, history[1]]
    )
    return predicted @ embeddings[:, :4] + biases


def test_unigram_scores_match_sql_and_context_improves_held_out_scores(spark):
    scores_df = document_scores(spark, data_dir("sf0.01"))
    assert_equals_sql(scores_df, UNIGRAM_SCORES_SQL, data_dir("sf0.01"))
    assert (
        scores_df.filter("held_out")
        .selectExpr("avg(int(base_score < score AND score < 0))")
        .first()[0]
        > 0.9
    )


def test_probabilities_match_softmax_of_logits():
    model = random_model()
    symbols = np.array([3, 1, 0, 2, 2])
    histories = model.histories(symbols, np.array([3, 2]))
    assert histories.T.tolist() == [[4, 4], [3, 4], [1, 3], [4, 4], [2, 4]]
    unnormalised = np.array(
        [
            np.exp(reference_logits(model.weights, history)) * model.frequencies
            for history in histories.T
        ]
    )
    expected = np.log(unnormalised[np.arange(5), symbols] / unnormalised.sum(axis=1))
    assert model.log_probabilities(histories, symbols) == pytest.approx(
        expected, abs=1e-5
    )


def test_nce_gradient_matches_finite_differences():
    model = random_model()
    targets = np.array([3, 1, 1, 0])
    noise = np.array([0, 2, 0])
    histories = model.histories(targets, np.array([4]))

    def nce_loss(weights):
        margins = np.array(
            [reference_logits(weights, history) for history in histories.T]
        ) - math.log(len(noise))
        return (
            np.logaddexp(0, -margins[np.arange(4), targets]).sum()
            + np.logaddexp(0, margins[:, noise]).sum()
        ) / 4

    numerical_gradient = [
        (nce_loss(model.weights + step) - nce_loss(model.weights - step)) / 2e-5
        for step in np.eye(37) * 1e-5
    ]
    assert model.nce_gradient(histories, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_learns_word_order_from_training_rows_only_regardless_of_partitioning(spark):
    words = [f"w{n}" for n in range(20)]
    rng = random.Random(0)
    train_records = [(n, " ".join((words * 5)[n % 20 :][:60])) for n in range(300)]
    test_records = [(-1, " ".join(words)), (-2, " ".join(rng.sample(words, 20)))]
    config = ModelConfig(shard_tokens=2000, steps=100)
    is_held_out = col("doc_id") < 0
    first_df = score_documents(
        documents(spark, train_records + test_records), is_held_out, config
    )
    repartitioned_df = documents(
        spark, [(-3, "w1 new " * 99), *test_records, *train_records]
    ).repartition(3)
    second_df = score_documents(repartitioned_df, is_held_out, config)
    (_, shuffled_base, shuffled_score), (_, ordered_base, ordered_score) = rows(
        first_df.filter(is_held_out), "doc_id", "base_score", "score"
    )
    assert (
        shuffled_score < shuffled_base == pytest.approx(ordered_base)
        and ordered_score > shuffled_base / 3
    )
    assert rows(second_df.filter("doc_id IN (-1, -2)"), "score") == [
        pytest.approx((s,), 1e-4) for s in (shuffled_score, ordered_score)
    ]


def test_edge_case_rows_and_rare_words_use_add_one_smoothing(spark):
    train_records = [
        (1, "A a\tb"),
        (1, "A a\tb"),
        (None, None),
        (2, " \x0b"),
        (3, f"É x {'y' * 99}"),
    ]
    test_records = [(-1, ""), (-2, "é x É X  B\n"), (-3, "a z " * 400_000)]
    docs = with_conflicting_columns(documents(spark, train_records + test_records))
    scores_df = score_documents(
        docs, col("doc_id") < 0, ModelConfig(common_words=2, symbols=4)
    )
    actual = rows(
        scores_df,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score < 0",
    )

    def expected_row(doc_id, *counts):
        base_score = sum(math.log10((count + 1) / (13 + 5 + 1)) for count in counts)
        return (
            doc_id,
            (doc_id or 0) < 0,
            len(counts),
            sum(map(bool, counts)),
            13,
            pytest.approx(base_score),
            True,
        )

    assert actual == [
        expected_row(None, 5),
        expected_row(-3, *[4, 0] * 400_000, 5),
        expected_row(-2, 0, 1, 2, 5),
        expected_row(-1, 5),
        *[expected_row(1, 4, 4, 2, 5)] * 2,
        expected_row(2, 5),
        expected_row(3, 1, 1, 5),
    ]


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_documents(documents(spark, [(1, "a b")]), lit(True))
    assert rows(scores_df) == [
        (1, True, 3, 0, 0, 0.0, pytest.approx(0, abs=1e-6), pytest.approx(1))
    ]
    assert score_documents(documents(spark, []), lit(False)).collect() == []
