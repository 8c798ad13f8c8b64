"""Tests for language identification and mixture estimation, using three synthetic languages."""

import numpy as np
import pytest

from feedtide.llm.language_id import (
    fit_proportions,
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from feedtide.llm.queries import document_languages, read_corpus_table
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, rows


@pytest.fixture(scope="module")
def profiles(spark):
    labelled = [
        (doc_id, generate_text(300, doc_id, lang), lang)
        for doc_id in range(5)
        for lang in SYLLABLES
    ]
    return train_language_profiles(
        documents(
            spark,
            [*labelled, (None, None, "aa"), (1, "42", "digits"), (2, "unlabelled")],
        )
    )


def predict_languages(spark, profiles, texts, **options):
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, text, "wrong") for doc_id, text in enumerate(texts)])
    )
    return [
        prediction
        for _, prediction in rows(
            identify_languages(docs, profiles, **options), "doc_id", "language"
        )
    ]


def test_predicts_language_of_held_out_documents(spark):
    data_path = data_dir("sf0.01")
    predictions = document_languages(spark, data_path).join(
        read_corpus_table(spark, data_path), "doc_id"
    )
    results = rows(predictions, "held_out", "lang_pred = lang", "score BETWEEN 0 AND 1")
    held_out = [is_correct for is_held_out, is_correct, _ in results if is_held_out]
    assert len(results) == 1000 and all(row[2] for row in results)
    assert 200 < len(held_out) < 300 and np.mean(held_out) > 0.96


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((50, 2)) ** 4
    proportions, log_likelihoods = fit_proportions(
        likelihoods, np.array([20, 30]), np.ones((2, 2))
    )
    grid = np.linspace(0, 1, 1001)
    for doc_likelihoods, doc_proportions, log_likelihood in zip(
        np.split(likelihoods, [20]), proportions, log_likelihoods
    ):
        grid_scores = np.log(doc_likelihoods @ [grid, 1 - grid]).sum(axis=0)
        assert (doc_proportions[0], log_likelihood) == pytest.approx(
            (grid[grid_scores.argmax()], grid_scores.max()), abs=2e-3
        )


def test_estimates_mixture_proportions_and_applies_penalty_to_short_quotes(
    spark, profiles
):
    segments = {
        "aa": generate_text(200, 9),
        "bb": generate_text(300, 9, "bb"),
        "cc": generate_text(50, 9, "cc"),
    }
    with_foreign_word, with_foreign_quote = (
        f"{generate_text(500, 7)} {generate_text(num_words, 7, 'bb')}"
        for num_words in (1, 3)
    )
    mixed, near_monolingual = predict_languages(
        spark, profiles, [" ".join(segments.values()), with_foreign_word]
    )
    total_bytes = sum(len(segment.encode()) for segment in segments.values())
    assert dict(mixed.mixture) == pytest.approx(
        {k: len(v.encode()) / total_bytes for k, v in segments.items()}, abs=0.02
    )
    assert (mixed.lang, mixed.score) == ("bb", pytest.approx(mixed.mixture[0].share))
    assert dict(near_monolingual.mixture) == {"aa": 1.0}
    assert [
        len(
            predict_languages(spark, profiles, [with_foreign_quote], penalty=penalty)[
                0
            ].mixture
        )
        for penalty in (2, 5)
    ] == [2, 1]


def test_handles_edge_case_texts(spark, profiles):
    long_text = f"{generate_text(2000, 1)} " + generate_text(3000, 2, "bb") * 100
    texts = [
        None,
        "",
        " 12 + 3 \U0001f642",
        "这是一种没有学过的语言" * 9,
        "KATINU",
        "KATINU",
        long_text,
    ]
    predictions = predict_languages(spark, profiles, texts)
    assert profiles.languages == ["aa", "bb", "cc"]
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0, [])] * 3
    assert predictions[3].lang in profiles.languages and predictions[3].score == 0
    assert predictions[4] == predictions[5] and [
        row.lang for row in predictions[5:]
    ] == ["aa", "bb"]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered = filter_by_language_score(docs, profiles)
    assert filtered.columns == docs.columns and rows(filtered, "doc_id") == [
        (4,),
        (5,),
        (6,),
    ]


def test_empty_profiles_predict_undetermined_and_drop_only_texts_without_letters(
    spark, profiles
):
    empty_profiles = train_language_profiles(documents(spark, []))
    assert [
        row.lang for row in predict_languages(spark, empty_profiles, ["word", None])
    ] == ["und", "und"]
    assert rows(
        filter_by_language_score(
            documents(spark, enumerate(["word", "1", None])), empty_profiles
        ),
        "doc_id",
    ) == [(0,)]
    assert identify_languages(documents(spark, []), profiles).collect() == []
    with pytest.raises(ValueError, match="more than 1"):
        train_language_profiles(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )
