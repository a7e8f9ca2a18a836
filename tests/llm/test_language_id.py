"""Tests for language ID codewords, decoding and held-out accuracy, using synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from gridloom.llm import language_id
from gridloom.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_language,
)
from tests.llm import corpus
from tests.llm.corpus import documents, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language: int, seed: int, n_words: int = 30) -> str:
    """Generate text in a synthetic language. Languages share an alphabet but differ in syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = ["".join(language_rng.choices("abcdefghij", k=3)) for _ in range(15)]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(n_words))


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (3, 2), (4, 4), (6, 16), (40, 14)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, distance
):
    codewords = build_codewords(n_languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= distance
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


@pytest.mark.parametrize("stride", [1, 3, 50])
def test_ngram_features_are_independent_of_stride(stride):
    expected, actual = (
        language_id.ngram_features(generate_language_text(0, 0), n)
        for n in (10_000, stride)
    )
    np.testing.assert_array_equal(actual, expected)


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(5)
    uniform_reliability = np.full(codewords.shape, 1 / codewords.shape[1])
    differing_bits = np.flatnonzero(codewords[2] != codewords[3])

    def decode_with_errors(n_flipped, reliability):
        margins = 3 * codewords[2]
        margins[differing_bits[:n_flipped]] *= -1
        model = LanguageModel(tuple("abcde"), codewords, None, reliability)
        return model.probabilities(margins).argmax()

    reduced_reliability = uniform_reliability.copy()
    reduced_reliability[2, differing_bits[:5]] = 0.001
    assert [
        decode_with_errors(3, uniform_reliability),
        decode_with_errors(5, uniform_reliability),
        decode_with_errors(5, reduced_reliability),
    ] == [2, 3, 2]


@pytest.mark.parametrize("n_languages", [2, 9])
def test_classifies_held_out_texts_and_edge_case_rows(spark, n_languages):
    rows = [
        (n, generate_language_text(n % n_languages, n), f"l{n % n_languages}")
        for n in range(500)
    ]
    edge_cases = [
        (-1, None, "l0"),
        (-2, "", "l0"),
        (-3, "12 ½ … 🙂", "none"),
        (None, "ab", None),
    ]
    model = fit_language_model(
        documents(spark, rows[:300] + edge_cases + rows[:1] * 200, LABELLED_SCHEMA), 180
    )
    assert model.languages == tuple(f"l{n}" for n in range(n_languages))

    # The long text starts in a different language, so scoring only a prefix would misclassify it.
    long_row = (
        -4,
        f"{generate_language_text(0, 1, 2000)} {generate_language_text(1, 1, 40_000)}",
        "l1",
    )
    result = identify_language(
        documents(
            spark, [*rows[300:], long_row, long_row, *edge_cases], LABELLED_SCHEMA
        ),
        model,
    )
    predictions = collect_sorted_rows(
        result, "doc_id", "lang", "lang_pred", "score", "ambiguous"
    )
    assert len(predictions) == 206
    for doc_id, lang, predicted, score, ambiguous in predictions:
        assert 0 <= score <= 1
        if doc_id in (-1, -2, -3):
            assert (predicted, score, ambiguous) == ("und", 0, True)
        elif doc_id is not None:
            assert (predicted, ambiguous) == (lang, False)
    corpus.assert_preserves_other_columns(result, "score")

    unlabelled_df = documents(
        spark,
        [(1, "совсемдругиебуквы" * 20), (2, None), (3, generate_language_text(1, 7))],
    )
    assert collect_sorted_rows(
        language_id.drop_unidentified(unlabelled_df, model), "doc_id"
    ) == [(3,)]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "abc", "only")], "only")]
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(documents(spark, rows, LABELLED_SCHEMA))
    result = identify_language(documents(spark, [(1, "xyz"), (2, "1")]), model)
    assert collect_sorted_rows(result, "doc_id", "lang_pred") == [
        (1, expected),
        (2, "und"),
    ]
    assert identify_language(documents(spark, []), model).collect() == []


def test_training_sample_scales_with_label_count(spark):
    rows = [
        (n, generate_language_text(n % 601, n), f"l{n % 601}") for n in range(3 * 601)
    ]
    model = fit_language_model(documents(spark, rows[50:], LABELLED_SCHEMA))
    result = identify_language(documents(spark, rows[:50], LABELLED_SCHEMA), model)
    assert (
        len(model.languages) == 601 and result.filter("lang = lang_pred").count() >= 45
    )


def reference_predict_language(model: LanguageModel, text: str) -> tuple[str, float]:
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        ngram_hash = 1
        for char in padded[start : start + language_id.MAX_NGRAM_LENGTH]:
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            )
            counts[ngram_hash >> 32 - language_id.FEATURE_BITS] += 1
    margins = sum(
        math.sqrt(n / counts.total()) * model.weights[feature]
        for feature, n in counts.items()
    )
    scores = {}
    for language, codeword, reliability in zip(
        model.languages, model.code, model.reliability, strict=True
    ):
        loss = sum(
            w * math.log1p(math.exp(-bit * m))
            for w, bit, m in zip(reliability, codeword, margins)
        )
        scores[language] = math.exp(-2 * loss)
    best = max(scores, key=scores.get)
    return best, scores[best] / sum(scores.values())


def test_predictions_match_reference_implementation(spark):
    rng = np.random.default_rng(0)
    codewords = build_codewords(5)
    weights = rng.normal(
        size=(1 << language_id.FEATURE_BITS, codewords.shape[1])
    ).astype(np.float32)
    model = LanguageModel(
        tuple("abcde"),
        codewords,
        weights,
        rng.dirichlet(np.ones(codewords.shape[1]), 5),
    )
    rows = list(
        enumerate(["a", "Ab", *(corpus.generate_text(n, n) for n in range(1, 40))])
    )
    predictions = collect_sorted_rows(
        identify_language(documents(spark, rows), model), "text", "lang_pred", "score"
    )
    assert len({predicted for _, predicted, _ in predictions}) > 1
    for text, *prediction in predictions:
        assert prediction == pytest.approx(
            reference_predict_language(model, text), abs=1e-4
        )


def test_exact_tie_picks_first_language_and_is_flagged_ambiguous(spark):
    codewords = build_codewords(2)
    model = LanguageModel(
        ("de", "en"),
        codewords,
        np.zeros((1 << language_id.FEATURE_BITS, 1)),
        codewords**2,
    )
    result = identify_language(documents(spark, [(1, "abc")]), model)
    assert collect_sorted_rows(result, "lang_pred", "score", "ambiguous") == [
        ("de", 0.5, True)
    ]
