"""Tests for language identification: Viterbi decoding, spans, scripts and held-out accuracy."""

import itertools
import zlib

import numpy as np
import pytest

from paysieve.llm import queries
from paysieve.llm.arrays import sizes_to_bounds
from paysieve.llm.language_id import identify_languages, fit_language_profiles
from paysieve.llm.viterbi import viterbi_decode
from tests.llm import corpus


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [
        (corpus.generate_text(i, 60, lang), lang)
        for lang in corpus.SYLLABLES
        for i in range(20)
    ]
    texts += [
        (corpus.generate_text(21, 60), "en"),
        (None, "en"),
        ("unlabelled", None),
        ("?", "und"),
    ]
    return fit_language_profiles(
        corpus.table(spark, texts, "text string, lang string").coalesce(2)
    )


def collect_language_predictions(spark, profiles, texts, **options):
    docs = corpus.make_documents(spark, texts).coalesce(1)
    return identify_languages(docs, profiles, **options).collect()


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_matches_brute_force_optimum(penalty):
    rng = np.random.default_rng(3)
    bounds = sizes_to_bounds([4, 0, 1, 7, 7, 2, 0, 6])
    scores = rng.normal(size=(3, bounds[-1])) * 2
    scores[rng.integers(3, size=8), rng.choice(bounds[-1], 8, replace=False)] = -np.inf
    labels = viterbi_decode(scores, bounds, penalty)

    def score_path(path, start):
        num_switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(scores[label, start + i] for i, label in enumerate(path))
            - penalty * num_switches
        )

    for start, end in itertools.pairwise(bounds):
        best_score = max(
            score_path(path, start)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == pytest.approx(best_score)


@pytest.mark.parametrize("penalty", [3.0, 1e9])
def test_viterbi_labels_are_independent_of_block_size(penalty):
    bounds = sizes_to_bounds([900, 0, 16, 17, 333])
    scores = np.random.default_rng(5).normal(size=(4, bounds[-1])).round()
    single_block_labels, multi_block_labels = (
        viterbi_decode(scores, bounds, penalty, block_size)
        for block_size in (1_000, 16)
    )
    assert single_block_labels.tolist() == multi_block_labels.tolist()


def test_spans_match_language_boundaries_in_mixed_text(spark, profiles):
    segment_specs = [("de", 15), ("ru", 1), ("en", 60), ("de", 12)]
    segments = [
        (corpus.generate_text(90 + num_words, num_words, lang) + "\n", lang)
        for lang, num_words in segment_specs
    ]
    _, row = collect_language_predictions(
        spark, profiles, ["ü😀", "".join(text for text, _ in segments)]
    )
    assert [(row.text[start:end], lang) for start, end, lang in row.spans] == segments
    letter_counts = [sum(map(str.isalpha, text)) for text, _ in segments]
    assert (row.lang_pred, row.score) == (
        "en",
        pytest.approx(letter_counts[2] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_span_for_single_loanword(spark, profiles):
    text = f"{corpus.generate_text(70, 10)} schungkeit {corpus.generate_text(71, 10)}"
    assert len(collect_language_predictions(spark, profiles, [text])[0].spans) == 1
    assert (
        len(
            collect_language_predictions(spark, profiles, [text], switch_penalty=1.0)[
                0
            ].spans
        )
        == 3
    )


def test_texts_without_letters_or_in_unseen_script_score_zero(spark, profiles):
    *non_alpha_rows, greek_row = collect_language_predictions(
        spark, profiles, [None, "", " \n", "12 + ½ = ?", "καλή μέρα"]
    )
    assert [row[2:] for row in non_alpha_rows] == [("und", 0.0, [])] * 4
    assert (greek_row.lang_pred, greek_row.score) == ("en", 0.0)
    assert collect_language_predictions(spark, profiles, [None])[0].lang_pred == "und"


def test_held_out_accuracy(spark, data_dir):
    true_labels = corpus.read_column_by_doc_id(spark, data_dir, "documents", "lang")
    predictions = queries.language_predictions(spark, data_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows(odd_docs):
    predictions = identify_languages(
        odd_docs, fit_language_profiles(odd_docs)
    ).collect()
    corpus.assert_conflicting_columns_preserved(predictions)
    assert len(predictions) == len(corpus.make_edge_case_rows())
    assert all(
        row.lang_pred == row.lang
        for row in predictions
        if row.doc_id in (*range(12), 23)
    )
    assert all(
        row.spans[-1].end == len(row.text)
        for row in predictions
        if row.lang_pred != "und"
    )


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    empty_profiles = fit_language_profiles(no_docs)
    assert identify_languages(no_docs, empty_profiles).collect() == []
    assert collect_language_predictions(spark, empty_profiles, ["some words"])[0][
        2:
    ] == ("und", 0.0, [])
