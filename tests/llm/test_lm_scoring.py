"""Test lattice likelihoods against brute-force segmentation and baselines against word counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from paysieve.llm import queries, settings
from paysieve.llm.lattice import SubwordLattice
from paysieve.llm.lm_scoring import LanguageModel
from tests.comparison import assert_rows_equal, rows
from tests.llm import corpus

PIECES = {
    b" ": -2,
    b" a": -1,
    b"a": -2.5,
    b"b": -3,
    b"ab": -1.5,
    b"aba": -4,
    "é".encode(): -3.5,
}
LATTICE = SubwordLattice.of({**PIECES, b"a a": -1.0})


def compute_reference_scores(training_texts, docs, lattice):
    counts = Counter(
        token for text in training_texts for token in [*corpus.split_words(text), None]
    )
    total = counts.total()
    eos_prob = (counts[None] + 0.5) / (counts.total() + 1)
    vocabulary = [word.encode() for word in counts if word]
    prior_lattice = lattice
    for _ in range(3 if vocabulary else 0):
        lattice = prior_lattice.reweighted(lattice.expected_uses(vocabulary))
    for doc_id, text, *_ in docs:
        words = corpus.split_words(text)
        token_counts = [counts[token] for token in [*words, None]]
        base_score = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for n in token_counts
        )
        subword_log_probs = lattice.log10_chances(
            [word.encode() for word in words]
        ) * math.log(10)
        log_discounted_counts = [
            math.log(n - 0.75) if n else -math.inf for n in token_counts[:-1]
        ]
        log_smoothed_counts = np.logaddexp(
            log_discounted_counts,
            subword_log_probs + math.log(1 + 0.75 * len(vocabulary)),
        )
        log10_probs = log_smoothed_counts / math.log(10) - math.log10(
            total - counts[None] + 1
        )
        score = (
            float(log10_probs.sum())
            + len(words) * math.log10(1 - eos_prob)
            + math.log10(eos_prob)
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score, score


def test_forward_algorithm_sums_over_all_segmentations():
    weights = {bytes([byte]): math.exp(-6) for byte in range(256)}
    weights.update((piece, math.exp(score)) for piece, score in PIECES.items())
    total = sum(weights.values())

    def marginal_prob(suffix):
        ends = (end for end in range(1, len(suffix) + 1) if suffix[:end] in weights)
        return (
            sum(
                weights[suffix[:end]] / total * marginal_prob(suffix[end:])
                for end in ends
            )
            if suffix
            else 1
        )

    words = [b"a", b"abab", b"ababababa", b"", "aé😀b".encode(), b"\xff\x00"]
    expected = [math.log10(marginal_prob(b" " + word)) for word in words]
    assert LATTICE.log10_chances(words) == pytest.approx(expected, rel=1e-12)


def test_training_reweights_pieces_by_expected_counts():
    weights = {bytes([byte]): math.exp(-6) for byte in range(256)}
    weights.update((piece, math.exp(score)) for piece, score in PIECES.items())
    prior_probs = {
        piece: weight / sum(weights.values()) for piece, weight in weights.items()
    }

    def enumerate_segmentations(suffix):
        heads = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in prior_probs
        ]
        paths = [
            (head, *tail)
            for head in heads
            for tail in enumerate_segmentations(suffix[len(head) :])
        ]
        return paths if suffix else [()]

    def compute_path_probs(word, piece_probs):
        return {
            path: math.prod(map(piece_probs.get, path))
            for path in enumerate_segmentations(b" " + word)
        }

    words = [b"a", b"abab", b"babababa", "aé😀b".encode()]
    piece_counts = Counter()
    for path_probs in (compute_path_probs(word, prior_probs) for word in words):
        for path, prob in path_probs.items():
            for piece in path:
                piece_counts[piece] += 500 * prob / sum(path_probs.values())
    piece_counts.update({piece: 1000 * prob for piece, prob in prior_probs.items()})
    learned_probs = {
        piece: count / piece_counts.total() for piece, count in piece_counts.items()
    }
    expected = [
        math.log10(sum(compute_path_probs(word, learned_probs).values()))
        for word in [*words, b"new"]
    ]
    fitted = LATTICE.reweighted(LATTICE.expected_uses(words * 500))
    assert fitted.log10_chances([*words, b"new"]) == pytest.approx(expected, rel=1e-5)
    assert np.exp(fitted.log_chances).sum() == pytest.approx(1, abs=1e-12)


def test_unseen_text_in_training_language_scores_near_baseline(spark):
    training_df = corpus.make_documents(
        spark, [corpus.generate_text(seed, 100, "de") for seed in range(100)]
    )
    unseen_texts = [
        corpus.generate_text(1000, 500, "de"),
        corpus.generate_text(1000, 500, "en"),
    ]
    model = LanguageModel.fit(training_df, settings.lattice())
    german, english = sorted(
        model.score(corpus.make_documents(spark, unseen_texts)).collect()
    )
    assert german.n_known < german.n_tokens
    assert 1.2 * german.base_score < german.score < 0
    assert -math.inf < english.score < 2 * german.score


def test_very_long_word_does_not_underflow():
    short_score, long_score = LATTICE.log10_chances([b"ab" * 20_000, b"ab" * 40_000])
    assert short_score < -1_000 and long_score == pytest.approx(
        2 * short_score, rel=1e-3
    )


def test_pretrained_vocabulary_scores_real_words_higher():
    real, scrambled = settings.lattice().log10_chances([b"information", b"nfrmtoiaoni"])
    assert scrambled + 5 < real < 0


def test_likelihood_scores_match_reference(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    held_out = {
        row.doc_id: zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in docs
    }
    training_texts = [row.text for row in docs if not held_out[row.doc_id]]
    scores = compute_reference_scores(training_texts, docs, settings.lattice())
    expected = [(doc_id, held_out[doc_id], *rest) for doc_id, *rest in scores]
    assert_rows_equal(rows(queries.likelihood_scores(spark, data_dir)), expected)


@pytest.mark.parametrize("common_words", [0, 100, 1_000_000])
def test_edge_case_scores_are_independent_of_common_word_limit(
    odd_docs, as_if_large, common_words
):
    training_texts = [
        text for _, text, lang, *_ in corpus.make_edge_case_rows() if lang == "en"
    ]
    model = LanguageModel.fit(
        odd_docs.filter("lang = 'en'"), LATTICE, common_words=common_words
    )
    assert len(model.common) <= common_words
    expected = list(
        compute_reference_scores(training_texts, corpus.make_edge_case_rows(), LATTICE)
    )
    assert_rows_equal(rows(model.score(odd_docs)), expected)


def test_handles_empty_training_set(spark, no_docs):
    model = LanguageModel.fit(no_docs, LATTICE)
    assert model.score(no_docs).collect() == []
    expected = list(compute_reference_scores([], [(0, "a b")], LATTICE))
    assert_rows_equal(
        rows(model.score(corpus.make_documents(spark, ["a b"]))), expected
    )
