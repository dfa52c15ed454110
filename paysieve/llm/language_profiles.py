"""Script and character n-gram profiles for word-level language identification."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paysieve.llm.arrays import get_segment_ids, find_run_bounds, segment_sums
from paysieve.llm.scripts import SCRIPTS, get_script_ids
from paysieve.llm.texts import Words, to_struct_array
from paysieve.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 17
_NO_NGRAM_INDEX = (
    1 << _NGRAM_HASH_BITS
)  # Sentinel bucket for n-grams that cross a word boundary.
_SCRIPT_FEATURE_OFFSET = (
    _NO_NGRAM_INDEX + 1
)  # Per-script word counts follow the n-gram counts.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

NUM_FEATURES = _SCRIPT_FEATURE_OFFSET + len(SCRIPTS)

# A language is considered to use a script if at least this fraction of its words are in it.
_SCRIPT_SHARE = 0.02

# Interpolation weight of the mean n-gram distribution across languages; smooths unseen n-grams.
_POOLED_SHARE = 0.01

# Maximum penalty per word, in nats, so that outliers such as long names or keys cannot dominate.
_WORD_EVIDENCE = 8.0


class _WordCharacters(NamedTuple):
    """Character-level features of distinct words. Word `i` covers `bounds[i]:bounds[i + 1]`."""

    grams: list[
        np.ndarray
    ]  # Per length, the hash bucket of the n-gram starting at each character.
    bounds: np.ndarray
    letters: np.ndarray  # Letter count of each word.
    script: np.ndarray  # Script ID of each word's first letter.

    @classmethod
    def of(cls, words: pa.Array) -> _WordCharacters:
        text = b" ".join([b"", *words.to_pylist(), b" " * _MAX_NGRAM_LENGTH]).decode(
            errors="replace"
        )
        codepoints = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
        bounds = np.flatnonzero(codepoints == ord(" "))[: len(words) + 1]
        size = bounds[-1]
        scripts = get_script_ids(codepoints)
        is_letter = np.strings.isalpha(codepoints.view("<U1"))
        letter_indices = np.flatnonzero(is_letter)
        letter_bounds = letter_indices.searchsorted(bounds)

        # Vowel signs are not letters but belong to a word. Anything else is a word boundary.
        is_word_char = is_letter | (scripts > 0)
        codepoints = codepoints * is_word_char
        ngrams = []
        hashes = np.ones(size, np.uint32)
        is_valid = is_word_char[:size]
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> 15 ^ codepoints[offset : offset + size]
            ) * _HASH_MULTIPLIER
            if offset == 1:
                is_valid = is_valid | is_word_char[1 : 1 + size]
            elif offset > 1:
                is_valid = is_valid & is_word_char[offset - 1 : offset - 1 + size]
            ngrams.append(
                np.where(is_valid, hashes >> (32 - _NGRAM_HASH_BITS), _NO_NGRAM_INDEX)
            )
        return cls(
            ngrams,
            bounds,
            np.diff(letter_bounds),
            scripts[np.append(letter_indices, 0)[letter_bounds[:-1]]],
        )


def count_features(texts: list[bytes]) -> np.ndarray:
    """Count hashed n-grams and words per script, returning a vector of length `NUM_FEATURES`."""
    vocabulary, word_ids = Words.of(texts).distinct()
    features = _WordCharacters.of(vocabulary)
    word_counts = np.bincount(word_ids)
    counts = np.zeros(NUM_FEATURES, np.int64)
    np.add.at(
        counts[_SCRIPT_FEATURE_OFFSET:],
        features.script,
        word_counts * (features.letters > 0),
    )
    char_weights = np.repeat(word_counts, np.diff(features.bounds))
    for ngrams in features.grams:
        np.add.at(counts, ngrams, char_weights)
    return counts


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram and script profiles for the trained `languages`, ordered by descending frequency."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray  # [language, bucket]: log probabilities.
    written_in: np.ndarray  # [language, script]

    @classmethod
    def of(cls, languages: tuple[str, ...], counts: np.ndarray) -> LanguageProfiles:
        """Build profiles from one row of `count_features` output per language."""
        probs = _normalize_rows(counts[:, :_NO_NGRAM_INDEX])
        pooled_probs = probs.sum(axis=0) / max(len(languages), 1) + 1e-9
        log_probs = np.log((1 - _POOLED_SHARE) * probs + _POOLED_SHARE * pooled_probs)
        uses_script = (
            _normalize_rows(counts[:, _SCRIPT_FEATURE_OFFSET:]) >= _SCRIPT_SHARE
        )
        return cls(languages, np.pad(log_probs, ((0, 0), (0, 1))), uses_script)

    def label(self, texts: list[bytes], switch_penalty: float) -> pa.Array:
        """Predict the primary language, confidence score and language spans of each text."""
        words = Words.of(texts)
        vocabulary, word_ids = words.distinct()
        features = _WordCharacters.of(vocabulary)
        word_scores, has_candidate = self._score_words(features)
        scores = word_scores.take(word_ids, axis=1)
        labels = viterbi_decode(scores, words.bounds, switch_penalty)

        text_ids = get_segment_ids(words.bounds)
        shape = (len(texts), len(self.languages))
        scored_letters = (features.letters * has_candidate)[word_ids]
        letter_counts = np.bincount(
            text_ids * shape[1] + labels, scored_letters, np.prod(shape)
        ).reshape(shape)
        primary = letter_counts.argmax(axis=1)
        total_letters = segment_sums(features.letters[word_ids], words.bounds)
        logits = segment_sums(
            np.where(labels == primary[text_ids], scores, 0).T, words.bounds
        )
        logits = logits.astype(np.float64)
        log_posterior = logits[range(len(texts)), primary] - np.logaddexp.reduce(
            logits, axis=1
        )
        score = (
            letter_counts.max(axis=1)
            / np.maximum(total_letters, 1)
            * np.exp(log_posterior)
        )

        names = pa.array([*self.languages, UNDETERMINED])
        predicted = names.take(
            np.where(total_letters > 0, primary, len(self.languages))
        )
        start_words = find_run_bounds(text_ids, labels)[:-1]
        start_words = start_words[total_letters[text_ids[start_words]] > 0]
        spans = _build_spans(words, start_words, names.take(labels[start_words]))
        return to_struct_array(lang_pred=predicted, score=score, spans=spans)

    def _score_words(self, features: _WordCharacters) -> tuple[np.ndarray, np.ndarray]:
        """Return scores indexed by [language, word] and a mask of words with a candidate language.

        Words without a candidate score 0 for every language.
        """
        scores = np.stack(
            [
                segment_sums(sum(map(log_probs.take, features.grams)), features.bounds)
                / _MAX_NGRAM_LENGTH
                for log_probs in self.gram_scores
            ]
        )
        is_candidate = self.written_in[:, features.script] & (features.letters > 0)
        has_candidate = is_candidate.any(axis=0)
        max_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        fallback = np.where(has_candidate, -np.inf, 0).astype(np.float32)
        return (
            np.where(
                is_candidate, np.maximum(scores - max_scores, -_WORD_EVIDENCE), fallback
            ),
            has_candidate,
        )


def _build_spans(
    words: Words, start_words: np.ndarray, languages: pa.Array
) -> pa.Array:
    """Build spans from the indices of their first words. Each text's first span starts at 0."""
    span_bounds = start_words.searchsorted(words.bounds)
    text_ids = get_segment_ids(span_bounds)
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        absolute, base = (
            pos - continuation_bytes.searchsorted(pos)
            for pos in (byte_offsets, text_starts)
        )
        return (absolute - base).astype(np.int32)

    text_starts = words.text_starts[text_ids]
    text_ends = np.append(words.text_starts[1:], len(words.data))[text_ids] - 1
    starts = np.where(
        start_words == words.bounds[text_ids], text_starts, words.starts[start_words]
    )
    ends = np.minimum(np.append(starts, len(words.data))[1:], text_ends)
    spans = to_struct_array(
        start=to_char_offsets(starts), end=to_char_offsets(ends), lang=languages
    )
    return pa.ListArray.from_arrays(span_bounds, spans)


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
