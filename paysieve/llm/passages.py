"""Per-passage text features based on character classes, words and repetition."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from paysieve.llm.arrays import sizes_to_bounds, get_segment_ids, concat_ranges
from paysieve.llm.texts import WHITE_SPACE, Words

# ASCII character classes. Two extra classes cover the remaining ASCII bytes and non-ASCII bytes.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " ", "\n", ".", ",;:", "!?")
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    + (byte >= 128)
    for byte in range(256)
)

_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 divided by the golden ratio.

NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _WORD_BUCKETS + _WORD_LENGTHS + 2


def extract_passage_features(
    texts: list[bytes], passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `NUM_FEATURES` values in [0, 1] per passage, and each text's row bounds.

    Each text is split into equal-sized passages of at most `passage_bytes`; an empty text yields
    one passage. Features are the square roots of the relative frequencies of: character class
    bigrams, hashed words, word lengths, words repeated within the passage, and word trigrams
    repeated anywhere in the text.
    """
    words = Words.of(texts)
    text_sizes = np.diff(words.text_starts, append=len(words.data))
    passage_counts = -(-text_sizes // passage_bytes)
    bounds = sizes_to_bounds(passage_counts)
    text_ids = get_segment_ids(bounds)
    offsets = (
        concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * text_sizes[text_ids]
        // passage_counts[text_ids]
    )
    byte_bounds = np.append(words.text_starts[text_ids] + offsets, len(words.data))
    word_bounds = words.starts.searchsorted(byte_bounds)

    char_classes = np.frombuffer(
        (b" " + words.data).translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    hashes = _hash_words(words)
    buckets = (hashes >> np.uint64(32)).astype(np.int64) % _WORD_BUCKETS
    frequencies = [
        _compute_segment_frequencies(
            char_classes[:-1] * _NUM_CHAR_CLASSES + char_classes[1:],
            _NUM_CHAR_CLASSES**2,
            byte_bounds,
        ),
        _compute_segment_frequencies(buckets, _WORD_BUCKETS, word_bounds),
        _compute_segment_frequencies(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS, word_bounds
        ),
        _compute_segment_frequencies(
            _is_repeated(_salt_by_segment(hashes, word_bounds)), 2, word_bounds
        )[:, 1:],
        _compute_segment_frequencies(
            _is_repeated(_hash_trigrams(_salt_by_segment(hashes, words.bounds))),
            2,
            word_bounds,
        )[:, 1:],
    ]
    return np.sqrt(np.hstack(frequencies)), bounds


def _hash_words(words: Words) -> np.ndarray:
    """Compute a tabulation hash of each word's lowercased byte pairs, including its boundaries."""
    table = np.random.default_rng(0).integers(2**64, size=(256, 256), dtype=np.uint64)
    table[ord(" "), ord(" ")] = 0
    padded = np.frombuffer(b" " + words.data.lower().translate(_TO_SPACE), np.uint8)
    pairs = padded[:-1].astype(np.uint16) << 8 | padded[1:]
    return np.add.reduceat(table.ravel().take(pairs), words.starts)


def _salt_by_segment(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt hashes with their segment id so that they only match within a segment."""
    return hashes + get_segment_ids(bounds).astype(np.uint64) * _HASH_MULTIPLIER


def _hash_trigrams(hashes: np.ndarray) -> np.ndarray:
    padded = np.append(hashes, np.zeros(2, np.uint64))
    return (padded[:-2] * _HASH_MULTIPLIER + padded[1:-1]) * _HASH_MULTIPLIER + padded[
        2:
    ]


def _is_repeated(hashes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _compute_segment_frequencies(
    values: np.ndarray, num_bins: int, bounds: np.ndarray
) -> np.ndarray:
    """Return the relative frequency of each value in `range(num_bins)` per segment."""
    sizes = np.diff(bounds)
    flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes)
    flat_indices += values
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(
        -1, num_bins
    )
    return np.divide(counts, np.maximum(sizes, 1)[:, None], dtype=np.float32)
