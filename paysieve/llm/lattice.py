"""Marginal word probabilities under a subword vocabulary, summed over all segmentations."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import sentencepiece

from paysieve.llm.arrays import sizes_to_bounds, get_segment_ids, find_run_bounds

_WORD_START = "▁"  # SentencePiece's marker for the space before a word.

# Out-of-vocabulary bytes score this many nats below the rarest piece.
_FALLBACK_PENALTY = 2.0

# Zipf-Mandelbrot offset: the probability of rank r is proportional to 1 / (r + offset).
_RANK_OFFSET = 2.7

# Total pseudo-count given to the prior when piece probabilities are re-estimated.
_PRIOR_COUNT = 1000

_EXPECTED_COUNT_UNIT = 2.0**-16


@dataclass(frozen=True)
class SubwordLattice:
    """A byte trie of subword pieces. Node 0 is the root, and branch `i` leads to node `i + 1`."""

    branches: np.ndarray  # Sorted keys, encoded as 256 * node + byte.
    log_chances: (
        np.ndarray
    )  # Log probability of the piece ending at each branch; -inf if none.

    @classmethod
    def load(cls, model_file: str) -> SubwordLattice:
        """Load the pieces and scores of a SentencePiece model without any training.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so their probabilities are derived from the ranks using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
            scores = -np.log(ranks + _RANK_OFFSET)
        pieces = (
            piece.replace(_WORD_START, " ").encode() for piece in model.id_to_piece(ids)
        )
        return cls.of(dict(zip(pieces, scores.tolist())))

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> SubwordLattice:
        """Build a lattice from piece log weights, with a fallback piece for every byte.

        A space starts a word. Pieces that cross a word boundary are dropped, and the remaining
        probabilities are normalized to sum to one.
        """
        fallback = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)}
        pieces.update(
            (piece, score) for piece, score in scores.items() if b" " not in piece[1:]
        )
        log_total = np.logaddexp.reduce(list(pieces.values()))

        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: index for index, prefix in enumerate(nodes)}
        return cls(
            np.array(
                [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in nodes[1:]],
                np.int32,
            ),
            np.array([pieces.get(prefix, -np.inf) for prefix in nodes[1:]]) - log_total,
        )

    def reweighted(self, counts: np.ndarray) -> SubwordLattice:
        """Return a lattice re-estimated from piece `counts`, using this one as a weak prior."""
        log_counts = np.log(counts, out=np.full(len(counts), -np.inf), where=counts > 0)
        weights = np.logaddexp(log_counts, self.log_chances + math.log(_PRIOR_COUNT))
        return SubwordLattice(
            self.branches, weights - math.log(counts.sum() + _PRIOR_COUNT)
        )

    def log10_chances(self, words: Sequence[bytes]) -> np.ndarray:
        """Compute each word's marginal log10 probability with the log-space forward algorithm."""
        edges = self._edges(words)
        return edges.forward()[edges.bounds[1:] - 1] / math.log(10)

    def expected_uses(self, words: Sequence[bytes]) -> np.ndarray:
        """Compute the expected count of each branch's piece with the forward-backward algorithm.

        Edge posteriors are rounded to binary fractions so that sums are order-independent.
        """
        edges = self._edges(words)
        forward = edges.forward()
        word_ends = edges.bounds[1:] - 1
        backward = np.full(len(forward), -np.inf)
        backward[word_ends] = -forward[word_ends]
        for step in reversed(edges.steps):
            suffix_scores = edges.weights[step] + backward[edges.ends[step]]
            np.logaddexp.at(backward, edges.starts[step], suffix_scores)
        posteriors = np.exp(
            forward[edges.starts] + edges.weights + backward[edges.ends]
        )
        return (
            np.bincount(
                edges.pieces,
                np.rint(posteriors / _EXPECTED_COUNT_UNIT),
                len(self.branches),
            )
            * _EXPECTED_COUNT_UNIT
        )

    def _edges(self, words: Sequence[bytes]) -> _Edges:
        bounds = sizes_to_bounds([len(word) + 1 for word in words])
        buffer = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        starts, ends, pieces = map(np.concatenate, zip(*self._matches(buffer)))

        word_ids = get_segment_ids(bounds).astype(np.int32)[starts]
        offsets = starts - bounds[word_ids]
        offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))
        order = np.argsort(offsets, kind="stable")
        steps = list(
            itertools.starmap(
                slice, itertools.pairwise(find_run_bounds(offsets[order]))
            )
        )

        # Each word has one more position than bytes, which shifts all later words by one.
        starts = (starts + word_ids)[order]
        ends = (ends + word_ids)[order]
        pieces = pieces[order]
        bounds = bounds + np.arange(len(bounds))
        return _Edges(starts, ends, pieces, self.log_chances[pieces], steps, bounds)

    def _matches(
        self, buffer: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and branch ids of all matching pieces, grouped by length.

        `buffer` must end with a space.
        """
        starts = np.arange(len(buffer) - 1, dtype=np.int32)
        branch_ids = buffer[:-1].astype(
            np.int32
        )  # The root's branches are the 256 bytes.
        for length in itertools.count(1):
            is_piece = np.isfinite(self.log_chances[branch_ids])
            yield starts[is_piece], starts[is_piece] + length, branch_ids[is_piece]
            if not len(starts):
                return
            next_keys = 256 * (branch_ids + 1) + buffer[starts + length]
            branch_ids = self.branches.searchsorted(next_keys).astype(np.int32)
            has_branch = self.branches.take(branch_ids, mode="clip") == next_keys
            starts = starts[has_branch]
            branch_ids = branch_ids[has_branch]


class _Edges(NamedTuple):
    """Lattice edges for a batch of words. Word `i` spans positions `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray
    steps: list[slice]  # Edges grouped by start offset within their word.
    bounds: np.ndarray

    def forward(self) -> np.ndarray:
        """Compute the marginal log probability of the word prefix ending at each position.

        Vectorized across words, processing one start offset at a time.
        """
        values = np.full(self.bounds[-1], -np.inf)
        values[self.bounds[:-1]] = 0.0
        for step in self.steps:
            np.logaddexp.at(
                values, self.ends[step], values[self.starts[step]] + self.weights[step]
            )
        return values
