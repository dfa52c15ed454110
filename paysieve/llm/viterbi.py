"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

import itertools

import numpy as np

from paysieve.llm.arrays import (
    sizes_to_bounds,
    get_segment_ids,
    concat_ranges,
    find_run_bounds,
)


def viterbi_decode(
    scores: np.ndarray,
    bounds: np.ndarray,
    switch_penalty: float,
    block_size: int = 2048,
) -> np.ndarray:
    """Return the per-item labels that maximise each sequence's score minus switch penalties.

    `scores[label, item]` needs a finite entry for every item, and sequence `i` covers items
    `bounds[i]:bounds[i + 1]`. Ties are broken in favour of not switching, then the lower label.

    Long sequences are split into blocks that are processed in parallel. Each block starts from a
    guessed state and is rerun until that state matches the previous block's final state, so
    `block_size` never changes the result. The recurrence quickly becomes independent of its
    initial state, so a third pass is rare.
    """
    block_counts = -(-np.diff(bounds) // block_size)
    sequence_ids = get_segment_ids(sizes_to_bounds(block_counts))
    starts = bounds[sequence_ids] + block_size * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    lengths = np.minimum(bounds[sequence_ids + 1] - starts, block_size)
    continuation_blocks = np.flatnonzero(starts > bounds[sequence_ids])

    relative_scores = np.empty_like(scores)
    initial_scores = np.zeros((len(scores), len(starts)), scores.dtype)
    pending = np.arange(len(starts))
    for iteration in itertools.count(1):
        _run_forward_pass(
            scores,
            starts[pending],
            lengths[pending],
            initial_scores[:, pending],
            switch_penalty,
            out=relative_scores,
        )
        boundary_scores = np.maximum(
            relative_scores[:, starts[continuation_blocks] - 1], -switch_penalty
        )
        stale = np.flatnonzero(
            (boundary_scores != initial_scores[:, continuation_blocks]).any(axis=0)
        )
        if not len(stale):
            return _backtrack(relative_scores, bounds, switch_penalty)
        if iteration > 1:
            # Bound the work: only a sequence's first stale block is guaranteed to converge next.
            stale = stale[
                find_run_bounds(sequence_ids[continuation_blocks[stale]])[:-1]
            ]
        pending = continuation_blocks[stale]
        initial_scores[:, pending] = boundary_scores[:, stale]


def _run_forward_pass(
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    initial_scores: np.ndarray,
    switch_penalty: float,
    out: np.ndarray,
) -> None:
    """Write each block item's best path score per label to `out`, relative to the overall best."""
    # Lay items out in time-major order, longest block first, so that each step is one slice.
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    step_bounds = sizes_to_bounds(active_counts)
    item_indices = starts[longest_first][
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + get_segment_ids(step_bounds)

    relative_scores = scores.take(item_indices, axis=1)
    prev_scores = initial_scores[:, longest_first]
    for start, end in itertools.pairwise(step_bounds.tolist()):
        step_scores = relative_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -switch_penalty)
    out[:, item_indices] = relative_scores


def _backtrack(
    relative_scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Backtrack each sequence, switching where a label trails the best by over `switch_penalty`."""
    positions = np.arange(relative_scores.shape[1], dtype=np.int32)
    last_switch = np.maximum.accumulate(
        np.where(relative_scores < -switch_penalty, positions, -1), axis=1
    )

    label_at_end = np.full(len(positions), -1)
    starts, ends = bounds[:-1], bounds[1:] - 1
    while (active := ends >= starts).any():
        starts, ends = starts[active], ends[active]
        label_at_end[ends] = relative_scores[:, ends].argmax(axis=0)
        ends = last_switch[label_at_end[ends], ends]
    span_ends = np.flatnonzero(label_at_end >= 0)
    return np.repeat(label_at_end[span_ends], np.diff(span_ends, prepend=-1))
