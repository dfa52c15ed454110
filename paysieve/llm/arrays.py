"""Utilities for segmented flat arrays, where segment `i` covers `bounds[i]:bounds[i + 1]`."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs in which all keys are constant."""
    size = len(keys[0])
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return (
        np.flatnonzero(np.r_[True, key_changed, True])
        if size
        else np.zeros(1, np.int64)
    )


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], axis=0)
    return sums


def chunks_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total less than `limit`, excluding their last item."""
    bounds = find_run_bounds(sizes_to_bounds(sizes)[:-1] // limit)
    return [slice(start, end) for start, end in itertools.pairwise(bounds)]
