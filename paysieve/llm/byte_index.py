"""Hamming-distance similarity join for 64-bit fingerprints, using an inverted index on bytes.

Fingerprints within Hamming distance d match in at least 8 - d byte positions. The index builds a
posting list per (position, byte) and counts the lists each pair shares. Pairs that reach the
threshold are candidates, which are verified by computing their exact Hamming distance.

A single global index would have only 2,048 posting lists, each growing with the corpus, so the
index is sharded. Bytes are grouped into 2d blocks, and a similar pair differs in at most d of them.
Each shard is keyed by an anchor: one choice of the remaining blocks together with their values.
Anchor bytes match for every pair in a shard, and the other bytes are indexed. Shards that are
still skewed, for example by a heavily duplicated text, are split again in the same way. Sharding
introduces no false negatives.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, when

from paysieve.llm.arrays import (
    chunks_by_size,
    get_segment_ids,
    concat_ranges,
    find_run_bounds,
)
from paysieve.operators.joins import lookup_join
from paysieve.workspace import materialize

_BYTE_POSITIONS = range(8)
_SHARD_KEYS = ["mask", "anchor"]
_PAIR_COUNT_BLOCK_SIZE = 1 << 20


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int = 64,
    *,
    as_stars: bool = False,
) -> DataFrame:
    """Return edges (`src`, `dst`) between distinct `fingerprint` values within `max_distance` bits.

    Edges may be duplicated. Shards with more than `skew_threshold` fingerprints are split into
    shards that vary in only `max_distance` bytes. This affects performance, not the set of edges.

    With `as_stars`, each block of pairs is reduced within its task to one edge per fingerprint,
    pointing to the minimum of its connected component in that block. This preserves connected
    components and emits far fewer rows for dense ones.
    """
    if not 0 <= max_distance < len(_BYTE_POSITIONS):
        raise ValueError("max_distance must be between 0 and 7")
    coarse_anchors = _get_coarse_anchors(max_distance)
    submasks = {
        _mask(anchor): [_mask(split) for split in _refine_anchors(anchor, max_distance)]
        for anchor in coarse_anchors
    }
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    entries = _assign_shards(distinct_fingerprints, _to_long_array(submasks))
    skewed_shards = materialize(
        entries.groupBy(*_SHARD_KEYS).count().filter(col("count") > skew_threshold)
    )
    entries = lookup_join(
        entries, skewed_shards, _SHARD_KEYS, spread_by=["fingerprint"]
    )

    submask_map = map_from_arrays(
        _to_long_array(submasks), array(*map(_to_long_array, submasks.values()))
    )
    masks = when(col("count").isNull(), array("mask")).otherwise(
        submask_map[col("mask")]
    )
    shards = _assign_shards(entries, masks).repartition(*_SHARD_KEYS)
    return shards.sortWithinPartitions(*_SHARD_KEYS, "fingerprint").mapInArrow(
        functools.partial(_search_shards, max_distance, as_stars), "src long, dst long"
    )


def _get_coarse_anchors(distance: int) -> list[set[int]]:
    """Return sets of byte positions such that every similar pair fully matches on at least one."""
    count = min(max(2 * distance, 1), len(_BYTE_POSITIONS))
    blocks = [_BYTE_POSITIONS[offset::count] for offset in range(count)]
    return [
        set().union(*subset)
        for subset in itertools.combinations(blocks, count - distance)
    ]


def _refine_anchors(anchor: set[int], distance: int) -> list[set[int]]:
    """Return the supersets of `anchor` that leave only `distance` byte positions free.

    Every similar pair that matches on `anchor` also matches on at least one of them.
    """
    free = [position for position in _BYTE_POSITIONS if position not in anchor]
    return [
        set(_BYTE_POSITIONS) - set(subset)
        for subset in itertools.combinations(free, distance)
    ]


def _mask(positions: set[int]) -> int:
    mask_bytes = bytes(0xFF * (position in positions) for position in _BYTE_POSITIONS)
    return int.from_bytes(mask_bytes, "little", signed=True)


def _to_long_array(values: Iterable[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))


def _assign_shards(df: DataFrame, masks: Column) -> DataFrame:
    entries = df.select(explode(masks).alias("mask"), "fingerprint")
    anchor = col("fingerprint").bitwiseAND(col("mask"))
    return entries.select("mask", anchor.alias("anchor"), "fingerprint")


def _search_shards(
    max_distance: int, as_stars: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in _iter_complete_shards(batches):
        for edges in _find_verified_pairs(entries, max_distance):
            yield pa.record_batch(
                list(_to_star_edges(edges) if as_stars else edges), ["src", "dst"]
            )


def _iter_complete_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted entries, buffering the last shard because it may continue in the next batch."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, pending = np.hsplit(entries, [find_run_bounds(*entries[:2])[-2]])
        yield complete
    yield pending


def _find_verified_pairs(
    entries: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield similar pairs from complete shards of sorted (mask, anchor, fingerprint) entries."""
    entries = entries[:, find_run_bounds(*entries)[:-1]]
    bounds = find_run_bounds(*entries[:2])
    shard_ids = get_segment_ids(bounds)
    non_singleton = np.diff(bounds)[shard_ids] > 1
    shard_ids, (masks, _, fingerprints) = (
        shard_ids[non_singleton],
        entries[:, non_singleton],
    )

    # If the anchor alone meets the threshold, index one of its bytes so pairs share a posting list.
    is_indexed = _to_byte_matrix(masks) == 0
    underindexed = np.flatnonzero(is_indexed.sum(axis=1) <= max_distance)
    is_indexed[underindexed, is_indexed[underindexed].argmin(axis=1)] = True
    anchor_matches = (~is_indexed).sum(axis=1)

    for left, right, counts in _count_shared_bytes(
        shard_ids, _to_byte_matrix(fingerprints), is_indexed
    ):
        is_candidate = (
            anchor_matches[left] + counts >= len(_BYTE_POSITIONS) - max_distance
        )
        pairs = fingerprints[np.stack([left[is_candidate], right[is_candidate]])]
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]


def _count_shared_bytes(
    shard_ids: np.ndarray, values: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of (entry index, later entry index, number of shared posting lists)."""
    num_entries = len(shard_ids)
    entry, position = np.nonzero(is_indexed)
    list_ids = (shard_ids[entry] * len(_BYTE_POSITIONS) + position) * 256 + values[
        entry, position
    ]
    order = np.argsort(list_ids, kind="stable")
    list_bounds = find_run_bounds(list_ids[order])

    # For each posting, find the offset and length of the rest of its posting list.
    tail_starts, tail_sizes = np.zeros((2, *is_indexed.shape), np.int64)
    postings = entry[order], position[order]
    tail_starts[postings] = np.arange(len(order)) + 1
    tail_sizes[postings] = (
        list_bounds[1:][get_segment_ids(list_bounds)] - tail_starts[postings]
    )

    pairs_per_entry = tail_sizes.sum(axis=1)
    for block in chunks_by_size(pairs_per_entry, _PAIR_COUNT_BLOCK_SIZE):
        left = np.repeat(np.arange(block.start, block.stop), pairs_per_entry[block])
        right = postings[0][
            concat_ranges(tail_starts[block].ravel(), tail_sizes[block].ravel())
        ]
        pair_ids, counts = np.unique(left * num_entries + right, return_counts=True)
        yield pair_ids // num_entries, pair_ids % num_entries, counts


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Link nodes to their component's minimum using vectorized union-find with path compression."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _to_byte_matrix(longs: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(longs, "<i8")
        .view(np.uint8)
        .reshape(-1, len(_BYTE_POSITIONS))
    )
