"""Iterative, vectorized message passing over a sharded graph.

Nodes are hash-partitioned into shards, and each shard's edges are packed into arrays once. Each
step is then one cogroup, in which a shard sums its incoming messages and sends one array to each
target shard. Neither edges nor node ids are shuffled again.

A channel is an index into a message array. It pre-aggregates all that one shard sends to one node,
so a node with a high in-degree receives one value per shard. A hub (a node with a high out-degree)
instead has one channel per shard, and its edges are stored on the receiving shards to avoid skew.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from paysieve.operators.joins import lookup_join
from paysieve.workspace import is_broadcastable, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_SHARD = 750_000

# Minimum number of shards for a graph that is too large to broadcast.
_MIN_SHARDS = 4

# A node is a hub if its out-degree exceeds both this threshold and the number of shards.
_HUB_DEGREE_THRESHOLD = 100

# Dtypes of a shard's packed arrays. Each edge endpoint has a node index (slot), channel and factor.
_ARRAY_DTYPES = {
    "nodes": "<i8",
    "in_slots": "<i4",
    "in_channels": "<i4",
    "in_factors": "<f8",
    "out_slots": "<i4",
    "out_channels": "<i4",
    "out_factors": "<f8",
    "targets": "<i4",
    "target_starts": "<i4",
}
_SHARD_SCHEMA = ", ".join(["shard int", *(f"{name} binary" for name in _ARRAY_DTYPES)])
_MESSAGE_SCHEMA = "shard int, origin int, amounts binary"
_SCORE_SCHEMA = "shard int, scores array<double>"


@dataclass(frozen=True)
class FlowGraph:
    """A graph in which each node distributes its score over its outgoing edges, weighted by count.

    Scores are DataFrames of (`shard`, `scores`), with one array element per node of the shard.
    """

    packed: DataFrame
    shards: int

    @classmethod
    @contextmanager
    def over(cls, edges: DataFrame) -> Iterator[FlowGraph]:
        """Shard and cache a materialized table of distinct (`src`, `dst`, `count`) for iteration.

        If an executor loses cached partitions, Spark reloads them from storage.
        """
        min_shards = 1 if is_broadcastable(edges) else _MIN_SHARDS
        num_shards = max(min_shards, math.ceil(edges.count() / _EDGES_PER_SHARD))
        packed = materialize(_build_shards(edges, num_shards)).repartition(
            num_shards, "shard"
        )
        packed = packed.sortWithinPartitions("shard").persist()
        try:
            packed.count()  # Spark uses a cache's partitioning and order only once it is populated.
            yield cls(packed, num_shards)
        finally:
            packed.unpersist()

    def zeros(self) -> DataFrame:
        """Return a score of 0 for every node."""
        num_nodes = (length("nodes") / np.dtype(_ARRAY_DTYPES["nodes"]).itemsize).cast(
            "int"
        )
        return self.packed.select(
            "shard", array_repeat(lit(0.0), num_nodes).alias("scores")
        )

    def advance(self, scores: DataFrame, damping: float, steps: int) -> DataFrame:
        """Update each score to 1 + damping * inflow for `steps` iterations (at least one)."""

        def send_initial(shard: pa.Table, shard_scores: pa.Table) -> pa.Table:
            return _build_outgoing_messages(
                shard, shard_scores["scores"][0].values.to_numpy()
            )

        def propagate(shard: pa.Table, messages: pa.Table) -> pa.Table:
            return _build_outgoing_messages(
                shard, 1 + damping * _sum_incoming_messages(shard, messages)
            )

        def finalize_scores(shard: pa.Table, messages: pa.Table) -> pa.Table:
            final_scores = 1 + damping * _sum_incoming_messages(shard, messages)
            return pa.table({"shard": shard["shard"], "scores": [final_scores]})

        outgoing = self._by_shard(
            send_initial, scores.select("shard", "scores"), _MESSAGE_SCHEMA
        )
        for _ in range(steps - 1):
            outgoing = self._by_shard(propagate, outgoing, _MESSAGE_SCHEMA)
        return self._by_shard(finalize_scores, outgoing, _SCORE_SCHEMA)

    def by_node(self, scores: DataFrame) -> DataFrame:
        """Unpack per-shard score arrays into (`node`, `score`) rows."""

        def unpack(shard: pa.Table, shard_scores: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "node": _unpack_array(shard, "nodes"),
                    "score": shard_scores["scores"][0].values,
                }
            )

        return self._by_shard(
            unpack, scores.select("shard", "scores"), "node long, score double"
        )

    def _by_shard(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], df: DataFrame, schema: str
    ) -> DataFrame:
        grouped = df.repartition(self.shards, "shard").groupBy("shard")
        return self.packed.groupBy("shard").cogroup(grouped).applyInArrow(func, schema)


def _build_shards(edges: DataFrame, num_shards: int) -> DataFrame:
    """Build one row of packed arrays for each non-empty shard."""

    def get_shard_id(node_column: str) -> Column:
        return pmod(xxhash64(col(node_column).cast("long")), lit(num_shards)).cast(
            "int"
        )

    is_hub = count("*") > max(_HUB_DEGREE_THRESHOLD, num_shards)
    src_stats = edges.groupBy("src").agg(
        F.sum("count").alias("sent"), is_hub.alias("from_hub")
    )
    enriched_edges = materialize(lookup_join(edges, src_stats, ["src"]))
    from_hub = col("from_hub")

    def build_endpoints(
        node_column: str, other_column: str, stores_edge: Column
    ) -> DataFrame:
        endpoints = enriched_edges.select(
            get_shard_id(node_column).alias("shard"),
            col(node_column).cast("long").alias("node"),
            get_shard_id(other_column).alias("other_shard"),
            from_hub,
            when(from_hub, col("src"))
            .otherwise(col("dst"))
            .cast("long")
            .alias("owner"),
            when(stores_edge, col("count") / col("sent"))
            .otherwise(1.0)
            .alias("factor"),
        )
        deduplicated = endpoints.filter(stores_edge).union(
            endpoints.filter(~stores_edge).distinct()
        )
        return deduplicated.toDF(*endpoints.columns).repartition(num_shards, "shard")

    incoming = build_endpoints("dst", "src", from_hub)
    outgoing = build_endpoints("src", "dst", ~from_hub)
    return (
        incoming.groupBy("shard")
        .cogroup(outgoing.groupBy("shard"))
        .applyInArrow(_pack_shard, _SHARD_SCHEMA)
    )


def _pack_shard(
    key: tuple[pa.Scalar], incoming: pa.Table, outgoing: pa.Table
) -> pa.Table:
    """Pack a shard's arrays. Both sides sort channels alike, so messages need no channel ids."""
    nodes = np.union1d(incoming["node"].to_numpy(), outgoing["node"].to_numpy())
    arrays = {"nodes": nodes}
    channel_columns = ["other_shard", "from_hub", "owner"]
    for direction, endpoints in (("in", incoming), ("out", outgoing)):
        endpoints = endpoints.sort_by([(name, "ascending") for name in channel_columns])
        channel_keys = np.stack(
            [endpoints[name].to_numpy() for name in channel_columns]
        )
        channel_ids = np.zeros(len(endpoints), np.int64)
        np.cumsum(
            (channel_keys[:, 1:] != channel_keys[:, :-1]).any(axis=0),
            out=channel_ids[1:],
        )
        arrays[f"{direction}_slots"] = nodes.searchsorted(endpoints["node"].to_numpy())
        arrays[f"{direction}_channels"] = channel_ids
        arrays[f"{direction}_factors"] = endpoints["factor"].to_numpy()
    arrays["targets"], counts = np.unique(
        outgoing["other_shard"].to_numpy(), return_counts=True
    )
    arrays["target_starts"] = arrays["out_channels"][counts.cumsum() - counts]
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), **packed})


def _sum_incoming_messages(shard: pa.Table, messages: pa.Table) -> np.ndarray:
    received = np.frombuffer(
        b"".join(messages.sort_by("origin")["amounts"].to_pylist()), "<f8"
    )
    amounts = received[_unpack_array(shard, "in_channels")] * _unpack_array(
        shard, "in_factors"
    )
    return np.bincount(
        _unpack_array(shard, "in_slots"), amounts, len(_unpack_array(shard, "nodes"))
    )


def _build_outgoing_messages(shard: pa.Table, scores: np.ndarray) -> pa.Table:
    amounts = scores[_unpack_array(shard, "out_slots")] * _unpack_array(
        shard, "out_factors"
    )
    by_channel = np.bincount(_unpack_array(shard, "out_channels"), amounts).astype(
        "<f8"
    )
    by_target = np.split(by_channel, _unpack_array(shard, "target_starts"))[1:]
    return pa.table(
        {
            "shard": _unpack_array(shard, "targets"),
            "origin": pa.repeat(shard["shard"][0], len(by_target)),
            "amounts": pa.array(
                [payload.tobytes() for payload in by_target], pa.binary()
            ),
        }
    )


def _unpack_array(shard: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(shard[name][0].as_buffer(), _ARRAY_DTYPES[name])
