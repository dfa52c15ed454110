"""Graph algorithms over a table of edges with integer `src` and `dst` columns.

Every step is a join and an aggregation, or for PageRank a cogroup. A hub's outgoing edges are
salted, and its incoming messages are combined map-side. State is checkpointed every few steps to
truncate lineage, releasing the previous checkpoint. Each algorithm cleans up its intermediate data.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc,
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zip_with,
)

from paysieve.functions.draws import Draws
from paysieve.operators.flow import FlowGraph
from paysieve.operators.joins import lookup_join
from paysieve.operators.keys import deduplicate_by_key
from paysieve.operators.reshape import explode_rows, sum_columns, union_all
from paysieve.operators.skew import HotKeys
from paysieve.workspace import (
    is_broadcastable,
    leaves_only_its_result,
    materialize,
    with_reliable_size_estimate,
    release,
    materialize_and_release,
)

# Sends each `node`'s row along its outgoing edges; in the result, `node` is the receiver.
_MessageSender = Callable[[DataFrame], DataFrame]

_STEPS_PER_CHECKPOINT = 4
_CHECKPOINTS_BEFORE_SHORTCUTS = 4

# Update only a fraction of the nodes per step, since synchronous updates can oscillate forever.
_RELABEL_FRACTION_PER_STEP = 0.75

# Sums per node and label: edge weight, edge count, 1 for the node's current label, 1 for its label
# at the last full aggregation, and the number of deltas that it has sent to itself.
_VOTE_COLUMNS = ("votes", "voters", "is_own", "was_own", "reminders")

# Approximate shuffle cost of updating an edge's vote incrementally, relative to recomputing it.
_CORRECTION_COST = 6

# A block of PageRank steps scales the error by at most this factor. Extrapolation needs under 0.5.
_DECAY_PER_BLOCK = 0.3


@leaves_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the lowest node id in it) and the component `size`.

    The graph is contracted until no edges remain. In each round, every node merges into the node
    within two hops that comes first in a new random order. A hub is contracted with all its
    neighbours at once, and even a long chain shrinks to about a third per round.
    """
    levels = []
    graph = materialize(symmetrize_edges(edges.select("src", "dst")).distinct())
    while not levels or not graph.isEmpty():
        parents = materialize(_label_by_two_hop_minimum(graph, seed=len(levels)))
        levels.append(parents)
        contracted = (
            add_endpoint_labels(graph, parents)
            .select("src_label", "dst_label")
            .toDF("src", "dst")
        )
        graph = materialize_and_release(drop_self_loops(contracted).distinct(), graph)
    release(graph)

    roots = levels.pop()
    for parents in reversed(levels):
        roots = materialize_and_release(_relabel(parents, roots), parents, roots)
    components = roots.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots, with_reliable_size_estimate(components), ["label"]).drop(
        "label"
    )


@leaves_only_its_result
def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s PageRank `score` to a relative `tolerance`. Parallel edges add weight.

    Self-loops are ignored, and dangling nodes teleport uniformly. Teleporting only scales the
    solution, so x = 1 + damping * inflow(x) is solved and then normalized.

    Steps run in blocks. The limit is the sum of the first block's scores propagated over successive
    blocks; the error is the same series over the latest block's deltas. So the largest ratio of
    delta to first-block score bounds every node's relative error, which normalizing can double.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edge_counts = materialize(drop_self_loops(edges).groupBy("src", "dst").count())
    node = col("node").cast(_get_nodes(edge_counts).schema["node"].dataType)

    steps = math.ceil(math.log(_DECAY_PER_BLOCK, damping))
    decay = damping**steps
    deltas = zip_with("scores", "before", lambda score, prev_score: score - prev_score)
    unconverged = zip_with(
        deltas, "first", lambda delta, first: F.abs(delta) > first * tolerance / 2
    )
    extrapolated = zip_with(
        "scores", deltas, lambda score, delta: score + delta * decay / (1 - decay)
    )
    with FlowGraph.over(edge_counts) as flow:
        state = checkpoint = materialize(flow.zeros())
        for block in itertools.count(1):
            # Force a sort-merge join: Spark can underestimate stored arrays and broadcast them.
            previous = (
                state.drop("before").withColumnRenamed("scores", "before").hint("merge")
            )
            next_state = flow.advance(state, damping, steps).join(previous, "shard")
            if block == 1:
                next_state = next_state.withColumn("first", col("scores"))
            state = checkpoint = materialize_and_release(next_state, checkpoint)
            if not state.filter(array_contains(unconverged, True)).count():
                ranks = materialize(flow.by_node(state))
                return ranks.select(
                    node, (col("score") / _scalar_sum(ranks, "score")).alias("score")
                )
            if block % 2 == 0:
                # Error in closed cycles shrinks by exactly `decay`, so extrapolate to the limit.
                state = state.withColumn("scores", extrapolated)


@leaves_only_its_result
def earliest_arrival(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each `node`'s earliest `arrival` from the sources, following edges in `time` order.

    Consecutive edges may share a timestamp, and path length is unbounded. Sources are excluded.

    Each step expands one hop from the frontier, the nodes improved by the previous step. Slow
    convergence usually indicates a chain of pass-through nodes, so the search then also uses
    pointer jumping along each node's latest edge, doubling the shortcuts at every checkpoint.
    """
    temporal_edges = materialize(drop_self_loops(edges).select("src", "dst", "time"))
    direct_edges = temporal_edges.withColumn("lands", col("time"))
    shortcuts = deduplicate_by_key(direct_edges, ["src"], [desc("time"), asc("dst")])

    # A source has a null arrival.
    is_traversable = col("arrival").isNull() | (col("arrival") <= col("time"))
    null_time = lit(None).cast(temporal_edges.schema["time"].dataType)
    state = sources.distinct().withColumns(
        {"arrival": null_time, "improved": lit(True)}
    )
    graph = _add_self_loops(direct_edges, temporal_edges).withColumn(
        "onward", col("src") != col("dst")
    )

    # Every node keeps its state via its self-loop, but only frontier nodes join their other edges.
    onward_flags = explode(array_distinct(array(lit(False), "improved")))
    with _prepare_message_sender(graph, ["onward"]) as send:
        for num_checkpoints in itertools.count():
            checkpoint, shortcut_messages = state, []
            if num_checkpoints >= _CHECKPOINTS_BEFORE_SHORTCUTS:
                shortcuts = materialize_and_release(
                    _double_shortcuts(shortcuts), shortcuts
                )
                shortcut_messages = [
                    _send_along_edges(shortcuts, state).filter(is_traversable)
                ]
            for _ in range(_STEPS_PER_CHECKPOINT):
                messages = send(state.withColumn("onward", onward_flags)).filter(
                    _is_self_loop() | is_traversable
                )
                state, shortcut_messages = (
                    _get_earliest_arrival(union_all([messages, *shortcut_messages])),
                    [],
                )
            state = materialize_and_release(state, checkpoint)
            if state.filter("improved").isEmpty():
                return state.select("node", "arrival").dropna()


@leaves_only_its_result
def communities(
    edges: DataFrame, merge_threshold: float = 0.1, merges: int = 2
) -> DataFrame:
    """Assign each `node` a community `label`. Edges must be bidirectional, with integer `weight`.

    Label propagation gives each node the label with the most incoming weight, until convergence.
    That alone fragments communities, so `merges` rounds follow: a community merges into a larger
    one whose share of its incoming weight exceeds the expected share by `merge_threshold`, and
    propagation reruns. It converges if weights are symmetric up to a per-source factor.

    Most steps relabel few nodes, so votes are fully aggregated only periodically. In between, only
    the relabelled nodes send incremental updates.
    """
    weighted_edges = materialize(drop_self_loops(edges))
    graph = _add_self_loops(weighted_edges, weighted_edges)
    labels = graph.filter("src = dst").select("src", "dst").toDF("node", "label")
    hot_keys = HotKeys.of(graph, ["dst"])
    num_edges = graph.count()
    seeds = itertools.count()
    with _prepare_message_sender(graph) as send:
        for phase in range(merges + 1):
            if phase:
                label_mapping = _find_community_merges(
                    weighted_edges, labels, merge_threshold
                )
                labels = materialize_and_release(
                    _relabel(labels, label_mapping), labels
                )
            converged = False
            while not converged:
                changes, converged = _propagate_labels(
                    labels, send, hot_keys, seeds, num_edges
                )
                new_labels = changes.select("node", col("label").alias("new_label"))
                joined = lookup_join(
                    labels, new_labels, ["node"], skew_like=HotKeys({})
                )
                updated = joined.select(
                    "node", coalesce("new_label", "label").alias("label")
                )
                labels = materialize_and_release(updated, labels, changes)
    return labels


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the `src` and `dst` of every edge in both directions."""
    src, dst = col("src"), col("dst")
    return edges.select(
        explode_rows([{"src": src, "dst": dst}, {"src": dst, "dst": src}])
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop edges from a node to itself."""
    return edges.filter(col("src") != col("dst"))


def add_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label` to materialized edges, from a table of (`node`, `label`)."""
    with_src_label = lookup_join(edges, labels.toDF("src", "src_label"), ["src"])
    return lookup_join(
        with_src_label, labels.toDF("dst", "dst_label"), ["dst"], skew_like=edges
    )


def _label_by_two_hop_minimum(graph: DataFrame, seed: int) -> DataFrame:
    """Label each node of a symmetric graph with the node of lowest random rank within two hops."""
    min_label = min_by("label", Draws("label", seed=seed).bits("contraction")).alias(
        "label"
    )
    candidates = graph.select("src", explode(array("src", "dst")).alias("label"))
    within_one_hop = candidates.groupBy("src").agg(min_label)
    return (
        lookup_join(graph, within_one_hop, ["src"])
        .groupBy(col("dst").alias("node"))
        .agg(min_label)
    )


def _get_earliest_arrival(messages: DataFrame) -> DataFrame:
    """Return each node's new `arrival`, and whether it `improved` on the one from its self-loop."""
    current = F.min(when(_is_self_loop(), col("arrival")))
    candidate = F.min("lands")
    improved = ~bool_or(_is_self_loop()) | (candidate < current).eqNullSafe(True)
    arrival = when(improved, candidate).otherwise(current)
    return messages.groupBy("node").agg(
        arrival.alias("arrival"), improved.alias("improved")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Compose each node's shortcut with that of its target, keeping only time-respecting paths."""
    next_hops = shortcuts.select(col("src").alias("dst"), struct("*").alias("onward"))
    joined = lookup_join(shortcuts, next_hops, ["dst"], "inner").filter(
        "lands <= onward.time"
    )
    return drop_self_loops(joined.select("src", "onward.dst", "time", "onward.lands"))


def _propagate_labels(
    labels: DataFrame,
    send: _MessageSender,
    hot_keys: HotKeys,
    seeds: Iterator[int],
    num_edges: int,
) -> tuple[DataFrame, bool]:
    """Aggregate all votes, then apply deltas until convergence or their cost exceeds a full pass.

    Returns the nodes with applied or pending label changes, and whether the labels have converged.
    """
    keys = ["node", *hot_keys.salt_columns]
    votes = send(labels).select(
        "node", explode_rows([_build_vote_columns("label", 1, is_counted=True)])
    )
    salt_buckets = hot_keys.replicate(
        labels.filter(hot_keys.includes(["node"])), ["node"]
    )
    base_votes = (
        _aggregate_votes(votes, hot_keys, salt_buckets)
        .sortWithinPartitions(*keys)
        .persist()
    )

    needs_update = _is_self_loop() | (col("label") != col("counted_as"))
    delta_rows = explode_rows(
        [_build_vote_columns("counted_as", -1), _build_vote_columns("label", 1)]
    )
    is_affected = col("swaps").isNotNull() | hot_keys.includes(["node"])

    def apply_vote_deltas(changes: DataFrame) -> DataFrame:
        messages = send(changes.select("node", "label", "counted_as")).filter(
            needs_update
        )
        deltas = _aggregate_votes(messages.select("node", delta_rows), hot_keys).toDF(
            *keys, "swaps"
        )
        affected = base_votes.join(deltas, keys, "left").filter(is_affected)
        return affected.withColumn(
            "ballots", coalesce(concat("ballots", "swaps"), "ballots")
        )

    try:
        base_votes.count()
        changes, to_release, cost = None, [], 0
        while True:
            for seed in itertools.islice(seeds, _STEPS_PER_CHECKPOINT):
                vote_totals = (
                    base_votes if changes is None else apply_vote_deltas(changes)
                )
                changes = _adopt_heaviest_label(vote_totals, keys, seed)
            changes = materialize_and_release(changes, *to_release)
            to_release = [changes]
            num_unstable, total_degree = changes.agg(
                count_if("restless"), *sum_columns(["degree"])
            ).first()
            cost += _CORRECTION_COST * _STEPS_PER_CHECKPOINT * total_degree
            if not num_unstable or cost > num_edges:
                return changes, not num_unstable
    finally:
        base_votes.unpersist()


def _build_vote_columns(
    label_column: str, sign: int, is_counted: bool = False
) -> dict[str, Column]:
    """Build the columns that add a message's vote for a label, or retract it if `sign` is -1."""
    weight = col("weight").cast("long")
    is_own = _is_self_loop().cast("int")
    signed_terms = [
        sign * term for term in (weight, weight.isNotNull().cast("int"), is_own)
    ]
    origin_flags = [is_own, lit(0)] if is_counted else [lit(0), is_own]
    return {
        "label": col(label_column),
        **dict(zip(_VOTE_COLUMNS, signed_terms + origin_flags)),
    }


def _aggregate_votes(
    votes: DataFrame, hot_keys: HotKeys, *empty_buckets: DataFrame
) -> DataFrame:
    """Sum each node's votes per label into a `ballots` array. Hot nodes are salted by label."""
    keys = ["node", *hot_keys.salt_columns]
    totals = hot_keys.spread(
        votes.groupBy("node", "label").agg(*sum_columns(_VOTE_COLUMNS)),
        ["node"],
        ["label"],
    )
    salt_buckets = union_all([totals, *empty_buckets]).repartition(*keys).groupBy(*keys)
    return salt_buckets.agg(
        collect_list(struct("label", *_VOTE_COLUMNS)).alias("ballots")
    )


def _adopt_heaviest_label(
    vote_totals: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Update a random subset of nodes to their highest-weight label.

    Ties prefer the current label, then the lowest. A node is `restless` if another label wins.
    Returns only nodes flagged since the last full aggregation, with their label at that time in
    `counted_as`. Nodes that have since stabilized are kept, as their neighbours may still revert.
    """
    current_label = F.max(when(col("is_own") > 0, col("label")))
    base_label = F.max(when(col("was_own") > 0, col("label")))
    votes = when(col("voters") > 0, col("votes"))
    best_label = max_by("label", struct(votes, "is_own", bitwise_not("label")))
    can_update = Draws("node", seed=seed).chance("move", _RELABEL_FRACTION_PER_STEP)
    return (
        vote_totals.select(*keys, inline("ballots"))
        .groupBy(*keys, "label")
        .agg(*sum_columns(_VOTE_COLUMNS))
        .groupBy("node")
        .agg(
            when(can_update, best_label).otherwise(current_label).alias("label"),
            (best_label != current_label).alias("restless"),
            base_label.alias("counted_as"),
            F.sum("voters").alias("degree"),
            F.sum("reminders").alias("reminders"),
        )
        .filter("restless OR reminders > 0")
    )


def _find_community_merges(
    edges: DataFrame, labels: DataFrame, merge_threshold: float
) -> DataFrame:
    """Map each community that should merge to its largest external source of incoming weight."""
    is_external = col("src_label") != col("dst_label")
    top_source = F.max(
        when(is_external, struct("weight", col("src_label").alias("host")))
    )
    community_stats = materialize(
        add_endpoint_labels(edges, labels)
        .groupBy("dst_label", "src_label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(col("dst_label").alias("label"))
        .agg(F.sum("weight").alias("volume"), top_source.alias("supplier"))
        .select("label", "volume", "supplier.*")
    )
    targets = community_stats.select("label", "volume").toDF("host", "host_volume")
    excess = col("weight") / col("volume") - col("host_volume") / _scalar_sum(
        community_stats, "volume"
    )
    target_is_larger = array("host_volume", "host") > array("volume", "label")
    merges = lookup_join(community_stats, targets, ["host"], "inner").filter(
        target_is_larger & (excess >= merge_threshold)
    )
    return merges.select("label", "host")


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Apply a mapping of (old label, new label), leaving unmapped labels unchanged."""
    joined = lookup_join(labels, label_mapping.toDF("label", "new_label"), ["label"])
    return joined.select("node", coalesce("new_label", "label").alias("label"))


@contextmanager
def _prepare_message_sender(
    edges: DataFrame, extra_join_keys: Sequence[str] = ()
) -> Iterator[_MessageSender]:
    """Prepare materialized edges for repeated joins, so that each step shuffles only node rows.

    Edges too large to broadcast are salted, partitioned, sorted and cached once. If an executor
    loses cached partitions, Spark rebuilds them from the materialized table. Node rows are joined
    to edges on the source node and any `extra_join_keys`.
    """
    hot_keys = HotKeys.of(edges, ["src"])
    keys = ["src", *extra_join_keys, *hot_keys.salt_columns]
    if is_broadcastable(edges):
        edges = broadcast(edges)
    else:
        edges = (
            hot_keys.spread(edges, ["src"])
            .repartition(*keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        edges.count()  # Spark uses a cache's partitioning and order only once it is populated.

    def send(nodes: DataFrame) -> DataFrame:
        return _send_along_edges(edges, hot_keys.replicate(nodes, ["node"]), keys)

    try:
        yield send
    finally:
        edges.unpersist()


def _send_along_edges(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str] = ("src",)
) -> DataFrame:
    senders = nodes.withColumnRenamed("node", "src")
    return edges.join(senders, list(keys)).withColumnRenamed("dst", "node")


def _add_self_loops(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """Add a self-loop for each node of `graph`, to carry its state forward without another join."""
    self_loops = _get_nodes(graph).select(
        col("node").alias("src"), col("node").alias("dst")
    )
    return materialize(union_all([edges, self_loops]))


def _is_self_loop() -> Column:
    return col("src") == col("node")


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def _scalar_sum(df: DataFrame, column: str) -> Column:
    return df.agg(F.sum(column)).scalar()
