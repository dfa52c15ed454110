"""Tests for graph algorithms against brute force on hubs, chains, cycles and planted communities."""

import itertools
import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from paysieve.analytics import network, queries
from paysieve.analytics.inputs import CleanData
from paysieve.functions.draws import Draws
from paysieve.operators import graph
from paysieve.workspace import make_temp_path
from tests.comparison import rows
from tests.made_up import make_df
from tests.traffic import traffic

EDGE_SCHEMA = "src bigint, dst bigint"


def compute_reference_pagerank(edges, damping=0.85):
    edges = [(src, dst) for src, dst in edges if src != dst]
    node_index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge})
    }
    num_nodes = len(node_index)
    transitions = np.zeros((num_nodes, num_nodes))
    for src, dst in edges:
        transitions[node_index[dst], node_index[src]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
            ),
        )
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = list(itertools.pairwise(range(2000)))
    star = [(leaf, 9000) for leaf in range(5000, 6000)]
    actual = rows(
        graph.connected_components(
            make_df(spark, EDGE_SCHEMA, [*chain, *star, (-7, -7)])
        )
    )
    assert sorted(actual) == [
        (-7, -7, 1),
        *((node, 0, 2000) for node in range(2000)),
        *((node, 5000, 1001) for node in [*range(5000, 6000), 9000]),
    ]


def test_pagerank_with_hubs_dangling_nodes_and_closed_cycles(spark, as_if_large):
    rng = random.Random(4)
    edges = [
        (rng.choice([0, rng.randrange(200)]), rng.randrange(300)) for _ in range(900)
    ]
    edges += [(n, 500) for n in range(150)]
    edges += [(500, 501), (501, 502), (502, 500), (9, 9), (777, 777)]
    scores = dict(rows(graph.pagerank(make_df(spark, EDGE_SCHEMA, edges))))
    assert scores == pytest.approx(compute_reference_pagerank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_pagerank_does_not_shuffle_edges_every_iteration(spark, as_if_large):
    rng = random.Random(6)
    edges = [(n, n - n % 5 + rng.randrange(5)) for n in range(1000) for _ in range(3)]
    edges += [(-1, n) for n in range(0, 1000, 2)] + [
        (n, 2**62) for n in range(0, 1000, 3)
    ]
    edges += [(2**62, n) for n in range(-1, 1000, 4)]
    with traffic(spark) as metrics:
        scores = dict(rows(graph.pagerank(make_df(spark, EDGE_SCHEMA, edges))))
    assert scores == pytest.approx(compute_reference_pagerank(edges), rel=1e-3)
    assert 0 < metrics["shuffled_rows"] < 8 * len(edges)


def test_pagerank_on_sample_payments(spark, data_dir):
    edges = rows(
        CleanData(spark, data_dir)
        .payments()
        .select("sender_user_id", "receiver_user_id")
    )
    scores = dict(rows(queries.payment_pagerank(spark, data_dir)))
    assert scores == pytest.approx(compute_reference_pagerank(edges), rel=1e-3)


def test_earliest_arrival_follows_time_respecting_paths_of_any_length(spark):
    rng = random.Random(8)
    chain = [(n, n + 1, n // 3) for n in range(3000)]
    chain[2500] = (2500, 2501, 0)
    cycle = [(100, 5000, 33), (5000, 5001, 33), (5001, 5000, 33), (3, 0, 1)]
    random_edges = [
        (*rng.sample(range(9000, 9100), 2), rng.randrange(50)) for _ in range(400)
    ]
    edges = chain + cycle + random_edges
    sources = {0, 9000, -1}

    expected = dict.fromkeys(sources, -math.inf)
    improved = True
    while improved:
        improved = False
        for src, dst, time in edges:
            if expected.get(src, math.inf) <= time < expected.get(dst, math.inf):
                expected[dst], improved = time, True

    sources_df = make_df(spark, "node bigint", [(node,) for node in sources])
    arrivals = dict(
        rows(
            graph.earliest_arrival(
                make_df(spark, f"{EDGE_SCHEMA}, time int", edges), sources_df
            )
        )
    )
    assert arrivals == {
        node: time for node, time in expected.items() if node not in sources
    }
    assert 2500 in arrivals and 2501 not in arrivals


def test_detects_planted_communities_connected_by_hub(spark):
    rng = random.Random(5)
    clusters = [range(start, start + 6) for start in range(0, 600, 6)]
    hub = 9999
    intra_edges = [
        tuple(rng.sample(cluster, 2)) for cluster in clusters for _ in range(30)
    ]
    hub_edges = [(user_id, hub) for user_id in range(600) for _ in range(3)]
    random_edges = [tuple(rng.sample(range(600), 2)) for _ in range(300)]
    payments = make_df(
        spark,
        "sender_user_id long, receiver_user_id long",
        intra_edges + hub_edges + random_edges,
    )

    actual = rows(network.payment_communities(payments))
    community_by_user = {row[0]: row[1] for row in actual}
    sizes = Counter(community_by_user.values())
    assert len(actual) == 601
    assert all(
        size == sizes[community_id] and community_id <= user_id
        for user_id, community_id, size, *_ in actual
    )
    assert (
        sum(
            all(community_by_user[user_id] == cluster[0] for user_id in cluster)
            for cluster in clusters
        )
        >= 90
    )
    assert rows(network.payment_communities(payments.repartition(5))) == actual


def test_label_propagation_converges_on_chain_requiring_many_iterations(spark):
    chain_edges = [
        (*endpoints, n + 1) for n in range(18) for endpoints in ((n, n + 1), (n + 1, n))
    ]
    labels = graph.communities(
        make_df(spark, f"{EDGE_SCHEMA}, weight long", chain_edges), merges=0
    )
    assert len({label for _, label in rows(labels)}) == 1


def test_late_label_iterations_shuffle_only_deltas_and_match_full_recompute(
    spark, as_if_large
):
    rng = random.Random(3)
    cliques = [range(start, start + 16) for start in range(100, 2500, 16)]
    undirected_edges = [
        (*pair, rng.randint(1, 3))
        for clique in cliques
        for pair in itertools.combinations(clique, 2)
    ]
    undirected_edges += [(-1, node, 1) for clique in cliques for node in clique]
    undirected_edges += [(n, n + 1, n + 1) for n in range(18)]
    undirected_edges += [
        (*rng.sample(range(3000, 3400), 2), rng.randint(1, 3)) for _ in range(600)
    ]
    edges = [
        *undirected_edges,
        *((dst, src, weight) for src, dst, weight in undirected_edges),
    ]
    edges_df = make_df(spark, f"{EDGE_SCHEMA}, weight long", edges)
    with traffic(spark) as metrics:
        actual = dict(rows(graph.communities(edges_df, merges=0)))

    labels = {src: src for src, *_ in edges}
    update_flag_cols = [
        Draws("node", seed=seed).chance("move", 0.75) for seed in range(60)
    ]
    nodes_df = make_df(spark, "node bigint", [(node,) for node in labels])
    can_update = {
        node: flags
        for node, *flags in nodes_df.select("node", *update_flag_cols).collect()
    }
    for iteration in itertools.count():
        votes = {node: Counter() for node in labels}
        for src, dst, weight in edges:
            votes[dst][labels[src]] += weight
        best_labels = {
            node: min(
                (-n, label != labels[node], label) for label, n in label_weights.items()
            )[2]
            for node, label_weights in votes.items()
        }
        if best_labels == labels:
            break
        labels |= {
            node: label
            for node, label in best_labels.items()
            if can_update[node][iteration]
        }
    assert actual == labels
    assert 0 < metrics["shuffled_rows"] < 18 * len(edges)


@pytest.mark.parametrize(
    "algorithm",
    [
        graph.connected_components,
        graph.pagerank,
        lambda edges: graph.earliest_arrival(
            edges, edges.sparkSession.range(1).toDF("node")
        ),
    ],
)
def test_intermediate_results_are_removed_from_shared_storage(spark, algorithm):
    shared_dir = Path(urlparse(make_temp_path(spark, "any")).path).parent
    paths_before = set(shared_dir.iterdir())
    algorithm(
        make_df(spark, f"{EDGE_SCHEMA}, time int", [(n, n + 1, n) for n in range(9)])
    )
    assert len(set(shared_dir.iterdir()) - paths_before) == 1
