"""Graph analytics on accounts linked by payments, emails and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, least, lit, sqrt, when

from paysieve.functions.text import blank_to_null, lower_ascii
from paysieve.operators import graph
from paysieve.operators.joins import lookup_join, get_matched_rows
from paysieve.operators.reshape import union_with_labels
from paysieve.workspace import materialize, with_reliable_size_estimate

# The vote weight of a single payment. Weights are scaled to integers so their sums are exact.
_VOTE_WEIGHT_SCALE = 10_000


def payment_components(payments: DataFrame) -> DataFrame:
    """Return the connected component id (lowest user id) and size for each sender or receiver."""
    components = graph.connected_components(_edges(payments))
    return components.toDF("user_id", "component_id", "component_size")


def payment_pagerank(payments: DataFrame) -> DataFrame:
    """Compute each account's PageRank in the payment graph, ignoring amounts."""
    return graph.pagerank(_edges(payments)).withColumnRenamed("node", "user_id")


def payment_communities(payments: DataFrame, degree_cap: int = 30) -> DataFrame:
    """Detect communities of users who mostly pay each other.

    Returns one row per user who transacted with another user. A community's id is its lowest user
    id, and `inside_share` is the share of the user's sent and received payments that stay within it.

    Edges are weighted by the square root of their payment count, so that a very active pair does
    not split off from its community. Accounts with more than `degree_cap` counterparties have their
    weights scaled by `degree_cap` / degree, so a merchant does not merge all its customers.
    """
    undirected_edges = graph.symmetrize_edges(graph.drop_self_loops(_edges(payments)))
    edges = materialize(undirected_edges.groupBy("src", "dst").count())
    scaling = edges.groupBy("src").agg(
        least(lit(1.0), degree_cap / count("*")).alias("say")
    )
    weight = ceil(sqrt("count") * col("say") * _VOTE_WEIGHT_SCALE).alias("weight")
    labels = graph.communities(
        lookup_join(edges, scaling, ["src"]).select("src", "dst", weight)
    )

    internal_count = when(col("src_label") == col("dst_label"), col("count")).otherwise(
        0
    )
    members = (
        graph.add_endpoint_labels(edges, labels)
        .groupBy(col("src").alias("user_id"), col("src_label").alias("label"))
        .agg((F.sum(internal_count) / F.sum("count")).alias("inside_share"))
    )
    communities = labels.groupBy("label").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    joined = lookup_join(members, communities, ["label"], skew_like=labels)
    return joined.select("user_id", "community_id", "community_size", "inside_share")


def trace_flagged_funds(
    transactions: DataFrame, payments: DataFrame, users: DataFrame
) -> DataFrame:
    """Find users reachable from accounts that sent before signup, with earliest arrival times."""
    first_attempts = transactions.groupBy(col("sender_user_id").alias("user_id")).agg(
        F.min("created_at").alias("first_attempt_at")
    )
    flagged = first_attempts.join(users, "user_id").filter(
        "first_attempt_at < signup_at"
    )
    temporal_edges = _edges(payments, col("created_at").alias("time"))
    reached = graph.earliest_arrival(
        temporal_edges, flagged.select(col("user_id").alias("node"))
    )
    return reached.toDF("user_id", "first_reached_at")


def find_linked_accounts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Cluster accounts that may belong to one person, linked transitively by email or session.

    Accounts sharing an identifier are each linked to their lowest user id rather than pairwise,
    so the edge count stays linear even when millions of accounts share a value.
    """
    emails = users.select(
        "user_id", lower_ascii(blank_to_null(col("email"))).alias("token")
    )
    tokens_by_kind = {
        "email": emails.dropna(),
        "session": _find_shared_sessions(users, events),
    }
    user_tokens = materialize(union_with_labels("kind", tokens_by_kind))
    min_ids = (
        user_tokens.groupBy("kind", "token")
        .agg(when(count("*") > 1, F.min("user_id")).alias("dst"))
        .dropna()
    )
    edges = lookup_join(
        user_tokens, with_reliable_size_estimate(min_ids), ["kind", "token"], "inner"
    )
    clusters = graph.connected_components(
        edges.select(col("user_id").alias("src"), "dst")
    )
    clusters = clusters.toDF("user_id", "cluster_id", "size")
    return users.join(clusters, "user_id", "left").select(
        "user_id",
        coalesce("cluster_id", "user_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _find_shared_sessions(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return the known users of each session with multiple user ids. Such sessions are rare."""
    sessions = events.select("user_id", col("session_id").alias("token"))
    shared = (
        sessions.groupBy("token")
        .agg((F.min("user_id") < F.max("user_id")).alias("is_shared"))
        .filter(col("is_shared") & blank_to_null(col("token")).isNotNull())
    )
    session_users = lookup_join(
        sessions, with_reliable_size_estimate(shared), ["token"], "left_semi"
    ).distinct()
    return get_matched_rows(
        with_reliable_size_estimate(session_users), users, "user_id"
    )


def _edges(payments: DataFrame, *columns: Column) -> DataFrame:
    endpoints = (
        col("sender_user_id").alias("src"),
        col("receiver_user_id").alias("dst"),
    )
    return payments.select(*endpoints, *columns)
