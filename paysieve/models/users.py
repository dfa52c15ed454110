"""User-level models: payment adoption prediction and segmentation."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, get, lit, log1p, when

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.functions.times import DAY, seconds_between, time_literal
from paysieve.models.classifier import Classifier, log_bucket
from paysieve.operators.reshape import union_all
from paysieve.quality.cleaning import explode_parties
from paysieve.session import run_concurrently
from paysieve.workspace import materialize

SEGMENT_COUNT_COLUMNS = ("sent_count", "received_count", "event_count")

_PAYMENT_PAGE_PREFIX = "/pay/"

# k-means samples its initial centers per partition, so fixed partitioning makes runs reproducible.
_POINT_PARTITIONS = 8

# A single initialization can waste a cluster on one outlier account.
_KMEANS_STARTS = 4


def predict_adoption(
    users: DataFrame,
    payments: DataFrame,
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 10,
) -> DataFrame:
    """Predict the adoption probability `p_adopt` of each user who sent no payment before `cutoff`.

    To avoid leakage, training uses no data from on or after the cutoff. The model is fitted to a
    snapshot from `horizon_days` earlier, whose labels were known by the cutoff. `adopted` is the
    ground truth, for evaluation.
    """
    score_time, train_time = map(
        time_literal, (cutoff, cutoff - timedelta(days=horizon_days))
    )
    as_of = col("as_of")
    first_sent_at = col("first_sent_at")
    features = {
        "country": col("country"),
        "account_age": log_bucket(seconds_between(col("signup_at"), as_of) / DAY),
        "events": log_bucket(col("events"), 0.5),
        "payment_pages": col("payment_pages") > 0,
        "received": log_bucket(col("received")),
    }
    as_of_times = explode(array(train_time, score_time))
    prospects = materialize(
        users.withColumn("as_of", as_of_times)
        .filter(col("signup_at") < as_of)
        .join(
            _aggregate_user_history(payments, events, as_of_times),
            ["user_id", "as_of"],
            "left",
        )
        .filter(first_sent_at.isNull() | (first_sent_at >= as_of))
        .fillna(0)
        .select(
            "user_id",
            as_of,
            first_sent_at,
            *(c.alias(name) for name, c in features.items()),
        )
    )
    label = (first_sent_at < score_time).eqNullSafe(True)
    classifier = Classifier.fit(
        prospects.filter(as_of < score_time), list(features), label
    )
    return classifier.score(prospects.filter(as_of == score_time)).select(
        "user_id",
        first_sent_at.isNotNull().alias("adopted"),
        col("chances")[1].alias("p_adopt"),
    )


def segment_users(
    mart: DataFrame, num_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the users of the activity mart by their log-transformed `SEGMENT_COUNT_COLUMNS`.

    Segments are numbered from the least to the most active.
    """
    users = materialize(mart.select("user_id", *SEGMENT_COUNT_COLUMNS))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    model = _fit_best_kmeans(users, num_segments, seed)
    cluster_activity = [center.sum() for center in model.clusterCenters()]
    segment_ids = lit(np.argsort(np.argsort(cluster_activity)).tolist())
    predictions = model.transform(_add_feature_vector(users))
    return predictions.select(
        *users.columns, get(segment_ids, "prediction").alias("segment")
    )


def _fit_best_kmeans(users: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Trains on the distinct count triples, weighted by user count, which stay few at any scale.
    """
    weighted_counts = materialize(users.groupBy(*SEGMENT_COUNT_COLUMNS).count())
    partitioned = weighted_counts.repartition(_POINT_PARTITIONS, *SEGMENT_COUNT_COLUMNS)
    points = _add_feature_vector(
        partitioned.sortWithinPartitions(*SEGMENT_COUNT_COLUMNS)
    )

    def fit(seed_offset: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments, weightCol="count", maxIter=100, tol=0.005, solver="row"
        )
        return kmeans.setSeed(seed + seed_offset).fit(points)

    models = run_concurrently(
        users.sparkSession, (partial(fit, n) for n in range(_KMEANS_STARTS))
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _add_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*map(log1p, SEGMENT_COUNT_COLUMNS)))
    )


def _aggregate_user_history(
    payments: DataFrame, events: DataFrame, as_of_times: Column
) -> DataFrame:
    """Count each user's activity before each as-of time, and add their all-time `first_sent_at`."""
    payment_activity = payments.select(
        col("created_at").alias("time"), explode_parties()
    )
    event_activity = events.select(
        col("event_ts").alias("time"), lit("event").alias("role"), "user_id", "page"
    )
    role = col("role")
    is_history = col("time") < col("as_of")
    return (
        union_all([payment_activity, event_activity])
        .withColumn("as_of", as_of_times)
        .groupBy("user_id", "as_of")
        .agg(
            F.min(when(role == "sender", col("time"))).alias("first_sent_at"),
            count_if(is_history & (role == "receiver")).alias("received"),
            count_if(is_history & (role == "event")).alias("events"),
            count_if(is_history & col("page").startswith(_PAYMENT_PAGE_PREFIX)).alias(
                "payment_pages"
            ),
        )
    )
