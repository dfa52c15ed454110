"""Anomaly scoring for payments that pass every rule but deviate from their sender's behaviour.

A payment's amount, hour, receiver and device each get a surprisal, in nats, under a leave-one-out
profile of the sender's payments, so an outlier cannot bias its own baseline. Profiles are smoothed
toward a population prior whose influence shrinks as history grows, so all senders can be scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    signum,
    struct,
    var_pop,
    when,
)

from paysieve.functions.times import MINUTE
from paysieve.operators.joins import asof_join, lookup_join
from paysieve.workspace import materialize

# Weight of the population prior, as a pseudo-count of the sender's own payments.
_PRIOR_PAYMENTS = 3

# Log amounts are modelled with a Student's t-distribution, whose heavy tails tolerate outliers.
_DEGREES_OF_FREEDOM = 8

# Variance floor for log amounts, for senders who always pay the same amount.
_MIN_VARIANCE = 0.01

_HOURS_PER_DAY_PART = 3

# A payment is attributed to the device of the sender's latest event within this lookback window.
_DEVICE_SECONDS = 30 * MINUTE

_SENDER_COLUMN = "sender_user_id"


def unusual_payment_scores(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Return each payment's per-feature surprisals, their sum as `score`, and the `main_reason`."""
    features = materialize(_extract_features(payments, events))
    mean, variance = features.agg(avg("size"), var_pop("size")).first()
    surprisals = {
        "amount": _amount_surprisal(mean or 0.0, variance or 0.0),
        "hour": _categorical_surprisal("day_part", col("n")),
        "receiver": _receiver_surprisal(),
        "device": _categorical_surprisal("device", col("n_with_device")),
    }
    scores = {
        name: F.round(greatest(nats, lit(0.0)), 6) for name, nats in surprisals.items()
    }
    reasons = [
        struct(nats.alias("nats"), lit(name).alias("trait"))
        for name, nats in scores.items()
    ]
    return _add_sender_profiles(features).select(
        "transaction_id",
        _SENDER_COLUMN,
        "receiver_user_id",
        "amount",
        "created_at",
        "device",
        *(nats.alias(f"{name}_surprise") for name, nats in scores.items()),
        sum(scores.values()).alias("score"),
        greatest(*reasons)["trait"].alias("main_reason"),
    )


def _extract_features(payments: DataFrame, events: DataFrame) -> DataFrame:
    devices = events.select(
        col("user_id").alias(_SENDER_COLUMN), "device", "event_ts"
    ).dropna()
    with_device = asof_join(
        materialize(payments),
        devices,
        _SENDER_COLUMN,
        "created_at",
        "event_ts",
        _DEVICE_SECONDS,
    )
    return with_device.withColumns(
        {
            "size": signum("amount") * log1p(F.abs("amount")),
            "day_part": floor(hour("created_at") / _HOURS_PER_DAY_PART),
        }
    )


def _add_sender_profiles(features: DataFrame) -> DataFrame:
    """Add sender totals, per-sender value counts (`own_*`) and population shares (`usual_*`)."""
    log_amount = col("size")
    sender_stats = features.groupBy(_SENDER_COLUMN).agg(
        count("*").alias("n"),
        count("device").alias("n_with_device"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
    )
    profiled = lookup_join(features, sender_stats, [_SENDER_COLUMN])
    for feature in ("day_part", "device", "receiver_user_id"):
        sender_counts = features.groupBy(_SENDER_COLUMN, feature).agg(
            count("*").alias(f"own_{feature}")
        )
        profiled = lookup_join(
            profiled, sender_counts, [_SENDER_COLUMN, feature], skew_like=features
        )
    pair_counts = features.groupBy(_SENDER_COLUMN, "receiver_user_id").count()
    one_time_counts = pair_counts.groupBy(_SENDER_COLUMN).agg(
        count_if(col("count") == 1).alias("strangers"), F.sum("count").alias("n")
    )
    one_time_counts = materialize(one_time_counts)
    # Weight senders equally so that a single payout account cannot dominate the population prior.
    mean_one_time_rate = one_time_counts.agg(avg(col("strangers") / col("n"))).scalar()
    profiled = lookup_join(
        profiled, one_time_counts.drop("n"), [_SENDER_COLUMN], skew_like=features
    )
    profiled = profiled.withColumn("usual_strangers", mean_one_time_rate)
    for feature in ("day_part", "device"):
        counts = materialize(features.dropna(subset=feature).groupBy(feature).count())
        priors = counts.select(
            feature,
            (col("count") / counts.agg(F.sum("count")).scalar()).alias(
                f"usual_{feature}"
            ),
            counts.agg(count("*")).scalar().alias(f"{feature}_choices"),
        )
        profiled = lookup_join(profiled, priors, [feature], skew_like=features)
    return profiled


def _amount_surprisal(prior_mean: float, prior_variance: float) -> Column:
    """Return the negative log-likelihood of the log amount, relative to the sender's mean."""
    log_amount = col("size")
    weight = col("n") - 1 + _PRIOR_PAYMENTS
    mean = (col("size_sum") - log_amount + _PRIOR_PAYMENTS * prior_mean) / weight
    sum_squares = col("size_squares") - log_amount * log_amount
    mean_square = (
        sum_squares + _PRIOR_PAYMENTS * (prior_variance + prior_mean**2)
    ) / weight
    variance = greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((log_amount - mean) ** 2 / (variance * _DEGREES_OF_FREEDOM))
    )


def _categorical_surprisal(feature: str, payment_count: Column) -> Column:
    """Return a value's surprisal for the sender relative to a uniform baseline; null if unknown."""
    smoothed_count = (
        col(f"own_{feature}") - 1 + _PRIOR_PAYMENTS * col(f"usual_{feature}")
    )
    probability = smoothed_count / (payment_count - 1 + _PRIOR_PAYMENTS)
    return -ln(probability * col(f"{feature}_choices"))


def _receiver_surprisal() -> Column:
    """Return the surprisal of the sender paying a one-time receiver; null for repeat receivers."""
    smoothed_count = col("strangers") - 1 + _PRIOR_PAYMENTS * col("usual_strangers")
    probability = smoothed_count / (col("n") - 1 + _PRIOR_PAYMENTS)
    return when(col("own_receiver_user_id") == 1, -ln(probability))
