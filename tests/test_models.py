"""Test model accuracy on held-out data, reproducibility, and absence of data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, to_date, when

from paysieve.analytics.inputs import CleanData
from paysieve.models import events, habits, queries, transfers, users
from paysieve.models.classifier import Classifier
from paysieve.schemas import APP_EVENTS, EVENT_TYPES, TRANSACTIONS
from tests.comparison import assert_rows_equal, rows
from tests.made_up import parse_ts, make_df

CUTOFF = date(2026, 3, 20)


def is_on_or_after_cutoff(ts_col):
    return to_date(ts_col) >= CUTOFF


def values(df, column):
    return {row[column] for row in df.collect()}


def compute_roc_auc(scored_df):
    pdf = scored_df.toDF("key", "positive", "chance").toPandas()
    assert pdf.key.is_unique and pdf.chance.between(0, 1).all()
    positives = pdf.positive.sum()
    negatives = (~pdf.positive).sum()
    return (pdf.chance.rank()[pdf.positive].mean() - (positives + 1) / 2) / negatives


def test_failure_model_meets_auc_threshold(spark, large_data_dir):
    assert (
        compute_roc_auc(queries.predict_transfer_failure(spark, large_data_dir)) >= 0.70
    )


def test_adoption_model_meets_auc_threshold(spark, large_data_dir):
    assert compute_roc_auc(queries.predict_adoption(spark, large_data_dir)) >= 0.70


def test_event_type_imputation_meets_accuracy_threshold(spark, data_dir):
    predictions = queries.impute_event_type(spark, data_dir).collect()
    assert {row.predicted_type for row in predictions} == set(EVENT_TYPES)
    labeled = [row for row in predictions if row.event_type in EVENT_TYPES]
    assert sum(row.predicted_type == row.event_type for row in labeled) >= 0.85 * len(
        labeled
    )


def test_failure_model_has_no_label_leakage(spark, awkward_dir):
    clean_df = CleanData(spark, awkward_dir).clean_transactions(
        *transfers.FAILURE_PARTY_COLUMNS
    )
    is_holdout = col("status").isin("completed", "failed") & is_on_or_after_cutoff(
        "created_at"
    )
    relabeled_df = clean_df.withColumn(
        "status", when(is_holdout, "failed").otherwise(col("status"))
    )
    baseline_df, result_df = (
        transfers.predict_transfer_failure(df, CUTOFF)
        for df in (clean_df, relabeled_df)
    )
    assert values(baseline_df, "transaction_id") == values(
        clean_df.where(is_holdout), "transaction_id"
    )
    assert rows(baseline_df.drop("failed")) == rows(result_df.drop("failed"))


def test_adoption_scores_ignore_data_on_or_after_cutoff(spark, awkward_dir):
    data = CleanData(spark, awkward_dir)
    past_payments_df = data.payments().where(~is_on_or_after_cutoff("created_at"))
    past_events_df = data.app_events.where(~is_on_or_after_cutoff("event_ts"))
    with_future_df = users.predict_adoption(
        data.users, data.payments(), data.app_events, CUTOFF
    )
    without_future_df = users.predict_adoption(
        data.users, past_payments_df, past_events_df, CUTOFF
    )
    assert rows(with_future_df.drop("adopted")) == rows(
        without_future_df.drop("adopted")
    )

    signed_up = values(data.users.where(~is_on_or_after_cutoff("signup_at")), "user_id")
    senders = values(data.payments(), "sender_user_id")
    expected = {
        user: user in senders
        for user in signed_up - values(past_payments_df, "sender_user_id")
    }
    assert (
        expected and dict(rows(with_future_df.select("user_id", "adopted"))) == expected
    )


def test_event_type_imputation_has_no_label_leakage(spark, awkward_dir):
    raw_df = CleanData(spark, awkward_dir).app_events
    before_cutoff = ~is_on_or_after_cutoff("event_ts")
    masked_df = raw_df.withColumn("event_type", when(before_cutoff, col("event_type")))
    baseline_df, result_df = (
        events.impute_event_type(df, CUTOFF) for df in (raw_df, masked_df)
    )
    train_df = raw_df.where(before_cutoff & col("event_type").isin(*EVENT_TYPES))
    assert (
        baseline_df.dropna(subset="predicted_type").count()
        == raw_df.count() - train_df.count()
    )
    assert rows(baseline_df.drop("event_type")) == rows(result_df.drop("event_type"))


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0.5), ([False] * 8, 0.1), ([True] * 3, 0.8)]
)
def test_classifier_uses_smoothed_priors_with_fewer_than_two_classes(
    spark, labels, chance
):
    train_df = make_df(
        spark, "clue string, answer boolean", [("x", label) for label in labels]
    )
    classifier = Classifier.fit(train_df, ["clue"], col("answer"))
    scored_df = classifier.score(make_df(spark, "clue string", [("unseen",), (None,)]))
    assert [row.chances[1] for row in scored_df.collect()] == [chance, chance]


def test_segments_are_compact_and_deterministic(spark, data_dir):
    segmented = rows(queries.segment_users(spark, data_dir))
    points = np.log1p([row[1:4] for row in segmented])
    labels = np.array([r[4] for r in segmented])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * total_sum_of_squares
    assert rows(queries.segment_users(spark, data_dir)) == segmented


def test_segment_users_with_fewer_distinct_points_than_clusters(spark):
    schema = "user_id long, sent_count long, received_count long, event_count long"
    mart_df = make_df(spark, schema, [(1, 0, 0, 0), (2, 9, 9, 9), (3, 0, 0, 0)])
    assert [row[-1] for row in rows(users.segment_users(mart_df))] == [0, 1, 0]


def test_amount_trend_recovers_exact_exponential_growth(spark):
    def fit(points):
        records = [
            (c, amount, parse_ts("2026-01-03") + timedelta(days=day))
            for c, day, amount in points
        ]
        schema = "sender_country string, amount double, created_at timestamp_ntz"
        return rows(transfers.fit_amount_trend(make_df(spark, schema, records)))

    bases = {"CH": 80.0, None: 10.0}
    trend_points = [
        (c, day, base * 1.02**day)
        for c, base in bases.items()
        for day in range(0, 9, 2)
    ]
    assert_rows_equal(
        fit([*trend_points, ("CH", -2, 0.0)]),
        [(c, 5, b, 1.02) for c, b in bases.items()],
    )
    single_day_points = [("CH", 0, 2.0), ("CH", 0, 8.0), ("FR", 7, 5.0)]
    assert_rows_equal(
        fit(single_day_points), [("CH", 2, 4.0, 1.0), ("FR", 1, 5.0, 1.0)]
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(6)
    payments, logins = [], []

    def add_payment(
        txn_id, user, day, amount=None, hour=None, receiver=None, device=None
    ):
        ts = parse_ts("2026-01-01") + timedelta(
            days=day, hours=user % 8 * 3 if hour is None else hour
        )
        amount = amount or math.exp(2 + user % 3 + rng.gauss(0, 0.2))
        device = device or ("android", "ios", "web")[user % 3]
        payments.append(
            (txn_id, user, receiver or user + 1, amount, "EUR", "completed", ts)
        )
        logins.append((txn_id, user, "login", ts, None, None, None, device))

    for user in range(40):
        for day in range(25):
            add_payment(f"usual-{user}-{day}", user, day)
    for i in range(600):
        add_payment(f"payout-{i}", 48, i % 25, amount=20.0, receiver=1000 + min(i, 450))
    add_payment("amount", 0, 26, amount=900.0)
    add_payment("hour", 1, 26, hour=17)
    add_payment("receiver", 2, 26, receiver=33)
    add_payment("device", 3, 26, device="web")
    add_payment("everything", 4, 26, amount=900.0, hour=1, receiver=34, device="web")

    scored_df = habits.unusual_payment_scores(
        make_df(spark, TRANSACTIONS.schema, payments),
        make_df(spark, APP_EVENTS.schema, logins),
    )
    assert scored_df.dropna(subset="score").count() == len(payments)
    top_anomaly, *next_four = scored_df.orderBy(desc("score")).take(5)
    assert top_anomaly.transaction_id == "everything"
    assert all(row.main_reason == row.transaction_id for row in next_four)
    assert (
        scored_df.where("sender_user_id = 48")
        .agg(F.max("receiver_surprise"))
        .first()[0]
        < 0.3
    )
