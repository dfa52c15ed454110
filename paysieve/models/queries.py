"""Model queries over a `DataFolder`. The default cutoffs hold out the end of January 2026."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics.engagement import build_user_activity_mart
from paysieve.analytics.inputs import CleanData
from paysieve.models import events, habits, transfers, users


def fit_amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's base amount and the shared daily growth factor."""
    return transfers.fit_amount_trend(CleanData(spark, data_dir).payments("country"))


def predict_transfer_failure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 25)
) -> DataFrame:
    """Predict the failure probability of each transfer on or after the cutoff."""
    transactions = CleanData(spark, data_dir).clean_transactions(
        *transfers.FAILURE_PARTY_COLUMNS
    )
    return transfers.predict_transfer_failure(transactions, cutoff)


def predict_adoption(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 22)
) -> DataFrame:
    """Predict the adoption probability of each user who sent no payment before the cutoff."""
    data = CleanData(spark, data_dir)
    return users.predict_adoption(data.users, data.payments(), data.app_events, cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by payments sent, payments received and app usage."""
    data = CleanData(spark, data_dir)
    return users.segment_users(
        build_user_activity_mart(data.activity(), data.payments(), data.users)
    )


def impute_event_type(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 25)
) -> DataFrame:
    """Predict the type of every event outside the training set."""
    return events.impute_event_type(CleanData(spark, data_dir).app_events, cutoff)


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment's deviation from its sender's profile, overall and per feature."""
    data = CleanData(spark, data_dir)
    return habits.unusual_payment_scores(data.payments(), data.app_events)
