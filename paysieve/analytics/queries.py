"""Metric and analysis queries over a `DataFolder`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from paysieve.analytics import (
    countries,
    engagement,
    estimates,
    journeys,
    ledger,
    metrics,
    network,
)
from paysieve.analytics.inputs import CleanData
from paysieve.operators.joins import lookup_join
from paysieve.quality.cleaning import (
    infer_clean_month,
    clean_users,
    filter_valid_events,
)
from paysieve.sources.parquet import replace_table
from paysieve.workspace import make_temp_path


def volume_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed volume per currency, sorted by volume descending."""
    return metrics.volume_by_currency(CleanData(spark, data_dir).payments())


def volume_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed volume across all currencies, without currency conversion."""
    return metrics.volume_total(CleanData(spark, data_dir).payments())


def sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of each sender's payments."""
    return metrics.sender_stats(CleanData(spark, data_dir).payments())


def avg_transaction_size_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average of the per-sender mean payment amounts."""
    return metrics.avg_transaction_size_per_user(CleanData(spark, data_dir).payments())


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users for each day of the month inferred from the clean transactions."""
    data = CleanData(spark, data_dir)
    month = infer_clean_month(data.transactions, data.users)
    return metrics.daily_active_users(data.activity(), data.window, month)


def dau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's mean and median daily active users."""
    return metrics.dau_summary(daily_active_users(spark, data_dir))


def adoption_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adoption rate and median time to first payment by country."""
    data = CleanData(spark, data_dir)
    return countries.get_adoption_by_country(data.payments(), data.users)


def amount_profile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount statistics and volume shares by sender country and currency."""
    return countries.get_amount_profile_by_country(
        CleanData(spark, data_dir).payments("country")
    )


def country_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt counts and failure rates by sender and receiver country."""
    return countries.get_country_corridors(
        CleanData(spark, data_dir).clean_transactions("country")
    )


def top_senders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by volume for each country and currency."""
    return countries.get_top_senders_by_country(
        CleanData(spark, data_dir).payments("country")
    )


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per currency, with a moving average and a running total."""
    return ledger.compute_daily_volume_trend(CleanData(spark, data_dir).payments())


def running_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments as ledger entries with each user's running net position."""
    return ledger.compute_running_net_position(CleanData(spark, data_dir).payments())


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that duplicate an earlier one within a minute, under a new id."""
    return ledger.find_suspected_duplicate_payments(
        CleanData(spark, data_dir).payments()
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and month-to-date active user counts."""
    data = CleanData(spark, data_dir)
    return engagement.count_rolling_active_users(data.activity(), data.window)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by days since signup for each daily signup cohort."""
    data = CleanData(spark, data_dir)
    return engagement.compute_signup_cohort_retention(
        data.activity(), data.users, data.window
    )


def user_activity_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the mart of payment and app activity metrics per clean user."""
    data = CleanData(spark, data_dir)
    mart = engagement.build_user_activity_mart(
        data.activity(), data.payments(), data.users
    )
    return replace_table(
        mart, f"{out_dir or make_temp_path(spark, 'mart')}/user_activity_mart"
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration, event counts, and entry and exit pages."""
    data = CleanData(spark, data_dir)
    # Filter to clean users after aggregating to avoid shuffling individual events.
    sessions = journeys.session_summary(
        filter_valid_events(data.app_events, data.window)
    )
    clean_user_ids = clean_users(data.users).select("user_id")
    salting = {"skew_like": data.app_events, "spread_by": ["session_id"]}
    return lookup_join(sessions, clean_user_ids, ["user_id"], "left_semi", **salting)


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step: login, page view, click and payment."""
    data = CleanData(spark, data_dir)
    return journeys.build_payment_funnel(data.clean_events(), data.payments())


def attribute_payments_to_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to its sender's last click within the attribution window, if any."""
    data = CleanData(spark, data_dir)
    # Every sender is a clean user, so there is no need to join events to users.
    events = filter_valid_events(data.app_events, data.window)
    return journeys.attribute_payments_to_clicks(data.payments(), events)


def payment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph."""
    return network.payment_components(CleanData(spark, data_dir).payments())


def payment_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the payment graph."""
    return network.payment_pagerank(CleanData(spark, data_dir).payments())


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly pay each other."""
    return network.payment_communities(CleanData(spark, data_dir).payments())


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users that funds could have reached from accounts that sent before signup."""
    data = CleanData(spark, data_dir)
    return network.trace_flagged_funds(data.transactions, data.payments(), data.users)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share emails or sessions."""
    data = CleanData(spark, data_dir)
    return network.find_linked_accounts(data.users, data.app_events)


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users."""
    data = CleanData(spark, data_dir)
    user_days = data.clean_events().select(to_date("event_ts").alias("day"), "user_id")
    path = f"{out_dir or make_temp_path(spark, 'sketches')}/daily_user_sketches"
    return estimates.approx_active_users(estimates.store_user_sketches(user_days, path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of payment amounts per currency."""
    return estimates.approx_amount_quantiles(CleanData(spark, data_dir).payments())


def heavy_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter users, IP addresses and sessions in the app events."""
    return estimates.heavy_event_sources(CleanData(spark, data_dir).app_events)
