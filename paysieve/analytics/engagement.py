"""User engagement and retention. `activity` is the result of `metrics.aggregate_clean_activity`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from paysieve.analytics.metrics import explode_active_dates
from paysieve.operators.calendar import MonthWindow, build_date_spine, fill_gaps
from paysieve.operators.reshape import explode_rows, sum_columns
from paysieve.quality.cleaning import clean_users

_DAYS_PER_WEEK = 7


def count_rolling_active_users(activity: DataFrame, window: MonthWindow) -> DataFrame:
    """Return exact daily, trailing seven-day, month-to-date and first-seen user counts per day."""
    index = col("day_index")
    # With later days' bits cleared, a mask is >= 2^i if and only if bit i or higher is set.
    mask_to_date = col("day_mask") % F.pow(2, index + 1)
    measures = {
        "dau": mask_to_date >= F.pow(2, index),
        "wau": mask_to_date >= F.pow(2, index - _DAYS_PER_WEEK + 1),
        "month_to_date_users": mask_to_date > 0,
        "first_seen_users": mask_to_date == F.pow(2, index),
    }
    counts = (
        activity.groupBy("day_mask")
        .agg(count("*").alias("users"))
        .withColumn("day_index", window.each_day_index())
        .groupBy(window.date_of(index).alias("day"))
        .agg(
            *(
                F.sum(when(cond, col("users"))).alias(name)
                for name, cond in measures.items()
            )
        )
    )
    daily = fill_gaps(window.days(activity.sparkSession), counts, ["day"])
    return daily.withColumn("stickiness", try_divide("dau", "wau"))


def compute_signup_cohort_retention(
    activity: DataFrame, users: DataFrame, window: MonthWindow
) -> DataFrame:
    """Compute retention by days since signup for each daily signup cohort in the month."""
    cohort_users = users.filter(window.contains(col("signup_at"))).select(
        "user_id", to_date("signup_at").alias("signup_day")
    )
    cohorts = cohort_users.groupBy("signup_day").agg(
        count("*").alias("cohort_size"),
        col("signup_day").alias("first"),
        window.date_of(lit(window.day_count - 1)).alias("last"),
    )
    active = (
        explode_active_dates(activity.join(cohort_users, "user_id"), window)
        .groupBy("signup_day", "day")
        .agg(count("*").alias("active_users"))
    )
    return fill_gaps(
        build_date_spine(cohorts, "first", "last"), active, ["signup_day", "day"]
    ).select(
        "signup_day",
        datediff("day", "signup_day").alias("day_offset"),
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def build_user_activity_mart(
    activity: DataFrame, payments: DataFrame, users: DataFrame
) -> DataFrame:
    """Build one row per clean user with payment, counterparty and app activity metrics."""
    joined = (
        clean_users(users)
        .join(_aggregate_user_payments(payments), "user_id", "left")
        .join(activity, "user_id", "left")
    )
    mart = joined.select(
        "user_id",
        "country",
        "sent_count",
        "received_count",
        "counterparties",
        "first_sent_at",
        "event_count",
        bit_count("day_mask").cast("bigint").alias("active_days"),
        greatest("last_event_at", "last_sent_at").alias("last_seen_at"),
    )
    return mart.fillna(0)


def _aggregate_user_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per user, pre-aggregating by user pair to reduce skew from merchants."""
    sender = col("sender_user_id")
    receiver = col("receiver_user_id")
    legs = explode_rows(
        [
            {"user_id": sender, "other": receiver, "sent_at": col("created_at")},
            {"user_id": receiver, "other": sender, "sent_at": None},
        ]
    )
    pair_stats = (
        payments.select(legs)
        .groupBy("user_id", "other")
        .agg(
            count("sent_at").alias("sent_count"),
            count_if(col("sent_at").isNull()).alias("received_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    return pair_stats.groupBy("user_id").agg(
        *sum_columns(["sent_count", "received_count"]),
        count_if(col("other") != col("user_id")).alias("counterparties"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )
