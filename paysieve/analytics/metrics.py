"""Core monthly metrics on clean data: volume, daily active users and average transaction size.

No exchange rates are available, so cross-currency figures sum amounts without conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    desc,
    lit,
    median,
)

from paysieve.functions import money
from paysieve.operators.calendar import MonthWindow, fill_gaps
from paysieve.quality import cleaning


def volume_by_currency(payments: DataFrame) -> DataFrame:
    """Return completed volume and count per currency, sorted by volume descending."""
    volumes = payments.groupBy("currency").agg(
        money.total(col("amount")).alias("total_volume_transacted"),
        count("*").alias("completed_txn_count"),
    )
    return volumes.orderBy(desc("total_volume_transacted"), "currency")


def volume_total(payments: DataFrame) -> DataFrame:
    """Return completed volume and count across all currencies as a single row."""
    return payments.agg(
        money.total(col("amount")).alias("total_volume_transacted_all_currencies"),
        count("*").alias("completed_txn_count"),
    )


def sender_stats(payments: DataFrame) -> DataFrame:
    """Return the count, sum and mean of each sender's payments."""
    return payments.groupBy(col("sender_user_id").alias("user_id")).agg(
        count("*").alias("completed_txn_count"),
        money.total(col("amount")).alias("total_sent_amount"),
        money.mean(col("amount")).alias("avg_txn_size_user"),
    )


def avg_transaction_size_per_user(payments: DataFrame) -> DataFrame:
    """Average the per-sender mean amounts, so that a few very active senders don't dominate."""
    return sender_stats(payments).agg(
        avg("avg_txn_size_user").alias("avg_transaction_size_per_user"),
        count("*").alias("users_with_completed_txns"),
    )


def aggregate_activity_by_user(events: DataFrame, window: MonthWindow) -> DataFrame:
    """Aggregate one month of events to one row per user.

    Bit i of `day_mask` is set if the user was active on day i of the month (zero-based). Bitmasks
    are combined map-side before the shuffle, and all exact active user counts derive from them.
    """
    day_bit = call_function("shiftleft", lit(1), window.day_index(col("event_ts")))
    return events.groupBy("user_id").agg(
        bit_or(day_bit).alias("day_mask"),
        count("*").alias("event_count"),
        F.max("event_ts").alias("last_event_at"),
    )


def aggregate_clean_activity(
    events: DataFrame, users: DataFrame, window: MonthWindow
) -> DataFrame:
    """Compute `aggregate_activity_by_user` for the clean events, given raw events.

    The semi join to clean users runs after aggregation, so individual events are never shuffled.
    """
    activity = aggregate_activity_by_user(
        cleaning.filter_valid_events(events, window), window
    )
    return activity.join(
        cleaning.clean_users(users).select("user_id"), "user_id", "left_semi"
    )


def explode_active_dates(activity: DataFrame, window: MonthWindow) -> DataFrame:
    """Explode each row into one row per `day` set in its `day_mask`."""
    index = col("_day_index")
    return (
        activity.withColumn("_day_index", window.each_day_index())
        .filter(bit_get("day_mask", index) == 1)
        .select(*activity.columns, window.date_of(index).alias("day"))
    )


def daily_active_users(
    activity: DataFrame, window: MonthWindow, month: MonthWindow
) -> DataFrame:
    """Return `dau` for every `date` in `month`, based on the activity within `window`.

    Days without activity count as 0. If `month` is undefined, returns a single (null, 0) row.
    """
    spark = activity.sparkSession
    if month.first_day is None:
        return spark.sql("SELECT CAST(NULL AS DATE) AS date, 0L AS dau")
    active = (
        explode_active_dates(activity, window)
        .groupBy("day")
        .agg(count("*").alias("dau"))
    )
    return fill_gaps(month.days(spark), active, ["day"]).withColumnRenamed(
        "day", "date"
    )


def dau_summary(daily: DataFrame) -> DataFrame:
    """Return the date range and the mean and median DAU from `daily_active_users` output."""
    return daily.agg(
        F.min("date").alias("month_start"),
        F.max("date").alias("month_end"),
        avg("dau").alias("mean_daily_dau"),
        median("dau").alias("median_daily_dau"),
    )
