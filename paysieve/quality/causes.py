"""Root cause analysis: evidence for the likely cause of each anomaly type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    xxhash64,
)

from paysieve.functions.categories import first_match, priority_rank
from paysieve.functions.times import DAY, HOUR, MINUTE, seconds_between
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.joins import lookup_join
from paysieve.operators.keys import get_duplicate_rows
from paysieve.operators.reshape import count_by_condition, union_all
from paysieve.quality.cleaning import explode_parties
from paysieve.quality.flags import with_signups
from paysieve.schemas import APP_EVENTS, ROLES, STATUSES, Tables
from paysieve.workspace import materialize

# For each cause, the maximum number of seconds by which a transaction can precede a signup.
EARLY_CAUSE_THRESHOLDS = {
    "clock_skew": 5 * MINUTE,
    "time_zone": 14 * HOUR,
    "late_account_update": 7 * DAY,
}


def early_transaction_causes(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Count pre-signup transactions, grouped by the party's `role` and the `likely_cause`.

    The cause is the first in `EARLY_CAUSE_THRESHOLDS` that covers the lead time, else 'backfill'.
    """
    lead_seconds = seconds_between(col("created_at"), col("signup_at"))
    cause = first_match(
        {
            cause: lead_seconds <= threshold
            for cause, threshold in EARLY_CAUSE_THRESHOLDS.items()
        }
    )
    return (
        with_signups(transactions, users)
        .select("created_at", explode_parties("signup_at"))
        .filter(lead_seconds > 0)
        .groupBy("role", coalesce(cause, lit("backfill")).alias("likely_cause"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            avg(lead_seconds).alias("mean_lead_seconds"),
        )
    )


def retry_outcomes(transactions: DataFrame) -> DataFrame:
    """Summarize status transitions from the earliest to the latest row of each duplicate id.

    Timestamp ties are ordered by ascending status rank, so ids whose status regresses are those
    where keeping the latest row would lose a payment. Rows with a null timestamp count as
    attempts, but determine the statuses only if the id has no timestamped row.
    """
    sort_keys = ("created_at", priority_rank(col("status"), STATUSES), "status")
    has_timestamp = col("created_at").isNotNull()
    transitions_df = (
        get_duplicate_rows(transactions, "transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.min(struct(~has_timestamp, *sort_keys))["status"].alias("first_status"),
            F.max(struct(has_timestamp, *sort_keys))["status"].alias("last_status"),
            count("*").alias("attempts"),
            seconds_between(F.min("created_at"), F.max("created_at")).alias("seconds"),
        )
    )
    return transitions_df.groupBy("first_status", "last_status").agg(
        count("*").alias("id_count"),
        F.sum("attempts").alias("row_count"),
        avg("seconds").alias("mean_span_seconds"),
    )


def unlisted_user_ids(raw: Tables, late_users: DataFrame) -> DataFrame:
    """Return referenced user ids missing from the users table, with an `arrived_late` flag.

    Ids that never arrive suggest deleted or anonymized accounts.
    """
    transaction_refs_df = raw.transactions.select(
        explode_parties(), col("created_at").alias("time")
    )
    event_refs_df = raw.app_events.select(
        lit("event").alias("role"), "user_id", col("event_ts").alias("time")
    )
    referenced_users_df = (
        union_all([transaction_refs_df, event_refs_df])
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            *count_by_condition(
                {f"{role}_rows": col("role") == role for role in (*ROLES, "event")}
            ),
            F.min("time").alias("first_seen_at"),
            F.max("time").alias("last_seen_at"),
        )
    )
    late_ids_df = late_users.select("user_id", lit(True).alias("arrived_late"))
    orphan_ids_df = referenced_users_df.join(raw.users, "user_id", "left_anti")
    return orphan_ids_df.join(late_ids_df, "user_id", "left").fillna(False)


def clock_drift_profile(events: DataFrame, window: MonthWindow) -> DataFrame:
    """Count out-of-window events by device and `days_outside` (negative before the month).

    Few users with many events suggest clock drift; many users suggest a late or early cutoff.
    """
    day_index = window.day_index(col("event_ts"))
    days_outside = when(day_index < 0, day_index).otherwise(
        day_index - window.day_count + 1
    )
    return (
        events.filter(~window.contains(col("event_ts")))
        .groupBy("device", days_outside.alias("days_outside"))
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def replayed_events(events: DataFrame) -> DataFrame:
    """Find timestamped events that duplicate another in every column except the id.

    Key checks cannot detect these. The lowest id in each group is the `original_event_id`. Compact
    hashes are shuffled to find the few candidates, and only those are compared in full.
    """
    content_columns = [name for name in APP_EVENTS.columns if name != "event_id"]
    hashed_df = events.dropna(subset="event_ts").withColumn(
        "hash", xxhash64(*content_columns)
    )
    candidates_df = materialize(get_duplicate_rows(hashed_df, "hash"))
    originals_df = candidates_df.groupBy(*content_columns).agg(
        F.min("event_id").alias("original_event_id")
    )
    return (
        lookup_join(
            candidates_df, originals_df, content_columns, "inner", null_safe=True
        )
        .filter(col("event_id") != col("original_event_id"))
        .select("event_id", "original_event_id", "user_id", "event_type", "event_ts")
    )
