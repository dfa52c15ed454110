"""Row-level anomaly flags for investigating the raw records behind each anomaly count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from paysieve.functions.categories import any_of
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.joins import lookup_join, lookup_join_by_role, find_missing_keys
from paysieve.operators.keys import get_duplicate_rows, flag_duplicates
from paysieve.quality.cleaning import is_after_both_signups
from paysieve.schemas import ROLES, TRANSACTIONS


def build_user_anomaly_flags() -> dict[str, Column]:
    """Return the anomaly conditions for the users table, keyed by flag name."""
    return {
        "missing_email": col("email").isNull(),
        "missing_signup_at": col("signup_at").isNull(),
    }


def with_signups(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Add `sender_signup_at` and `receiver_signup_at`, null for null or unmatched user ids."""
    return lookup_join_by_role(
        transactions, users.select("user_id", "signup_at"), "user_id", ROLES
    )


def is_before_or_unknown_signup() -> Column:
    """Return a condition for transactions that precede either signup or have an unknown signup.

    Expects the columns added by `with_signups`. False when `created_at` is null.
    """
    return col("created_at").isNotNull() & ~is_after_both_signups().eqNullSafe(True)


def flagged_users(users: DataFrame) -> DataFrame:
    """Return users with a null email or signup time."""
    flags = build_user_anomaly_flags()
    return users.filter(any_of(flags.values())).withColumns(flags)


def transactions_before_signup(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return transactions that precede either party's signup, or where a signup is unknown."""
    timestamped_df = transactions.filter(col("created_at").isNotNull())
    return with_signups(timestamped_df, users).filter(is_before_or_unknown_signup())


def flagged_transactions(transactions: DataFrame) -> DataFrame:
    """Return transaction rows with a duplicate id or a null amount."""
    return (
        flag_duplicates(transactions, "transaction_id", "duplicate_id")
        .withColumn("missing_amount", col("amount").isNull())
        .filter(col("duplicate_id") | col("missing_amount"))
    )


def duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Classify each duplicate transaction id by `kind`.

    The kinds are 'copy' (identical rows), 'retry' (same parties) and 'clash' (different parties).
    """
    versions = (
        get_duplicate_rows(transactions, "transaction_id")
        .groupBy(*TRANSACTIONS.columns)
        .count()
    )
    parties = struct("sender_user_id", "receiver_user_id")
    kind = (
        when(count("*") == 1, "copy")
        .when(F.min(parties) == F.max(parties), "retry")
        .otherwise("clash")
    )
    return versions.groupBy("transaction_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        kind.alias("kind"),
    )


def flagged_app_events(
    events: DataFrame, users: DataFrame, window: MonthWindow
) -> DataFrame:
    """Return events with an orphan user id, a null event type or a timestamp outside `window`."""
    orphans = find_missing_keys(events, users, "user_id").withColumn(
        "orphan_user", lit(True)
    )
    flags = {
        "orphan_user": col("orphan_user").isNotNull(),
        "missing_event_type": col("event_type").isNull(),
        "out_of_window": window.excludes(col("event_ts")),
    }
    projected_df = events.select("event_id", "user_id", "event_type", "event_ts")
    return (
        lookup_join(projected_df, orphans, ["user_id"])
        .filter(any_of(flags.values()))
        .withColumns(flags)
    )
