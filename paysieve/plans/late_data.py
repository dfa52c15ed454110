"""Merge late-arriving rows into an already loaded month and report their impact.

A merge writes only the changed rows, as the table's next version. Merges are idempotent and
atomic: a rerun changes nothing, and an interrupted merge leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from paysieve.analytics import metrics
from paysieve.functions.categories import any_null
from paysieve.operators.joins import lookup_join_by_role
from paysieve.operators.reshape import (
    explode_rows,
    count_by_condition,
    sum_columns,
    union_all,
)
from paysieve.quality import cleaning
from paysieve.schemas import ROLES, TRANSACTIONS, USERS, Tables
from paysieve.sources.versioned import CHANGE, INSERTED, UPDATED, VersionedTable
from paysieve.workspace import materialize, temporary_tables

_STATES = ("before", "after")


def users_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned users table, keyed by `user_id`."""
    return VersionedTable(spark, path, USERS.schema, keys=["user_id"])


def clean_transactions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned clean transactions table, keyed by `transaction_id`."""
    return VersionedTable(spark, path, TRANSACTIONS.schema, keys=["transaction_id"])


def merge_late_transactions(
    table: VersionedTable, late_transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Upsert valid late transactions, deduplicating against existing rows by the cleaning rules.

    Equivalent to cleaning all rows together, but without reading the raw history. Returns the
    updated table, with each row's `change`.
    """
    version = table.next_version()
    with temporary_tables(table.spark):
        incoming = materialize(cleaning.clean_transactions(late_transactions, users))
        table.upsert(
            version, _filter_rows_to_upsert(incoming, table.read(matching=incoming))
        )
    return table.read_changes(version)


def upsert_late_users(table: VersionedTable, late_users: DataFrame) -> DataFrame:
    """Insert new users and update existing users with the non-null values from `late_users`.

    `late_users` must have one row per user. Returns the updated table, with each row's `change`.
    """
    version = table.next_version()
    existing = table.read(matching=late_users).select(
        "user_id", struct(*USERS.columns).alias("stored")
    )
    existing_row = col("stored")
    merged = late_users.join(existing, "user_id", "left").withColumns(
        {name: coalesce(name, existing_row[name]) for name in USERS.columns}
    )
    changed = merged.filter(~struct(*USERS.columns).eqNullSafe(existing_row))
    change_type = when(existing_row.isNull(), INSERTED).otherwise(UPDATED)
    table.upsert(version, changed.withColumn(CHANGE, change_type))
    return table.read_changes(version)


def restate_after_late_users(raw: Tables, late_users: DataFrame) -> DataFrame:
    """Count daily active users and payments before and after late accounts and signup corrections.

    Both versions of each signup time are kept in one row, so the large tables are processed once.
    """
    existing = raw.users.select("user_id", col("signup_at").alias("before"))
    signups = existing.join(
        late_users.select("user_id", "signup_at"), "user_id", "full"
    ).select("user_id", "before", coalesce("signup_at", "before").alias("after"))
    signups = materialize(signups.dropna(subset="after"))
    daily_metrics = union_all(
        [
            _restate_active_users(raw, signups),
            _restate_payments(raw.transactions, signups),
        ]
    )
    metric_cols = [
        f"{metric}_{state}" for metric in ("dau", "payments") for state in _STATES
    ]
    return daily_metrics.groupBy("day").agg(*sum_columns(metric_cols))


def _filter_rows_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are new or outrank the existing row. Ties keep the existing row."""
    candidates = union_all([incoming, existing.withColumn("is_stored", lit(True))])

    # Both sides have one row per ID, so each window partition has at most two rows.
    id_window = Window.partitionBy("transaction_id")
    dedup_window = id_window.orderBy(
        *cleaning.build_dedup_sort_keys(), asc_nulls_last("is_stored")
    )
    change_type = when(lead("is_stored").over(dedup_window), UPDATED).otherwise(
        INSERTED
    )
    ranked = candidates.withColumns(
        {"place": row_number().over(dedup_window), CHANGE: change_type}
    )
    return ranked.filter((col("place") == 1) & col("is_stored").isNull())


def _restate_active_users(raw: Tables, signups: DataFrame) -> DataFrame:
    event_window = cleaning.infer_event_window(raw.transactions)
    activity = metrics.aggregate_activity_by_user(
        cleaning.filter_valid_events(raw.app_events, event_window), event_window
    )
    user_days = metrics.explode_active_dates(
        activity.join(signups, "user_id"), event_window
    )
    dau_conditions = {f"dau_{state}": col(state).isNotNull() for state in _STATES}
    return user_days.groupBy("day").agg(*count_by_condition(dau_conditions))


def _restate_payments(transactions: DataFrame, signups: DataFrame) -> DataFrame:
    """Count daily payments before and after the signup changes.

    Deduplication keeps the latest valid completed row per ID, so only its timestamp is needed.
    """
    completed = transactions.filter(
        cleaning.is_completed() & ~any_null(cleaning.REQUIRED_TRANSACTION_FIELDS)
    )
    paid_at_exprs = (
        F.max(when(cleaning.is_after_both_signups(state), col("created_at"))).alias(
            state
        )
        for state in _STATES
    )
    payment_conditions = {
        f"payments_{state}": col("state") == state for state in _STATES
    }
    return (
        lookup_join_by_role(completed, signups, "user_id", ROLES, "inner")
        .groupBy("transaction_id")
        .agg(*paid_at_exprs)
        .select(
            explode_rows({"state": state, "day": to_date(state)} for state in _STATES)
        )
        .dropna()
        .groupBy("day")
        .agg(*count_by_condition(payment_conditions))
    )
