"""Track which rows cleaning drops and why, so raw and clean tables can be reconciled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from paysieve.functions import money
from paysieve.functions.categories import any_null, first_match
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.joins import lookup_join, lookup_join_by_role
from paysieve.operators.keys import find_duplicate_keys, flag_first_per_key
from paysieve.operators.reshape import count_by_condition, union_with_labels
from paysieve.quality import cleaning
from paysieve.schemas import ROLES, TRANSACTIONS, Tables
from paysieve.sources.parquet import replace_table
from paysieve.workspace import (
    materialize,
    with_reliable_size_estimate,
    temporary_tables,
)

_INVALID_TRANSACTION_REASONS = (
    "missing_field",
    "unknown_user",
    "unknown_signup",
    "before_signup",
)
_EVENT_OUTCOMES = (
    "missing_field",
    "unknown_user",
    "unknown_signup",
    "out_of_window",
    "kept",
)


def with_drop_reason(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Add the first matching drop `reason` to every raw row; null for clean transactions.

    The result is materialized. Only valid rows with duplicate ids are ranked for deduplication.
    """
    duplicate_keys_df = with_reliable_size_estimate(
        find_duplicate_keys(transactions, "transaction_id")
    )
    checked_df = _with_invalid_reason(transactions, users)
    checked_df = materialize(
        lookup_join(
            checked_df, duplicate_keys_df, ["transaction_id"], skew_like=transactions
        )
    )
    needs_dedup = col("reason").isNull() & col("row_count").isNotNull()
    sort_keys = cleaning.build_dedup_sort_keys()
    ranked_df = flag_first_per_key(
        checked_df.filter(needs_dedup), ["transaction_id"], sort_keys, lit(True), "kept"
    )
    resolved_df = ranked_df.withColumn("reason", when(~col("kept"), "superseded")).drop(
        "kept"
    )
    return (
        checked_df.filter(~needs_dedup)
        .union(materialize(resolved_df))
        .drop("row_count")
    )


def quarantine_transactions(
    transactions: DataFrame, users: DataFrame, out_dir: str
) -> DataFrame:
    """Write the clean transactions, then write and return dropped rows, partitioned by reason."""
    is_clean = col("reason").isNull()
    with temporary_tables(transactions.sparkSession):
        labeled_df = with_drop_reason(transactions, users)
        replace_table(
            labeled_df.filter(is_clean).drop("reason"), f"{out_dir}/clean_transactions"
        )
        return replace_table(
            labeled_df.filter(~is_clean), f"{out_dir}/quarantine", ["reason"]
        )


def cleaning_waterfall(raw: Tables, window: MonthWindow) -> DataFrame:
    """Count, per table, the raw rows dropped by each successive cleaning rule and those kept."""
    has_signup = col("signup_at").isNotNull()
    outcome_counts = {
        "users": raw.users.agg(
            *count_by_condition({"unknown_signup": ~has_signup, "kept": has_signup})
        ),
        "transactions": _count_transaction_outcomes(raw.transactions, raw.users),
        "app_events": _count_event_outcomes(raw.app_events, raw.users, window),
    }
    return union_with_labels(
        "table_name",
        {
            table: df.unpivot([], None, "outcome", "row_count")
            for table, df in outcome_counts.items()
        },
    )


def cleaning_impact_on_volume(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compare completed volume across raw rows, valid rows and both deduplication strategies."""
    valid_df = materialize(cleaning.valid_transactions(transactions, users))
    dfs_by_rule = {
        "raw": transactions,
        "valid": valid_df,
        "status_first": cleaning.deduplicate_transactions(
            valid_df.filter(cleaning.is_completed())
        ),
        "latest_first": cleaning.deduplicate_transactions(valid_df, latest_first=True),
    }
    return (
        union_with_labels("rule", dfs_by_rule)
        .filter(cleaning.is_completed())
        .groupBy("rule", "currency")
        .agg(count("*").alias("txn_count"), money.total(col("amount")).alias("volume"))
    )


def _build_user_lookup(users: DataFrame) -> DataFrame:
    return users.select("user_id", "signup_at", lit(True).alias("listed"))


def _with_invalid_reason(transactions: DataFrame, users: DataFrame) -> DataFrame:
    conditions = (
        any_null(cleaning.REQUIRED_TRANSACTION_FIELDS),
        any_null(f"{role}_listed" for role in ROLES),
        any_null(f"{role}_signup_at" for role in ROLES),
        ~cleaning.is_after_both_signups(),
    )
    reason = first_match(dict(zip(_INVALID_TRANSACTION_REASONS, conditions)))
    joined_df = lookup_join_by_role(
        transactions, _build_user_lookup(users), "user_id", ROLES
    )
    return joined_df.select(*TRANSACTIONS.columns, reason.alias("reason"))


def _count_transaction_outcomes(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Count rows per outcome. No ranking is needed, as deduplication keeps one valid row per id."""
    valid_id = when(col("reason").isNull(), col("transaction_id"))
    return _with_invalid_reason(transactions, users).agg(
        *count_by_condition(
            {reason: col("reason") == reason for reason in _INVALID_TRANSACTION_REASONS}
        ),
        (count(valid_id) - count_distinct(valid_id)).alias("superseded"),
        count_distinct(valid_id).alias("kept"),
    )


def _count_event_outcomes(
    events: DataFrame, users: DataFrame, window: MonthWindow
) -> DataFrame:
    """Count events per outcome, pre-aggregating to at most four rows per user before the join."""
    user_counts_df = events.groupBy(
        "user_id",
        any_null(cleaning.REQUIRED_EVENT_FIELDS).alias("incomplete"),
        window.contains(col("event_ts")).eqNullSafe(True).alias("in_window"),
    ).count()
    conditions = (
        col("incomplete"),
        col("listed").isNull(),
        col("signup_at").isNull(),
        ~col("in_window"),
        lit(True),
    )
    outcome = first_match(dict(zip(_EVENT_OUTCOMES, conditions)))

    def count_outcome(name: str) -> Column:
        return coalesce(F.sum(when(outcome == name, col("count"))), lit(0)).alias(name)

    joined_df = user_counts_df.join(_build_user_lookup(users), "user_id", "left")
    return joined_df.agg(*map(count_outcome, _EVENT_OUTCOMES))
