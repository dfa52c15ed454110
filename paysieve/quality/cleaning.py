"""Cleaning rules that filter and deduplicate the raw tables for analytics.

Every metric builds on these rules. They are conservative: a row that cannot be verified is dropped,
and `paysieve.quality.accounting` reports the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from paysieve.functions.categories import any_null, priority_rank
from paysieve.functions.times import epoch_seconds
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.joins import lookup_join_by_role, get_matched_rows
from paysieve.operators.keys import deduplicate_by_key
from paysieve.operators.reshape import explode_rows
from paysieve.operators.skew import HotKeys
from paysieve.schemas import ROLES, STATUSES, TRANSACTIONS, Tables

REQUIRED_TRANSACTION_FIELDS = (
    "transaction_id",
    "sender_user_id",
    "receiver_user_id",
    "amount",
    "created_at",
)
REQUIRED_EVENT_FIELDS = ("user_id", "event_type", "event_ts")


def clean_users(users: DataFrame) -> DataFrame:
    """Keep users with a signup time, which is required to validate their transactions."""
    return users.filter(col("signup_at").isNotNull())


def explode_parties(*party_columns: str) -> Column:
    """Explode each transaction into one row per `role`, with its `user_id` and `party_columns`."""
    names = ["user_id", *party_columns]
    return explode_rows(
        {"role": role, **{n: col(f"{role}_{n}") for n in names}} for role in ROLES
    )


def is_after_both_signups(signup_column: str = "signup_at") -> Column:
    """Check that both parties signed up by `created_at`; never true if any timestamp is null."""
    sender_signed_up, receiver_signed_up = (
        col("created_at") >= col(f"{role}_{signup_column}") for role in ROLES
    )
    return sender_signed_up & receiver_signed_up


def is_completed() -> Column:
    """Check that the status is 'completed'. The match is exact, so 'COMPLETED' does not count."""
    return col("status") == "completed"


def build_dedup_sort_keys(*, latest_first: bool = False) -> list[Column]:
    """Build ascending sort keys that put the preferred valid row of a transaction id first.

    Rows are ordered by highest status priority, then latest timestamp; `latest_first` swaps the
    two. The other keys are tiebreakers that make deduplication independent of row order.
    """
    status_desc = -priority_rank(col("status"), STATUSES)
    created_at_desc = -epoch_seconds(col("created_at"))
    return [
        *(
            [created_at_desc, status_desc]
            if latest_first
            else [status_desc, created_at_desc]
        ),
        -col("amount"),
        col("sender_user_id"),
        col("receiver_user_id"),
        col("currency").isNull(),
        col("currency"),
        col("status").isNull(),
        col("status"),
    ]


def valid_transactions(
    transactions: DataFrame,
    users: DataFrame,
    party_columns: Sequence[str] = (),
    *,
    skew_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Keep rows with all required fields whose parties had both signed up, without deduplicating.

    Each of `party_columns` is copied from `users` as `sender_<name>` and `receiver_<name>`, which
    avoids two more joins downstream. A streaming DataFrame cannot be sampled for hot keys, so
    they must be supplied through `skew_like`.
    """
    user_lookup_df = clean_users(users).select(
        *dict.fromkeys(["user_id", "signup_at", *party_columns])
    )
    non_null_df = transactions.filter(~any_null(REQUIRED_TRANSACTION_FIELDS))
    prefixed_columns = [f"{role}_{name}" for role in ROLES for name in party_columns]
    skew_like = transactions if skew_like is None else skew_like
    joined_df = lookup_join_by_role(
        non_null_df, user_lookup_df, "user_id", ROLES, "inner", skew_like=skew_like
    )
    return joined_df.filter(is_after_both_signups()).select(
        *TRANSACTIONS.columns, *prefixed_columns
    )


def deduplicate_transactions(
    valid_df: DataFrame, *, latest_first: bool = False
) -> DataFrame:
    """Keep the first row per transaction id, as ordered by `build_dedup_sort_keys`."""
    return deduplicate_by_key(
        valid_df, ["transaction_id"], build_dedup_sort_keys(latest_first=latest_first)
    )


def clean_transactions(
    transactions: DataFrame, users: DataFrame, party_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate, then deduplicate by id, so an invalid row never supersedes a valid one."""
    return deduplicate_transactions(
        valid_transactions(transactions, users, party_columns)
    )


def payments(
    transactions: DataFrame, users: DataFrame, party_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the clean transactions with status 'completed'.

    Completed rows take priority in deduplication, so the filter can be pushed down to the scan.
    """
    return clean_transactions(transactions.filter(is_completed()), users, party_columns)


def infer_event_window(transactions: DataFrame) -> MonthWindow:
    """Infer the event window as the month of the earliest raw transaction.

    Event timestamps are subject to device clock drift, so they cannot be used to infer the month.
    """
    return MonthWindow.of_earliest(transactions, "created_at")


def infer_clean_month(transactions: DataFrame, users: DataFrame) -> MonthWindow:
    """Return the month of the earliest clean transaction.

    Deduplication keeps each id's latest row with the highest-priority status, so only ids and
    timestamps need to be shuffled.
    """
    status_rank = priority_rank(col("status"), STATUSES)
    latest_per_rank = [
        F.max(when(status_rank == n, col("created_at")))
        for n in range(len(STATUSES), -1, -1)
    ]
    grouped = valid_transactions(transactions, users).groupBy("transaction_id")
    return MonthWindow.of_earliest(
        grouped.agg(coalesce(*latest_per_rank).alias("time")), "time"
    )


def filter_valid_events(events: DataFrame, window: MonthWindow) -> DataFrame:
    """Keep in-window events with all required fields. This cleaning step needs no join."""
    return events.filter(
        ~any_null(REQUIRED_EVENT_FIELDS) & window.contains(col("event_ts"))
    )


def clean_app_events(
    events: DataFrame, users: DataFrame, window: MonthWindow
) -> DataFrame:
    """Keep valid in-window events of clean users, including events before the user's signup."""
    valid_df = filter_valid_events(events, window)
    return get_matched_rows(
        valid_df, clean_users(users), "user_id", spread_by=["event_id"]
    )


def clean_tables(raw: Tables, window: MonthWindow | None = None) -> Tables:
    """Clean all three tables. `window` defaults to the month inferred from the data."""
    return Tables(
        clean_users(raw.users),
        clean_transactions(raw.transactions, raw.users),
        clean_app_events(
            raw.app_events, raw.users, window or infer_event_window(raw.transactions)
        ),
    )
