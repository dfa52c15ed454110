"""Count known anomalies in the raw tables.

A row can fail several checks, so the counts do not sum to the number of bad rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, floor, greatest, lit, when

from paysieve.functions.text import blank_to_null
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.keys import summarize_duplicates
from paysieve.operators.reshape import (
    explode_rows,
    count_by_condition,
    merge_measures,
    sum_columns,
)
from paysieve.quality.cleaning import infer_event_window
from paysieve.quality.flags import (
    is_before_or_unknown_signup,
    build_user_anomaly_flags,
    with_signups,
)
from paysieve.schemas import Tables
from paysieve.settings import AnomalyRates

# The counters of the anomaly profile, in output order.
PROFILE_COUNTERS = (
    "users_missing_email",
    "users_missing_signup_at",
    "transactions_missing_amount",
    "transactions_duplicate_distinct_ids",
    "transactions_duplicate_rows_total",
    "transactions_duplicate_extra_rows",
    "transactions_before_signup_or_unknown_signup",
    "events_missing_event_type",
    "events_orphan_user_id",
    "events_out_of_window",
)

# Maps each anomaly report row to its source counter, in output order.
REPORT_LINES = {
    "users_missing_email": "users_missing_email",
    "users_missing_signup_at": "users_missing_signup_at",
    "transactions_before_signup_or_unknown_signup": "transactions_before_signup_or_unknown_signup",
    "transactions_duplicate_transaction_id": "transactions_duplicate_rows_total",
    "transactions_missing_amount": "transactions_missing_amount",
    "app_events_orphan_user_id": "events_orphan_user_id",
    "app_events_missing_event_type": "events_missing_event_type",
    "app_events_out_of_intended_month_window": "events_out_of_window",
}

EVENT_COUNTERS = (
    "event_count",
    "missing_type",
    "orphan_user",
    "out_of_window",
    "any_defect",
)


def count_transaction_anomalies(
    transactions: DataFrame, users: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count total rows, null amounts, and pre-signup or unknown-signup transactions per group."""
    flags = {
        "missing_amount": col("amount").isNull(),
        "before_signup": is_before_or_unknown_signup(),
    }
    grouped = with_signups(transactions, users).groupBy(*group_by)
    return grouped.agg(
        count("*").alias("transaction_count"), *count_by_condition(flags)
    )


def count_event_anomalies(
    events: DataFrame,
    users: DataFrame,
    window: MonthWindow,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `EVENT_COUNTERS` per group.

    Events are pre-aggregated per user before joining the users table. This shrinks the join and
    avoids skew, since even a hot key has only one row per group.
    """
    missing_type = col("event_type").isNull()
    out_of_window = window.excludes(col("event_ts"))
    flags = {
        "missing_type": missing_type,
        "out_of_window": out_of_window,
        "any_defect": missing_type | out_of_window,
    }
    user_counts_df = events.groupBy("user_id", *group_by).agg(
        count("*").alias("event_count"), *count_by_condition(flags)
    )
    user_lookup_df = users.select("user_id", lit(True).alias("listed"))
    is_orphan = col("user_id").isNotNull() & col("listed").isNull()
    return (
        user_counts_df.join(user_lookup_df, "user_id", "left")
        .withColumn("orphan_user", when(is_orphan, col("event_count")))
        .withColumn("any_defect", coalesce("orphan_user", "any_defect"))
        .groupBy(*group_by)
        .agg(*sum_columns(EVENT_COUNTERS))
    )


def compute_anomaly_counters(raw: Tables, window: MonthWindow) -> DataFrame:
    """Return one row with the `PROFILE_COUNTERS` and each table's row count as `<table>_rows`."""
    user_counts_df = raw.users.agg(
        count("*").alias("rows"), *count_by_condition(build_user_anomaly_flags())
    )
    transaction_counts_df = count_transaction_anomalies(
        raw.transactions, raw.users
    ).select(
        col("transaction_count").alias("rows"),
        "missing_amount",
        col("before_signup").alias("before_signup_or_unknown_signup"),
    )
    event_counts_df = count_event_anomalies(raw.app_events, raw.users, window).select(
        col("event_count").alias("rows"),
        col("missing_type").alias("missing_event_type"),
        col("orphan_user").alias("orphan_user_id"),
        "out_of_window",
    )
    counts_by_prefix = {
        "users": user_counts_df,
        "transactions": transaction_counts_df,
        "transactions_duplicate": summarize_duplicates(
            raw.transactions, "transaction_id"
        ),
        "events": event_counts_df,
    }
    return merge_measures(
        df.toDF(*(f"{prefix}_{name}" for name in df.columns))
        for prefix, df in counts_by_prefix.items()
    )


def get_size_counter_name(counter: str) -> str:
    """Return the name of the row count counter for the table that `counter` belongs to."""
    return f"{counter.partition('_')[0]}_rows"


def anomaly_report(raw: Tables, window: MonthWindow | None = None) -> DataFrame:
    """Return the eight `REPORT_LINES`. `window` defaults to the month inferred from the data."""
    distinct_ids = {
        "transactions_duplicate_transaction_id": col(
            "transactions_duplicate_distinct_ids"
        )
    }
    return compute_anomaly_counters(
        raw, window or infer_event_window(raw.transactions)
    ).select(
        explode_rows(
            {
                "anomaly": anomaly,
                "bad_rows": col(counter),
                "distinct_ids": distinct_ids.get(anomaly),
            }
            for anomaly, counter in REPORT_LINES.items()
        )
    )


def anomaly_profile(raw: Tables, window: MonthWindow) -> DataFrame:
    """Return the `PROFILE_COUNTERS` in one row. Blank strings count as null, as they do on load."""
    return compute_anomaly_counters(_nullify_blanks(raw), window).select(
        *PROFILE_COUNTERS
    )


def reconcile_anomalies(
    raw: Tables, window: MonthWindow, rates: AnomalyRates
) -> DataFrame:
    """Compare each anomaly's `observed` count with the `target` implied by its configured rate."""
    expected_rates = {
        "users_missing_email": rates.missing_email,
        "users_missing_signup_at": rates.missing_signup,
        "transactions_before_signup_or_unknown_signup": rates.before_signup,
        "transactions_duplicate_rows_target": rates.duplicate_id,
        "transactions_missing_amount": rates.missing_amount,
        "events_orphan_user_id": rates.orphan_user,
        "events_missing_event_type": rates.missing_event_type,
        "events_out_of_window": rates.out_of_window,
    }
    counter_overrides = {
        "transactions_duplicate_rows_target": "transactions_duplicate_extra_rows"
    }

    def build_report_row(anomaly: str, rate: float) -> dict[str, object]:
        table_rows = col(get_size_counter_name(anomaly))
        expected_count = floor(table_rows * Decimal(str(rate))).cast("bigint")
        return {
            "anomaly": anomaly,
            "rate": float(rate),
            "table_rows": table_rows,
            "target": greatest(expected_count, lit(1)),
            "observed": col(counter_overrides.get(anomaly, anomaly)),
        }

    counters_df = compute_anomaly_counters(_nullify_blanks(raw), window)
    return counters_df.select(
        explode_rows(
            build_report_row(anomaly, rate) for anomaly, rate in expected_rates.items()
        )
    )


def _nullify_blanks(raw: Tables) -> Tables:
    """Replace blanks with null in the audited string columns, leaving other values untrimmed."""

    def nullify_column_blanks(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(
            name, when(blank_to_null(col(name)).isNotNull(), col(name))
        )

    return Tables(
        nullify_column_blanks(raw.users, "email"),
        nullify_column_blanks(raw.transactions, "transaction_id"),
        nullify_column_blanks(raw.app_events, "event_type"),
    )
