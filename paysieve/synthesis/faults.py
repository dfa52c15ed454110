"""Inject anomalies into any table whose rows are uniquely identified by the key of `rng`.

Each injector preserves all rows, flags the selected ones in the `hit` column, and stages the result
in `new_<column>` alongside the original value. `apply_injected_anomalies` then applies the staged
values. Unless stated otherwise, exactly `sample_size(row_count, rate)` rows are selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from paysieve.functions.draws import Draws
from paysieve.functions.times import DAY, MINUTE, add_seconds
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.sampling import (
    build_exact_sample_filter,
    build_fraction_sample_filter,
    sample_size,
    sample_weighted,
)
from paysieve.schemas import ROLES
from paysieve.settings import AnomalyRates

# Maximum offset of an orphan id above the largest existing id.
ORPHAN_ID_SPREAD = 50

# Maximum number of days that an out-of-window timestamp falls outside the month.
DRIFT_DAYS = 5

# Backdating uses signups more than this many days after the start, so an earlier timestamp fits.
LATE_SIGNUP_DAYS = 3


def apply_injected_anomalies(staged_df: DataFrame) -> DataFrame:
    """Overwrite each column with its staged `new_` value and drop the injection helper columns."""
    staged_columns = {
        name: f"new_{name}"
        for name in staged_df.columns
        if f"new_{name}" in staged_df.columns
    }
    updated_df = staged_df.withColumns(
        {name: col(staged_name) for name, staged_name in staged_columns.items()}
    )
    return updated_df.drop("hit", "swapped_role", *staged_columns.values())


def inject_nulls(
    df: DataFrame, rng: Draws, column: str, rate: float, *, exact: bool = True
) -> DataFrame:
    """Inject nulls into a column. `exact=False` uses Bernoulli sampling with probability `rate`."""
    tag = f"null.{column}"
    is_selected = (
        build_fraction_sample_filter(df, rate, rng, tag)
        if exact
        else rng.chance(tag, rate)
    )
    return _stage_injected_value(df, is_selected, column, lit(None))


def inject_orphans(
    df: DataFrame, rng: Draws, parent_df: DataFrame, key: str, rate: float
) -> DataFrame:
    """Set the foreign key `key` to a value just above the maximum key in `parent_df`."""
    max_id = parent_df.agg(coalesce(F.max(key), lit(0))).scalar()
    orphan_id = max_id + rng.integer("orphan.id", 1, ORPHAN_ID_SPREAD)
    return _stage_injected_value(
        df, build_fraction_sample_filter(df, rate, rng, "orphan"), key, orphan_id
    )


def inject_out_of_window(
    df: DataFrame, rng: Draws, timestamp_column: str, window: MonthWindow, rate: float
) -> DataFrame:
    """Move timestamps to the days just before or just after the month, with equal probability."""
    drift_seconds = DRIFT_DAYS * DAY
    is_before_window = rng.chance("drift.side", 0.5)
    range_start = when(
        is_before_window, add_seconds(window.start, -drift_seconds)
    ).otherwise(window.end)
    drifted_ts = add_seconds(range_start, rng.below("drift.time", drift_seconds))
    return _stage_injected_value(
        df,
        build_fraction_sample_filter(df, rate, rng, "drift"),
        timestamp_column,
        drifted_ts,
    )


def inject_event_anomalies(
    events: DataFrame,
    rng: Draws,
    users: DataFrame,
    window: MonthWindow,
    rates: AnomalyRates,
) -> DataFrame:
    """Apply orphan user ids, null event types and out-of-window times, each sampled separately."""
    events = apply_injected_anomalies(
        inject_orphans(events, rng, users, "user_id", rates.orphan_user)
    )
    events = apply_injected_anomalies(
        inject_nulls(events, rng, "event_type", rates.missing_event_type)
    )
    staged_df = inject_out_of_window(
        events, rng, "event_ts", window, rates.out_of_window
    )
    return apply_injected_anomalies(staged_df)


def inject_backdated(
    transactions: DataFrame, rng: Draws, users: DataFrame, start_ts: Column, rate: float
) -> DataFrame:
    """Replace one party with a late-signup user and backdate the transaction to before that signup.

    New timestamps are no earlier than `start_ts`. `swapped_role` identifies the replaced party.
    No rows are selected if there are no late signups.
    """
    late_signups = users.filter(
        col("signup_at") > add_seconds(start_ts, LATE_SIGNUP_DAYS * DAY)
    )
    late_signups = late_signups.select("user_id", "signup_at").toDF(
        "_late_user", "_late_signup"
    )
    is_sampled = build_fraction_sample_filter(transactions, rate, rng, "backdate")
    paired_df = sample_weighted(
        transactions.filter(is_sampled), rng, "backdate", late_signups, "_late_user"
    )
    combined_df = paired_df.unionByName(
        transactions.filter(~is_sampled), allowMissingColumns=True
    )

    is_selected = col("_late_user").isNotNull()
    combined_df = combined_df.withColumn(
        "swapped_role", when(is_selected, rng.choice("backdate.role", ROLES))
    )
    for role in ROLES:
        combined_df = _stage_injected_value(
            combined_df,
            col("swapped_role") == role,
            f"{role}_user_id",
            col("_late_user"),
        )
    backdated_ts = rng.time_between(
        "backdate.time", start_ts, add_seconds(col("_late_signup"), -MINUTE)
    )
    return _stage_injected_value(
        combined_df, is_selected, "created_at", backdated_ts
    ).drop("_late_user", "_late_signup")


def inject_duplicate_keys(
    df: DataFrame, rng: Draws, index_column: str, key: str, rate: float
) -> DataFrame:
    """Simulate retries by copying the original `key` of a uniformly sampled earlier row.

    `index_column` must be contiguous and zero-based. Tables with under three rows are unchanged.
    """
    row_count = df.count()
    has_earlier_row = col(index_column) > 0
    num_duplicates = sample_size(row_count, rate) if row_count > 2 else 0
    is_selected = has_earlier_row & build_exact_sample_filter(
        df.filter(has_earlier_row), num_duplicates, rng, "duplicate"
    )
    source_df = df.select(index_column, key).toDF("_donor", "_donor_key")
    target_df = df.filter(is_selected).withColumn(
        "_donor", rng.below("duplicate.donor", col(index_column))
    )
    return _merge_rekeyed_rows(
        df, is_selected, target_df.join(source_df, "_donor").drop("_donor"), key
    )


def inject_guaranteed_duplicate_keys(
    df: DataFrame, rng: Draws, key: str, rate: float
) -> DataFrame:
    """Inject duplicates by copying `key` from rows whose own key stays unchanged.

    In `inject_duplicate_keys`, a source row can also be rekeyed, so its key may not be duplicated.
    Here each selected row adds exactly one duplicate, so audit counts can be checked exactly.
    """
    row_count = df.count()
    num_duplicates = min(sample_size(row_count, rate), row_count - 1)
    is_selected = build_exact_sample_filter(df, num_duplicates, rng, "surplus")
    is_source = ~is_selected & build_exact_sample_filter(
        df, 2 * num_duplicates, rng, "surplus"
    )
    source_df = df.filter(is_source).select(col(key).alias("_donor_key"))
    target_df = sample_weighted(
        df.filter(is_selected), rng, "surplus", source_df, "_donor_key"
    )
    return _merge_rekeyed_rows(df, is_selected, target_df, key)


def _merge_rekeyed_rows(
    df: DataFrame, is_selected: Column, target_df: DataFrame, key: str
) -> DataFrame:
    """Union the selected rows with those that bypassed the join, and stage the new keys."""
    combined_df = df.filter(~is_selected).unionByName(
        target_df, allowMissingColumns=True
    )
    return _stage_injected_value(combined_df, is_selected, key, col("_donor_key")).drop(
        "_donor_key"
    )


def _stage_injected_value(
    df: DataFrame, is_selected: Column, column: str, value: Column
) -> DataFrame:
    new_value = when(col("hit"), value).otherwise(col(column))
    return df.withColumn("hit", is_selected).withColumn(f"new_{column}", new_value)
