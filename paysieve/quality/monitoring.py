"""Data quality monitoring: anomaly counts by day, client and candidate reporting month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, to_date, when

from paysieve.operators.calendar import MonthWindow
from paysieve.operators.reshape import (
    explode_rows,
    count_by_condition,
    sum_columns,
    union_all,
)
from paysieve.quality.audit import (
    EVENT_COUNTERS,
    count_event_anomalies,
    count_transaction_anomalies,
)
from paysieve.schemas import Tables


def daily_quality_alerts(
    raw: Tables, factor: int = 3, min_rows: int = 100
) -> DataFrame:
    """Compute daily rates of five anomalies and alert above `factor` times the overall rate.

    Days with fewer than `min_rows` rows are too noisy to alert on. Rows with a null timestamp are
    grouped under a null day.
    """
    transactions = raw.transactions.withColumn("day", to_date("created_at"))
    events = raw.app_events.withColumn("day", to_date("event_ts"))
    daily_transaction_counts = (
        union_all(
            [
                count_transaction_anomalies(transactions, raw.users, ["day"]),
                _count_daily_duplicates(transactions),
            ]
        )
        .groupBy("day")
        .agg(
            *sum_columns(
                ["transaction_count", "missing_amount", "repeated_id", "before_signup"]
            )
        )
    )
    transaction_checks = {
        "transactions_missing_amount": "missing_amount",
        "transactions_duplicate_transaction_id": "repeated_id",
        "transactions_before_signup_or_unknown_signup": "before_signup",
    }
    daily_event_counts = count_event_anomalies(
        events, raw.users, MonthWindow(None), ["day"]
    )
    event_checks = {
        "app_events_missing_event_type": "missing_type",
        "app_events_orphan_user_id": "orphan_user",
    }
    daily_df = _unpivot_checks(
        daily_transaction_counts, "transaction_count", transaction_checks
    ).unionByName(_unpivot_checks(daily_event_counts, "event_count", event_checks))

    # Compare rates by cross-multiplying counts. Use decimals, as the products can exceed 64 bits.
    day_rows, bad_rows = (
        col(name).cast("decimal(18,0)") for name in ("day_rows", "bad_rows")
    )
    anomaly_window = Window.partitionBy("anomaly")
    total_rows, total_bad_rows = (
        F.sum(name).over(anomaly_window) for name in ("day_rows", "bad_rows")
    )
    alert = (day_rows >= min_rows) & (
        bad_rows * total_rows > day_rows * (total_bad_rows * factor)
    )
    bad_rate = col("bad_rows") / col("day_rows")
    return daily_df.withColumns({"bad_rate": bad_rate, "alert": alert})


def event_defects_by_client(
    events: DataFrame, users: DataFrame, window: MonthWindow
) -> DataFrame:
    """Count event defects by device and OS version, with device subtotals and a grand total."""
    level = when(grouping("device") == 1, "all").when(grouping("os") == 1, "device")
    rollup_df = (
        count_event_anomalies(events, users, window, ["device", "os"])
        .rollup("device", "os")
        .agg(level.otherwise("os").alias("level"), *sum_columns(EVENT_COUNTERS))
    )
    # A rollup of empty input has no grand total row, but the report must always include one.
    grand_total = events.sparkSession.range(1).select(lit("all").alias("level"))
    with_total = union_all([rollup_df, grand_total])
    return with_total.groupBy("level", "device", "os").agg(*sum_columns(EVENT_COUNTERS))


def reporting_windows(
    events: DataFrame, windows: Mapping[str, MonthWindow]
) -> DataFrame:
    """Count the events before, inside and after each named month, in one scan.

    A single early outlier transaction shifts an inferred month and leaves every daily metric
    empty. Comparing the candidate windows exposes this.
    """
    event_ts = col("event_ts")
    conditions, report_rows = {}, []
    for source, window in windows.items():
        buckets = {
            "events_before": event_ts < window.start,
            "events_inside": window.contains(event_ts),
            "events_after": event_ts >= window.end,
        }
        conditions |= {
            f"{source}_{bucket}": condition for bucket, condition in buckets.items()
        }
        report_rows.append(
            {
                "source": source,
                "window_start": to_date(window.start),
                "window_end": to_date(window.end),
                **{bucket: col(f"{source}_{bucket}") for bucket in buckets},
            }
        )
    return events.agg(*count_by_condition(conditions)).select(explode_rows(report_rows))


def _count_daily_duplicates(transactions: DataFrame) -> DataFrame:
    """Count rows per duplicate id and day, pre-aggregating to reduce the window's input."""
    daily_counts = (
        transactions.dropna(subset="transaction_id")
        .groupBy("transaction_id", "day")
        .count()
    )
    is_duplicate = F.sum("count").over(Window.partitionBy("transaction_id")) > 1
    return daily_counts.select(
        "day", when(is_duplicate, col("count")).alias("repeated_id")
    )


def _unpivot_checks(
    daily_counts: DataFrame, total_col: str, checks: Mapping[str, str]
) -> DataFrame:
    return daily_counts.select(
        explode_rows(
            {
                "anomaly": check,
                "day": col("day"),
                "day_rows": col(total_col),
                "bad_rows": col(count_col),
            }
            for check, count_col in checks.items()
        )
    )
