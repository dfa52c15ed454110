"""Payment time series: daily volume, running net positions and duplicate payment detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, to_date

from paysieve.functions import money
from paysieve.functions.times import seconds_between
from paysieve.operators.calendar import build_date_spine, fill_gaps
from paysieve.operators.joins import attach_scalars
from paysieve.operators.ordered import add_previous_row, add_running_sum
from paysieve.operators.reshape import explode_rows
from paysieve.workspace import materialize


def compute_daily_volume_trend(payments: DataFrame) -> DataFrame:
    """Compute daily volume per currency, with a seven-day moving average and a running total.

    All currencies share one date range, from the first payment to the last. Gaps are zero-filled.
    """
    daily = materialize(
        payments.groupBy("currency", to_date("created_at").alias("day")).agg(
            count("*").alias("payment_count"),
            money.total(col("amount")).alias("volume"),
        )
    )
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spine = build_date_spine(
        attach_scalars(daily.select("currency").distinct(), bounds), "first", "last"
    )
    window_spec = Window.partitionBy("currency").orderBy("day")
    return fill_gaps(spine, daily, ["currency", "day"]).withColumns(
        {
            "volume_7d_mean": avg("volume").over(
                window_spec.rowsBetween(-6, Window.currentRow)
            ),
            "cumulative_volume": F.sum("volume").over(window_spec),
        }
    )


def compute_running_net_position(payments: DataFrame) -> DataFrame:
    """Return a debit and a credit per payment, with the exact running net per user and currency."""
    amount = col("amount")
    legs = (("sender", -amount), ("receiver", amount))
    entries = payments.select(
        "transaction_id",
        "currency",
        "created_at",
        explode_rows(
            {
                "leg": leg,
                "role": role,
                "user_id": col(f"{role}_user_id"),
                "delta": money.exact(d),
            }
            for leg, (role, d) in enumerate(legs)
        ),
    )
    keys = ["user_id", "currency"]
    order_by = ["created_at", "transaction_id", "leg"]
    ledger = add_running_sum(entries, keys, order_by, col("delta"), "net_position")
    return ledger.select(
        "transaction_id", "role", *keys, "created_at", "delta", "net_position"
    )


def find_suspected_duplicate_payments(
    payments: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find payments repeated within `within_seconds` with the same parties, amount and currency.

    These are retries that were assigned a new id, so deduplication by id misses them.
    """
    keys = ["sender_user_id", "receiver_user_id", "amount", "currency"]
    order_by = ["created_at", "transaction_id"]
    pairs = add_previous_row(
        payments.select(*keys, *order_by), keys, order_by, "previous"
    ).select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        *keys,
        seconds_between(col("previous.created_at"), col("created_at")).alias(
            "gap_seconds"
        ),
    )
    return pairs.filter(col("gap_seconds") <= within_seconds)
