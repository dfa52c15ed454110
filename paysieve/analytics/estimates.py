"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from paysieve.operators.reshape import explode_rows
from paysieve.sources.parquet import replace_partitions

# A Theta sketch retains about 2^14 user hashes: at most 256 KB a day, with 0.8% standard error.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size takes about 400 KB and has a normalized rank error under 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384

# Per-partition sketches are first merged into this many shards, so no task merges them all.
_MERGE_FAN_IN = 64


def store_user_sketches(user_days: DataFrame, path: str) -> DataFrame:
    """Write one sketch of the distinct `user_id` values per `day` and return the stored table.

    Only partitions for days in `user_days` are overwritten, so days can be added incrementally.
    A union of Theta sketches depends only on the set of users. HyperLogLog sketches are smaller,
    but their estimate also depends on input order.
    """
    sketch = theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch")
    return replace_partitions(user_days.groupBy("day").agg(sketch), path, ["day"])


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate active users per day, week and month using only the daily sketches."""
    starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = explode_rows(
        {"grain": grain, "period_start": start} for grain, start in starts.items()
    )
    user_count = theta_sketch_estimate(theta_union_agg("sketch", _HLL_LG_CONFIG_K))
    by_period = sketches.select(periods, "sketch").groupBy("grain", "period_start")
    return by_period.agg(user_count.alias("active_users"))


def approx_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per currency. Each estimate is an amount present in the data.

    KLL compaction is randomized, so results on a large table can vary slightly between runs.
    `percentile_approx` is not used because merging many of its summaries is very slow.
    """
    size = _QUANTILE_SKETCH_SIZE
    ranks = lit([percentile / 100 for percentile in percentiles])
    shard_sketches = (
        _add_shard_column(payments)
        .groupBy("currency", "shard")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_double("amount", size).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch", size)
    summaries = shard_sketches.groupBy("currency").agg(
        F.sum("rows").alias("payment_count"),
        lit(list(percentiles)).alias("percentile"),
        kll_sketch_get_quantile_double(merged_sketch, ranks).alias("amount"),
    )
    pairs = inline(arrays_zip("percentile", "amount"))
    quantiles = summaries.select("currency", "payment_count", pairs)
    return quantiles.select("currency", "percentile", "payment_count", "amount")


def heavy_event_sources(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "ip", "session_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find the heavy hitters in each column in a single pass using frequent-items sketches.

    Returns every value with a frequency of at least `min_share`, and none below half of that.
    """
    # The sketch's error is at most 3.5 / max_items of the rows, which is under min_share / 4.
    max_items = lit(math.ceil(16 / min_share))
    cutoff = 0.75 * min_share
    values = events.select(
        explode_rows(
            {"column_name": name, "value": col(name).cast("string")} for name in columns
        )
    )
    sketches = (
        _add_shard_column(values)
        .groupBy("column_name", "shard")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), max_items).alias(
                "sketch"
            ),
            count("*").alias("events"),
        )
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_items).alias(
                "sketch"
            ),
            F.sum("events").alias("events"),
        )
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / cutoff))
    )
    return (
        sketches.select(
            "column_name", "events", inline(top_k).alias("value", "estimated_events")
        )
        .filter(
            col("value").isNotNull()
            & (col("estimated_events") >= cutoff * col("events"))
        )
        .drop("events")
    )


def _add_shard_column(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", spark_partition_id() % _MERGE_FAN_IN)
