"""Duplicate key detection and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from paysieve.operators.joins import lookup_join, prefilter
from paysieve.workspace import with_reliable_size_estimate


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the `row_count` for each value of `key`, including null."""
    return df.groupBy(key).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once, with their `row_count`."""
    return count_by_key(df, key).filter(col(key).isNotNull() & (col("row_count") > 1))


def summarize_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row counting duplicate keys, their rows, and the rows beyond the first per key."""
    total_rows = coalesce(F.sum("row_count"), lit(0))
    return find_duplicate_keys(df, key).agg(
        count("*").alias("distinct_ids"),
        total_rows.alias("rows_total"),
        (total_rows - count("*")).alias("extra_rows"),
    )


def get_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate non-null key, including the first occurrence."""
    return lookup_join(
        df,
        with_reliable_size_estimate(find_duplicate_keys(df, key).select(key)),
        [key],
        "left_semi",
    )


def flag_duplicates(
    df: DataFrame, key: str, flag_col: str, *, rare: bool = False
) -> DataFrame:
    """Add `flag_col`, true for every row whose non-null key occurs more than once.

    Only the key column is shuffled, as long as the duplicate keys are few enough to broadcast.
    If duplicates are `rare`, string keys are shuffled as hashes, and in full only if a hash repeats.
    """
    candidates = df.select(key)
    if rare and df.schema[key].dataType == StringType():
        hashed = candidates.dropna().withColumn("_hash", xxhash64(key))
        candidates = prefilter(
            hashed,
            with_reliable_size_estimate(
                find_duplicate_keys(hashed, "_hash").select("_hash")
            ),
        )
    duplicate_keys = with_reliable_size_estimate(
        find_duplicate_keys(candidates, key).select(key, lit(True).alias(flag_col))
    )
    return lookup_join(df, duplicate_keys, [key]).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the row number limit in every map task before the shuffle, so a hot key
    shuffles at most `limit` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key. Deterministic if `order_by` breaks ties between distinct rows."""
    return get_top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    is_eligible: Column,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`, true for exactly one eligible row per key, the first by `order_by`.

    All rows are kept, so none can be filtered before the shuffle. To avoid skew, ranking runs in
    two stages: per key and input partition, then per key over only the top rows from the first
    stage. The remaining rows stay distributed, even if they are exact duplicates.
    """

    def is_first_candidate(is_candidate: Column) -> Column:
        window = Window.partitionBy(*keys, "_heat").orderBy(
            is_candidate.desc(), *order_by
        )
        return is_candidate & (row_number().over(window) == 1)

    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn(flag_col, is_first_candidate(coalesce(is_eligible, lit(False))))
        .withColumn("_heat", when(~col(flag_col), col("_heat")))
        .withColumn(flag_col, is_first_candidate(col(flag_col)))
        .drop("_heat")
    )
