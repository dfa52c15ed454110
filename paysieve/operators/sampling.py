"""Exact, stratified and weighted sampling that is deterministic regardless of partitioning."""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, when

from paysieve.functions.categories import lookup_with_default
from paysieve.functions.draws import RANDOM_BITS, Draws
from paysieve.operators.joins import attach_scalars, lookup_join
from paysieve.operators.ordered import add_row_number
from paysieve.workspace import materialize, with_reliable_size_estimate

# Each exact sampling pass collects at most 2^12 counts and narrows the search by the same factor.
_BITS_PER_PASS = 12


def sample_size(row_count: int, rate: float) -> int:
    """Return `row_count * rate` rounded down, but at least 1 for non-empty input."""
    return min(row_count, max(1, math.floor(row_count * Fraction(str(rate)))))


def build_exact_sample_filter(df: DataFrame, size: int, rng: Draws, tag: str) -> Column:
    """Build a filter matching exactly `size` uniformly sampled rows of `df`, or all if it has fewer.

    The key of `rng` must be unique. The sample is the rows with the lowest random values, so only
    the cutoff has to be found. Successively finer histograms locate it in a few scans of the key
    columns; the table is neither sorted nor shuffled.
    """
    if size <= 0:
        return lit(False)
    random_value, candidates = rng.bits(tag), df
    for shift_bits in range(RANDOM_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        bucket = shiftright(random_value, shift_bits)
        histogram = sorted(candidates.groupBy(bucket).count().collect())
        cumulative_counts = [0, *itertools.accumulate(count for _, count in histogram)]
        if size > cumulative_counts[-1]:
            return lit(True)
        cutoff_index = bisect.bisect_left(cumulative_counts, size) - 1
        cutoff_bucket, bucket_size = histogram[cutoff_index]
        candidates = df.filter(bucket == cutoff_bucket)
        size = size - cumulative_counts[cutoff_index]
        if bucket_size <= 2**_BITS_PER_PASS:
            break

    # Use the key as a tiebreaker in the rare case of equal random values.
    sort_key = struct(
        random_value, *(col(key_col).cast("string") for key_col in rng.key)
    )
    cutoff = (
        candidates.select(sort_key.alias("rank")).orderBy("rank").take(size)[-1]["rank"]
    )
    return sort_key <= struct(lit(cutoff[0]).cast("bigint"), *map(lit, cutoff[1:]))


def build_fraction_sample_filter(
    df: DataFrame, rate: float, rng: Draws, tag: str
) -> Column:
    """Build an exact sample filter for a fraction of `df`, sized by `sample_size`."""
    return build_exact_sample_filter(df, sample_size(df.count(), rate), rng, tag)


def flag_by_stratum(
    df: DataFrame,
    rng: Draws,
    stratum: str,
    rates: Mapping,
    default_rate: float,
    minimum: int = 0,
) -> DataFrame:
    """Add each row's stratum `rate`, and set `flagged` with that probability.

    If fewer than `minimum` rows are sampled, flag all rows.
    """
    with_rates = df.withColumn(
        "rate", lookup_with_default(col(stratum), rates, float(default_rate))
    )
    is_sampled = rng.chance("stratum", col("rate"))
    minimum_check = (
        with_rates.filter(is_sampled)
        .limit(minimum)
        .agg((F.count("*") < minimum).alias("_too_few"))
    )
    flagged = attach_scalars(with_rates, minimum_check).withColumn(
        "flagged", is_sampled | col("_too_few")
    )
    return flagged.drop("_too_few")


def sample_weighted(
    df: DataFrame,
    rng: Draws,
    tag: str,
    population: DataFrame,
    key: str,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Join each row of `df` to one row of `population`, sampled by weight with replacement.

    `weight` is a low-cardinality expression over `population`, such as a lookup by group.
    Each row samples a weight class and then a row index within it, which becomes the equi-join
    key. If `population` is empty, the added columns are null.
    """
    indexed = materialize(
        add_row_number(
            population.withColumn("_weight", lit(weight)), [], ["_weight", key], "_seat"
        )
    )
    weight_classes = (
        indexed.groupBy("_weight").agg(F.min("_seat"), F.count("*")).collect()
    )
    sampled_index = lit(None).cast("bigint")
    if weight_classes:
        total_weights = {
            start: row_weight * count
            for row_weight, start, count in sorted(weight_classes)
        }
        class_start = rng.weighted(f"{tag}.class", total_weights)
        class_size = lookup_with_default(
            class_start, {start: count for _, start, count in weight_classes}, 0
        )
        sampled_index = class_start + rng.below(f"{tag}.seat", class_size)
    return (
        df.withColumn("_seat", sampled_index)
        .join(indexed, "_seat", "left")
        .drop("_seat", "_weight")
    )


def pair_within_group(
    df: DataFrame,
    rng: Draws,
    members: DataFrame,
    key: str,
    group: str,
    same_group: float,
) -> DataFrame:
    """Pair each row's member with another, sampled from its group with probability `same_group`.

    Otherwise, or if the member is alone in its group, the partner is any other member. Adds
    `<group>`, `partner_<key>` and `partner_<group>`; rows of non-members are dropped.

    Members are indexed so that each group is a contiguous range. Adding a random non-zero offset,
    wrapping within the group's range or the whole table, avoids self-pairs without retries.
    """
    indexed = materialize(
        add_row_number(members.select(key, group), [], [group, key], "_seat")
    )
    member_count = indexed.count()
    if member_count == 1:
        raise ValueError("a partner cannot be drawn from a single member")
    group_ranges = indexed.groupBy(group).agg(
        F.min("_seat").alias("_first"), F.count("*").alias("_size")
    )
    with_ranges = materialize(
        lookup_join(
            indexed, with_reliable_size_estimate(group_ranges), [group], null_safe=True
        )
    )
    member_rows = lookup_join(df, with_ranges, [key], "inner")

    use_same_group = rng.chance("partner.scope", same_group) & (col("_size") > 1)
    range_start = when(use_same_group, col("_first")).otherwise(0)
    range_size = when(use_same_group, col("_size")).otherwise(member_count)
    offset = 1 + rng.below("partner.seat", range_size - 1)
    shifted = member_rows.withColumn(
        "_seat", range_start + (col("_seat") - range_start + offset) % range_size
    )
    partners = indexed.toDF(f"partner_{key}", f"partner_{group}", "_seat")
    return shifted.join(partners, "_seat").drop("_seat", "_first", "_size")
