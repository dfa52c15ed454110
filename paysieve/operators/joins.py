"""Joins from a large, possibly skewed table to a dimension, a one-row table or a time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    last,
    sequence,
    struct,
    when,
)

from paysieve.functions.times import epoch_seconds
from paysieve.operators.skew import SALT, HotKeys
from paysieve.workspace import is_broadcastable, with_reliable_size_estimate

JoinType = Literal["left", "inner", "left_semi", "left_anti"]

# As-of join bucket width, as a multiple N of the tolerance. About 1 in N right rows is replicated.
_TOLERANCES_PER_BUCKET = 4


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    null_safe: bool = False,
    skew_like: DataFrame | HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `fact` to a dimension that has at most one row per key, keeping `fact`'s column order.

    A dimension within the broadcast threshold is broadcast. A larger one uses a shuffle join,
    with the hot keys of `fact` salted. Detecting them takes an extra scan of the join keys; if
    that is expensive, pass a materialized table with a similar key distribution, or its hot keys,
    as `skew_like`. To preserve predicate pushdown for downstream filters, pass high-cardinality
    columns to derive the salt from as `spread_by`.
    """
    dimension = _align_key_types(fact, dimension, keys)
    if is_broadcastable(dimension):
        dimension = broadcast(dimension)
    else:
        skew_source = fact if skew_like is None else skew_like
        hot_keys = (
            skew_source
            if isinstance(skew_source, HotKeys)
            else HotKeys.of(skew_source, keys)
        )
        fact = hot_keys.spread(fact, keys, spread_by)
        dimension = hot_keys.replicate(dimension, keys)
        keys = [*keys, *hot_keys.salt_columns]
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    joined = fact.join(dimension.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(SALT, *key_aliases.values())


def lookup_join_by_role(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Sequence[str],
    how: JoinType = "left",
    *,
    skew_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join a role-playing dimension on each `<role>_<key>`, prefixing its columns with the role."""
    key_sets = [[f"{role}_{key}"] for role in roles]
    if is_broadcastable(dimension) or isinstance(skew_like, HotKeys):
        hot_keys_per_role = [skew_like] * len(roles)
    else:
        hot_keys_per_role = HotKeys.of_each(
            fact if skew_like is None else skew_like, key_sets
        )
    for role, keys, hot_keys in zip(roles, key_sets, hot_keys_per_role):
        role_dimension = dimension.toDF(
            *(f"{role}_{name}" for name in dimension.columns)
        )
        fact = lookup_join(fact, role_dimension, keys, how, skew_like=hot_keys)
    return fact


def find_missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null foreign key values that are missing from `parent`.

    There are usually few, so they may be broadcastable even when `parent` is not. Joining to them
    instead avoids shuffling a wide table.
    """
    child_keys = child.select(key).filter(col(key).isNotNull()).distinct()
    parent_keys = parent.select(key)
    if is_broadcastable(parent_keys):
        parent_keys = broadcast(parent_keys)
    return with_reliable_size_estimate(child_keys.join(parent_keys, key, "left_anti"))


def get_matched_rows(
    child: DataFrame, parent: DataFrame, key: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `child` whose foreign key exists in `parent`."""
    if is_broadcastable(parent.select(key)):
        return lookup_join(child, parent.select(key), [key], "left_semi")
    non_null_rows = child.filter(col(key).isNotNull())
    return lookup_join(
        non_null_rows,
        find_missing_keys(child, parent, key),
        [key],
        "left_anti",
        spread_by=spread_by,
    )


def get_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the rows of `child` whose foreign key is non-null and missing from `parent`."""
    return lookup_join(child, find_missing_keys(child, parent, key), [key], "left_semi")


def prefilter(df: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `filter_keys` if they can be broadcast; otherwise return `df` unchanged.

    Use only where extra rows affect performance but not results.
    """
    return (
        df.join(broadcast(filter_keys), filter_keys.columns, "left_semi")
        if is_broadcastable(filter_keys)
        else df
    )


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, as scalar subqueries."""
    return df.withColumns(
        {name: scalars.select(name).scalar() for name in scalars.columns}
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    tolerance_seconds: int,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Left-join each `left` row to the nearest `right` row with the same key within the tolerance.

    'backward' matches the same time or earlier, 'forward' the same time or later. Ties between
    right rows in the same second resolve to the smallest row, compared column by column. Apart
    from the join key, the two sides must not share column names.

    Avoids a range join by unioning both sides and sorting them within short time buckets. Buckets
    that are still skewed are salted. `left` is scanned twice.
    """
    sign = {"backward": 1, "forward": -1}[direction]
    bucket_width = max(1, tolerance_seconds) * _TOLERANCES_PER_BUCKET
    signed_seconds = col("_second")
    bucket_keys = [key, "_bucket"]
    bucket = floor(signed_seconds / bucket_width)
    last_bucket = floor((signed_seconds + tolerance_seconds) / bucket_width)

    probes = left.withColumn("_second", sign * epoch_seconds(col(left_time_col)))
    probes = probes.withColumn("_bucket", bucket)
    candidates = (
        _align_key_types(left, right, [key])
        .filter(col(key).isNotNull() & col(right_time_col).isNotNull())
        .groupBy(key, (sign * epoch_seconds(col(right_time_col))).alias("_second"))
        .agg(
            F.min(struct(*(name for name in right.columns if name != key))).alias(
                "_row"
            )
        )
        .withColumn("_bucket", explode(sequence(bucket, last_bucket)))
    )
    hot_keys = HotKeys.of(probes, bucket_keys)
    timeline = hot_keys.spread(probes, bucket_keys).unionByName(
        hot_keys.replicate(candidates, bucket_keys), allowMissingColumns=True
    )

    is_probe = col("_row").isNull()
    window = (
        Window.partitionBy(*bucket_keys, *hot_keys.salt_columns)
        .orderBy(signed_seconds, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    gap_seconds = signed_seconds - F.max(when(~is_probe, signed_seconds)).over(window)
    match = when(
        gap_seconds <= tolerance_seconds, last("_row", ignorenulls=True).over(window)
    )
    return (
        timeline.withColumn("_match", match)
        .filter(is_probe)
        .select(*left.columns, "_match.*")
    )


def _align_key_types(
    reference: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the keys to their types in `reference`, so both sides of a salted join hash the same."""
    return df.withColumns(
        {key: col(key).try_cast(reference.schema[key].dataType) for key in keys}
    )
