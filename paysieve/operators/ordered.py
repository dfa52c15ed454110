"""Running sums, previous rows, row numbers and medians for groups of any size.

A standard window processes a whole group in one task. These operators range-partition the table
by (keys, order_by) into evenly sized slices, so a skewed group spans many slices. Each slice runs
its own window, with summary rows carrying in the group's aggregates from the other slices.

Null is treated as a regular key value. Ordering is ascending, and should be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from paysieve.operators.reshape import explode_rows, union_all
from paysieve.workspace import materialize

_SLICE = "_slice"
_VALUE = "_value"
_SIDE = "_side"

# Values of the side column: summary rows sort before and after the data rows of their slice.
_BEFORE, _REAL, _AFTER = -1, 0, 1

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def add_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add the sum of `value` up to and including each row, and optionally the group total."""
    partitioned = _range_partition(df, keys, order_by).withColumn(_VALUE, value)
    preceding_window = Window.partitionBy(_build_group_key(keys)).rowsBetween(
        _FIRST, -1
    )
    partial_sums = _summarize_boundary_groups(
        partitioned, keys, F.sum(_VALUE)
    ).withColumns(
        {
            "_earlier": F.sum(_VALUE).over(preceding_window.orderBy(asc(_SLICE))),
            "_later": F.sum(_VALUE).over(preceding_window.orderBy(desc(_SLICE))),
        }
    )
    offsets = [
        {_SIDE: _BEFORE, _VALUE: col("_earlier")},
        {_SIDE: _AFTER, _VALUE: col("_later")},
    ]
    summary_rows = partial_sums.select(_SLICE, *keys, explode_rows(offsets))

    slice_window = _build_slice_window(keys, order_by)
    sums = {
        output_col: F.sum(_VALUE).over(
            slice_window.rowsBetween(_FIRST, Window.currentRow)
        )
    }
    if total_col:
        sums[total_col] = F.sum(_VALUE).over(slice_window.rowsBetween(_FIRST, _LAST))
    return _compute_window_columns(partitioned, summary_rows, sums)


def add_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the previous row's `order_by` columns, or null for a group's first row."""
    partitioned = _range_partition(df, keys, order_by).withColumn(
        _VALUE, struct(*order_by)
    )
    group_window = Window.partitionBy(_build_group_key(keys)).orderBy(_SLICE)
    summary_rows = _summarize_boundary_groups(
        partitioned, keys, F.max(_VALUE)
    ).withColumns({_VALUE: lag(_VALUE).over(group_window), _SIDE: lit(_BEFORE)})
    return _compute_window_columns(
        partitioned,
        summary_rows,
        {output_col: lag(_VALUE).over(_build_slice_window(keys, order_by))},
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 0 without gaps. With no keys, number the whole table."""
    numbered = add_running_sum(df, keys, order_by, lit(1), output_col)
    return numbered.withColumn(output_col, col(output_col) - 1)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of non-null values, averaging the middle two for an even count.

    The built-in `median` holds all of a group's distinct values in one task's memory.
    """
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    ranked = add_running_sum(
        histogram, keys, [value_col], col("_n"), "_through", "_size"
    )
    running_count = col("_through")
    group_size = col("_size")
    is_middle_value = (2 * running_count >= group_size) & (
        2 * (running_count - col("_n")) <= group_size
    )
    return (
        ranked.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and add slice IDs. Bounds are sampled, so materialize to keep them stable."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))


def _summarize_boundary_groups(
    partitioned: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate each slice's first and last group, the only ones that can span multiple slices.

    The broadcast has one row per shuffle partition, and the result at most two.
    """
    group_key = _build_group_key(keys)
    bounds = partitioned.groupBy(_SLICE).agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    is_boundary = (group_key == col("_first")) | (group_key == col("_last"))
    boundary_rows = (
        partitioned.join(broadcast(bounds), _SLICE).filter(is_boundary)
        if keys
        else partitioned
    )
    return boundary_rows.groupBy(_SLICE, *keys).agg(agg_expr.alias(_VALUE))


def _compute_window_columns(
    partitioned: DataFrame, summary_rows: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Compute window columns with one task per slice; hash partitioning would be unbalanced."""
    num_slices = max(1, len(partitioned.inputFiles()))
    return (
        union_all([partitioned.withColumn(_SIDE, lit(_REAL)), summary_rows])
        .repartitionById(num_slices, _SLICE)
        .withColumns(columns)
        .filter(col(_SIDE) == _REAL)
        .drop(_SLICE, _VALUE, _SIDE)
    )


def _build_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_SLICE, *keys).orderBy(_SIDE, *order_by)


def _build_group_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a single value with null-safe equality."""
    return struct(*keys) if keys else col(_SLICE).isNotNull()
