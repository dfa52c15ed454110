"""Data profiling: row counts, null counts and daily summaries of any table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date, try_divide

from paysieve.operators.reshape import (
    explode_rows,
    count_by_condition,
    union_with_labels,
)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels("table_name", counts)


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and null rate of every column, scanning each table once."""
    counts = union_with_labels(
        "table_name", {name: _count_column_nulls(df) for name, df in tables.items()}
    )
    return counts.withColumn("null_rate", try_divide("null_count", "row_count"))


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count` and number of `null_cells`, for reconciling a load."""
    per_table = count_nulls(tables).groupBy("table_name", "row_count")
    return per_table.agg(F.sum("null_count").alias("null_cells"))


def count_daily_distinct(
    df: DataFrame, time_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return the row count, exact distinct ID count, and first and last timestamp per `day`."""
    return df.groupBy(to_date(time_col).alias("day")).agg(
        count("*").alias("row_count"),
        count_distinct(id_col).alias(output_col),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
    )


def _count_column_nulls(df: DataFrame) -> DataFrame:
    totals = df.agg(
        count("*").alias("_rows"),
        *count_by_condition({name: col(name).isNull() for name in df.columns}),
    )
    return totals.select(
        explode_rows(
            {"column_name": name, "row_count": col("_rows"), "null_count": col(name)}
            for name in df.columns
        )
    )
