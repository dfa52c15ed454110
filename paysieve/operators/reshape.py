"""Helpers for reshaping aggregates into small reports without recomputing them."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count_if, inline, lit, struct
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune, unlike one from `createDataFrame`."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each one's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def merge_measures(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames of different measures, each with one row per key (one row if no keys)."""
    unioned = union_all(dfs)
    measures = (F.max(name).alias(name) for name in unioned.columns if name not in keys)
    return unioned.groupBy(*keys).agg(*measures)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator for `select` that explodes each input row into the given rows, in order."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def sum_columns(column_names: Iterable[str]) -> list[Column]:
    """Build sum aggregates that keep their column names and return 0 for empty input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in column_names]


def count_by_condition(conditions: Mapping[str, Column]) -> list[Column]:
    """Build aggregates that count the rows matching each named condition."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]
