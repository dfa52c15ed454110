"""Overwrite Parquet tables and register them as SQL views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, to_date

from paysieve.schemas import TABLE_SPECS, Tables, TableSpec
from paysieve.session import run_concurrently


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return a scan of the written data."""
    # Force static mode: a session-level dynamic mode would leave stale partitions not in `df`.
    return _overwrite(df, path, partition_by, "static")


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the full table."""
    return _overwrite(df, path, partition_by, "dynamic")


def replace_tables(
    tables: Mapping[str, DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Run `replace_table` on several tables concurrently, writing each to `<out_dir>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(replace_table, df, f"{out_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def write_by_day(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Write a table partitioned by `day`, sorted so that file statistics enable data skipping.

    Range partitioning spreads a skewed day or user across multiple files. The input partition id
    is the last range key, so even large groups of identical rows can be split.
    """
    sort_cols = ["day", *spec.cluster_by, spec.time_column]
    sorted_df = (
        df.withColumns(
            {"day": to_date(spec.time_column), "_origin": spark_partition_id()}
        )
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )
    return replace_table(sorted_df, path, partition_by=["day"])


def register_views(tables: Tables, prefix: str = "") -> list[str]:
    """Create or replace a temp view named `<prefix><table>` for each table and return the names."""
    names = [f"{prefix}{spec.name}" for spec in TABLE_SPECS]
    for name, df in zip(names, tables):
        df.createOrReplaceTempView(name)
    return names


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
