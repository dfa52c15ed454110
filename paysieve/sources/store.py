"""Storage for loaded tables, published atomically and optimized for reads by time and user.

    <folder>/load-000003-<id>/transactions/day=2026-01-05/    one daily partition
    <folder>/load-000003-<id>/_PUBLISHED                      commit marker, written last

Each load writes to its own directory, which becomes visible only once the marker exists, so a load
that fails at any point leaves existing tables intact. Deleting old loads is left to retention rules.
"""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import DateType

from paysieve.schemas import TABLE_SPECS, USERS, Tables, TableSpec
from paysieve.workspace import draft_folder, glob_paths

DAY = "day"

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class TableStore:
    """A versioned table store. Each table is read from the latest published load containing it."""

    spark: SparkSession
    folder: str

    def new_load(self) -> AbstractContextManager[str]:
        """Open a staging directory that is published if the block succeeds and deleted otherwise."""
        load_numbers = (
            int(re.search(r"load-(\d+)-\w+$", load)[1]) for load in self._published()
        )
        prefix = f"{self.folder}/load-{max(load_numbers, default=0) + 1:06}-"
        return draft_folder(self.spark, prefix, _PUBLISHED_MARKER)

    def locations(self, *names: str) -> list[str]:
        """Return the paths of the named tables from a consistent snapshot."""
        loads = self._published()

        def resolve_location(name: str) -> str:
            for load in loads:
                if glob_paths(self.spark, f"{load}/{name}"):
                    return f"{load}/{name}"
            raise FileNotFoundError(
                f"no table {name} has been loaded into {self.folder}"
            )

        return [resolve_location(name) for name in names]

    def table(self, spec: TableSpec) -> DataFrame:
        """Read one table. Transactions and events include a `day` column for partition pruning."""
        return self._scan(spec, *self.locations(spec.name))

    def tables(self) -> Tables:
        """Read the three tables with only their declared columns."""
        return Tables(*(df.drop(DAY) for df in self.tables_by_day()))

    def tables_by_day(self) -> Tables:
        """Read the three tables from a consistent snapshot, keeping any `day` partition column."""
        return Tables(*map(self._scan, TABLE_SPECS, self.locations(*Tables._fields)))

    def _scan(self, spec: TableSpec, location: str) -> DataFrame:
        schema = spec.schema if spec is USERS else spec.schema.add(DAY, DateType())
        return self.spark.read.schema(schema).parquet(location)

    def _published(self) -> list[str]:
        markers = glob_paths(self.spark, f"{self.folder}/load-*/{_PUBLISHED_MARKER}")
        return sorted((marker.rpartition("/")[0] for marker in markers), reverse=True)


def write_table(rows: DataFrame, spec: TableSpec, load: str) -> DataFrame:
    """Write a table to a new load, sorted for data skipping, and return a scan of the written data.

    The rebalance hint lets Spark split skewed days using runtime statistics, so `rows` is computed
    once and never sampled.
    """
    partition_cols = [] if spec is USERS else [DAY]
    if partition_cols:
        rows = rows.withColumn(DAY, to_date(spec.time_column)).hint("rebalance", DAY)
    sorted_df = rows.sortWithinPartitions(
        *partition_cols, *spec.cluster_by, spec.time_column
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(
        f"{load}/{spec.name}", compression="zstd"
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(f"{load}/{spec.name}")
        .drop(DAY)
    )
