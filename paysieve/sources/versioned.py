"""Versioned Parquet tables that support updates without a full rewrite.

Each write goes to a separate directory, identified by a version number:

    <path>/kind=snapshot/version=0/    the full table as of version 0
    <path>/kind=changes/version=1/     the rows inserted, updated or deleted by version 1

A directory becomes visible only after Spark writes its `_SUCCESS` marker, so partial writes are
never read. Rewriting a version overwrites only that directory. A streaming batch that reads the
table `before` its batch ID and writes under that ID is therefore idempotent. Concurrent writers
are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, to_date, unix_date, when
from pyspark.sql.types import DateType, StructType

from paysieve.operators.keys import deduplicate_by_key
from paysieve.operators.reshape import empty_table
from paysieve.schemas import INTEGER, TEXT, build_schema
from paysieve.workspace import glob_paths

# The change type column of a keyed table, and its possible values.
CHANGE = "change"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

# The partition column of a date-partitioned table.
STORED_DAY = "stored_day"

# Older directories are listed only if there is no snapshot among this many recent versions.
_RECENT_VERSIONS = 64

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/kind=(?P<kind>\w+)/version=(?P<version>\d+))/_SUCCESS"
)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table. If `keys` is set, reads return the latest row for each key.

    Key columns must not be null. `day_of` names a timestamp column whose date is used for
    partitioning. In a keyed table, that timestamp must be the same in all versions of a key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    day_of: str | None = None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return 1 + max((version for version, _, _ in self._complete()), default=-1)

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table contents by writing `df` as a snapshot."""
        self._write(_SNAPSHOT, version, df.select(*self.schema.names))

    def append(self, version: int, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and return a scan of only the written rows."""
        version_dir = self._write(_CHANGES, version, df.select(*self.schema.names))
        return self._scan([version_dir]).select(*self.schema.names)

    def upsert(self, version: int, df: DataFrame) -> DataFrame:
        """Insert, update or delete one row per key, according to the `CHANGE` column.

        Returns a scan of the written rows.
        """
        version_dir = self._write(
            _CHANGES, version, df.select(*self.schema.names, CHANGE)
        )
        return self._scan([version_dir]).select(*self.schema.names, CHANGE)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        Both filters are applied before versions are merged, so `where` may reference only the key
        columns, `day_of` and `STORED_DAY`. `matching` contains the distinct keys to read.
        """
        return self._current(before, where, matching).select(*self.schema.names)

    def read_unmerged(self, before: int) -> DataFrame:
        """Return every row that `read` would merge, along with its `version`.

        This lets callers merge only a subset of the keys.
        """
        return self._scan(self._live_folders(before)).select(
            *self.schema.names, CHANGE, "version"
        )

    def read_changes(self, version: int) -> DataFrame:
        """Read the keyed table as of `version`, with each row's change type in that version."""
        change_type = coalesce(
            when(col("version") == version, col(CHANGE)), lit(UNCHANGED)
        )
        return self._current(version + 1).select(
            *self.schema.names, change_type.alias(CHANGE)
        )

    def compact(self, before: int | None = None, beyond: int = 1) -> None:
        """Compact the live versions into one snapshot if their count exceeds `beyond`.

        Old directories are not deleted.
        """
        before = self.next_version() if before is None else before
        if len(self._live_folders(before)) > beyond:
            self.replace(before - 1, self.read(before))

    def _current(
        self,
        before: int | None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        def scan_with_filters(version_dirs: list[str]) -> DataFrame:
            df = (
                self._scan(version_dirs)
                if where is None
                else self._scan(version_dirs).filter(where)
            )
            return (
                df
                if matching is None
                else df.join(matching, list(self.keys), "left_semi")
            )

        version_dirs = self._live_folders(before)
        if not self.keys:
            return scan_with_filters(version_dirs)
        df = scan_with_filters(version_dirs[:1])
        if len(version_dirs) > 1:
            # The oldest directory holds most of the data. It is not shuffled as long as the
            # changes are small enough to broadcast.
            changes_df = scan_with_filters(version_dirs[1:])
            unchanged_df = df.join(
                changes_df.select(*self.keys), list(self.keys), "left_anti"
            )
            df = unchanged_df.unionByName(
                deduplicate_by_key(changes_df, self.keys, [desc("version")])
            )
        return df.filter(~col(CHANGE).eqNullSafe(DELETED))

    def _write(self, kind: str, version: int, df: DataFrame) -> str:
        version_dir = f"{self.path}/kind={kind}/version={version}"
        writer = df.write
        if self.day_of:
            dated_df = df.withColumn(STORED_DAY, to_date(self.day_of))
            writer = dated_df.hint("rebalance", STORED_DAY).write.partitionBy(
                STORED_DAY
            )
        writer.option("partitionOverwriteMode", "static")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("overwrite").parquet(version_dir)
        return version_dir

    def _scan(self, version_dirs: list[str]) -> DataFrame:
        metadata_columns = {
            CHANGE: TEXT,
            "kind": TEXT,
            "version": INTEGER,
            STORED_DAY: DateType(),
        }
        schema = StructType([*self.schema, *build_schema(**metadata_columns)])
        if not version_dirs:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*version_dirs)
        )

    def _live_folders(self, before: int | None) -> list[str]:
        """Return the directories of the latest snapshot and subsequent changes, oldest first."""
        live_dirs = []
        for version, kind, version_dir in (
            self._recent(before) if before else self._complete()
        ):
            if before is None or version < before:
                live_dirs = (
                    [version_dir] if kind == _SNAPSHOT else [*live_dirs, version_dir]
                )
        return live_dirs

    def _recent(self, before: int) -> list[tuple[int, str, str]]:
        """List the most recent committed directories prior to version `before`.

        Falls back to all committed directories if the recent ones cannot reconstruct the table.
        """
        version_range = range(max(0, before - _RECENT_VERSIONS), before)
        recent_commits = self._complete("{" + ",".join(map(str, version_range)) + "}")
        covers_full_table = version_range.start == 0 or any(
            kind == _SNAPSHOT for _, kind, _ in recent_commits
        )
        return recent_commits if covers_full_table else self._complete()

    def _complete(self, version_glob: str = "*") -> list[tuple[int, str, str]]:
        """List committed directories by version, with changes before the same version's snapshot."""
        marker_paths = glob_paths(
            self.spark, f"{self.path}/kind=*/version={version_glob}/_SUCCESS"
        )
        matches = filter(None, map(_SUCCESS_MARKER_PATTERN.fullmatch, marker_paths))
        return sorted(
            (int(match["version"]), match["kind"], match["folder"]) for match in matches
        )


def build_day_partition_filter(
    df: DataFrame, time_col: str, earlier: int = 0, later: int = 0
) -> Column:
    """Build a partition filter for the dates present in `df`.

    The filter also includes `earlier` days before and `later` days after each date. Collects one
    value per calendar day to the driver.
    """
    days = [
        day for (day,) in df.select(unix_date(to_date(time_col))).distinct().collect()
    ]
    offsets = range(-earlier, later + 1)
    partition_days = {
        day + offset for day in days if day is not None for offset in offsets
    }
    day_filter = unix_date(STORED_DAY).isin(sorted(partition_days))
    return day_filter | col(STORED_DAY).isNull() if None in days else day_filter
