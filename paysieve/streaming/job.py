"""Shared infrastructure for streaming jobs: file sources, checkpoints and running totals."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from paysieve.operators.reshape import sum_columns, union_all
from paysieve.schemas import TableSpec
from paysieve.sources.csv_scan import escape_glob, scan_csv_with_schema_drift
from paysieve.sources.versioned import VersionedTable
from paysieve.workspace import temporary_tables

# Keep streaming state on disk instead of on the heap, and checkpoint only what changed.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A landing directory for one table. Files must be fully written before they are moved in."""

    spark: SparkSession
    path: str
    spec: TableSpec
    files_per_batch: int = 1000

    def stream(self) -> DataFrame:
        """Read the directory's Parquet files as a stream."""
        return self._reader().schema(self.spec.schema).parquet(self.path)

    def arrivals(self) -> DataFrame:
        """Stream the `path` of each file without reading its contents."""
        files_df = (
            self._reader()
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(self.path)
        )
        return files_df.select("path")

    def read_csv(self, paths_df: DataFrame) -> DataFrame:
        """Read files from `arrivals` as strings with `absent_columns`, using the batch CSV reader."""
        paths = [escape_glob(path) for (path,) in paths_df.collect()]
        return scan_csv_with_schema_drift(
            paths_df.sparkSession, paths, self.spec.columns
        )

    def so_far(self) -> DataFrame:
        """Read all Parquet files currently in the directory as a static DataFrame."""
        return self.spark.read.schema(self.spec.schema).parquet(self.path)

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)


class StreamingJob(ABC):
    """Base class for jobs that write micro-batches to versioned tables under `out_dir`.

    On restart, Spark replays the last batch with the same id. Each job reads its tables as they
    were before that id and writes that id's version, which makes the replay idempotent.

    `settings` are defaults for configs not set on the session. A stateful job permanently keeps
    the `spark.sql.shuffle.partitions` value from its first run.
    """

    # Jobs that read each batch only once can disable caching.
    caches_batch = True

    # Compact a table when its live versions exceed both this limit and a quarter of all versions.
    # The second condition caps write amplification at four times the data written by the batches.
    max_live_versions = 50

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.settings = dict(STATE_STORE_SETTINGS)
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        writer = (
            self.rows().writeStream.outputMode("update").foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.out_dir}/checkpoint")
        with _apply_default_settings(self.spark, self.settings):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the `result`."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact each table into a single snapshot. Call only between runs."""
        for table in self._tables:
            table.compact()

    def _table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        day_of: str | None = None,
    ) -> VersionedTable:
        table = VersionedTable(
            self.spark, f"{self.out_dir}/{name}", schema, keys, day_of
        )
        self._tables.append(table)
        return table

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self._tables:
            table.compact(
                before=batch_id, beyond=max(self.max_live_versions, batch_id // 4)
            )
        if self.caches_batch:
            batch_df.persist()
        try:
            with temporary_tables(self.spark):
                self.write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def add_to_totals(
    totals: VersionedTable,
    version: int,
    increments: DataFrame,
    keys: Sequence[str],
    count_col: str,
) -> None:
    """Add signed increments to a small totals table, keeping rows with a positive `count_col`."""
    counter_cols = [name for name in totals.schema.names if name not in keys]
    combined_df = union_all([totals.read(before=version), increments])
    totals.replace(
        version,
        combined_df.groupBy(*keys)
        .agg(*sum_columns(counter_cols))
        .filter(col(count_col) > 0),
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. Queries started in this context retain them."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
