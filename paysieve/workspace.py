"""Manage intermediate tables in the shared storage configured by `spark.checkpoint.dir`."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders of the tables materialized so far in the innermost `temporary_tables` scope.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)

# Maps each DataFrame returned by `materialize` to its storage folder.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path accessible to all executors."""
    return f"{_get_shared_root(spark).rstrip('/')}/paysieve-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back.

    The result survives executor loss, has no lineage, supports column pruning and has a known
    size. Its files are retained until `release` is called, or until the enclosing
    `temporary_tables` scope or the application exits.
    """
    spark = df.sparkSession
    folder = make_temp_path(spark, "intermediate")
    df.write.parquet(folder)
    _schedule_cleanup(spark, folder, _scoped_folders.get())
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def append_to_materialized(table: DataFrame, new_rows: DataFrame) -> None:
    """Append rows to a table returned by `materialize`. Existing query plans also see them."""
    new_rows.write.mode("append").parquet(_materialized_folders[table])
    table._jdf.queryExecution().analyzed().refresh()


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. Other tables are ignored."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            _delete_folder(table.sparkSession, folder)


def materialize_and_release(df: DataFrame, *previous_tables: DataFrame) -> DataFrame:
    """Materialize the result of a loop iteration, then release the tables it replaces."""
    materialized_df = materialize(df)
    release(*previous_tables)
    return materialized_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in this scope on exit.

    Yields a function that retains a table, such as the final result, beyond this scope.
    """
    scope_folders: list[str] = []
    parent_scope_folders = _scoped_folders.get()

    def retain(table: DataFrame) -> DataFrame:
        scope_folders.remove(_materialized_folders[table])
        _schedule_cleanup(spark, _materialized_folders[table], parent_scope_folders)
        return table

    token = _scoped_folders.set(scope_folders)
    try:
        yield retain
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            _delete_folder(spark, folder)


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with temporary_tables(df.sparkSession) as retain:
            return retain(materialize(job(df, *args, **kwargs)))

    return wrapper


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Return `df` with a size estimate that `is_broadcastable` can rely on.

    Spark estimates an aggregate or join to be about as large as its input. Materializing a
    typically small result, such as a list of invalid keys, lets it be broadcast whenever it fits.
    """
    return df if is_broadcastable(df) else materialize(df)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def read_first_bytes(spark: SparkSession, file_path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` from the start of a file on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the input splits of `df`, so that every job recomputes it with the same partitions.

    Otherwise Spark replans the splits for each job based on the cluster's current core count.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


@contextmanager
def draft_folder(spark: SparkSession, prefix: str, marker: str) -> Iterator[str]:
    """Yield a new output folder. Write an empty `marker` on success; delete the folder on error."""
    folder = f"{prefix}{uuid.uuid4().hex}"
    try:
        yield folder
    except Exception:
        _delete_folder(spark, folder)
        raise
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    file_system.create(path).close()


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="paysieve-")


def _schedule_cleanup(
    spark: SparkSession, folder: str, scope_folders: list[str] | None
) -> None:
    if scope_folders is not None:
        scope_folders.append(folder)
    else:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
