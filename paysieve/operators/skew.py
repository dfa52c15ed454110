"""Hot key detection and selective salting to mitigate data skew."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from paysieve.workspace import append_to_materialized, is_broadcastable, materialize

SALT = "_salt"

_SAMPLE_FRACTION = 0.01

# Below this many sampled rows, the estimate is unreliable and the key is too small to cause skew.
_MIN_SAMPLED_ROWS_PER_SALT = 2

# Size salt buckets at a quarter of the average partition so that they distribute evenly.
_SALT_BUCKETS_PER_PARTITION = 4


@dataclass
class HotKeys:
    """The number of salt buckets for each hot key, indexed by the key's hash.

    Salting only moves rows between tasks. A missed or misidentified hot key never changes a result.
    """

    pieces: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate the hot keys from a sample. This scans the key columns of `df` once."""
        return cls.of_each(df, [keys])[0]

    @classmethod
    def of_each(cls, df: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[HotKeys]:
        """Estimate the hot keys for several sets of key columns in a single scan of `df`.

        A key is hot if it exceeds one salt bucket, so no set has more hot keys than buckets.
        """
        if is_broadcastable(df):
            return [cls({}) for _ in key_sets]
        hashes = array(*(xxhash64(*keys) for keys in key_sets))
        sample = df.sample(fraction=_SAMPLE_FRACTION, seed=1)
        sampled_keys = sample.select(posexplode(hashes).alias("set", "key"))
        counts = sampled_keys.groupBy("set", "key").count()
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_size = F.sum("count") / (
            len(key_sets) * num_partitions * _SALT_BUCKETS_PER_PARTITION
        )
        bucket_size = counts.agg(
            greatest(target_size, lit(_MIN_SAMPLED_ROWS_PER_SALT))
        ).scalar()
        hot_keys = counts.withColumn("pieces", ceil(col("count") / bucket_size)).filter(
            "pieces > 1"
        )
        hot_key_rows = sorted(hot_keys.collect())
        return [
            cls({row.key: row.pieces for row in hot_key_rows if row.set == index})
            for index in range(len(key_sets))
        ]

    @property
    def salt_columns(self) -> list[str]:
        """Columns to add to the join or window keys after `spread` and `replicate`."""
        return [SALT] if self.pieces else []

    def includes(self, keys: Sequence[str]) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return self._piece_count(keys) > 1 if self.salt_columns else lit(False)

    def spread(
        self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Assign each row of a hot key a salt value that is stable across task retries.

        The salt is a hash of the `spread_by` columns, which preserves predicate pushdown.
        Without them it is derived from the input partition ID, which distributes even identical
        rows but blocks predicate pushdown.
        """
        if not self.salt_columns:
            return df
        salt_source = F.hash(*spread_by) if spread_by else spark_partition_id()
        return df.withColumn(SALT, pmod(salt_source, self._piece_count(keys)))

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if not self.salt_columns:
            return df
        return df.withColumn(
            SALT, explode(sequence(lit(0), self._piece_count(keys) - 1))
        )

    def _piece_count(self, keys: Sequence[str]) -> Column:
        key_hash = xxhash64(*keys)
        return when(key_hash.isin(*self.pieces), self._as_map()[key_hash]).otherwise(1)

    def _as_map(self) -> Column:
        return map_from_arrays(lit(list(self.pieces)), lit(list(self.pieces.values())))


class StreamingHotKeys(HotKeys):
    """Hot keys for a streaming query, whose plan is fixed before the hot keys are known.

    The plan reads them from the latest row of a small materialized table, once per micro-batch.
    """

    def __init__(self, spark: SparkSession):
        super().__init__({})
        self._spark = spark
        self._revisions = itertools.count()
        self._table = materialize(self._as_row())

    @property
    def salt_columns(self) -> list[str]:
        return [SALT]

    def learn(self, df: DataFrame, key_sets: Sequence[Sequence[str]]) -> None:
        """Between batches, switch to the hot keys of `df` if any bucket count at least doubles."""
        bucket_counts = Counter()
        for hot_keys in HotKeys.of_each(df, key_sets):
            bucket_counts |= hot_keys.pieces
        if any(
            count >= 2 * self.pieces.get(key_hash, 1)
            for key_hash, count in bucket_counts.items()
        ):
            self.pieces = dict(bucket_counts)
            append_to_materialized(self._table, self._as_row())

    def _as_row(self) -> DataFrame:
        bucket_counts = self._as_map().cast("map<bigint,int>").alias("pieces")
        revision = lit(next(self._revisions)).alias("revision")
        return self._spark.range(1, numPartitions=1).select(revision, bucket_counts)

    def _piece_count(self, keys: Sequence[str]) -> Column:
        latest_bucket_counts = self._table.agg(max_by("pieces", "revision")).scalar()
        return coalesce(try_element_at(latest_bucket_counts, xxhash64(*keys)), lit(1))
