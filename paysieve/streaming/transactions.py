"""Incrementally update clean transactions and daily volume as attempts and retries arrive.

A retry can arrive at any time, and its id does not indicate where the first attempt was stored.
The top-ranked row per id is therefore kept in Spark's state store, where a batch accesses only its
own ids. This state grows with the number of ids in the reporting month and is on disk, in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_date,
)
from pyspark.sql.types import DateType, DecimalType

from paysieve.functions import money
from paysieve.operators.reshape import union_all
from paysieve.operators.skew import HotKeys, StreamingHotKeys
from paysieve.quality import cleaning
from paysieve.schemas import AMOUNT, INTEGER, TEXT, TRANSACTIONS, build_schema
from paysieve.sources.versioned import CHANGE, UPDATED, build_day_partition_filter
from paysieve.streaming.job import Feed, StreamingJob, add_to_totals
from paysieve.workspace import is_broadcastable


class _TransactionJob(StreamingJob):
    """Base class for jobs over valid transaction attempts. Salts hot account keys once detected."""

    def __init__(self, transactions: Feed, users: DataFrame, out_dir: str):
        super().__init__(transactions.spark, out_dir)
        self.feed, self.users = transactions, users
        self.hot_accounts = (
            None if is_broadcastable(users) else StreamingHotKeys(self.spark)
        )

    def _valid(self, attempts: DataFrame) -> DataFrame:
        self._watch_accounts(self.feed.so_far())
        hot_keys = self.hot_accounts or HotKeys({})
        return cleaning.valid_transactions(attempts, self.users, skew_like=hot_keys)

    def _watch_accounts(self, attempts: DataFrame) -> None:
        if self.hot_accounts:
            self.hot_accounts.learn(
                attempts, [[key] for key in TRANSACTIONS.foreign_keys]
            )


class CleanTransactionsJob(_TransactionJob):
    """Upserts the top-ranked valid row per transaction id, with its `valid_attempts` count."""

    caches_batch = False

    def __init__(self, transactions: Feed, users: DataFrame, out_dir: str):
        super().__init__(transactions, users, out_dir)
        schema = build_schema(**TRANSACTIONS.types, valid_attempts=INTEGER)
        self.clean = self._table("clean_transactions", schema, keys=["transaction_id"])

    def rows(self) -> DataFrame:
        return _deduplicate_across_batches(self._valid(self.feed.stream()))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._watch_accounts(
            self.clean.upsert(batch_id, batch_df.withColumn(CHANGE, lit(UPDATED)))
        )

    def result(self) -> DataFrame:
        return self.clean.read()


class DailyVolumeJob(_TransactionJob):
    """Maintains payment count and volume per day and currency.

    Every payment is posted to a journal. When a higher-ranked row arrives for an id, its previous
    posting is reversed. Daily totals are updated using only the current batch's postings.
    """

    def __init__(self, transactions: Feed, users: DataFrame, out_dir: str):
        super().__init__(transactions, users, out_dir)
        common_fields = {"day": DateType(), "currency": TEXT, "payment_count": INTEGER}
        journal_schema = build_schema(
            transaction_id=TEXT, amount=AMOUNT, **common_fields
        )
        totals_schema = build_schema(
            **common_fields, exact_volume=DecimalType(38, 8), remainder=AMOUNT
        )
        self.journal = self._table("journal", journal_schema, day_of="day")
        self.daily = self._table("daily_volume", totals_schema)

    def rows(self) -> DataFrame:
        completed_df = self._valid(self.feed.stream().filter(cleaning.is_completed()))
        return _deduplicate_across_batches(
            completed_df, collect_set(to_date("created_at")).alias("days_seen")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        postings = self.journal.append(batch_id, self._postings(batch_df, batch_id))
        exact_volume, remainder = money.split_amount(
            col("amount") * col("payment_count")
        )
        increments = postings.withColumns(
            {"exact_volume": exact_volume, "remainder": remainder}
        )
        add_to_totals(
            self.daily, batch_id, increments, ["day", "currency"], "payment_count"
        )
        self._watch_accounts(batch_df)

    def result(self) -> DataFrame:
        volume = money.combine_amount(col("exact_volume"), col("remainder"))
        return self.daily.read().select(
            "day", "currency", "payment_count", volume.alias("volume")
        )

    def _postings(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Build a posting for each id's top-ranked row, plus reversals of its previous postings.

        Only retried ids can already be in the journal, and only in their `days_seen` partitions.
        """
        retried_df = batch_df.filter(col("valid_attempts") > 1)
        partition_filter = build_day_partition_filter(
            retried_df.select(explode("days_seen").alias("day")), "day"
        )
        existing_postings = self.journal.read(before=batch_id, where=partition_filter)
        posting_cols = ["transaction_id", "day", "currency", "amount"]
        reversals = (
            existing_postings.join(
                retried_df.select("transaction_id"), "transaction_id", "left_semi"
            )
            .groupBy(*posting_cols)
            .agg((-F.sum("payment_count")).alias("payment_count"))
            .filter(col("payment_count") != 0)
        )
        new_postings = batch_df.withColumn("day", to_date("created_at")).select(
            *posting_cols
        )
        return union_all([reversals, new_postings.withColumn("payment_count", lit(1))])


def _deduplicate_across_batches(valid_df: DataFrame, *aggregates: Column) -> DataFrame:
    """For each transaction id in a micro-batch, emit its top-ranked row across all batches so far."""
    value_cols = [name for name in TRANSACTIONS.columns if name != "transaction_id"]
    best_row = min_by(struct(*value_cols), struct(*cleaning.build_dedup_sort_keys()))
    deduplicated_df = valid_df.groupBy("transaction_id").agg(
        best_row.alias("best"), count("*").alias("valid_attempts"), *aggregates
    )
    return deduplicated_df.select("*", "best.*").drop("best")
