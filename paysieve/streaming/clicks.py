"""Join the stream of send clicks to the stream of transfer attempts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from paysieve.analytics.journeys import CLICK_TO_PAYMENT_SECONDS
from paysieve.functions.times import DAY, seconds_between
from paysieve.operators.joins import asof_join, prefilter
from paysieve.operators.reshape import union_all
from paysieve.schemas import INTEGER, TEXT, TIME, build_schema
from paysieve.sources.versioned import (
    CHANGE,
    INSERTED,
    UPDATED,
    build_day_partition_filter,
)
from paysieve.streaming.job import Feed, StreamingJob

SEND_BUTTON = "pay_submit"


class ClickToTransferJob(StreamingJob):
    """Matches each send click to the user's next transfer attempt within `within_seconds`, or null.

    A stream-stream outer join would require a watermark and could not revise a match. Instead,
    both sides are stored in date-partitioned tables, and a batch rematches only affected clicks.
    """

    def __init__(
        self,
        events: Feed,
        transactions: Feed,
        out_dir: str,
        within_seconds: int = CLICK_TO_PAYMENT_SECONDS,
    ):
        super().__init__(events.spark, out_dir)
        self.events = events
        self.transactions = transactions
        self.within_seconds = within_seconds
        transfer_schema = build_schema(
            transaction_id=TEXT, user_id=INTEGER, created_at=TIME
        )
        click_schema = build_schema(
            event_id=TEXT,
            user_id=INTEGER,
            event_ts=TIME,
            transaction_id=TEXT,
            lag_seconds=INTEGER,
        )
        self.transfers = self._table("transfers", transfer_schema, day_of="created_at")
        self.clicks = self._table(
            "clicks", click_schema, keys=["event_id"], day_of="event_ts"
        )

    def rows(self) -> DataFrame:
        is_send_click = (col("event_type") == "button_click") & (
            col("button_id") == SEND_BUTTON
        )
        clicks = self.events.stream().filter(is_send_click)
        combined_df = clicks.select(lit(True), "event_id", "user_id", "event_ts").union(
            self.transactions.stream().select(
                lit(False), "transaction_id", "sender_user_id", "created_at"
            )
        )
        return combined_df.toDF("is_click", "id", "user_id", "time").dropna()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_click = col("is_click")
        new_clicks = (
            batch_df.filter(is_click)
            .drop(is_click)
            .toDF("event_id", "user_id", "event_ts")
        )
        new_transfers = (
            batch_df.filter(~is_click).drop(is_click).toDF(*self.transfers.schema.names)
        )
        senders = (
            self.transfers.append(batch_id, new_transfers).select("user_id").distinct()
        )

        # A transfer affects clicks up to `window_days` earlier; a click can match that far ahead.
        window_days = math.ceil(self.within_seconds / DAY)
        existing_clicks = self.clicks.read(
            before=batch_id,
            where=build_day_partition_filter(batch_df, "time", window_days),
        )
        affected_clicks = prefilter(existing_clicks, senders).select(
            *new_clicks.columns,
            struct("transaction_id", "lag_seconds").alias("old_match"),
        )
        transfers = self.transfers.read(
            batch_id + 1,
            build_day_partition_filter(batch_df, "time", window_days, window_days),
        )
        transfers = prefilter(transfers, batch_df.select("user_id").distinct())

        matched_df = self._match(union_all([affected_clicks, new_clicks]), transfers)
        old_match = col("old_match")
        changes_df = matched_df.filter(
            ~struct("transaction_id", "lag_seconds").eqNullSafe(old_match)
        )
        change_type = when(old_match.isNull(), INSERTED).otherwise(UPDATED)
        self.clicks.upsert(batch_id, changes_df.withColumn(CHANGE, change_type))

    def result(self) -> DataFrame:
        return self.clicks.read()

    def _match(self, clicks: DataFrame, transfers: DataFrame) -> DataFrame:
        time_cols = ("event_ts", "created_at")
        matched_df = asof_join(
            clicks, transfers, "user_id", *time_cols, self.within_seconds, "forward"
        )
        return matched_df.withColumn(
            "lag_seconds", seconds_between(*map(col, time_cols))
        )
