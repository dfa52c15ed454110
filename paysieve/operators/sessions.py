"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from paysieve.functions.times import epoch_seconds, seconds_between


def activity_spans(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events into spans of (`started_at`, `ended_at`, `event_count`).

    A key's events within a time bucket of width `gap_seconds` always share a session, so each key
    produces at most one span per bucket, regardless of its event count.
    """
    time_bucket = floor(epoch_seconds(col(time_col)) / max(1, gap_seconds)).alias(
        "_cell"
    )
    spans = events.groupBy(key, time_bucket).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        count("*").alias("event_count"),
    )
    return spans.drop("_cell")


def merge_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between(max_previous_end, col("started_at")) > gap_seconds
    return (
        spans.withColumn("_after_pause", is_new_session)
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_session")
    )
