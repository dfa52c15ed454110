"""Streaming jobs that ingest, monitor and aggregate app events.

State is stored in date-partitioned tables. Each batch reads only the affected partitions and
writes only its changes, so the jobs hold no state in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when
from pyspark.sql.types import DateType

from paysieve.functions.text import parse
from paysieve.functions.times import add_seconds, hour_start, time_literal
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.joins import prefilter
from paysieve.operators.reshape import union_all
from paysieve.operators.sessions import activity_spans, merge_spans
from paysieve.plans.validation import check_fields, split_valid_invalid
from paysieve.quality.audit import count_event_anomalies
from paysieve.quality.cleaning import clean_app_events, clean_users, filter_valid_events
from paysieve.schemas import APP_EVENTS, INTEGER, TEXT, TEXT_ARRAY, TIME, build_schema
from paysieve.sources.csv_scan import ABSENT_COLUMNS
from paysieve.sources.versioned import (
    CHANGE,
    DELETED,
    STORED_DAY,
    UPDATED,
    build_day_partition_filter,
)
from paysieve.streaming.job import Feed, StreamingJob, add_to_totals
from paysieve.workspace import materialize, with_reliable_size_estimate


class LoadAppEventsJob(StreamingJob):
    """Parses event CSV files into a typed table, dropping exact duplicates.

    Rows with a missing id or an unparseable user id are quarantined with their raw text.
    Columns are resolved from each file's own header.
    """

    caches_batch = False

    def __init__(self, events: Feed, out_dir: str):
        super().__init__(events.spark, out_dir)
        self.feed = events
        self.events = self._table("app_events", APP_EVENTS.schema, day_of="event_ts")
        self.quarantine = self._table(
            "quarantine", APP_EVENTS.text_schema.add("fault", TEXT)
        )

    def rows(self) -> DataFrame:
        return self.feed.arrivals()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = materialize(self.feed.read_csv(batch_df).drop(ABSENT_COLUMNS))
        valid_df, invalid_df = split_valid_invalid(
            check_fields(raw_df, APP_EVENTS), APP_EVENTS
        )
        self.quarantine.append(batch_id, invalid_df)
        existing_df = self.events.read(
            before=batch_id, where=build_day_partition_filter(valid_df, "event_ts")
        )

        # For existing events, shuffle only the ids and the few full rows that may be duplicated.
        existing_ids = (
            valid_df.select("event_id")
            .distinct()
            .join(existing_df, "event_id", "left_semi")
        )
        duplicate_candidates = prefilter(
            existing_df, with_reliable_size_estimate(existing_ids)
        ).withColumn("is_stored", lit(True))
        grouped_records = union_all([valid_df, duplicate_candidates]).groupBy(
            *APP_EVENTS.columns
        )
        new_events = grouped_records.agg(count("is_stored").alias("stored")).filter(
            col("stored") == 0
        )
        self.events.append(batch_id, new_events)

    def result(self) -> DataFrame:
        return self.events.read()


class LoadSchemaDriftEventsJob(StreamingJob):
    """Appends all records from event CSV files with schema drift, recording `absent_columns`.

    That column distinguishes empty fields from those a client no longer sends. Unknown columns
    are ignored and unparseable values become null. Records are not quarantined or deduplicated.
    """

    caches_batch = False

    def __init__(self, events: Feed, out_dir: str):
        super().__init__(events.spark, out_dir)
        self.feed = events
        schema = APP_EVENTS.schema.add(ABSENT_COLUMNS, TEXT_ARRAY)
        self.events = self._table("app_events", schema, day_of="event_ts")

    def rows(self) -> DataFrame:
        return self.feed.arrivals()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_cols = {
            name: parse(col(name), data_type)
            for name, data_type in APP_EVENTS.types.items()
        }
        self.events.append(
            batch_id, self.feed.read_csv(batch_df).withColumns(parsed_cols)
        )

    def result(self) -> DataFrame:
        return self.events.read()


class _EventJob(StreamingJob):
    """Base class for jobs that take a typed event feed, a static users table and a month window."""

    def __init__(
        self, events: Feed, users: DataFrame, window: MonthWindow, out_dir: str
    ):
        super().__init__(events.spark, out_dir)
        self.feed = events
        self.users = users
        self.window = window

    def rows(self) -> DataFrame:
        return self.feed.stream().select("user_id", "event_type", "event_ts")


class EventAnomaliesJob(_EventJob):
    """Counts orphan users, missing event types and out-of-window timestamps per event-time hour."""

    caches_batch = False

    def __init__(
        self, events: Feed, users: DataFrame, window: MonthWindow, out_dir: str
    ):
        super().__init__(events, users, window, out_dir)
        counter_cols = ("event_count", "orphan_user", "missing_type", "out_of_window")
        schema = build_schema(hour_start=TIME, **dict.fromkeys(counter_cols, INTEGER))
        self.hourly = self._table("hourly_anomalies", schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_with_hour = batch_df.withColumn(
            "hour_start", hour_start(col("event_ts"))
        )
        increments = count_event_anomalies(
            events_with_hour, self.users, self.window, ["hour_start"]
        )
        add_to_totals(self.hourly, batch_id, increments, ["hour_start"], "event_count")

    def result(self) -> DataFrame:
        return self.hourly.read()


class DailyActiveUsersJob(_EventJob):
    """Stores clean events and maintains daily event counts and exact daily active users (DAU)."""

    caches_batch = False

    def __init__(
        self, events: Feed, users: DataFrame, window: MonthWindow, out_dir: str
    ):
        super().__init__(events, users, window, out_dir)
        user_day_schema = build_schema(day=DateType(), user_id=INTEGER)
        metrics_schema = build_schema(day=DateType(), dau=INTEGER, event_count=INTEGER)
        self.events = self._table("clean_app_events", APP_EVENTS.schema)
        self.user_days = self._table("user_days", user_day_schema, day_of="day")
        self.daily = self._table("daily_active_users", metrics_schema)

    def rows(self) -> DataFrame:
        return self.feed.stream()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        clean_df = self.events.append(
            batch_id, clean_app_events(batch_df, self.users, self.window)
        )
        activity_df = clean_df.select(to_date("event_ts").alias("day"), "user_id")
        existing_user_days = self.user_days.read(
            before=batch_id, where=build_day_partition_filter(activity_df, "day")
        )
        new_user_days = activity_df.distinct().join(
            existing_user_days, ["day", "user_id"], "left_anti"
        )
        increments = [
            self.user_days.append(batch_id, new_user_days).select(
                "day", lit(1).alias("dau")
            ),
            activity_df.select("day", lit(1).alias("event_count")),
        ]
        add_to_totals(
            self.daily, batch_id, union_all(increments), ["day"], "event_count"
        )

    def result(self) -> DataFrame:
        return self.daily.read()


class SessionizationJob(_EventJob):
    """Sessionizes each user's clean events by inactivity gap, ignoring client session ids.

    A late event can extend an existing session or merge two; the superseded rows are deleted.
    """

    def __init__(
        self,
        events: Feed,
        users: DataFrame,
        window: MonthWindow,
        out_dir: str,
        gap_seconds: int = 1800,
    ):
        super().__init__(events, users, window, out_dir)
        self.gap_seconds = gap_seconds
        schema = build_schema(
            user_id=INTEGER, started_at=TIME, ended_at=TIME, event_count=INTEGER
        )
        keys = ["user_id", "started_at", "ended_at"]
        self.sessions = self._table("sessions", schema, keys, day_of="ended_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_events(batch_df, self.window)
        spans = activity_spans(valid_df, "user_id", "event_ts", self.gap_seconds)
        spans = spans.join(clean_users(self.users), "user_id", "left_semi")
        active_users = valid_df.select("user_id").distinct()
        existing_sessions = prefilter(
            self._within_reach(valid_df, batch_id), active_users
        )
        merged_sessions = merge_spans(
            existing_sessions.unionByName(spans), "user_id", self.gap_seconds
        )

        new_count = col("event_count")
        old_count = col("old_count")
        old_sessions = existing_sessions.withColumnRenamed("event_count", "old_count")
        changes_df = merged_sessions.join(
            old_sessions, self.sessions.keys, "full"
        ).filter(~new_count.eqNullSafe(old_count))
        change_type = when(new_count.isNull(), DELETED).otherwise(UPDATED)
        self.sessions.upsert(batch_id, changes_df.withColumn(CHANGE, change_type))

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Read existing sessions within `gap_seconds` of the events' time range."""
        min_ts, max_ts = map(
            time_literal, events.agg(F.min("event_ts"), F.max("event_ts")).first()
        )
        lower_bound = add_seconds(min_ts, -self.gap_seconds)
        upper_bound = add_seconds(max_ts, self.gap_seconds)
        is_recent = (col(STORED_DAY) >= to_date(lower_bound)) & (
            col("ended_at") >= lower_bound
        )
        return self.sessions.read(
            before=batch_id, where=is_recent & (col("started_at") <= upper_bound)
        )
