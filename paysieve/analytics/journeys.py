"""Session summaries, click attribution and the payment funnel. `events` are clean events.

Sessions are keyed by both user id and session id, because clients sometimes share a session id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
)

from paysieve.functions.times import MINUTE, seconds_between
from paysieve.operators.joins import asof_join, lookup_join
from paysieve.operators.reshape import explode_rows, merge_measures, union_all
from paysieve.workspace import materialize

# Attribution window: the maximum time between a click and a payment attributed to it.
CLICK_TO_PAYMENT_SECONDS = 10 * MINUTE

FUNNEL_STEPS = ("login", "page_view", "button_click", "payment")

_SESSION_KEYS = ["user_id", "session_id"]


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's duration, event counts, and entry and exit pages."""
    sort_key = struct("event_ts", "event_id", "page")
    return (
        events.dropna(subset="session_id")
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            seconds_between(F.min("event_ts"), F.max("event_ts")).alias(
                "duration_seconds"
            ),
            count("*").alias("event_count"),
            count_if(_is_event_type("page_view")).alias("page_views"),
            count_if(_is_event_type("button_click")).alias("button_clicks"),
            (count_if(_is_event_type("logout")) > 0).alias("logged_out"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def attribute_payments_to_clicks(
    payments: DataFrame,
    events: DataFrame,
    within_seconds: int = CLICK_TO_PAYMENT_SECONDS,
) -> DataFrame:
    """Left join each payment to its sender's last click in the preceding `within_seconds`."""
    payment_times = materialize(
        payments.select("transaction_id", "sender_user_id", "created_at")
    )
    clicks = events.filter(_is_event_type("button_click")).select(
        col("user_id").alias("sender_user_id"),
        "event_id",
        "button_id",
        "device",
        "event_ts",
    )
    matched = asof_join(
        payment_times,
        clicks,
        "sender_user_id",
        "created_at",
        "event_ts",
        within_seconds,
    )
    lag = seconds_between(col("event_ts"), col("created_at"))
    return matched.withColumn("lag_seconds", lag).drop("event_ts", "created_at")


def build_payment_funnel(
    events: DataFrame,
    payments: DataFrame,
    within_seconds: int = CLICK_TO_PAYMENT_SECONDS,
) -> DataFrame:
    """Count the sessions that reach each of the `FUNNEL_STEPS` in order, with conversion rates.

    Avoids sorting sessions: a session reaches a step if a page view falls between its first login
    and its last qualifying click, and both bounds are plain aggregates.
    """
    funnel_events = materialize(
        events.dropna(subset="session_id")
        .filter(col("event_type").isin(*FUNNEL_STEPS[:-1]))
        .select(*_SESSION_KEYS, "event_type", "event_ts")
    )
    bounds = materialize(_get_funnel_bounds(funnel_events, payments, within_seconds))
    viewed_at = col("event_ts")
    session_flags = (
        lookup_join(
            funnel_events.filter(_is_event_type("page_view")),
            bounds,
            _SESSION_KEYS,
            "inner",
        )
        .filter(viewed_at >= col("first_login"))
        .groupBy(*_SESSION_KEYS)
        .agg(
            bool_or(viewed_at <= col("last_click")).alias("clicked"),
            bool_or(viewed_at <= col("last_paid_click")).alias("paid"),
        )
    )
    post_login_counts = session_flags.agg(
        count("*"), count_if("clicked"), count_if("paid")
    )
    step_counts = merge_measures(
        [
            bounds.agg(count("*").alias(FUNNEL_STEPS[0])),
            post_login_counts.toDF(*FUNNEL_STEPS[1:]),
        ]
    )
    return step_counts.select(
        explode_rows(
            {
                "step": step,
                "step_name": name,
                "session_count": col(name),
                "conversion": try_divide(name, previous) if previous else None,
            }
            for step, (name, previous) in enumerate(
                zip(FUNNEL_STEPS, (None, *FUNNEL_STEPS)), 1
            )
        )
    )


def _get_funnel_bounds(
    events: DataFrame, payments: DataFrame, within_seconds: int
) -> DataFrame:
    """Return first login, last click and last converting click times per session with a login."""
    payment_times = payments.select(
        col("sender_user_id").alias("user_id"), "created_at"
    )
    clicks = events.filter(_is_event_type("button_click"))
    clicks = asof_join(
        clicks,
        payment_times,
        "user_id",
        "event_ts",
        "created_at",
        within_seconds,
        "forward",
    )
    event_ts = col("event_ts")
    return (
        union_all([events.filter(_is_event_type("login")), clicks])
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.min(when(_is_event_type("login"), event_ts)).alias("first_login"),
            F.max(when(_is_event_type("button_click"), event_ts)).alias("last_click"),
            F.max(when(col("created_at").isNotNull(), event_ts)).alias(
                "last_paid_click"
            ),
        )
        .dropna(subset="first_login")
    )


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type
