"""Impute missing event types as an alternative to dropping the events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    struct,
    substring_index,
)

from paysieve.functions.times import time_literal
from paysieve.models.classifier import Classifier
from paysieve.operators.joins import lookup_join
from paysieve.schemas import EVENT_TYPES
from paysieve.workspace import materialize


def impute_event_type(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on events before `cutoff` with a known type; return a `predicted_type` for the rest.

    The features are the page path, whether there is a button id, and whether the event is first or
    last in its session. Event types are never used as features, so later events can be used to
    measure accuracy without label leakage.
    """
    event_ts = col("event_ts")
    event_types = lit(list(EVENT_TYPES))
    sessions = events.groupBy("session_id").agg(
        F.min(event_ts).alias("opened_at"), F.max(event_ts).alias("closed_at")
    )
    has_button = col("button_id").isNotNull()
    features = {
        "path": substring_index("page", "?", 1),
        "has_button": has_button,
        "place": struct(
            event_ts == col("opened_at"), event_ts == col("closed_at")
        ).cast("string"),
    }
    is_training_row = col("event_type").isin(*EVENT_TYPES) & (
        event_ts < time_literal(cutoff)
    )
    features_df = materialize(
        lookup_join(events, sessions, ["session_id"]).select(
            "event_id",
            "event_type",
            is_training_row.eqNullSafe(True).alias("is_example"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    label = array_position(event_types, col("event_type")) - 1
    train_df = features_df.filter("is_example")
    classifier = Classifier.fit(train_df, list(features), label, len(EVENT_TYPES))
    predicted_index = array_position("chances", array_max("chances")).cast("int")
    return classifier.score(features_df.filter(~col("is_example"))).select(
        "event_id",
        "event_type",
        element_at(event_types, predicted_index).alias("predicted_type"),
    )
