"""Schemas, keys and clustering columns for the three payments tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
AMOUNT = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
TEXT_ARRAY = ArrayType(TEXT)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return build_schema(**dict.fromkeys(names, TEXT))


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Table metadata used by loaders and writers."""

    name: str
    types: dict[str, DataType]
    time_column: str
    cluster_by: tuple[str, ...]
    primary_key: str | None = None
    foreign_keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return build_schema(**self.types)

    @property
    def text_schema(self) -> StructType:
        """The schema before parsing, with every column as a string."""
        return build_string_schema(self.types)


USERS = TableSpec(
    name="users",
    types={
        "user_id": INTEGER,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "country": TEXT,
        "signup_at": TIME,
    },
    time_column="signup_at",
    cluster_by=("user_id",),
    primary_key="user_id",
)

# One row per transfer attempt. Retries share an id, so there is no primary key.
TRANSACTIONS = TableSpec(
    name="transactions",
    types={
        "transaction_id": TEXT,
        "sender_user_id": INTEGER,
        "receiver_user_id": INTEGER,
        "amount": AMOUNT,
        "currency": TEXT,
        "status": TEXT,
        "created_at": TIME,
    },
    time_column="created_at",
    cluster_by=("sender_user_id", "receiver_user_id"),
    foreign_keys=("sender_user_id", "receiver_user_id"),
)

# Events can reference deleted or late-arriving users, so user_id is not an enforced foreign key.
APP_EVENTS = TableSpec(
    name="app_events",
    types={
        "event_id": TEXT,
        "user_id": INTEGER,
        "event_type": TEXT,
        "event_ts": TIME,
        "session_id": TEXT,
        "page": TEXT,
        "button_id": TEXT,
        "device": TEXT,
        "os": TEXT,
        "ip": TEXT,
    },
    time_column="event_ts",
    cluster_by=("user_id", "event_type"),
    primary_key="event_id",
)

TABLE_SPECS = (USERS, TRANSACTIONS, APP_EVENTS)

# The two parties of a transaction; each has a `<role>_user_id` column.
ROLES = ("sender", "receiver")

# Known transaction statuses, most final first, and known event types.
STATUSES = ("completed", "pending", "failed")
EVENT_TYPES = ("login", "page_view", "button_click", "logout")


class Tables(NamedTuple):
    """The three tables at one pipeline stage: unparsed text, raw or clean."""

    users: DataFrame
    transactions: DataFrame
    app_events: DataFrame

    def with_specs(self) -> Iterator[tuple[TableSpec, DataFrame]]:
        return zip(TABLE_SPECS, self)
