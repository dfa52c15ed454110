"""Builders for small test datasets. All names, addresses and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.schemas import APP_EVENTS, TABLE_SPECS, TRANSACTIONS, USERS, Tables

EXTRACT_SCHEMAS = {
    "app_users": USERS.schema,
    "p2p_transactions": TRANSACTIONS.schema,
    "app_events": APP_EVENTS.schema,
    "late_users": USERS.schema,
    "late_transactions": TRANSACTIONS.schema,
    **{f"{spec.name}_csv": spec.text_schema for spec in TABLE_SPECS},
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t\xa0",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    'escaped\\"quote',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "blank\n\nline",
    "#hash",
    "\N{CJK UNIFIED IDEOGRAPH-540D}\N{SLIGHTLY SMILING FACE}",
    "long" * 3000,
]


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def january_ts(day: int, seconds: int = 0) -> datetime:
    """Return noon on the given day of January 2026, offset by `seconds`."""
    return datetime(2026, 1, 1, 12) + timedelta(days=day - 1, seconds=seconds)


def make_user(
    user_id: int, country: str | None = "FR", signup_at=january_ts(-30), email=None
) -> tuple:
    return user_id, None, None, email, country, signup_at


def make_transaction(
    transaction_id,
    sender_id,
    receiver_id,
    amount=1.0,
    time=january_ts(1),
    currency="EUR",
    status="completed",
):
    return transaction_id, sender_id, receiver_id, amount, currency, status, time


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_folder(
    folder: Path, extracts: dict[str, list[tuple]], parts: int = 3
) -> str:
    """Write each extract under `folder` as `parts` Parquet files. Omitted extracts are empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            table = make_arrow_table(extracts.get(name, [])[part::parts], schema)
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def make_february_tables(spark: SparkSession) -> Tables:
    """Return the rows from `make_february_extracts` as DataFrames."""
    specs_with_rows = zip(TABLE_SPECS, make_february_extracts().values())
    return Tables(
        *(make_df(spark, spec.schema, rows) for spec, rows in specs_with_rows)
    )


def make_february_extracts() -> dict[str, list[tuple]]:
    """Return a month of hand-checkable data with a passing and a failing row for every rule."""
    users = [
        (1, None, None, "a@example.com", "FR", parse_ts("2026-02-01")),
        (2, None, None, None, "PT", parse_ts("2026-02-10 12:00")),
        (3, None, None, "c@example.com", "CH", None),
        (4, None, None, "d@example.com", "FR", parse_ts("2026-02-02")),
    ]
    transactions = [
        ("T1", 1, 4, 10.0, "EUR", "completed", parse_ts("2026-02-03 09:00")),
        ("T1", 1, 4, 99.0, "EUR", "pending", parse_ts("2026-02-04 09:00")),
        ("T2", 4, 1, 20.0, "BTC", "completed", parse_ts("2026-02-05 09:00")),
        ("T2", 4, 1, 40.0, "BTC", "completed", parse_ts("2026-02-06 09:00")),
        ("T3", 1, 2, 20.0, "EUR", "completed", parse_ts("2026-02-10 12:00")),
        ("T4", 1, 2, 5.0, "EUR", "completed", parse_ts("2026-02-10 11:59:59")),
        ("T5", 3, 1, 7.0, "USD", "completed", parse_ts("2026-02-11")),
        ("T6", 1, 4, None, "USD", "completed", parse_ts("2026-02-12")),
        ("T6", 1, 4, 8.0, "USD", "failed", parse_ts("2026-02-12 01:00")),
        (None, 1, 4, 9.0, "EUR", "completed", parse_ts("2026-02-13")),
        ("T7", None, 4, 3.0, "EUR", "completed", parse_ts("2026-02-14")),
        ("T8", 1, 4, 4.0, "EUR", None, parse_ts("2026-02-15")),
        ("T9", 3, 4, 6.0, "EUR", "completed", None),
    ]
    events = [
        ("E1", 1, "login", parse_ts("2026-02-01")),
        ("E2", 1, "page_view", parse_ts("2026-02-01 08:00")),
        ("E3", 2, "login", parse_ts("2026-02-01 09:00")),
        ("E4", 4, "logout", parse_ts("2026-02-28 23:59:59")),
        ("E5", 4, "login", parse_ts("2026-03-01")),
        ("E6", 1, "login", parse_ts("2026-01-31 23:59:59")),
        ("E7", 99, "login", parse_ts("2026-02-05")),
        ("E8", 3, "login", parse_ts("2026-02-05")),
        ("E9", 1, None, parse_ts("2026-02-06")),
        ("E10", None, "login", parse_ts("2026-02-07")),
        ("E11", 1, "login", None),
    ]
    return dict(zip(EXTRACT_SCHEMAS, (users, transactions, events)))


def make_edge_case_extracts(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all extracts with low cardinality to produce ties, duplicates and boundary cases.

    The data covers March 2026, with many timestamps in the European DST spring-forward gap.
    """
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [-5, 0, 2**40, *range(1, 58)]
    base_times = ["01", "02", "15 23:50", "29 01:45", "31 23:30"]
    offsets = [0, 0, 1, 59, 60, 61, 599, 600, 601, 1800, 1801, 3601]

    def generate_ts() -> datetime:
        return parse_ts(f"2026-03-{choice(base_times)}") + timedelta(
            seconds=choice(offsets)
        )

    def add_noise(value: object, *alternatives: object) -> object:
        return value if rng.random() < 0.9 else choice([None, *alternatives])

    def generate_user_id() -> int | None:
        return add_noise(1 if rng.random() < 0.35 else choice(user_ids), 100, 101)

    def generate_user(user_id: int) -> tuple:
        email_template = choice(["u{}@example.com", " U{}@Example.com\t"])
        email = add_noise(email_template.format(rng.randrange(90)), "")
        signup_at = (
            parse_ts("2025-12-01")
            if user_id == 1
            else add_noise(choice([parse_ts("2026-02-01"), generate_ts()]))
        )
        country = add_noise(choice(["FR", "FR", "CH", "PT"]), "fr", "")
        return (
            user_id,
            choice(EDGE_CASE_STRINGS),
            choice(EDGE_CASE_STRINGS),
            email,
            country,
            signup_at,
        )

    def generate_transaction() -> tuple:
        return (
            add_noise(f"t{rng.randrange(900)}", "hot", "hot", "", " ", "T1", " t1"),
            generate_user_id(),
            generate_user_id(),
            add_noise(
                choice([5.0, 5.0, 19.99, rng.randrange(9999) / 100]),
                0.0,
                -3.5,
                0.12345678,
                1e9,
            ),
            add_noise(choice(["BTC", "BTC", "EUR"]), "eur", ""),
            add_noise(
                choice(["completed"] * 4 + ["pending", "failed"]),
                "COMPLETED",
                "on_hold",
            ),
            add_noise(generate_ts()),
        )

    def generate_event(event_number: int) -> tuple:
        user_id = generate_user_id()
        return (
            f"e{event_number}",
            user_id,
            add_noise(
                choice(["login", "page_view", "button_click", "logout"]),
                "LOGIN",
                "",
                " ",
            ),
            add_noise(
                generate_ts(),
                parse_ts("2026-02-28 23:59:59"),
                parse_ts("2026-01-15"),
                parse_ts("2026-04-01"),
            ),
            add_noise(
                f"s{user_id}-{rng.randrange(2)}", "", " ", f"shared{rng.randrange(40)}"
            ),
            add_noise(choice(["/start", "/pay/new"]), *EDGE_CASE_STRINGS),
            choice([None, "pay_submit", "pay_submit", "refresh"]),
            add_noise(choice(["android", "ios", "web"]), "WEB"),
            add_noise(choice(["Droidal 9", "Pomos 21"])),
            add_noise(f"192.0.2.{rng.randrange(9)}"),
        )

    def to_csv_row(row: tuple) -> tuple:
        def format_value(value: object) -> str | None:
            if isinstance(value, datetime):
                variants = [
                    value.isoformat(),
                    f"{value}.987",
                    f"{value}+02:00",
                    f"{value:%F %H:%M}",
                ]
                return add_noise(
                    str(value), *variants, f"{value:%F}", "2026", "2026-02-30", "soon"
                )
            if isinstance(value, float):
                invalid_values = ["inf", "3,50", "5d", "1e999"]
                return add_noise(
                    str(value), "7.", ".5", "1.5e+02", "NaN", *invalid_values
                )
            if isinstance(value, int):
                return add_noise(
                    str(value), f" {value:+04}\xa0", f"{value}.0", "9" * 19, "\t"
                )
            return value

        return tuple(map(format_value, row))

    transactions = [generate_transaction() for _ in range(1200)]
    event_records = [to_csv_row(generate_event(rng.randrange(900))) for _ in range(300)]
    return {
        "app_users": [generate_user(user_id) for user_id in user_ids],
        "p2p_transactions": transactions + transactions[:40],
        "app_events": [generate_event(event_number) for event_number in range(1500)],
        "late_users": [generate_user(user_id) for user_id in [100, *user_ids[::3]]]
        + [(2,)],
        "late_transactions": [generate_transaction() for _ in range(200)]
        + transactions[100:130],
        "users_csv": [
            to_csv_row(generate_user(user_id)) for user_id in [*user_ids, 7, 8]
        ]
        + [()],
        "transactions_csv": [to_csv_row(generate_transaction()) for _ in range(600)]
        + [(), ()],
        "app_events_csv": event_records + event_records[:30] + [(), (" ", "1")],
    }
