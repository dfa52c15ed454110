"""Publish the raw and clean tables as catalog views that persist across sessions.

A catalog stores a view as SQL text, so the rules of `paysieve.quality.cleaning` are reimplemented
here in Spark SQL. The views are not materialized, and rely on adaptive query execution to handle
join skew from hot accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from paysieve.schemas import TABLE_SPECS, STATUSES, TableSpec
from paysieve.sources.store import DAY

_CLEAN_VIEW_TEMPLATES = {
    "users": "SELECT {columns} FROM {prefix}users WHERE signup_at IS NOT NULL",
    "transactions": """
        SELECT {columns} FROM (
            SELECT attempt.*, row_number() OVER (
                PARTITION BY transaction_id
                ORDER BY coalesce(array_position(reverse(array{statuses}), status), 0) DESC,
                    created_at DESC, amount DESC, sender_user_id, receiver_user_id,
                    currency NULLS LAST, status NULLS LAST
            ) AS place
            FROM {prefix}transactions attempt
            JOIN {prefix}clean_users sender ON sender.user_id = sender_user_id
            JOIN {prefix}clean_users receiver ON receiver.user_id = receiver_user_id
            WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
                AND created_at >= sender.signup_at AND created_at >= receiver.signup_at
        ) WHERE place = 1""",
    "app_events": """
        SELECT {columns} FROM {prefix}app_events
        WHERE event_type IS NOT NULL
            AND user_id IN (SELECT user_id FROM {prefix}clean_users)
            AND trunc(to_date(event_ts), 'month') = (
                SELECT trunc(to_date(min(created_at)), 'month') FROM {prefix}transactions
            )""",
}


def build_clean_view_statements(prefix: str = "") -> dict[str, str]:
    """Return each clean view's SQL by name, in dependency order. `prefix` qualifies table names."""
    return {
        f"clean_{spec.name}": _CLEAN_VIEW_TEMPLATES[spec.name].format(
            columns=", ".join(spec.columns), prefix=prefix, statuses=STATUSES
        )
        for spec in TABLE_SPECS
    }


def publish_to_catalog(
    spark: SparkSession, locations: Sequence[str], database: str
) -> list[str]:
    """Create or replace the raw and clean views over the three Parquet tables at `locations`.

    Every session that shares the catalog can query them. Returns the qualified view names.
    """
    quoted_database = _quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_database}")
    views = {
        spec.name: _build_raw_view_sql(spark, spec, path)
        for spec, path in zip(TABLE_SPECS, locations)
    }
    views |= build_clean_view_statements(f"{quoted_database}.")
    for name, statement in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_database}.{name} AS {statement}")
    return [f"{database}.{name}" for name in views]


def _build_raw_view_sql(spark: SparkSession, spec: TableSpec, location: str) -> str:
    """Build the SQL for a view over a raw Parquet table.

    An empty day-partitioned table has no files to infer a schema from, so use the one in `spec`.
    """
    if spark.read.schema(spec.schema).parquet(location).inputFiles():
        columns = [*spec.columns, *({DAY} & set(spark.read.parquet(location).columns))]
        return f"SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(location)}"
    null_columns = (
        f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
        for name, data_type in spec.types.items()
    )
    return f"SELECT {', '.join(null_columns)} LIMIT 0"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
