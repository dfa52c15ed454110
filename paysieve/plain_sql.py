"""Reference implementations of the exact queries in plain DuckDB SQL.

The statements favour clarity over speed and share no code with the Spark jobs, which are tested
against them. Each query's SQL is in the file `sql/<name>.sql` next to its module.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

# Statements that other queries can reference as CTEs, each listed after its dependencies.
_SHARED_CTE_PACKAGES = {
    "signed_transactions": "paysieve.quality",
    "valid_transactions": "paysieve.quality",
    "clean_transactions": "paysieve.quality",
    "payments": "paysieve.quality",
    "clean_users": "paysieve.quality",
    "event_month": "paysieve.quality",
    "clean_app_events": "paysieve.quality",
    "audited_events": "paysieve.quality",
    "transactions_before_signup": "paysieve.quality",
    "duplicate_transaction_ids": "paysieve.quality",
    "quarantine_transactions": "paysieve.quality",
    "anomaly_profile": "paysieve.quality",
    "daily_active_users": "paysieve.analytics",
    "parsed_users": "paysieve.plans",
    "parsed_transactions": "paysieve.plans",
    "parsed_app_events": "paysieve.plans",
}


def get_query_sql(query: Callable) -> str | None:
    """Return the self-contained SQL for a query function, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := _get_sql_file(package, query.__name__)).is_file()
    ):
        return None
    return prepend_shared_ctes(sql_file.read_text("utf-8"))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend a WITH clause defining the shared CTEs that `statement` depends on."""
    ctes = []
    for name, package in reversed(_SHARED_CTE_PACKAGES.items()):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([statement, *ctes])):
            ctes.insert(
                0, f"{name} AS (\n{_get_sql_file(package, name).read_text('utf-8')})"
            )
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _get_sql_file(package: str, name: str) -> Traversable:
    return resources.files(package) / "sql" / f"{name}.sql"
