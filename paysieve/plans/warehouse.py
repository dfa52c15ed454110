"""A directory-based warehouse of tables and views that needs no metastore.

    <folder>/load-.../    the loads of a `TableStore`
    <folder>/views/       each view's name and SQL

Views reference tables by name rather than a specific load, so they are published once and apply to
every later load. Any session, even in another application, needs only the directory path to query
tables and views by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysieve.operators.reshape import explode_rows
from paysieve.plans.catalog import build_clean_view_statements
from paysieve.plans.loading import load_delivery
from paysieve.schemas import INTEGER, TABLE_SPECS, TEXT, Tables, build_schema
from paysieve.sources.parquet import register_views
from paysieve.sources.store import TableStore
from paysieve.sources.versioned import VersionedTable

_VIEW_DEFINITIONS_SCHEMA = build_schema(position=INTEGER, name=TEXT, statement=TEXT)


class Warehouse:
    """A per-session handle to a warehouse directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._definitions = VersionedTable(
            spark, f"{folder}/views", _VIEW_DEFINITIONS_SCHEMA
        )

    def load(self, csv_dir: str) -> Tables:
        """Atomically replace all three tables from a delivery, or raise `DeliveryRejected`.

        The clean views are published with the first load.
        """
        tables = load_delivery(self.spark, csv_dir, self.folder)
        if self._definitions.next_version() == 0:
            self.publish({})
        return tables

    def publish(self, views: Mapping[str, str]) -> None:
        """Atomically upsert view definitions by name, alongside the clean views.

        A statement may reference the tables and any views published before it.
        """
        statements = {**build_clean_view_statements(), **self.views(), **views}
        definitions = explode_rows(
            {
                "position": lit(position).cast(INTEGER),
                "name": name,
                "statement": statement,
            }
            for position, (name, statement) in enumerate(statements.items())
        )
        definitions_df = self.spark.range(1, numPartitions=1).select(definitions)
        self._definitions.replace(self._definitions.next_version(), definitions_df)

    def views(self) -> dict[str, str]:
        """Return the SQL of each published view by name, in publication order."""
        return {
            row.name: row.statement
            for row in sorted(self._definitions.read().collect())
        }

    def sql(self, statement: str) -> DataFrame:
        """Query the latest load's tables and views by name. The result is pinned to that load."""
        register_views(TableStore(self.spark, self.folder).tables_by_day())
        for name, definition in self.views().items():
            self.spark.sql(definition).createOrReplaceTempView(name)
        return self.spark.sql(statement)


def compute_daily_view_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct users (senders, for transactions) per clean view and day."""
    count_statements = (
        f"""SELECT 'clean_{spec.name}' AS view_name, to_date({spec.time_column}) AS day,
                count(*) AS row_count, count(DISTINCT {user_column}) AS distinct_users
            FROM clean_{spec.name} GROUP BY ALL"""
        for spec, user_column in zip(
            TABLE_SPECS, ("user_id", "sender_user_id", "user_id")
        )
    )
    return warehouse.sql(
        " UNION ALL ".join(f"({statement})" for statement in count_statements)
    )
