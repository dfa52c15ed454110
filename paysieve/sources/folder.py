"""Reader for the Parquet extracts used by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS, Tables, TableSpec


@dataclass
class DataFolder:
    """A directory with one `<name>.parquet` per extract. Only the extracts in use need to exist."""

    spark: SparkSession
    path: str

    @cached_property
    def users(self) -> DataFrame:
        return self._read("app_users", USERS.schema)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("p2p_transactions", TRANSACTIONS.schema)

    @cached_property
    def app_events(self) -> DataFrame:
        return self._read("app_events", APP_EVENTS.schema)

    @cached_property
    def late_users(self) -> DataFrame:
        return self._read("late_users", USERS.schema)

    @cached_property
    def late_transactions(self) -> DataFrame:
        return self._read("late_transactions", TRANSACTIONS.schema)

    @property
    def tables(self) -> Tables:
        return Tables(self.users, self.transactions, self.app_events)

    @property
    def locations(self) -> list[str]:
        """The storage paths of the three `tables`."""
        return [
            self._location(name)
            for name in ("app_users", "p2p_transactions", "app_events")
        ]

    def unchecked(self, spec: TableSpec) -> DataFrame:
        """Read the extract of a table's unvalidated CSV records, with every field as a string."""
        return self._read(f"{spec.name}_csv", spec.text_schema)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name))

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
