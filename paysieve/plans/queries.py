"""Storage, validation and late-data jobs over a `DataFolder`.

Output is written under `out_dir`, which defaults to a new directory in shared cluster storage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from paysieve.operators.profile import count_daily_distinct
from paysieve.operators.reshape import union_with_labels
from paysieve.plans import late_data, monthly, validation
from paysieve.plans.catalog import publish_to_catalog
from paysieve.quality.cleaning import clean_transactions
from paysieve.schemas import APP_EVENTS, TABLE_SPECS, TRANSACTIONS, USERS, TableSpec
from paysieve.session import run_concurrently
from paysieve.sources.csv_files import export_tables, scan_table
from paysieve.sources.folder import DataFolder
from paysieve.sources.parquet import write_by_day
from paysieve.workspace import make_temp_path


def export_csv_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three tables as CSV and return the `fields` of every exported record."""
    csv_dir = out_dir or make_temp_path(spark, "export")
    export_tables(DataFolder(spark, data_dir).tables, csv_dir)

    def read_records(spec: TableSpec) -> DataFrame:
        raw_df = scan_table(spark, csv_dir, spec).fillna("")
        return raw_df.select(array(*spec.columns).alias("fields"))

    return union_with_labels(
        "table_name", {spec.name: read_records(spec) for spec in TABLE_SPECS}
    )


def write_tables_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write transactions and events partitioned by day and return a summary of each day."""
    data = DataFolder(spark, data_dir)
    target_dir = out_dir or make_temp_path(spark, "by-day")

    def write_and_summarize(
        spec: TableSpec, df: DataFrame, user_column: str
    ) -> tuple[str, DataFrame]:
        stored_df = write_by_day(df, spec, f"{target_dir}/{spec.name}")
        return spec.name, count_daily_distinct(
            stored_df, spec.time_column, user_column, "distinct_users"
        )

    write_tasks = [
        partial(write_and_summarize, TRANSACTIONS, data.transactions, "sender_user_id"),
        partial(write_and_summarize, APP_EVENTS, data.app_events, "user_id"),
    ]
    return union_with_labels("table_name", dict(run_concurrently(spark, write_tasks)))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the unvalidated users and events."""
    data = DataFolder(spark, data_dir)
    violations = {
        spec.name: validation.find_primary_key_violations(
            _read_parsed_table(data, spec), spec.primary_key
        )
        for spec in TABLE_SPECS
        if spec.primary_key
    }
    return union_with_labels("table_name", violations)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction senders and receivers with no matching user in the unvalidated tables."""
    data = DataFolder(spark, data_dir)
    return validation.find_foreign_key_violations(
        _read_parsed_table(data, TRANSACTIONS), _read_parsed_table(data, USERS)
    )


def publish_clean_views(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the three clean SQL views and return their raw and clean row counts.

    If `database` is given, they are also published to the catalog for use by other sessions.
    """
    data = DataFolder(spark, data_dir)
    if database:
        publish_to_catalog(spark, data.locations, database)
    return monthly.publish_clean_views(data.tables)


def merge_late_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving transactions into the clean table, initializing it on the first run."""
    data = DataFolder(spark, data_dir)
    path = f"{out_dir or make_temp_path(spark, 'late')}/clean_transactions"
    table = late_data.clean_transactions_table(spark, path)
    if table.next_version() == 0:
        table.replace(0, clean_transactions(data.transactions, data.users))
    return late_data.merge_late_transactions(table, data.late_transactions, data.users)


def upsert_late_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving users into the users table, initializing it on the first run."""
    data = DataFolder(spark, data_dir)
    table = late_data.users_table(
        spark, f"{out_dir or make_temp_path(spark, 'late')}/users"
    )
    if table.next_version() == 0:
        table.replace(0, data.users)
    return late_data.upsert_late_users(table, data.late_users)


def restate_after_late_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily active users and payments before and after applying late-arriving users."""
    data = DataFolder(spark, data_dir)
    return late_data.restate_after_late_users(data.tables, data.late_users)


def _read_parsed_table(data: DataFolder, spec: TableSpec) -> DataFrame:
    return validation.parse_rows(data.unchecked(spec), spec)
