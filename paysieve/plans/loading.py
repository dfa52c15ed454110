"""Load a delivery of CSV files into a `TableStore`, applying the checks in `validation`.

`load_delivery` loads atomically; `load_table` loads valid rows and quarantines invalid ones.
Both parse the CSV only once, into a columnar copy. The checks then read just the columns they need,
and the loaded data is exactly the data that was validated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysieve.operators.reshape import explode_rows, count_by_condition
from paysieve.plans import validation
from paysieve.schemas import INTEGER, TABLE_SPECS, USERS, Tables, TableSpec
from paysieve.session import run_concurrently
from paysieve.sources.csv_files import scan_table
from paysieve.sources.parquet import replace_table
from paysieve.sources.store import TableStore, write_table
from paysieve.workspace import materialize, temporary_tables

# The number of failing rows, keyed by (table, check).
ViolationCounts = dict[tuple[str, str], int]


class DeliveryRejected(ValueError):
    """Raised when a delivery violates a load constraint. The stored tables are left unchanged."""

    def __init__(self, violations: ViolationCounts):
        details = (
            f"{table}.{check}={n}" for (table, check), n in violations.items() if n
        )
        super().__init__(f"rows break load constraints: {', '.join(details)}")
        self.faults = violations


def load_delivery(spark: SparkSession, csv_dir: str, target_dir: str) -> Tables:
    """Atomically replace all three tables from a delivery, or raise `DeliveryRejected`."""
    store = TableStore(spark, target_dir)
    _write_audit_publish(csv_dir, store)
    return store.tables()


def load_if_valid(spark: SparkSession, csv_dir: str, target_dir: str) -> DataFrame:
    """Like `load_delivery`, but return the violation count per check instead of raising."""
    try:
        violations = _write_audit_publish(csv_dir, TableStore(spark, target_dir))
    except DeliveryRejected as exc:
        violations = exc.faults
    report_rows = (
        {
            "table_name": table,
            "check_name": check,
            "bad_rows": lit(bad_rows).cast(INTEGER),
        }
        for (table, check), bad_rows in violations.items()
    )
    return spark.range(1).select(
        explode_rows(report_rows), lit(not any(violations.values())).alias("loaded")
    )


def load_table(
    spark: SparkSession, spec: TableSpec, csv_dir: str, target_dir: str
) -> DataFrame:
    """Replace one stored table with a delivery's valid rows, and quarantine the invalid ones.

    Quarantined rows keep their original text, in the stored table `quarantine/<name>`. Returns
    every input row, parsed, with its first failed check in `fault` (null if valid).
    """
    users = None
    if spec.foreign_keys:
        users = validation.parse_rows(scan_table(spark, csv_dir, USERS), USERS)
    with temporary_tables(spark), TableStore(spark, target_dir).new_load() as load_dir:
        raw_df = materialize(scan_table(spark, csv_dir, spec))
        checked_df = validation.check_keys(
            validation.check_fields(raw_df, spec), spec, users
        )
        valid_df, invalid_df = validation.split_valid_invalid(checked_df, spec)
        write_tasks = [
            partial(write_table, valid_df, spec, load_dir),
            partial(replace_table, invalid_df, f"{load_dir}/quarantine/{spec.name}"),
        ]
        loaded_df, quarantined_df = run_concurrently(spark, write_tasks)
    return loaded_df.unionByName(
        validation.parse_rows(quarantined_df, spec), allowMissingColumns=True
    )


def _write_audit_publish(csv_dir: str, store: TableStore) -> ViolationCounts:
    """Write the parsed tables once, to their final location, and publish them if they are valid."""
    spark = store.spark
    with temporary_tables(spark), store.new_load() as load_dir:

        def stage_table(spec: TableSpec) -> DataFrame:
            parsed_df = validation.check_fields(scan_table(spark, csv_dir, spec), spec)
            return write_table(parsed_df.drop("original"), spec, load_dir)

        staged = Tables(
            *run_concurrently(
                spark, (partial(stage_table, spec) for spec in TABLE_SPECS)
            )
        )

        def count_violations(spec: TableSpec, df: DataFrame) -> ViolationCounts:
            checked_df = validation.check_keys(df, spec, staged.users)
            counts = checked_df.agg(
                *count_by_condition(validation.get_applied_checks(checked_df))
            ).first()
            return {
                (spec.name, check): bad_rows
                for check, bad_rows in counts.asDict().items()
            }

        counts_by_table = run_concurrently(
            spark, (partial(count_violations, *t) for t in staged.with_specs())
        )
        violations = {
            key: bad_rows
            for counts in counts_by_table
            for key, bad_rows in counts.items()
        }
        if any(violations.values()):
            raise DeliveryRejected(violations)
        return violations
