"""Parse raw string columns and validate the constraints that Parquet does not enforce.

A row can fail four checks, each of which becomes a boolean column of that name:

- `bad_number`: a user id or amount is present but cannot be parsed;
- `missing_key`: the primary key is null or blank;
- `repeated_key`: the parsed primary key is duplicated;
- `unknown_user`: a sender or receiver is missing from the delivery's users table.

An unparseable timestamp is not a violation. It loads as null and is left to the audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct

from paysieve.functions.categories import any_of, first_match
from paysieve.functions.text import blank_to_null, is_unparseable, parse
from paysieve.operators.joins import lookup_join, find_missing_keys, get_orphan_rows
from paysieve.operators.keys import flag_duplicates, count_by_key
from paysieve.quality.cleaning import explode_parties
from paysieve.schemas import AMOUNT, INTEGER, TEXT, TableSpec

CHECKS = ("bad_number", "missing_key", "repeated_key", "unknown_user")


def parse_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse columns into their declared types; unparseable values become null."""
    return raw_df.withColumns(
        {name: parse(col(name), dtype) for name, dtype in spec.types.items()}
    )


def check_fields(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse rows, keeping their raw text in `original` and adding the row-level checks."""
    numeric_types = {
        name: dtype for name, dtype in spec.types.items() if dtype in (INTEGER, AMOUNT)
    }
    new_columns = {
        "original": struct(*spec.columns),
        "bad_number": any_of(
            is_unparseable(col(name), dtype) for name, dtype in numeric_types.items()
        ),
    }
    if spec.primary_key:
        new_columns["missing_key"] = blank_to_null(col(spec.primary_key)).isNull()
    return parse_rows(raw_df.withColumns(new_columns), spec)


def check_keys(
    parsed_df: DataFrame, spec: TableSpec, users: DataFrame | None
) -> DataFrame:
    """Add the uniqueness and foreign key checks. Only a table with foreign keys needs `users`."""
    checked_df = parsed_df
    if spec.primary_key:
        checked_df = flag_duplicates(
            parsed_df, spec.primary_key, "repeated_key", rare=True
        )
    if not spec.foreign_keys:
        return checked_df
    references_df = parsed_df.select(
        explode(array(*spec.foreign_keys)).alias("user_id")
    )
    unknown_ids_df = find_missing_keys(
        references_df, _get_distinct_user_ids(users), "user_id"
    ).select("*", lit(True))
    flag_columns = {key: f"unknown_{key}" for key in spec.foreign_keys}
    for key, flag in flag_columns.items():
        checked_df = lookup_join(
            checked_df, unknown_ids_df.toDF(key, flag), [key], skew_like=parsed_df
        )
    is_unknown = any_of(col(flag).isNotNull() for flag in flag_columns.values())
    return checked_df.withColumn("unknown_user", is_unknown).drop(
        *flag_columns.values()
    )


def get_applied_checks(checked_df: DataFrame) -> dict[str, Column]:
    """Return the check columns present in the DataFrame, in order of precedence."""
    return {check: col(check) for check in CHECKS if check in checked_df.columns}


def split_valid_invalid(
    checked_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split into parsed valid rows and raw invalid rows with the first failed check in `fault`."""
    labeled_df = checked_df.withColumn(
        "fault", first_match(get_applied_checks(checked_df))
    )
    valid_df = labeled_df.filter(col("fault").isNull()).select(*spec.columns)
    return valid_df, labeled_df.filter(col("fault").isNotNull()).select(
        "original.*", "fault"
    )


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys, as strings in `key_value`, with their `row_count`."""
    violations_df = count_by_key(df, key).filter(
        col(key).isNull() | (col("row_count") > 1)
    )
    return violations_df.select(col(key).cast(TEXT).alias("key_value"), "row_count")


def find_foreign_key_violations(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per transaction row and `role` whose non-null `user_id` is not in `users`."""
    parties_df = transactions.select("transaction_id", explode_parties())
    return get_orphan_rows(parties_df, _get_distinct_user_ids(users), "user_id")


def _get_distinct_user_ids(users: DataFrame) -> DataFrame:
    """Deduplicate user ids, since duplicates in unvalidated data could skew a join."""
    return users.select("user_id").distinct()
