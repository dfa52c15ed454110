"""Read and write deliveries: directories containing the three tables as CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from paysieve.functions.text import format_field
from paysieve.operators.reshape import union_with_labels
from paysieve.schemas import TABLE_SPECS, TEXT, Tables, TableSpec
from paysieve.session import run_concurrently
from paysieve.sources.csv_scan import DIALECT, scan_csv

# Gzip is not splittable, so keep the part files small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "50000",
}


def table_path(csv_dir: str, spec: TableSpec) -> str:
    """Return a table's path in a delivery, either a single file or a directory of part files."""
    return f"{csv_dir}/{spec.name}.csv"


def scan_table(spark: SparkSession, csv_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table from a delivery, with its declared columns as strings."""
    return scan_csv(spark, table_path(csv_dir, spec), spec.columns)


def read_delivery_records(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read every raw record in a delivery as `table_name` and `fields`, in declared column order.

    Line endings may be mixed when several systems append to one file. Empty fields are read as ''.
    """

    def read_table_records(spec: TableSpec) -> DataFrame:
        text_df = scan_table(spark, csv_dir, spec).fillna("")
        return text_df.select(array(*spec.columns).alias("fields"))

    tables = Tables(
        *run_concurrently(
            spark, (partial(read_table_records, spec) for spec in TABLE_SPECS)
        )
    )
    return union_with_labels("table_name", tables._asdict())


def write_csv(df: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Overwrite `path` with `df` as CSV part files, preserving full precision."""
    text_df = df.select(*(col(name).cast(TEXT) for name in df.columns))
    text_df.write.mode("overwrite").options(
        **DIALECT, **(_GZIP_OPTIONS if gzip else {})
    ).csv(path)


def export_tables(tables: Tables, csv_dir: str) -> None:
    """Export the three tables as a loader-compatible delivery, with amounts to two decimals."""

    def export_table(spec: TableSpec, df: DataFrame) -> None:
        fields = (
            format_field(col(name), data_type).alias(name)
            for name, data_type in spec.types.items()
        )
        write_csv(df.select(*fields), table_path(csv_dir, spec))

    exports = [partial(export_table, spec, df) for spec, df in tables.with_specs()]
    run_concurrently(tables.users.sparkSession, exports)
