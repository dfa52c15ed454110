"""Command-line interface to export or load a delivery, report on a month, or run a named query."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import queries as analytics_queries
from paysieve.models import queries as model_queries
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.profile import get_table_sizes
from paysieve.operators.reshape import explode_rows, union_with_labels
from paysieve.plans import loading, monthly
from paysieve.plans import queries as plan_queries
from paysieve.plans.catalog import publish_to_catalog
from paysieve.plans.warehouse import Warehouse
from paysieve.quality import queries as quality_queries
from paysieve.schemas import TABLE_SPECS, Tables
from paysieve.session import build_session
from paysieve.sources.csv_files import export_tables
from paysieve.sources.csv_records import MalformedCsv
from paysieve.sources.folder import DataFolder
from paysieve.sources.parquet import replace_table
from paysieve.sources.store import TableStore
from paysieve.synthesis import queries as synthesis_queries

_MAX_DISPLAY_ROWS = 100


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries over a folder of Parquet extracts, keyed by name."""
    modules = (
        quality_queries,
        analytics_queries,
        plan_queries,
        synthesis_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its result. The exit status is 1 if a delivery is rejected."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(build_session(), args).show(_MAX_DISPLAY_ROWS, truncate=False)
    except (loading.DeliveryRejected, MalformedCsv) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = DataFolder(spark, args.data_dir).tables
    export_tables(tables, args.csv_dir)
    return get_table_sizes(tables._asdict())


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.quarantine:
        return get_table_sizes(
            Warehouse(spark, args.out_dir).load(args.csv_dir)._asdict()
        )
    faults = {
        spec.name: loading.load_table(spark, spec, args.csv_dir, args.out_dir).select(
            "fault"
        )
        for spec in TABLE_SPECS
    }
    return (
        union_with_labels("table_name", faults).groupBy("table_name", "fault").count()
    )


def _select(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, args.tables_dir).sql(args.statement)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    locations = TableStore(spark, args.tables_dir).locations(*Tables._fields)
    views = publish_to_catalog(spark, locations, args.database)
    return spark.range(1).select(explode_rows({"view_name": view} for view in views))


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return monthly.unpivot_reports(
        monthly.run_monthly_pipeline(spark, args.csv_dir, args.out_dir, args.month)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    monthly.register_monthly_views(spark, args.out_dir)
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = get_named_queries()[args.name](spark, args.data_dir)
    return (
        replace_table(result, f"{args.out_dir}/{args.name}") if args.out_dir else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paysieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for argument in required:
            subparser.add_argument(argument)
        return subparser

    add_command(
        "export",
        _export,
        "write Parquet extracts as a CSV delivery",
        "data_dir",
        "csv_dir",
    )

    load = add_command(
        "load", _load, "load a CSV delivery as typed tables", "csv_dir", "out_dir"
    )
    load.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty rows aside instead of rejecting all",
    )

    add_command(
        "select",
        _select,
        "query the newest load and its views",
        "tables_dir",
        "statement",
    )

    add_command(
        "publish", _publish, "make catalog views of a load", "tables_dir", "database"
    )

    report = add_command(
        "report", _report, "load, audit, clean and measure", "csv_dir", "out_dir"
    )
    report.add_argument(
        "--month", type=MonthWindow.parse, help="as YYYY-MM; inferred by default"
    )

    add_command(
        "sql",
        _sql,
        "query the raw and clean tables of a report",
        "out_dir",
        "statement",
    )

    query = add_command(
        "query", _query, "run a named query over a folder of Parquet extracts"
    )
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--out-dir", help="also store the result here, under the query's name"
    )
    return parser
