"""End-to-end monthly pipeline: load, audit, clean, compute metrics and write the results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import NumericType

from paysieve.analytics import metrics
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.reshape import union_with_labels
from paysieve.plans.loading import load_delivery
from paysieve.quality import audit, cleaning
from paysieve.schemas import TEXT, Tables
from paysieve.sources.parquet import register_views, replace_tables
from paysieve.sources.store import TableStore

CLEAN_VIEW_PREFIX = "clean_"


def run_monthly_pipeline(
    spark: SparkSession, csv_dir: str, out_dir: str, window: MonthWindow | None = None
) -> dict[str, DataFrame]:
    """Load a delivery and write its `raw` tables, `clean` tables and `reports` under `out_dir`.

    The clean tables are also registered as views. The month is inferred from the transactions
    unless `window` is given. The job is idempotent: it starts from the delivery and every step
    overwrites its output, so it is safe to rerun after a failure at any point. Returns the stored
    reports by name.
    """
    raw = load_delivery(spark, csv_dir, f"{out_dir}/raw")
    event_window = window or cleaning.infer_event_window(raw.transactions)
    clean_dfs = cleaning.clean_tables(raw, event_window)
    clean = Tables(**replace_tables(clean_dfs._asdict(), f"{out_dir}/clean"))
    register_views(clean, CLEAN_VIEW_PREFIX)

    payments = clean.transactions.filter(cleaning.is_completed())
    activity_df = metrics.aggregate_activity_by_user(clean.app_events, event_window)
    report_month = window or MonthWindow.of_earliest(clean.transactions, "created_at")
    dau_df = metrics.daily_active_users(activity_df, event_window, report_month)
    reports = {
        "anomaly_report": audit.anomaly_report(raw, event_window),
        "volume_by_currency": metrics.volume_by_currency(payments),
        "volume_total": metrics.volume_total(payments),
        "dau_summary": metrics.dau_summary(dau_df),
        "avg_transaction_size_per_user": metrics.avg_transaction_size_per_user(
            payments
        ),
    }
    return replace_tables(reports, f"{out_dir}/reports")


def register_monthly_views(spark: SparkSession, out_dir: str) -> None:
    """Register the raw and clean tables from `run_monthly_pipeline` as SQL views in any session."""
    register_views(TableStore(spark, f"{out_dir}/raw").tables())
    clean_dfs = (
        spark.read.parquet(f"{out_dir}/clean/{name}") for name in Tables._fields
    )
    register_views(Tables(*clean_dfs), CLEAN_VIEW_PREFIX)


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all reports into one long table of (`report`, `item`, `measure`, `value`).

    Each numeric cell becomes a row. `item` is the report's first non-numeric column, if any.
    """

    def unpivot_report(report_df: DataFrame) -> DataFrame:
        measures = [
            f.name for f in report_df.schema if isinstance(f.dataType, NumericType)
        ]
        dimensions = [col(name) for name in report_df.columns if name not in measures]
        item = (dimensions[0] if dimensions else lit(None)).cast(TEXT).alias("item")
        wide_df = report_df.select(
            item, *(col(name).cast("double") for name in measures)
        )
        return wide_df.unpivot("item", measures, "measure", "value")

    return union_with_labels(
        "report", {name: unpivot_report(df) for name, df in reports.items()}
    )


def publish_clean_views(raw: Tables, window: MonthWindow | None = None) -> DataFrame:
    """Publish the clean tables as unmaterialized views and return raw and clean row counts."""
    spark = raw.users.sparkSession
    views = register_views(cleaning.clean_tables(raw, window), CLEAN_VIEW_PREFIX)
    counts = {
        view: spark.sql(f"SELECT count(*) AS clean_rows FROM {view}").select(
            raw_df.agg(count("*")).scalar().alias("raw_rows"), "clean_rows"
        )
        for view, raw_df in zip(views, raw)
    }
    return union_with_labels("view_name", counts)
