"""Audit and cleaning queries over a `DataFolder`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import profile
from paysieve.operators.calendar import MonthWindow
from paysieve.quality import (
    accounting,
    audit,
    causes,
    cleaning,
    flags,
    monitoring,
    repair,
)
from paysieve.settings import DEFAULT_MONTH, AnomalyRates
from paysieve.sources.folder import DataFolder
from paysieve.workspace import make_temp_path


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a non-null signup time."""
    return cleaning.clean_users(DataFolder(spark, data_dir).users)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the highest-ranked valid row for each id."""
    data = DataFolder(spark, data_dir)
    return cleaning.clean_transactions(data.transactions, data.users)


def clean_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete events from clean users within the month inferred from transactions."""
    data = DataFolder(spark, data_dir)
    window = cleaning.infer_event_window(data.transactions)
    return cleaning.clean_app_events(data.app_events, data.users, window)


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the eight known anomalies."""
    return audit.anomaly_report(DataFolder(spark, data_dir).tables)


def anomaly_profile(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return ten anomaly counts in one row, using `month` as the reporting window."""
    return audit.anomaly_profile(
        DataFolder(spark, data_dir).tables, MonthWindow.parse(month)
    )


def reconcile_anomalies(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    rates: AnomalyRates = AnomalyRates(),
) -> DataFrame:
    """Compare the expected and observed counts of each anomaly."""
    raw = DataFolder(spark, data_dir).tables
    return audit.reconcile_anomalies(raw, MonthWindow.parse(month), rates)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return profile.row_counts(DataFolder(spark, data_dir).tables._asdict())


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw tables."""
    return profile.count_nulls(DataFolder(spark, data_dir).tables._asdict())


def flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a null email or signup time."""
    return flags.flagged_users(DataFolder(spark, data_dir).users)


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction rows with a duplicate id or a null amount."""
    return flags.flagged_transactions(DataFolder(spark, data_dir).transactions)


def transactions_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that precede either party's signup, or where a signup is unknown."""
    data = DataFolder(spark, data_dir)
    return flags.transactions_before_signup(data.transactions, data.users)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate transaction id as 'copy', 'retry' or 'clash'."""
    return flags.duplicate_transaction_ids(DataFolder(spark, data_dir).transactions)


def flagged_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with an orphan user id or null type, or outside the transactions' month."""
    data = DataFolder(spark, data_dir)
    window = cleaning.infer_event_window(data.transactions)
    return flags.flagged_app_events(data.app_events, data.users, window)


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly rates and alert on days far above the overall rate."""
    return monitoring.daily_quality_alerts(DataFolder(spark, data_dir).tables)


def event_defects_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event defects by device and OS version, with subtotals."""
    data = DataFolder(spark, data_dir)
    window = cleaning.infer_event_window(data.transactions)
    return monitoring.event_defects_by_client(data.app_events, data.users, window)


def reporting_windows(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compare the configured month with those inferred from raw and clean transactions."""
    data = DataFolder(spark, data_dir)
    raw_window = cleaning.infer_event_window(data.transactions)
    windows = {
        "configured": MonthWindow.parse(month),
        "raw": raw_window,
        "clean": cleaning.infer_clean_month(data.transactions, data.users),
    }
    return monitoring.reporting_windows(data.app_events, windows)


def early_transaction_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pre-signup transactions by likely cause, based on how far they precede the signup."""
    data = DataFolder(spark, data_dir)
    return causes.early_transaction_causes(data.transactions, data.users)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transaction ids by their first and last status."""
    return causes.retry_outcomes(DataFolder(spark, data_dir).transactions)


def unlisted_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user ids missing from the users table and whether they match late-arriving users."""
    data = DataFolder(spark, data_dir)
    return causes.unlisted_user_ids(data.tables, data.late_users)


def clock_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile events outside the transactions' month by device and offset in days."""
    data = DataFolder(spark, data_dir)
    return causes.clock_drift_profile(
        data.app_events, cleaning.infer_event_window(data.transactions)
    )


def replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that were resent with a new id."""
    return causes.replayed_events(DataFolder(spark, data_dir).app_events)


def quarantine_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean and rejected transactions, and return the rejected rows with their reason."""
    data = DataFolder(spark, data_dir)
    out_dir = out_dir or make_temp_path(spark, "quarantine")
    return accounting.quarantine_transactions(data.transactions, data.users, out_dir)


def cleaning_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows remaining."""
    raw = DataFolder(spark, data_dir).tables
    return accounting.cleaning_waterfall(
        raw, cleaning.infer_event_window(raw.transactions)
    )


def cleaning_impact_on_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completed volume at each cleaning stage and under both deduplication rules."""
    data = DataFolder(spark, data_dir)
    return accounting.cleaning_impact_on_volume(data.transactions, data.users)


def impute_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing amount with the sender's median, falling back to the currency's."""
    data = DataFolder(spark, data_dir)
    payments = cleaning.payments(data.transactions, data.users)
    return repair.impute_missing_amounts(data.transactions, payments)
