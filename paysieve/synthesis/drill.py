"""Validate the audit by injecting known numbers of anomalies into clean data and detecting them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paysieve.functions.draws import DEFAULT_SEED, Draws
from paysieve.functions.times import DAY, add_seconds, time_literal
from paysieve.operators.reshape import explode_rows
from paysieve.operators.sampling import sample_size
from paysieve.quality import audit, cleaning
from paysieve.schemas import INTEGER, Tables
from paysieve.session import run_concurrently
from paysieve.settings import AnomalyRates
from paysieve.sources.parquet import replace_table
from paysieve.synthesis import faults
from paysieve.synthesis.faults import apply_injected_anomalies
from paysieve.workspace import materialize

# Skip anomaly injection for tables with fewer rows than this.
MIN_ROWS = 3


def inject_then_audit(
    raw_tables: Tables,
    out_dir: str,
    rates: AnomalyRates = AnomalyRates(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean the tables, inject anomalies, write to `out_dir`, and audit the output independently.

    Returns one row per anomaly type. The audit is correct if `found_before` is 0 and `found_after`
    equals `target`.
    """
    spark = raw_tables.users.sparkSession
    window = cleaning.infer_event_window(raw_tables.transactions)
    cleaned_tables = cleaning.clean_tables(raw_tables, window)
    baseline = Tables(
        *run_concurrently(spark, (partial(materialize, df) for df in cleaned_tables))
    )
    counts_before = audit.compute_anomaly_counters(baseline, window).first()

    def write_transactions() -> DataFrame:
        df = baseline.transactions
        if counts_before["transactions_rows"] >= MIN_ROWS:
            df = _inject_transaction_anomalies(
                df, Draws("transaction_id", seed=seed), baseline.users, rates
            )
        return replace_table(df, f"{out_dir}/transactions")

    def write_events() -> DataFrame:
        df = baseline.app_events
        rng = Draws("event_id", seed=seed)
        if counts_before["events_rows"] >= MIN_ROWS:
            df = faults.inject_event_anomalies(df, rng, baseline.users, window, rates)
        return replace_table(df, f"{out_dir}/app_events")

    def build_report_row(anomaly: str, rate: float) -> dict[str, object]:
        row_count = counts_before[audit.get_size_counter_name(anomaly)]
        counts = {
            "table_rows": row_count,
            "target": sample_size(row_count, rate) if row_count >= MIN_ROWS else 0,
            "found_before": counts_before[anomaly],
            "found_after": col(anomaly),
        }
        return {
            "anomaly": anomaly,
            **{name: lit(n).cast(INTEGER) for name, n in counts.items()},
        }

    injection_rates = {
        "transactions_before_signup_or_unknown_signup": rates.before_signup,
        "transactions_missing_amount": rates.missing_amount,
        "transactions_duplicate_extra_rows": rates.duplicate_id,
        "events_orphan_user_id": rates.orphan_user,
        "events_missing_event_type": rates.missing_event_type,
        "events_out_of_window": rates.out_of_window,
    }
    corrupted_tables = Tables(
        baseline.users, *run_concurrently(spark, [write_transactions, write_events])
    )
    counts_after = audit.compute_anomaly_counters(corrupted_tables, window)
    return counts_after.select(
        explode_rows(
            build_report_row(anomaly, rate) for anomaly, rate in injection_rates.items()
        )
    )


def _inject_transaction_anomalies(
    df: DataFrame, rng: Draws, users: DataFrame, rates: AnomalyRates
) -> DataFrame:
    """Inject null amounts, backdated timestamps and finally duplicate ids, so none masks another."""
    # Start early enough that every user qualifies as a late signup, so backdating always succeeds.
    first_signup = time_literal(users.agg(F.min("signup_at")).first()[0])
    backdate_start = add_seconds(first_signup, -(faults.LATE_SIGNUP_DAYS + 1) * DAY)

    df = apply_injected_anomalies(
        faults.inject_nulls(df, rng, "amount", rates.missing_amount)
    )
    df = apply_injected_anomalies(
        faults.inject_backdated(df, rng, users, backdate_start, rates.before_signup)
    )
    return apply_injected_anomalies(
        faults.inject_guaranteed_duplicate_keys(
            materialize(df), rng, "transaction_id", rates.duplicate_id
        )
    )
