"""Check the audit, cleaning rules and metrics against hand-computed results for one month."""

from datetime import date

import pytest

from paysieve.analytics import metrics
from paysieve.operators.calendar import MonthWindow
from paysieve.quality import accounting, audit, cleaning, monitoring
from paysieve.schemas import APP_EVENTS, TRANSACTIONS
from paysieve.settings import AnomalyRates
from tests.comparison import rows
from tests.made_up import parse_ts, make_february_tables, make_df


@pytest.fixture(scope="module")
def raw(spark):
    return make_february_tables(spark)


def daily_active_users(raw):
    window = cleaning.infer_event_window(raw.transactions)
    activity_df = metrics.aggregate_clean_activity(raw.app_events, raw.users, window)
    month = cleaning.infer_clean_month(raw.transactions, raw.users)
    return metrics.daily_active_users(activity_df, window, month)


def test_report_lists_anomalies_in_order(raw):
    report = audit.anomaly_report(raw).collect()
    assert [row.anomaly for row in report] == list(audit.REPORT_LINES)
    assert [row.bad_rows for row in report] == [1, 1, 3, 6, 1, 1, 1, 2]
    assert [row.distinct_ids for row in report] == [None] * 3 + [3] + [None] * 4


def test_profile_counts_extra_duplicate_rows(raw):
    profile_df = audit.anomaly_profile(raw, MonthWindow.parse("2026-02"))
    assert rows(profile_df) == [(1, 1, 1, 3, 6, 3, 3, 1, 1, 2)]


def test_targets_are_rounded_down_but_at_least_one(raw):
    rates = AnomalyRates(missing_email=0, duplicate_id=0.3)
    report = audit.reconcile_anomalies(
        raw, MonthWindow.parse("2026-02"), rates
    ).collect()
    assert tuple(report[0]) == ("users_missing_email", 0.0, 4, 1, 1)
    assert tuple(report[3]) == ("transactions_duplicate_rows_target", 0.3, 13, 3, 3)


def test_rejects_out_of_range_anomaly_rate():
    with pytest.raises(ValueError, match="orphan_user"):
        AnomalyRates(orphan_user=2)


def test_clean_tables(raw):
    clean = cleaning.clean_tables(raw)
    assert rows(clean.users.select("user_id")) == [(1,), (2,), (4,)]
    amounts_by_id = dict(rows(clean.transactions.select("transaction_id", "amount")))
    assert amounts_by_id == {"T1": 10.0, "T2": 40.0, "T3": 20.0, "T6": 8.0, "T8": 4.0}
    assert rows(clean.app_events.select("event_id")) == [
        ("E1",),
        ("E2",),
        ("E3",),
        ("E4",),
    ]


def test_every_dropped_transaction_has_a_drop_reason(raw):
    dropped_df = accounting.with_drop_reason(raw.transactions, raw.users).dropna(
        subset="reason"
    )
    assert dict(rows(dropped_df.select("transaction_id", "reason"))) == {
        "T1": "superseded",
        "T2": "superseded",
        "T4": "before_signup",
        "T5": "unknown_signup",
        **dict.fromkeys(["T6", "T7", "T9", None], "missing_field"),
    }


def test_volume_and_transaction_size_metrics(raw):
    payments_df = cleaning.payments(raw.transactions, raw.users)
    assert metrics.volume_by_currency(payments_df).collect() == [
        ("BTC", 40.0, 1),
        ("EUR", 30.0, 2),
    ]
    assert rows(metrics.volume_total(payments_df)) == [(70.0, 3)]
    assert rows(metrics.sender_stats(payments_df)) == [
        (1, 2, 30.0, 15.0),
        (4, 1, 40.0, 40.0),
    ]
    assert rows(metrics.avg_transaction_size_per_user(payments_df)) == [(27.5, 2)]


def test_dau_mean_and_median_include_inactive_days(raw):
    daily_df = daily_active_users(raw)
    assert [dau for _, dau in sorted(daily_df.collect())] == [2] + [0] * 26 + [1]
    assert rows(metrics.dau_summary(daily_df)) == [
        (date(2026, 2, 1), date(2026, 2, 28), 3 / 28, 0.0)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_out_of_month_transaction_shifts_event_window_but_not_reporting_month(
    spark, raw
):
    january_row = ("T0", 1, 4, 1.0, "EUR", "failed", parse_ts("2026-01-15"))
    january_df = make_df(spark, TRANSACTIONS.schema, [january_row])
    tables = raw._replace(transactions=raw.transactions.union(january_df))
    assert audit.anomaly_report(tables).collect()[-1].bad_rows == 9
    assert rows(cleaning.clean_tables(tables).app_events.select("event_id")) == [
        ("E6",)
    ]
    summary_df = metrics.dau_summary(daily_active_users(tables))
    assert rows(summary_df) == [(date(2026, 2, 1), date(2026, 2, 28), 0.0, 0.0)]
    assert (
        audit.anomaly_report(tables, MonthWindow.parse("2026-02"))
        .collect()[-1]
        .bad_rows
        == 2
    )


def test_events_are_neither_in_nor_out_of_window_without_transactions(raw):
    tables = raw._replace(transactions=raw.transactions.limit(0))
    assert audit.anomaly_report(tables).collect()[-1].bad_rows == 0
    assert cleaning.clean_tables(tables).app_events.isEmpty()
    assert rows(metrics.dau_summary(daily_active_users(tables))) == [
        (None, None, 0.0, 0.0)
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_tie_breaking_is_independent_of_partitioning(spark, raw, partitions):
    ts = parse_ts("2026-02-20")
    expected = ("T", 1, 2, 9.0, "BTC", "COMPLETED", ts)
    duplicates = [
        ("T", 1, 1, 8.0, "BTC", "COMPLETED", ts),
        ("T", 2, 1, 9.0, "BTC", "COMPLETED", ts),
        ("T", 1, 4, 9.0, "BTC", "COMPLETED", ts),
        ("T", 1, 2, 9.0, None, "COMPLETED", ts),
        ("T", 1, 2, 9.0, "EUR", "COMPLETED", ts),
        ("T", 1, 2, 9.0, "BTC", None, ts),
        ("T", 1, 2, 9.0, "BTC", "on_hold", ts),
    ]
    attempts_df = make_df(
        spark, TRANSACTIONS.schema, [*duplicates, expected]
    ).repartition(partitions)
    assert rows(cleaning.clean_transactions(attempts_df, raw.users)) == [expected]


def test_alerts_only_on_high_volume_days_far_above_baseline_rate(spark, raw):
    null_and_total_counts_by_day = {
        1: (0, 901),
        2: (90, 100),
        3: (50, 99),
        4: (42, 100),
    }
    events = [
        (
            f"{day}-{n}",
            1,
            None if n < null_count else "login",
            parse_ts(f"2026-02-0{day}"),
        )
        for day, (null_count, total_count) in null_and_total_counts_by_day.items()
        for n in range(total_count)
    ]
    daily_df = monitoring.daily_quality_alerts(
        raw._replace(app_events=make_df(spark, APP_EVENTS.schema, events))
    )
    alerts_df = daily_df.filter("alert").select("anomaly", "day")
    assert rows(alerts_df) == [("app_events_missing_event_type", date(2026, 2, 2))]
