"""Test audit, reconciliation and key validation queries against small hand-computed examples."""

from datetime import date

from paysieve.plans import queries as plans
from paysieve.quality import queries
from tests.comparison import assert_rows_equal
from tests.made_up import (
    make_user,
    parse_ts,
    make_february_extracts,
    january_ts,
    make_transaction,
)

FEBRUARY_EXTRACTS = make_february_extracts()
TWO_USERS = [make_user(1), make_user(2)]


def test_null_counts_ignore_empty_and_literal_null_strings(run_on):
    actual = run_on(queries.null_counts, app_users=[(1, "", "null"), (2, None, "x")])
    assert len(actual) == 23
    assert {
        ("users", "first_name", 2, 1, 0.5),
        ("users", "last_name", 2, 0, 0.0),
        ("users", "email", 2, 2, 1.0),
        ("transactions", "amount", 0, 0, None),
    } <= set(actual)


def test_flagged_users(run_on):
    users = [
        make_user(1, email=""),
        make_user(2),
        make_user(3, signup_at=None, email="c"),
        (4,),
    ]
    actual = run_on(queries.flagged_users, app_users=users)
    expected = [(2, True, False), (3, False, True), (4, True, True)]
    assert_rows_equal([(row[0], *row[-2:]) for row in actual], expected)


def test_flagged_transactions_duplicate_check_is_case_sensitive_and_skips_null_ids(
    run_on,
):
    inputs = [
        ("a", 1.0),
        ("a", 1.0),
        ("a", None),
        ("A", 1.0),
        (None, 1.0),
        (None, None),
    ]
    transactions = [make_transaction(txn_id, 1, 2, amount) for txn_id, amount in inputs]
    actual = run_on(queries.flagged_transactions, p2p_transactions=transactions)
    expected = [
        ("a", True, False),
        ("a", True, False),
        ("a", True, True),
        (None, False, True),
    ]
    assert_rows_equal([(row[0], *row[-2:]) for row in actual], expected)


def test_flagged_app_events(run_on):
    actual = run_on(queries.flagged_app_events, **FEBRUARY_EXTRACTS)
    assert sorted((row[0], *row[-3:]) for row in actual) == [
        ("E5", False, False, True),
        ("E6", False, False, True),
        ("E7", True, False, False),
        ("E9", False, True, False),
    ]


def test_transactions_before_signup_boundary_is_exclusive(run_on):
    actual = run_on(queries.transactions_before_signup, **FEBRUARY_EXTRACTS)
    assert sorted((row[0], *row[-2:]) for row in actual) == [
        ("T4", parse_ts("2026-02-01"), parse_ts("2026-02-10 12:00")),
        ("T5", None, parse_ts("2026-02-01")),
        ("T7", None, parse_ts("2026-02-02")),
    ]


def test_duplicate_transaction_ids_by_kind(run_on):
    transactions = [
        make_transaction("copy", 1, None),
        make_transaction(None, 1, 2),
        make_transaction("retry", None, 2),
    ] * 2
    transactions += [
        make_transaction("retry", None, 2, currency="eur"),
        make_transaction("alone", 1, 2),
    ]
    transactions += [
        make_transaction("clash", 1, 2),
        make_transaction("clash", 1, None),
    ]
    actual = run_on(queries.duplicate_transaction_ids, p2p_transactions=transactions)
    expected = [
        ("clash", 2, 2, "clash"),
        ("copy", 2, 1, "copy"),
        ("retry", 3, 2, "retry"),
    ]
    assert sorted(actual) == expected


def test_event_defects_distinguish_null_client_from_subtotal(run_on):
    def make_event(event_id, user_id, event_type, ts, *client):
        return event_id, user_id, event_type, ts, None, None, None, *client

    events = [
        make_event("a", 1, "login", january_ts(1), "ios", "Pomos 21"),
        make_event("b", 9, None, january_ts(32), "ios", None),
        make_event("c", None, None, None, None, None),
    ]
    inputs = dict(
        app_users=TWO_USERS,
        p2p_transactions=[make_transaction("t", 1, 2)],
        app_events=events,
    )
    expected = [
        ("os", "ios", "Pomos 21", 1, 0, 0, 0, 0),
        ("os", "ios", None, 1, 1, 1, 1, 1),
        ("os", None, None, 1, 1, 0, 0, 1),
        ("device", "ios", None, 2, 1, 1, 1, 1),
        ("device", None, None, 1, 1, 0, 0, 1),
        ("all", None, None, 3, 2, 1, 1, 2),
    ]
    assert_rows_equal(run_on(queries.event_defects_by_client, **inputs), expected)


def test_superseded_row_shifts_raw_window_but_not_clean_window(run_on):
    transactions = [
        make_transaction("t", 1, 2, time=january_ts(0), status="pending"),
        make_transaction("t", 1, 2, time=january_ts(32)),
    ]
    timestamps = [
        parse_ts("2025-12-31 23:59:59"),
        parse_ts("2026-01-01"),
        parse_ts("2026-02-01"),
        parse_ts("2026-03-01"),
        None,
    ]
    events = [(str(ts), 1, "login", ts) for ts in timestamps]
    inputs = {
        "app_users": TWO_USERS,
        "p2p_transactions": transactions,
        "app_events": events,
    }
    assert sorted(run_on(queries.reporting_windows, **inputs)) == [
        ("clean", date(2026, 2, 1), date(2026, 3, 1), 2, 1, 1),
        ("configured", date(2026, 1, 1), date(2026, 2, 1), 1, 1, 2),
        ("raw", date(2025, 12, 1), date(2026, 1, 1), 0, 1, 3),
    ]


def test_cleaning_waterfall(run_on):
    base_counts = {"unknown_user": 0, "unknown_signup": 1}
    expected = {
        "users": {"unknown_signup": 1, "kept": 3},
        "transactions": dict(
            base_counts, missing_field=4, before_signup=1, superseded=2, kept=5
        ),
        "app_events": dict(
            base_counts, missing_field=3, unknown_user=1, out_of_window=2, kept=4
        ),
    }
    expected_rows = [
        (table, *outcome) for table in expected for outcome in expected[table].items()
    ]
    assert_rows_equal(
        run_on(queries.cleaning_waterfall, **FEBRUARY_EXTRACTS), expected_rows
    )


def test_deduplicating_by_latest_row_drops_a_payment(run_on):
    assert sorted(run_on(queries.cleaning_impact_on_volume, **FEBRUARY_EXTRACTS)) == [
        ("latest_first", "BTC", 1, 40.0),
        ("latest_first", "EUR", 1, 20.0),
        ("raw", "BTC", 2, 60.0),
        ("raw", "EUR", 6, 53.0),
        ("raw", "USD", 2, 7.0),
        ("status_first", "BTC", 1, 40.0),
        ("status_first", "EUR", 2, 30.0),
        ("valid", "BTC", 2, 60.0),
        ("valid", "EUR", 2, 30.0),
    ]


def test_amount_imputation_falls_back_from_sender_to_currency_median(run_on):
    known_amounts = [(1, 1.0, "EUR"), (1, 4.0, "EUR"), (3, 90.0, "EUR"), (1, 7.0, None)]
    missing_amounts = [(sender, None, "EUR") for sender in (1, 2, None)] + [
        (1, None, None),
        (1, None, "eur"),
    ]
    transactions = [
        make_transaction(f"t{i}", sender, 2, amount, currency=currency)
        for i, (sender, amount, currency) in enumerate(known_amounts + missing_amounts)
    ]
    users = [*TWO_USERS, make_user(3)]
    actual = run_on(
        queries.impute_missing_amounts, app_users=users, p2p_transactions=transactions
    )
    expected = [(2.5, "sender"), *[(4.0, "currency")] * 2, *[(None, "none")] * 2]
    assert [row[-2:] for row in sorted(actual)] == expected


def test_early_transaction_causes_have_inclusive_upper_bounds(run_on):
    lead_seconds = [0, 1, 300, 301, 14 * 3600, 14 * 3600 + 1, 7 * 86400 + 1]
    transactions = [
        make_transaction(str(lead), 2, 1, time=january_ts(20, -lead))
        for lead in lead_seconds
    ]
    transactions.append(make_transaction("received", 1, 2, time=january_ts(13)))
    users = [make_user(1), make_user(2, signup_at=january_ts(20))]
    actual = run_on(
        queries.early_transaction_causes, app_users=users, p2p_transactions=transactions
    )
    assert sorted(actual) == [
        ("receiver", "late_account_update", 1, 1, 604_800.0),
        ("sender", "backfill", 1, 1, 604_801.0),
        ("sender", "clock_skew", 2, 1, 150.5),
        ("sender", "late_account_update", 1, 1, 50_401.0),
        ("sender", "time_zone", 2, 1, 25_350.5),
    ]


def test_retry_outcomes_break_ties_by_status_and_include_null_timestamps(run_on):
    histories = {
        "same second": [("completed", january_ts(1)), ("pending", january_ts(1))],
        "settled": [("pending", january_ts(1)), ("completed", january_ts(1, 10))],
        "undated": [("completed", None), ("pending", None)],
        "regressed": [("completed", january_ts(1)), ("failed", january_ts(1, 7))],
        "half dated": [("completed", None), ("failed", january_ts(1))],
        "alone": [("failed", january_ts(1))],
        None: [("failed", january_ts(1)), ("failed", january_ts(1))],
    }
    transactions = [
        make_transaction(txn_id, 1, 2, time=ts, status=status)
        for txn_id, history in histories.items()
        for status, ts in history
    ]
    assert sorted(run_on(queries.retry_outcomes, p2p_transactions=transactions)) == [
        ("completed", "failed", 1, 2, 7.0),
        ("failed", "failed", 1, 2, 0.0),
        ("pending", "completed", 3, 6, 5.0),
    ]


def test_retry_outcomes_reconcile_with_duplicate_ids(spark, data_dir):
    outcomes = queries.retry_outcomes(spark, data_dir).collect()
    duplicates = queries.duplicate_transaction_ids(spark, data_dir).collect()
    assert sum(row.id_count for row in outcomes) == len(duplicates)
    assert sum(row.row_count for row in outcomes) == sum(
        row.row_count for row in duplicates
    )


def test_unlisted_user_ids(run_on):
    actual = run_on(
        queries.unlisted_user_ids,
        app_users=[make_user(1, signup_at=None)],
        late_users=[make_user(8)],
        p2p_transactions=[
            make_transaction("a", 8, 8, time=january_ts(3)),
            make_transaction("b", 1, 9, time=None),
        ],
        app_events=[
            ("e", 8, "login", january_ts(2)),
            ("f", None, "login", january_ts(2)),
        ],
    )
    assert sorted(actual) == [
        (8, 1, 1, 1, january_ts(2), january_ts(3), True),
        (9, 0, 1, 0, None, None, False),
    ]


def test_clock_drift_counts_whole_days_from_month_boundaries(run_on):
    timestamps = [
        "2025-12-30",
        "2025-12-31",
        "2025-12-31 23:59:59",
        "2026-01-01",
        "2026-02-01",
    ]
    events = [(ts, 1, "login", parse_ts(ts)) for ts in timestamps] + [
        ("undated", 1, "login")
    ]
    inputs = {"p2p_transactions": [make_transaction("t", 1, 2)], "app_events": events}
    expected = [(None, -2, 1, 1), (None, -1, 2, 1), (None, 1, 1, 1)]
    assert_rows_equal(run_on(queries.clock_drift_profile, **inputs), expected)


def test_replayed_events_match_on_all_columns_except_id(run_on):
    events = [(event_id, 1, None, january_ts(1)) for event_id in "bac"] + [
        (event_id, 1, "login") for event_id in "xy"
    ]
    events += [
        ("later", 1, None, january_ts(1, 1)),
        ("other session", 1, None, january_ts(1), "s"),
    ]
    actual = run_on(queries.replayed_events, app_events=events)
    assert sorted(actual) == [
        ("b", "a", 1, None, january_ts(1)),
        ("c", "a", 1, None, january_ts(1)),
    ]


def test_primary_keys_are_compared_after_parsing(run_on):
    actual = run_on(
        plans.primary_key_violations,
        users_csv=[(key,) for key in ["+7", " 007", "8", "8.0", ""]],
        app_events_csv=[(key,) for key in ["e", "e\xa0", "E"]],
    )
    assert_rows_equal(
        actual, [("users", "7", 2), ("users", None, 2), ("app_events", "e", 2)]
    )


def test_foreign_keys_are_compared_as_numbers(run_on):
    transactions = [
        (" t ", "9", "+9"),
        ("u", "07", ""),
        ("v", "x", "8"),
        *[("", "7", "5")] * 2,
    ]
    users = [("+7",), ("7",), ("8.0",)]
    actual = run_on(
        plans.foreign_key_violations, users_csv=users, transactions_csv=transactions
    )
    violations = [("t", "sender", 9), ("t", "receiver", 9), ("v", "receiver", 8)]
    assert_rows_equal(actual, violations + [(None, "receiver", 5)] * 2)


def test_late_user_restatement_adds_and_removes_rows(run_on):
    actual = run_on(
        plans.restate_after_late_users,
        app_users=TWO_USERS,
        late_users=[
            make_user(1, signup_at=None),
            make_user(2, signup_at=january_ts(2)),
            make_user(3),
        ],
        p2p_transactions=[
            make_transaction("leaves", 1, 2, time=january_ts(1)),
            make_transaction("moves", 1, 2, time=january_ts(2)),
            make_transaction("moves", 1, 3, time=january_ts(3)),
        ],
        app_events=[
            ("a", 1, "login", january_ts(3)),
            ("b", 3, "login", january_ts(3)),
            ("c", 4, "login", january_ts(4)),
        ],
    )
    daily_counts = [(day.day, *counts) for day, *counts in sorted(actual)]
    assert daily_counts == [(1, 0, 0, 1, 0), (2, 0, 0, 1, 0), (3, 1, 2, 0, 1)]
