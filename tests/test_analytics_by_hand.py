"""Tests for analytics queries on small synthetic datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from paysieve.analytics import queries
from tests.comparison import assert_rows_equal
from tests.made_up import make_user, january_ts, make_transaction

USERS = [
    make_user(1),
    make_user(2),
    make_user(3, "CH"),
    make_user(4, None),
    make_user(5, signup_at=None),
]
JANUARY_EXTRACTS = {
    "app_users": USERS,
    "p2p_transactions": [make_transaction("t", 1, 2)],
}


def make_payment_extracts(*transactions):
    return {"app_users": USERS, "p2p_transactions": list(transactions)}


def make_session_events(user_id, session_id, *steps):
    """Build session events on 5 January from (event type, seconds after noon) pairs."""
    return [
        (f"{session_id}{n}", user_id, event_type, january_ts(5, offset), session_id)
        for n, (event_type, offset) in enumerate(steps)
    ]


def test_adoption_by_country(run_on):
    users = [make_user(n, signup_at=january_ts(1)) for n in (1, 2, 3)] + USERS[3:]
    transactions = [
        make_transaction("self", 1, 1, time=january_ts(1, 10)),
        make_transaction("again", 1, 2, time=january_ts(9)),
        make_transaction("first", 2, 4, time=january_ts(1, 25)),
        make_transaction("failed", 3, 1, time=january_ts(2), status="failed"),
    ]
    actual = run_on(
        queries.adoption_by_country, app_users=users, p2p_transactions=transactions
    )
    assert_rows_equal(
        actual, [("FR", 3, 2, 2 / 3, 3, 17.5), (None, 1, 0, 0.0, 0, None)]
    )


def test_amount_profile_by_country(run_on):
    eur_txns = [
        make_transaction(f"e{n}", 1, 2, amount)
        for n, amount in enumerate([-1.0, 2.0, 5.0, 24.0])
    ]
    offsetting_txns = [
        make_transaction(str(n), n, 1, amount, currency=None)
        for n, amount in [(3, 2), (4, -2)]
    ]
    extracts = make_payment_extracts(
        *eur_txns, make_transaction("swiss", 3, 1, 10.0), *offsetting_txns
    )
    expected = [
        ("FR", "EUR", 4, 30.0, 7.5, 3.5, 24.0, 0.75),
        ("CH", "EUR", 1, 10.0, 10.0, 10.0, 10.0, 0.25),
        ("CH", None, 1, 2.0, 2.0, 2.0, 2.0, None),
        (None, None, 1, -2.0, -2.0, -2.0, -2.0, None),
    ]
    assert_rows_equal(run_on(queries.amount_profile_by_country, **extracts), expected)


def test_country_corridors(run_on):
    transfers = [(1, 2, "completed"), (1, 2, "failed"), (2, 1, "FAILED"), (1, 1, None)]
    transfers += [(1, 4, "failed")]
    transactions = [
        make_transaction(str(n), *user_ids, status=status)
        for n, (*user_ids, status) in enumerate(transfers)
    ]
    expected = [
        ("FR", "FR", 4, 1, 1, 0.25, 3, 0.8),
        ("FR", None, 1, 0, 1, 1.0, 1, 0.2),
        (None, "CH", 1, 1, 0, 0.0, 1, 1.0),
    ]
    extracts = make_payment_extracts(
        *transactions, make_transaction("from nowhere", 4, 3)
    )
    assert_rows_equal(run_on(queries.country_corridors, **extracts), expected)


def test_top_senders_tie_on_exact_sums_and_are_limited_to_ten(run_on):
    transactions = [
        make_transaction(f"t{user_id}", user_id, 1, 0.3) for user_id in range(1, 12)
    ]
    transactions += [
        make_transaction("a", 12, 1, 0.1),
        make_transaction("b", 12, 1, 0.2),
        make_transaction("c", 11, 1, 1e-8),
    ]
    users = [make_user(user_id) for user_id in range(1, 13)]
    actual = run_on(
        queries.top_senders_by_country, app_users=users, p2p_transactions=transactions
    )
    tied_rows = [
        ("FR", "EUR", user_id + 1, user_id, Decimal("0.3"), 1)
        for user_id in range(1, 10)
    ]
    assert sorted(actual) == [
        ("FR", "EUR", 1, 11, Decimal("0.30000001"), 2),
        *tied_rows,
    ]


def test_daily_volume_fills_gaps_and_uses_seven_day_rolling_window(run_on):
    extracts = make_payment_extracts(
        make_transaction("a", 1, 2, 42.0),
        make_transaction("b", 1, 2, 7.0, january_ts(8), currency=None),
    )
    actual = {
        (row[0], row[1].day): row[2:]
        for row in run_on(queries.daily_volume_trend, **extracts)
    }
    assert len(actual) == 16
    assert [actual["EUR", day][2] for day in (1, 2, 7, 8)] == [42.0, 21.0, 6.0, 0.0]
    assert actual["EUR", 8] == (0, 0.0, 0.0, 42.0)
    assert (actual[None, 7], actual[None, 8]) == (
        (0, 0.0, 0.0, 0.0),
        (1, 7.0, 1.0, 7.0),
    )


def test_running_net_position_orders_by_time_id_and_role(run_on):
    extracts = make_payment_extracts(
        make_transaction("b", 1, 1, 5.0),
        make_transaction("B", 2, 1, 3.0),
        make_transaction("a", 1, 2, 1.0, january_ts(2)),
        make_transaction("other", 1, 2, 9.0, january_ts(3), currency=None),
    )
    actual = {
        row[:2]: row[-1] for row in run_on(queries.running_net_position, **extracts)
    }
    assert [actual[txn_id, "sender"] for txn_id in ("B", "b", "a", "other")] == [
        -3,
        -2,
        2,
        -9,
    ]
    assert [actual[txn_id, "receiver"] for txn_id in ("B", "b", "a", "other")] == [
        3,
        3,
        -2,
        9,
    ]


def test_flags_duplicate_payments_within_sixty_seconds(run_on):
    offsets = {"b": 0, "a": 0, "c": 60, "d": 121}
    repeated_txns = [
        make_transaction(txn_id, 1, 2, 5.0, january_ts(1, offset), currency=None)
        for txn_id, offset in offsets.items()
    ]
    extracts = make_payment_extracts(
        *repeated_txns,
        make_transaction("euros", 1, 2, 5.0),
        make_transaction("back", 2, 1, 5.0, currency=None),
    )
    actual = sorted(run_on(queries.suspected_double_payments, **extracts))
    assert actual == [("b", "a", 1, 2, 5.0, None, 0), ("c", "b", 1, 2, 5.0, None, 60)]


def test_rolling_active_users(run_on):
    logins = [(1, 2), (1, 2), (2, 3), (2, 8), (5, 3), (1, 31), (3, 32)]
    events = [
        (str(n), user_id, "login", january_ts(day))
        for n, (user_id, day) in enumerate(logins)
    ]
    actual = run_on(queries.rolling_active_users, **JANUARY_EXTRACTS, app_events=events)
    by_day = {day.day: tuple(metrics) for day, *metrics in actual}
    assert len(actual) == 31
    assert [by_day[day] for day in (1, 2, 3, 8, 9, 15, 31)] == [
        (0, 0, 0, 0, None),
        (1, 1, 1, 1, 1.0),
        (1, 2, 2, 1, 0.5),
        (1, 2, 2, 0, 0.5),
        (0, 1, 2, 0, 0.0),
        (0, 0, 2, 0, None),
        (1, 1, 2, 0, 1.0),
    ]


def test_retention_counts_from_signup_date(run_on):
    users = [
        make_user(1, signup_at=january_ts(30)),
        make_user(2, signup_at=january_ts(30)),
        make_user(3),
    ]
    logins = [
        (1, january_ts(30, -60)),
        (1, january_ts(31)),
        (2, january_ts(29)),
        (2, january_ts(31)),
        (3, january_ts(31)),
    ]
    events = [
        (str(n), user_id, "login", event_ts)
        for n, (user_id, event_ts) in enumerate(logins)
    ]
    extracts = {**JANUARY_EXTRACTS, "app_users": users, "app_events": events}
    actual = sorted(run_on(queries.signup_cohort_retention, **extracts))
    assert actual == [
        (date(2026, 1, 30), 0, 2, 1, 0.5),
        (date(2026, 1, 30), 1, 2, 2, 1.0),
    ]


def test_user_activity_mart(run_on):
    user_pairs = [(1, 1), (1, 2), (2, 1), (1, 3)]
    extracts = make_payment_extracts(
        *(
            make_transaction(str(day), *pair, time=january_ts(day))
            for day, pair in enumerate(user_pairs, 1)
        )
    )
    events = [
        ("a", 2, "login", january_ts(9)),
        ("b", 2, "logout", january_ts(9, 5)),
        ("c", 1, "login", january_ts(2)),
    ]
    assert sorted(
        run_on(queries.user_activity_mart, **extracts, app_events=events)
    ) == [
        (1, "FR", 3, 2, 2, january_ts(1), 1, 1, january_ts(4)),
        (2, "FR", 1, 1, 1, january_ts(3), 2, 1, january_ts(9, 5)),
        (3, "CH", 0, 1, 1, None, 0, 0, None),
        (4, None, 0, 0, 0, None, 0, 0, None),
    ]


def test_shared_session_is_summarized_per_clean_user(run_on, as_if_large):
    events = [
        ("b", 1, "page_view", january_ts(5), "s", "/second"),
        ("a", 1, "login", january_ts(5), "s", None),
        ("c", 1, "logout", january_ts(5, 30), "s", "/last"),
        ("d", 2, "button_click", january_ts(5, 9), "s", "/pay"),
        ("e", 5, "login", january_ts(5), "s", "/unclean"),
        ("f", 1, "login", january_ts(5), None, "/sessionless"),
    ]
    assert sorted(
        run_on(queries.session_summary, **JANUARY_EXTRACTS, app_events=events)
    ) == [
        (1, "s", january_ts(5), january_ts(5, 30), 30, 3, 1, 0, True, None, "/last"),
        (2, "s", january_ts(5, 9), january_ts(5, 9), 0, 1, 0, 1, False, "/pay", "/pay"),
    ]


def test_funnel_requires_ordered_steps_and_payment_within_600_seconds(run_on):
    events = [
        *make_session_events(
            1, "at once", ("login", 600), ("page_view", 600), ("button_click", 600)
        ),
        *make_session_events(
            1, "just in time", ("login", -9), ("page_view", -5), ("button_click", 0)
        ),
        *make_session_events(
            1, "too early", ("login", -9), ("page_view", -5), ("button_click", -1)
        ),
        *make_session_events(
            1, "click first", ("login", 0), ("button_click", 1), ("page_view", 2)
        ),
        *make_session_events(
            1, "view first", ("page_view", 0), ("login", 1), ("button_click", 2)
        ),
        *make_session_events(1, "no login", ("page_view", 0), ("button_click", 2)),
    ]
    extracts = make_payment_extracts(
        make_transaction("t", 1, 2, time=january_ts(5, 600))
    )
    assert sorted(run_on(queries.payment_funnel, **extracts, app_events=events)) == [
        (1, "login", 5, None),
        (2, "page_view", 4, 0.8),
        (3, "button_click", 3, 0.75),
        (4, "payment", 2, 2 / 3),
    ]


def test_payment_is_attributed_to_last_click_within_600_seconds(run_on):
    steps = [
        ("button_click", -50),
        ("button_click", 0),
        ("button_click", 0),
        ("page_view", 1),
    ]
    extracts = make_payment_extracts(
        *(
            make_transaction(f"{offset:+04}", 1, 2, time=january_ts(5, offset))
            for offset in (-51, -1, 0, 600, 601)
        )
    )
    actual = run_on(
        queries.attribute_payments_to_clicks,
        **extracts,
        app_events=make_session_events(1, "c", *steps),
    )
    assert {int(row[0]): (row[2], row[-1]) for row in actual} == {
        -51: (None, None),
        -1: ("c0", 49),
        0: ("c1", 0),
        600: ("c1", 600),
        601: (None, None),
    }


def test_accounts_are_linked_transitively_by_email_and_session(run_on):
    emails = [
        "a@example.com",
        " A@Example.com\t",
        None,
        " ",
        " ",
        "é@example.com",
        "É@example.com",
    ]
    users = [make_user(user_id, email=email) for user_id, email in enumerate(emails, 1)]
    sessions = zip(
        [2, 3, 4, 4, 5, 6, 99, 99, 7], ["s", "s", "S", "", "", "x", "x", "y", "y"]
    )
    events = [
        (str(n), user_id, None, None, session_id)
        for n, (user_id, session_id) in enumerate(sessions)
    ]
    actual = sorted(run_on(queries.linked_accounts, app_users=users, app_events=events))
    assert actual == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((user_id, user_id, 1) for user_id in range(4, 8)),
    ]
