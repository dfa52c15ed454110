"""Tests for load validation and the monthly pipeline. All invalid records are synthetic."""

import pytest

from paysieve.cli import main
from paysieve.plans import loading, monthly
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS
from paysieve.sources.csv_files import export_tables
from paysieve.sources.store import TableStore
from tests.comparison import rows
from tests.made_up import (
    EXTRACT_SCHEMAS,
    parse_ts,
    make_february_tables,
    write_data_folder,
)

VALID_CSV_FILES = {
    "users": "signup_at,user_id,shoe_size\r\n2026-01-02T03:04, +07 ,44\r\nnever,8,\r\n",
    "transactions": "transaction_id,sender_user_id,amount\nt1,7,1.5e1\nt1,,NaN\n",
    "app_events": "event_id,user_id\ne1,404\nE1,\n",
}


def write_delivery(directory, **extra_lines):
    directory.mkdir()
    for name, content in VALID_CSV_FILES.items():
        (directory / f"{name}.csv").write_bytes(
            (content + extra_lines.get(name, "")).encode()
        )
    return str(directory)


def read_stored_rows(spark, store_dir):
    return [rows(table) for table in TableStore(spark, str(store_dir)).tables()]


def test_valid_delivery_replaces_previous_load(spark, tmp_path):
    loading.load_delivery(
        spark, write_delivery(tmp_path / "old", users=",9,\r\n"), str(tmp_path / "db")
    )
    loading.load_delivery(spark, write_delivery(tmp_path / "new"), str(tmp_path / "db"))
    users, transactions, events = read_stored_rows(spark, tmp_path / "db")
    assert [(row[0], row[-1]) for row in users] == [
        (7, parse_ts("2026-01-02 03:04")),
        (8, None),
    ]
    assert [row[:4] for row in transactions] == [
        ("t1", 7, None, 15.0),
        ("t1", None, None, None),
    ]
    assert [row[:2] for row in events] == [("E1", None), ("e1", 404)]


@pytest.mark.parametrize(
    ("table", "line", "violation"),
    [
        ("users", ",1.0,\r\n", "bad_number=1"),
        ("users", ",\t,\r\n", "missing_key=1"),
        ("users", ",007,\r\n", "repeated_key=2"),
        ("transactions", "t2,7,inf\n", "bad_number=1"),
        ("transactions", "t2,404,1\n", "unknown_user=1"),
        ("app_events", " e1 ,7\n", "repeated_key=2"),
    ],
)
def test_single_invalid_row_rejects_entire_delivery(
    spark, tmp_path, table, line, violation
):
    csv_dir = write_delivery(tmp_path / "bad", **{table: line})
    with pytest.raises(loading.DeliveryRejected, match=f": {table}.{violation}$"):
        loading.load_delivery(spark, csv_dir, str(tmp_path / "db"))
    assert not list(tmp_path.glob("db/*"))


def test_rejected_delivery_leaves_stored_tables_unchanged(spark, tmp_path):
    store_dir = str(tmp_path / "db")
    accepted_report = loading.load_if_valid(
        spark, write_delivery(tmp_path / "good"), store_dir
    )
    assert rows(accepted_report.select("bad_rows", "loaded")) == [(0, True)] * 8
    rows_before = read_stored_rows(spark, store_dir)
    invalid_dir = write_delivery(tmp_path / "bad", users=",9,\r\n", app_events=",7\n")
    rejected_report = loading.load_if_valid(spark, invalid_dir, store_dir)
    assert rows(rejected_report.filter("bad_rows > 0")) == [
        ("app_events", "missing_key", 1, False)
    ]
    assert read_stored_rows(spark, store_dir) == rows_before


def test_quarantine_preserves_raw_values(spark, as_if_large, tmp_path):
    csv_dir = write_delivery(
        tmp_path / "in", transactions=' t2 ,404,"3,50"\nt3,+404,1\n'
    )
    result_df = loading.load_table(spark, TRANSACTIONS, csv_dir, str(tmp_path / "db"))
    assert result_df.count() == 4
    store = TableStore(spark, str(tmp_path / "db"))
    assert store.table(TRANSACTIONS).count() == 2
    quarantined_df = spark.read.parquet(*store.locations("quarantine/transactions"))
    assert rows(
        quarantined_df.select("transaction_id", "sender_user_id", "amount", "fault")
    ) == [
        (" t2 ", "404", "3,50", "bad_number"),
        ("t3", "+404", "1", "unknown_user"),
    ]


def test_event_is_quarantined_with_first_violation(spark, tmp_path):
    (tmp_path / "app_events.csv").write_text(
        "event_id,user_id\n,x\n,1\n,2\ne,x\ne,3\nok,4\n"
    )
    result_df = loading.load_table(
        spark, APP_EVENTS, str(tmp_path), str(tmp_path / "db")
    )
    assert set(rows(result_df.select("event_id", "user_id", "fault"))) == {
        (None, None, "bad_number"),
        (None, 1, "missing_key"),
        (None, 2, "missing_key"),
        ("e", None, "bad_number"),
        ("e", 3, "repeated_key"),
        ("ok", 4, None),
    }


def test_loads_appended_rows_with_different_line_endings(spark, tmp_path):
    csv_dir = write_delivery(
        tmp_path / "in", users='2026-01-03,9,"two\nlines"\n2026-01-04,10,\n'
    )
    users = loading.load_delivery(spark, csv_dir, str(tmp_path / "db")).users
    assert sorted(users.select("user_id", "signup_at").collect())[2:] == [
        (9, parse_ts("2026-01-03")),
        (10, parse_ts("2026-01-04")),
    ]


def test_interrupted_reload_preserves_previous_tables(spark, tmp_path, monkeypatch):
    store_dir = str(tmp_path / "db")
    rows_before = [
        rows(table)
        for table in loading.load_delivery(
            spark, write_delivery(tmp_path / "old"), store_dir
        )
    ]
    new_csv_dir = write_delivery(tmp_path / "new", users=",9,\r\n", app_events="e2,9\n")

    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(loading.validation, "check_keys", simulate_crash)
        loading.load_delivery(spark, new_csv_dir, store_dir)
    assert len(list(tmp_path.glob("db/load-*/users"))) == 2
    assert read_stored_rows(spark, store_dir) == rows_before
    assert [
        table.count() for table in loading.load_delivery(spark, new_csv_dir, store_dir)
    ] == [3, 2, 3]


def test_day_filter_prunes_other_partitions(spark, tmp_path):
    export_tables(make_february_tables(spark), str(tmp_path / "csv"))
    loading.load_delivery(spark, str(tmp_path / "csv"), str(tmp_path / "db"))
    for file in tmp_path.glob("db/load-*/app_events/day=*/*.parquet"):
        if file.parent.name != "day=2026-02-05":
            file.write_text("corrupted on purpose, so that a read would fail")
    events = TableStore(spark, str(tmp_path / "db")).table(APP_EVENTS)
    assert rows(events.filter("day = '2026-02-05'").select("event_id")) == [
        ("E7",),
        ("E8",),
    ]


def test_users_without_id_column_are_flagged_as_missing_key(spark, tmp_path):
    (tmp_path / "users.csv").write_text("email\na@example.com\n")
    result_df = loading.load_table(spark, USERS, str(tmp_path), str(tmp_path / "db"))
    assert rows(result_df.select("fault")) == [("missing_key",)]


def test_export_and_load_round_trip(spark, tmp_path):
    tables = make_february_tables(spark)
    export_tables(tables, str(tmp_path / "csv"))
    export_tables(tables, str(tmp_path / "csv"))
    loading.load_delivery(spark, str(tmp_path / "csv"), str(tmp_path / "db"))
    assert read_stored_rows(spark, tmp_path / "db") == [rows(table) for table in tables]


def test_monthly_pipeline_recovers_after_interruption(spark, tmp_path, monkeypatch):
    csv_dir = str(tmp_path / "csv")
    out_dir = str(tmp_path / "out")
    monthly.run_monthly_pipeline(spark, write_delivery(tmp_path / "earlier"), out_dir)
    export_tables(make_february_tables(spark), csv_dir)

    def simulate_interruption(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "register_views", simulate_interruption)
        monthly.run_monthly_pipeline(spark, csv_dir, out_dir)

    metric_rows = rows(
        monthly.unpivot_reports(monthly.run_monthly_pipeline(spark, csv_dir, out_dir))
    )
    assert len(metric_rows) == 16 + 4 + 2 + 2 + 2
    assert {
        (
            "anomaly_report",
            "transactions_duplicate_transaction_id",
            "distinct_ids",
            3.0,
        ),
        ("anomaly_report", "users_missing_email", "distinct_ids", None),
        ("volume_by_currency", "EUR", "total_volume_transacted", 30.0),
        ("volume_total", None, "completed_txn_count", 3.0),
        ("dau_summary", "2026-02-01", "mean_daily_dau", 3 / 28),
        ("avg_transaction_size_per_user", None, "avg_transaction_size_per_user", 27.5),
    } <= set(metric_rows)
    assert spark.sql("SELECT count(*) FROM clean_transactions").first()[0] == 5


def test_cli_end_to_end(spark, tmp_path, capsys):
    csv_dir = str(tmp_path / "csv")
    out_dir = str(tmp_path / "out")
    table_rows = [rows(table) for table in make_february_tables(spark)]
    assert (
        main(
            [
                "export",
                write_data_folder(tmp_path, dict(zip(EXTRACT_SCHEMAS, table_rows))),
                csv_dir,
            ]
        )
        == 0
    )
    assert main(["report", csv_dir, out_dir]) == 0
    assert "2026-02-01" in capsys.readouterr().out
    assert read_stored_rows(spark, f"{out_dir}/raw") == table_rows
    report = spark.read.parquet(f"{out_dir}/reports/anomaly_report").collect()
    assert [row.bad_rows for row in report] == [1, 1, 3, 6, 1, 1, 1, 2]
    assert main(["sql", out_dir, "SELECT sum(amount) FROM clean_transactions"]) == 0
    assert "|82.0 " in capsys.readouterr().out
    assert main(["publish", f"{out_dir}/raw", "february"]) == 0
    assert spark.newSession().table("february.clean_app_events").count() == 4


def test_cli_rejects_or_quarantines_invalid_input(spark, tmp_path, capsys):
    csv_dir = write_delivery(tmp_path / "bad", users=",x,\r\n")
    assert main(["load", csv_dir, str(tmp_path / "db")]) == 1
    assert "users.bad_number=1" in capsys.readouterr().err
    assert main(["load", csv_dir, str(tmp_path / "db"), "--quarantine"]) == 0
    assert [len(table) for table in read_stored_rows(spark, tmp_path / "db")] == [
        2,
        2,
        2,
    ]


def test_cli_writes_named_query_result(spark, data_dir, tmp_path):
    assert main(["query", "row_counts", data_dir, "--out-dir", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "row_counts")).count() == 3
