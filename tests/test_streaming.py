"""Check each streaming job's final output against a brute-force computation over all rows.

Rows arrive in random order, so nearly all are late. Every job is also interrupted mid-batch,
restarted as a new instance, and compacted between runs.
"""

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from paysieve.analytics.inputs import CleanData
from paysieve.plain_sql import prepend_shared_ctes
from paysieve.schemas import APP_EVENTS, TRANSACTIONS, USERS
from paysieve.sources.csv_scan import DIALECT
from paysieve.streaming.clicks import ClickToTransferJob
from paysieve.streaming.events import (
    SessionizationJob,
    DailyActiveUsersJob,
    EventAnomaliesJob,
    LoadAppEventsJob,
    LoadSchemaDriftEventsJob,
)
from paysieve.streaming.holds import TransferHoldJob
from paysieve.streaming.job import Feed
from paysieve.streaming.transactions import CleanTransactionsJob, DailyVolumeJob
from tests.comparison import assert_rows_equal, connect, rows
from tests.made_up import (
    make_user,
    make_arrow_table,
    parse_ts,
    make_edge_case_extracts,
    make_df,
    january_ts,
    make_transaction,
)

EXTRACTS = make_edge_case_extracts()


@pytest.fixture
def data(spark, awkward_dir):
    return CleanData(spark, awkward_dir)


@pytest.fixture
def select(awkward_dir):
    return lambda sql: connect(awkward_dir).sql(prepend_shared_ctes(sql)).fetchall()


@pytest.fixture
def events(spark, tmp_path_factory):
    return Feed(spark, str(tmp_path_factory.mktemp("events")), APP_EVENTS)


@pytest.fixture
def transactions(spark, tmp_path_factory):
    return Feed(spark, str(tmp_path_factory.mktemp("transactions")), TRANSACTIONS)


def write_feed_file(feed, name, new_rows):
    pq.write_table(
        make_arrow_table(new_rows, feed.spec.schema), f"{feed.path}/{name}.parquet"
    )


def get_batch_rows(extract, batch_id):
    return random.Random(0).sample(EXTRACTS[extract], len(EXTRACTS[extract]))[
        batch_id::3
    ]


def run_with_restart(make_job, write_input):
    """Run three batches, failing the second after its output is written but before Spark commits."""
    write_input(0)
    make_job().catch_up()

    write_input(1)
    failing_job = make_job()
    write_batch = failing_job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    failing_job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_job.catch_up()
    make_job().compact()

    write_input(2)
    return rows(make_job().catch_up())


def test_clean_transactions(data, select, transactions, tmp_path, as_if_large):
    result = run_with_restart(
        lambda: CleanTransactionsJob(transactions, data.users, str(tmp_path)),
        lambda batch_id: write_feed_file(
            transactions, batch_id, get_batch_rows("p2p_transactions", batch_id)
        ),
    )
    attempt_counts = Counter(row[0] for row in select("FROM valid_transactions"))
    clean_rows = select("FROM clean_transactions")
    assert_rows_equal(result, [(*row, attempt_counts[row[0]]) for row in clean_rows])


def test_daily_volume(data, select, transactions, tmp_path):
    result = run_with_restart(
        lambda: DailyVolumeJob(transactions, data.users, str(tmp_path)),
        lambda batch_id: write_feed_file(
            transactions, batch_id, get_batch_rows("p2p_transactions", batch_id)
        ),
    )
    amounts = defaultdict(list)
    for ts, currency, amount in select(
        "SELECT created_at, currency, amount FROM payments"
    ):
        amounts[ts.date(), currency].append(amount)
    assert_rows_equal(
        result, [(*key, len(values), sum(values)) for key, values in amounts.items()]
    )


def test_superseding_row_retracts_volume_from_previous_day_and_currency(
    data, transactions, tmp_path
):
    job = DailyVolumeJob(transactions, data.users, str(tmp_path))
    for day, amount, currency in [(1, 1e300, "EUR"), (5, 0.1, None), (9, 0.2, "BTC")]:
        ts = parse_ts(f"2026-03-0{day}")
        write_feed_file(
            transactions, day, [("t", 1, 1, amount, currency, "completed", ts)]
        )
        assert rows(job.catch_up()) == [(ts.date(), currency, 1, amount)]


def test_daily_active_users(data, select, events, tmp_path):
    def make_job():
        return DailyActiveUsersJob(events, data.users, data.window, str(tmp_path))

    result = run_with_restart(
        make_job,
        lambda batch_id: write_feed_file(
            events, batch_id, get_batch_rows("app_events", batch_id)
        ),
    )
    user_ids_by_day = defaultdict(list)
    for ts, user_id in select("SELECT event_ts, user_id FROM clean_app_events"):
        user_ids_by_day[ts.date()].append(user_id)
    assert_rows_equal(
        result, [(day, len(set(ids)), len(ids)) for day, ids in user_ids_by_day.items()]
    )
    assert_rows_equal(rows(make_job().events.read()), select("FROM clean_app_events"))


def test_event_anomalies(data, events, tmp_path):
    result = run_with_restart(
        lambda: EventAnomaliesJob(events, data.users, data.window, str(tmp_path)),
        lambda batch_id: write_feed_file(
            events, batch_id, get_batch_rows("app_events", batch_id)
        ),
    )
    non_orphan_ids = {None, *(user[0] for user in EXTRACTS["app_users"])}
    flags_by_hour = defaultdict(list)
    for _, user_id, event_type, ts, *_ in EXTRACTS["app_events"]:
        flags = (
            True,
            user_id not in non_orphan_ids,
            event_type is None,
            bool(ts) and ts.month != 3,
        )
        flags_by_hour[ts and ts.replace(minute=0, second=0)].append(flags)
    assert_rows_equal(
        result,
        [(hour, *map(sum, zip(*flags))) for hour, flags in flags_by_hour.items()],
    )


def test_activity_sessions(data, select, events, tmp_path, as_if_large):
    result = run_with_restart(
        lambda: SessionizationJob(events, data.users, data.window, str(tmp_path)),
        lambda batch_id: write_feed_file(
            events, batch_id, get_batch_rows("app_events", batch_id)
        ),
    )
    sessions = []
    for user_id, ts in sorted(select("SELECT user_id, event_ts FROM clean_app_events")):
        if (
            sessions
            and sessions[-1][0] == user_id
            and ts - sessions[-1][2] <= timedelta(minutes=30)
        ):
            sessions[-1] = (user_id, sessions[-1][1], ts, sessions[-1][3] + 1)
        else:
            sessions.append((user_id, ts, ts, 1))
    assert_rows_equal(result, sessions)


def test_late_event_merges_two_sessions_across_midnight(data, events, tmp_path):
    job = SessionizationJob(events, data.users, data.window, str(tmp_path))
    start_ts, middle_ts, end_ts = (
        parse_ts("2026-03-09 23:45") + timedelta(minutes=n) for n in (0, 30, 60)
    )
    write_feed_file(
        events, "ends", [("a", 1, "login", start_ts), ("b", 1, "logout", end_ts)]
    )
    assert job.catch_up().count() == 2
    write_feed_file(events, "undated", [("c", 1, "login", None)])
    assert job.catch_up().count() == 2
    write_feed_file(events, "between", [("d", 1, "page_view", middle_ts)])
    assert rows(job.catch_up()) == [(1, start_ts, end_ts, 3)]


def test_click_to_transfer(events, transactions, tmp_path, as_if_large):
    def write_input(batch_id):
        write_feed_file(events, batch_id, get_batch_rows("app_events", batch_id))
        write_feed_file(
            transactions, batch_id, get_batch_rows("p2p_transactions", batch_id)
        )

    def find_first_transfer(user_id, clicked_at):
        lags = [
            (int((ts - clicked_at).total_seconds()), transaction_id)
            for transaction_id, sender_id, *_, ts in EXTRACTS["p2p_transactions"]
            if transaction_id is not None and sender_id == user_id and ts
        ]
        return min((lag for lag in lags if 0 <= lag[0] <= 600), default=(None, None))[
            ::-1
        ]

    result = run_with_restart(
        lambda: ClickToTransferJob(events, transactions, str(tmp_path)), write_input
    )
    expected = [
        (event_id, user_id, ts, *find_first_transfer(user_id, ts))
        for event_id, user_id, event_type, ts, _, _, button, *_ in EXTRACTS[
            "app_events"
        ]
        if (event_type, button) == ("button_click", "pay_submit")
        and user_id is not None
        and ts
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_click_matches_earliest_transfer_in_any_arrival_order(
    events, transactions, tmp_path, order
):
    clicked_at = parse_ts("2026-03-09 23:58")
    arrivals = [
        (events, [("e", 1, "button_click", clicked_at, None, None, "pay_submit")]),
        (
            transactions,
            [("later", 1, 2, 1.0, "EUR", "failed", parse_ts("2026-03-10 00:08"))],
        ),
        (
            transactions,
            [("sooner", 1, 2, 1.0, "EUR", None, parse_ts("2026-03-10 00:01"))],
        ),
    ]
    job = ClickToTransferJob(events, transactions, str(tmp_path))
    for index in order:
        write_feed_file(arrivals[index][0], index, arrivals[index][1])
        result = job.catch_up()
    assert rows(result) == [("e", 1, clicked_at, "sooner", 180)]


def test_csv_headers_and_line_endings_are_detected_per_file(events, tmp_path):
    Path(events.path, "a [1] 5%.csv").write_bytes(
        b'page,event_id\r\n"/a\r\nb",e\r\n"/a\nb",e\r\n'
    )
    Path(events.path, "b.csv").write_bytes(b"event_id,note,page\rf,x,/c\r")
    loaded_df = (
        LoadAppEventsJob(events, str(tmp_path)).catch_up().select("event_id", "page")
    )
    assert_rows_equal(rows(loaded_df), [("e", "/a\r\nb"), ("e", "/a\nb"), ("f", "/c")])


@pytest.mark.usefixtures("as_if_large")
def test_running_job_distributes_new_hot_key_across_partitions(
    data, transactions, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    staging_path = tmp_path / "staged.parquet"
    partitions_per_batch = []

    class PartitionTrackingJob(CleanTransactionsJob):
        def _valid(self, attempts):
            joined_df = super()._valid(attempts)
            return joined_df.withColumn("currency", spark_partition_id().cast("string"))

    job = PartitionTrackingJob(transactions, data.users, str(tmp_path / "job"))
    query = job.start()
    try:
        for batch_id in range(2):
            ts = parse_ts("2026-03-31 23:59")
            payments = [
                (f"{batch_id}-{n}", 1, 1, batch_id, None, "completed", ts)
                for n in range(8_000)
            ]
            pq.write_table(
                make_arrow_table(payments, TRANSACTIONS.schema),
                staging_path,
                row_group_size=500,
            )
            staging_path.rename(Path(transactions.path, f"{batch_id}.parquet"))
            query.processAllAvailable()
            partition_ids_df = (
                job.result()
                .filter(col("amount") == batch_id)
                .select("currency")
                .distinct()
            )
            partitions_per_batch.append(partition_ids_df.count())
    finally:
        query.stop()
    assert job.result().count() == 16_000
    assert partitions_per_batch[0] == 1 and partitions_per_batch[1] >= 4


def test_running_job_compacts_its_tables(data, transactions, tmp_path):
    for index in range(5):
        write_feed_file(
            transactions,
            index,
            [(f"t{index % 3}", 1, 1, 1.0, "EUR", None, parse_ts("2026-03-09"))],
        )
    job = CleanTransactionsJob(
        replace(transactions, files_per_batch=1), data.users, str(tmp_path)
    )
    job.max_live_versions = 2
    result = job.catch_up()
    assert [(row[0], row[-1]) for row in rows(result)] == [
        ("t0", 2),
        ("t1", 2),
        ("t2", 1),
    ]
    assert len({Path(file).parent for file in result.inputFiles()}) <= 3


def test_job_does_not_modify_session_config(spark, data, transactions, tmp_path):
    original_conf = spark.conf.getAll
    write_feed_file(transactions, "only", get_batch_rows("p2p_transactions", 0))
    query = CleanTransactionsJob(transactions, data.users, str(tmp_path)).start(
        availableNow=True
    )
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert spark.conf.getAll == original_conf


def test_load_app_events(spark, select, events, tmp_path):
    def write_input(batch_id):
        batch_df = make_df(
            spark, APP_EVENTS.text_schema, get_batch_rows("app_events_csv", batch_id)
        )
        batch_df.write.mode("append").options(**DIALECT).csv(events.path)

    result = run_with_restart(
        lambda: LoadAppEventsJob(events, str(tmp_path)), write_input
    )
    parsed = select("FROM parsed_app_events")
    accepted = [row[:10] for row in parsed if not any(row[10:12])]
    assert_rows_equal(result, list(set(accepted)))
    quarantined = rows(LoadAppEventsJob(events, str(tmp_path)).quarantine.read())
    assert len(quarantined) == len(parsed) - len(accepted)
    assert (" ", "1", *itertools.repeat(None, 8), "missing_key") in quarantined


def test_late_account_records_release_and_retract_transfers(
    spark, transactions, tmp_path, tmp_path_factory, as_if_large
):
    accounts, corrections = (
        Feed(spark, str(tmp_path_factory.mktemp(name)), USERS)
        for name in ("stated", "corrected")
    )
    duplicated = make_transaction("a", 1, 2)
    retracted = make_transaction("b", 3, 1)
    null_signup = make_transaction("c", 1, 4)
    unknown_sender = make_transaction("d", 9, 4)
    null_receiver = make_transaction("e", 1, None)
    valid = make_transaction("f", 5, 5)
    batches_by_feed = {
        transactions: [
            [
                duplicated,
                duplicated,
                retracted,
                null_signup,
                unknown_sender,
                null_receiver,
                valid,
            ],
            [duplicated],
            [],
        ],
        accounts: [
            [make_user(1), make_user(3), make_user(4, signup_at=None)],
            [make_user(2, signup_at=january_ts(1))],
            [make_user(5, signup_at=january_ts(2))],
        ],
        corrections: [
            [make_user(5)],
            [make_user(1, signup_at=None)],
            [make_user(3, signup_at=january_ts(1, 1))],
        ],
    }

    def make_job():
        return TransferHoldJob(*batches_by_feed, str(tmp_path))

    def write_input(batch_id):
        for feed, batches in batches_by_feed.items():
            write_feed_file(feed, batch_id, batches[batch_id])

    assert run_with_restart(make_job, write_input) == [
        *[(*duplicated, "released")] * 3,
        (*retracted, "before_signup"),
        (*null_signup, "awaiting_signup"),
        (*unknown_sender, "awaiting_account"),
        (*null_receiver, "missing_field"),
        (*valid, "released"),
    ]
    changes_df = spark.read.parquet(f"{tmp_path}/transfers/kind=changes")
    states_df = changes_df.select("version", "transaction_id", "state")
    assert {(0, "a", "awaiting_account"), (0, "b", "released")} <= set(rows(states_df))
    updates = rows(states_df.filter("version > 0"))
    assert updates == [*[(1, "a", "released")] * 3, (2, "b", "before_signup")]


def test_schema_drift_maps_columns_by_name_and_records_missing_columns(
    events, tmp_path
):
    full_header = ",".join(APP_EVENTS.columns)
    batches = [
        [
            f"{full_header}\na, 7 ,login,2026-01-01 12:00:00,,,,,,\n",
            "user_id,event_id\n8,b\n8,b\n",
        ],
        ['note,page,event_id\r\n"two\nlines","/a,""b""\r\nc",c\r\n'],
        [f"{full_header}\n", "event_id,user_id\nd,unreadable\n"],
    ]

    def write_input(batch_id):
        for index, content in enumerate(batches[batch_id]):
            Path(events.path, f"{batch_id}-{index}.csv").write_bytes(content.encode())

    def make_expected_row(**fields):
        missing_columns = [name for name in APP_EVENTS.columns if name not in fields]
        return *map(fields.get, APP_EVENTS.columns), missing_columns

    assert run_with_restart(
        lambda: LoadSchemaDriftEventsJob(events, str(tmp_path)), write_input
    ) == [
        ("a", 7, "login", january_ts(1), *[None] * 6, []),
        *[make_expected_row(event_id="b", user_id=8)] * 2,
        make_expected_row(event_id="c", page='/a,"b"\r\nc'),
        make_expected_row(event_id="d", user_id=None),
    ]
