"""Test versioned tables, late-data merges, daily partitioning, and published views."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from paysieve.plans import late_data, monthly, queries
from paysieve.quality import accounting, cleaning
from paysieve.schemas import INTEGER, TEXT, TIME, TRANSACTIONS, build_schema
from paysieve.sources.folder import DataFolder
from paysieve.sources.parquet import write_by_day
from paysieve.sources.versioned import VersionedTable, build_day_partition_filter
from tests.comparison import rows
from tests.made_up import parse_ts, make_february_tables, make_df


@pytest.fixture
def keyed(spark, tmp_path):
    """Return a versioned table where version 1 updates key 1, deletes key 2 and inserts key 4."""
    table = VersionedTable(
        spark, str(tmp_path), build_schema(key=INTEGER, value=TEXT), keys=["key"]
    )
    table.replace(0, make_df(spark, table.schema, [(1, "a"), (2, "b"), (3, "c")]))
    table.upsert(
        1,
        make_changes_df(
            spark, (1, "A", "updated"), (2, None, "deleted"), (4, "d", "inserted")
        ),
    )
    return table


def make_changes_df(spark, *change_rows):
    return make_df(spark, "key bigint, value string, change string", change_rows)


def test_read_returns_latest_row_per_key(keyed):
    assert rows(keyed.read()) == [(1, "A"), (3, "c"), (4, "d")]
    assert rows(keyed.read(before=1)) == [(1, "a"), (2, "b"), (3, "c")]
    assert rows(keyed.read(before=0)) == []
    assert [row[2] for row in rows(keyed.read_changes(1))] == [
        "updated",
        "unchanged",
        "inserted",
    ]


def test_uncommitted_version_is_ignored_and_overwritten(spark, keyed):
    writer = make_changes_df(spark, (9, "half", "inserted")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(f"{keyed.path}/kind=changes/version=2")
    assert keyed.read().count() == 3
    keyed.upsert(keyed.next_version(), make_changes_df(spark, (2, "back", "inserted")))
    assert rows(keyed.read()) == [(1, "A"), (2, "back"), (3, "c"), (4, "d")]


def test_compaction_preserves_rows(spark, keyed):
    before = rows(keyed.read())
    keyed.compact()
    keyed.compact()
    assert rows(keyed.read()) == before
    assert all("kind=snapshot/version=1" in file for file in keyed.read().inputFiles())
    keyed.upsert(2, make_changes_df(spark, (3, None, "deleted")))
    assert rows(keyed.read()) == [(1, "A"), (4, "d")]


def test_partition_filter_limits_read_to_affected_days(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), build_schema(time=TIME), day_of="time")
    records = [(parse_ts(f"2026-01-0{day} 12:00"),) for day in range(1, 6)] + [(None,)]
    table.append(0, make_df(spark, table.schema, records))
    batch_df = make_df(spark, table.schema, [records[2], (None,)])
    assert rows(
        table.read(where=build_day_partition_filter(batch_df, "time", earlier=1))
    ) == [(None,), *records[1:3]]


@pytest.mark.parametrize(
    "job", [queries.merge_late_transactions, queries.upsert_late_users]
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run = rows(job(spark, awkward_dir, str(tmp_path)))
    assert {row[-1] for row in first_run} == {"inserted", "updated", "unchanged"}
    assert rows(job(spark, awkward_dir, str(tmp_path))) == [
        (*r[:-1], "unchanged") for r in first_run
    ]


def test_late_pending_row_does_not_overwrite_completed_row(spark, tmp_path):
    table = late_data.clean_transactions_table(spark, str(tmp_path))
    earlier_ts = parse_ts("2026-02-20")
    later_ts = parse_ts("2026-02-21")
    existing = [
        ("a", 1, 4, 1.0, "EUR", "completed", earlier_ts),
        ("b", 1, 4, 2.0, "EUR", "pending", later_ts),
    ]
    updates = [
        ("a", 1, 4, 1.0, "EUR", "pending", later_ts),
        ("b", 1, 4, 2.0, "EUR", "completed", earlier_ts),
    ]
    table.replace(0, make_df(spark, table.schema, existing))
    updates_df = make_df(spark, table.schema, updates)
    merged_df = late_data.merge_late_transactions(
        table, updates_df, make_february_tables(spark).users
    )
    assert rows(merged_df) == [(*existing[0], "unchanged"), (*updates[1], "updated")]


def test_write_by_day_sorts_rows_and_overwrites_all_partitions(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    transactions_df = DataFolder(spark, awkward_dir).transactions
    write_by_day(make_february_tables(spark).transactions, TRANSACTIONS, str(tmp_path))
    stored_df = write_by_day(transactions_df, TRANSACTIONS, str(tmp_path))
    assert rows(stored_df.drop("day")) == rows(transactions_df)
    files = list(tmp_path.glob("day=2026-03-29/*.parquet"))
    assert files
    for file in files:
        records = pq.ParquetFile(file).read().drop_null().to_pylist()
        assert {row["created_at"].date() for row in records} == {date(2026, 3, 29)}
        sort_keys = [
            (row["sender_user_id"], row["receiver_user_id"]) for row in records
        ]
        assert sort_keys == sorted(sort_keys)


def test_clean_and_quarantined_rows_reconcile_with_raw_rows(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    quarantined_df = accounting.quarantine_transactions(
        data.transactions, data.users, str(tmp_path)
    )
    clean_df = spark.read.parquet(str(tmp_path / "clean_transactions"))
    assert rows(clean_df.union(quarantined_df.drop("reason"))) == rows(
        data.transactions
    )
    assert len(list(tmp_path.glob("quarantine/reason=*"))) == 5


def test_republishing_replaces_views(spark, awkward_dir):
    queries.publish_clean_views(spark, awkward_dir)
    counts = rows(monthly.publish_clean_views(make_february_tables(spark)))
    assert counts == [
        ("clean_app_events", 11, 4),
        ("clean_transactions", 13, 5),
        ("clean_users", 4, 3),
    ]
    assert spark.sql("SELECT sum(amount) FROM clean_transactions").first()[0] == 82


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_new_session_reads_clean_rows_from_catalog(spark, request, folder):
    data = DataFolder(spark, request.getfixturevalue(folder))
    queries.publish_clean_views(spark, data.path, database="payments")
    for spec, clean_df in cleaning.clean_tables(data.tables).with_specs():
        assert rows(spark.newSession().table(f"payments.clean_{spec.name}")) == rows(
            clean_df
        )
