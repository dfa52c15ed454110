"""Tests that fault injection affects exactly the target row count and the audit detects every fault."""

from datetime import timedelta

import pytest

from paysieve.analytics.inputs import CleanData
from paysieve.functions.draws import Draws
from paysieve.functions.times import time_literal
from paysieve.quality import cleaning
from paysieve.settings import AnomalyRates
from paysieve.synthesis import drill, faults, queries
from tests.comparison import rows
from tests.made_up import parse_ts, make_february_tables

START = parse_ts("2026-01-01")
END = parse_ts("2026-02-01")


def split_by_hit(df, rate):
    """Assert that the affected row count matches `rate` and return (affected, unaffected) rows."""
    result = df.collect()
    affected = [row for row in result if row.hit]
    assert len(affected) == int(len(result) * rate)
    return affected, [row for row in result if row.hit is False]


def test_inject_nulls(spark, large_data_dir):
    result_df = queries.inject_nulls(spark, large_data_dir)
    assert result_df.filter("NOT new_value <=> if(hit, NULL, old_value)").isEmpty()
    split_by_hit(result_df.filter("table_name = 'app_events'"), 0.005)
    users = result_df.filter("table_name = 'users'")
    assert 0.005 < users.filter("hit").count() / users.count() < 0.015


def test_inject_orphans(spark, large_data_dir):
    max_user_id = (
        CleanData(spark, large_data_dir).users.agg({"user_id": "max"}).first()[0]
    )
    affected, unaffected = split_by_hit(
        queries.inject_orphans(spark, large_data_dir), 0.01
    )
    assert {row.new_user_id - max_user_id for row in affected} == set(range(1, 51))
    assert all(row.new_user_id == row.user_id for row in unaffected)


def test_inject_out_of_window(spark, data_dir):
    affected, unaffected = split_by_hit(
        queries.inject_out_of_window(spark, data_dir), 0.01
    )
    assert {(row.new_event_ts - START).days for row in affected} == {
        *range(-5, 0),
        *range(31, 36),
    }
    assert all(row.new_event_ts == row.event_ts for row in unaffected)


def test_inject_backdated(spark, data_dir):
    data = CleanData(spark, data_dir)
    signup_by_user = dict(rows(data.users.select("user_id", "signup_at")))
    result_df = queries.inject_backdated(spark, data_dir)
    unchanged_cols = result_df.columns[:4]
    assert rows(result_df.select(*unchanged_cols)) == rows(
        data.clean_transactions().select(*unchanged_cols)
    )
    affected = result_df.dropna("all", subset=result_df.columns[4:]).collect()
    assert len(affected) == int(result_df.count() * 0.02)
    assert {row.swapped_role for row in affected} == {"sender", "receiver"}
    for row in affected:
        assert signup_by_user[row.new_user_id] > START + timedelta(days=3)
        assert (
            START
            <= row.new_created_at
            < signup_by_user[row.new_user_id] - timedelta(minutes=1)
        )


def test_nothing_is_backdated_without_late_signups(spark):
    clean_tables = cleaning.clean_tables(make_february_tables(spark))
    rng = Draws("transaction_id")
    window_start = time_literal(parse_ts("2026-02-07 12:00"))
    result_df = faults.inject_backdated(
        clean_tables.transactions, rng, clean_tables.users, window_start, 1
    )
    assert rows(faults.apply_injected_anomalies(result_df)) == rows(
        clean_tables.transactions
    )


def test_inject_duplicate_keys(spark, data_dir):
    clean_df = (
        CleanData(spark, data_dir)
        .clean_transactions()
        .select("created_at", "transaction_id")
    )
    index_by_id = {
        txn_id: n for n, (_, txn_id) in enumerate(sorted(clean_df.collect()))
    }
    result = rows(queries.inject_duplicate_keys(spark, data_dir))
    assert [row[:2] for row in result] == sorted(index_by_id.items())
    duplicate_pairs = [
        (row_index, index_by_id[new_id])
        for old_id, row_index, new_id in result
        if new_id != old_id
    ]
    assert len(duplicate_pairs) == int(len(index_by_id) * 0.01)
    assert all(
        source_index < target_index for target_index, source_index in duplicate_pairs
    )


@pytest.mark.parametrize(("size", "hits"), [(2, 0), (3, 2)])
def test_inject_duplicate_keys_skips_first_row_and_tiny_tables(spark, size, hits):
    df = spark.range(size).selectExpr("id", "id AS key")
    result_df = faults.inject_duplicate_keys(df, Draws("id"), "id", "key", 1.0)
    assert (result_df.count(), result_df.filter("new_key < key").count()) == (
        size,
        hits,
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_audit_detects_all_injected_faults(spark, request, folder):
    audit_rows = queries.inject_then_audit(
        spark, request.getfixturevalue(folder)
    ).collect()
    for row, rate in zip(
        audit_rows, [0.02, 0.01, 0.01, 0.01, 0.005, 0.01], strict=True
    ):
        assert row.found_before == 0
        assert row.found_after == row.target == int(row.table_rows * rate) > 0


def test_audit_detects_overlapping_faults_in_small_tables(spark, tmp_path):
    audit_df = drill.inject_then_audit(
        make_february_tables(spark), str(tmp_path), AnomalyRates(*[0.8] * 8)
    )
    assert [row[1:] for row in audit_df.collect()] == [(5, 4, 0, 4)] * 3 + [
        (4, 3, 0, 3)
    ] * 3
