"""Check physical plans for the optimizations that keep core queries efficient on large tables."""

import re

import pytest

from paysieve.cli import get_named_queries
from paysieve.operators.skew import HotKeys

CORE_QUERIES = [
    "anomaly_report",
    "clean_transactions",
    "clean_app_events",
    "volume_by_currency",
    "dau_summary",
    "avg_transaction_size_per_user",
]


@pytest.fixture
def plan_of(spark, large_data_dir, capsys):
    def explain(name):
        get_named_queries()[name](spark, large_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    """Return the set of plain input column names for each shuffle (Exchange) in the plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_no_forced_broadcast_cartesian_product_or_python_udf(
    plan_of, as_if_large, name
):
    assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan_of(name))


def test_volume_pushes_down_filter_and_partially_deduplicates_before_shuffle(plan_of):
    plan = plan_of("volume_total")
    assert "EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<user_id:bigint,signup_at:timestamp_ntz>" in plan
    assert "row_number(), 1, Partial" in plan
    assert len(get_shuffled_columns(plan)) == 2


def test_dau_prunes_columns_and_does_not_shuffle_raw_events(plan_of, as_if_large):
    plan = plan_of("dau_summary")
    assert (
        "ReadSchema: struct<user_id:bigint,event_type:string,event_ts:timestamp_ntz>"
        in plan
    )
    assert "GreaterThanOrEqual(event_ts,2026-01-01" in plan
    assert not any("event_ts" in columns for columns in get_shuffled_columns(plan))


def test_anomaly_report_scans_events_once(plan_of):
    assert plan_of("anomaly_report").count("app_events.parquet") == 1


@pytest.mark.parametrize("name", ["clean_app_events", "flagged_app_events"])
def test_events_are_not_shuffled_when_users_exceed_broadcast_threshold(
    plan_of, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    plan = plan_of(name)
    assert "app_users.parquet" not in plan
    assert get_shuffled_columns(plan) == []


@pytest.mark.parametrize(
    "name", ["sample_exact", "inject_out_of_window", "draw_category"]
)
def test_sampling_does_not_shuffle(plan_of, as_if_large, name):
    assert "Exchange" not in plan_of(name)


def test_filter_on_salted_clean_events_is_pushed_down(
    spark, plan_of, as_if_large, capsys
):
    plan_of("publish_clean_views")
    spark.sql("SELECT * FROM clean_app_events WHERE event_type = 'login'").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "_salt" in plan and "EqualTo(event_type,login)" in plan


def test_sessions_are_pre_aggregated_before_shuffle(plan_of, as_if_large):
    assert not any(
        "page" in columns
        for columns in get_shuffled_columns(plan_of("session_summary"))
    )


def test_sender_and_receiver_hot_keys_are_detected_in_one_scan(
    plan_of, as_if_large, monkeypatch
):
    calls, original_of_each = [], HotKeys.of_each
    monkeypatch.setattr(
        HotKeys,
        "of_each",
        lambda df, keys: calls.append(keys) or original_of_each(df, keys),
    )
    assert "_salt" in plan_of("clean_transactions")
    assert calls == [[["sender_user_id"], ["receiver_user_id"]]]
