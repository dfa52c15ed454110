"""Tests that sketch-based estimates stay within their documented error bounds."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, make_date, when

from paysieve.analytics import estimates, queries
from paysieve.analytics.inputs import CleanData
from tests.comparison import rows


@pytest.fixture(params=["large_data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users(spark, folder):
    exact = defaultdict(set)
    events = CleanData(spark, folder).clean_events()
    for user_id, event_ts in events.select("user_id", "event_ts").collect():
        day = event_ts.date()
        exact["day", day].add(user_id)
        exact["week", day - timedelta(days=day.weekday())].add(user_id)
        exact["month", day.replace(day=1)].add(user_id)
    estimated = {
        row[:2]: row[2] for row in rows(queries.approx_active_users(spark, folder))
    }
    assert estimated == pytest.approx(
        {key: len(users) for key, users in exact.items()}, rel=0.03
    )


def test_monthly_estimate_is_independent_of_repeat_visits_and_partitioning(
    spark, tmp_path
):
    def estimate_monthly_users(visits_per_user, num_partitions):
        row_id = col("id")
        user_days = spark.range(
            60_000 * visits_per_user, numPartitions=num_partitions
        ).select(
            (row_id % 60_000).alias("user_id"),
            make_date(lit(2026), lit(1), row_id % 31 + 1).alias("day"),
        )
        sketches = estimates.store_user_sketches(user_days, str(tmp_path))
        return (
            estimates.approx_active_users(sketches)
            .filter("grain = 'month'")
            .first()
            .active_users
        )

    assert (
        estimate_monthly_users(1, 1)
        == estimate_monthly_users(2, 5)
        == estimate_monthly_users(20, 8)
    )
    assert estimate_monthly_users(1, 3) == pytest.approx(60_000, rel=0.03)


def test_approx_amount_quantiles(spark, folder, as_if_large):
    amounts = defaultdict(list)
    payments = CleanData(spark, folder).payments()
    for currency, amount in payments.select("currency", "amount").collect():
        bisect.insort(amounts[currency], amount)
    estimated = rows(queries.approx_amount_quantiles(spark, folder))
    assert len(estimated) == 5 * len(amounts)
    for currency, percentile, count, amount in estimated:
        sorted_amounts = amounts[currency]
        min_rank = sorted_amounts.index(amount) + 1
        max_rank = bisect.bisect(sorted_amounts, amount)
        tolerance = count / 1000 + 1
        assert count == len(sorted_amounts)
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_stay_within_tolerance_across_many_partitions(spark):
    prime = 1_000_003
    permuted_ranks = (col("id") * 7919 % prime + 1).cast("double").alias("amount")
    ids_df = spark.range(prime, numPartitions=300)
    payments = ids_df.select(lit("BTC").alias("currency"), permuted_ranks)
    estimated = rows(estimates.approx_amount_quantiles(payments))
    assert [row[1:3] for row in estimated] == [
        (percentile, prime) for percentile in (25, 50, 75, 90, 99)
    ]
    assert all(
        abs(rank / prime - percentile / 100) < 0.001
        for _, percentile, _, rank in estimated
    )


def assert_finds_heavy_hitters(events, columns):
    event_rows = events.select(
        *(col(name).cast("string") for name in columns)
    ).collect()
    exact = Counter(
        pair for row in event_rows for pair in zip(columns, row) if pair[1] is not None
    )
    estimated = {
        row[:2]: row[2] for row in rows(estimates.heavy_event_sources(events, columns))
    }
    tolerance = len(event_rows) / 1000
    assert (
        estimated.keys()
        >= {pair for pair, count in exact.items() if count >= 2 * tolerance}
        != set()
    )
    assert all(
        exact[pair] >= tolerance >= abs(exact[pair] - count)
        for pair, count in estimated.items()
    )


def test_heavy_event_sources(spark, folder):
    assert_finds_heavy_hitters(
        CleanData(spark, folder).app_events, ["user_id", "ip", "session_id"]
    )


def test_finds_heavy_hitters_at_threshold_among_rare_values(spark):
    row_id = col("id")
    value = when(row_id % 500 < 20, -(row_id % 500)).otherwise(row_id)
    events = spark.range(300_000, numPartitions=3).select(value.alias("ip"))
    assert_finds_heavy_hitters(events, ["ip"])


def test_daily_sketches_can_be_added_or_overwritten_independently(spark, tmp_path):
    def store_daily_sketch(day, users):
        user_days = users.toDF("user_id").withColumn("day", lit(day).cast("date"))
        return estimates.store_user_sketches(user_days, str(tmp_path))

    store_daily_sketch("2026-01-01", spark.range(10))
    store_daily_sketch("2026-01-02", spark.range(99))
    estimated = estimates.approx_active_users(
        store_daily_sketch("2026-01-02", spark.range(5, 25))
    )
    assert [row[::2] for row in rows(estimated)][:3] == [
        ("day", 10),
        ("day", 20),
        ("month", 25),
    ]
