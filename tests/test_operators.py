"""Test generic operators against brute force on skewed data (one key has a third of the rows)."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from paysieve.operators import joins, keys, ordered, sessions
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.skew import HotKeys
from tests.comparison import assert_rows_equal, rows
from tests.made_up import parse_ts, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def draw_skewed_key(rng):
    return rng.choice([0, None, rng.randrange(1, 40)])


def group_by_key(items):
    groups = defaultdict(list)
    for item in sorted(items, key=lambda item: item[1]):
        groups[item[0]].append(item)
    return groups


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    return [
        (draw_skewed_key(rng), n, rng.randrange(-9, 30))
        for n in rng.sample(range(900), 900)
    ]


@pytest.fixture
def table(spark, items):
    return make_df(spark, "key bigint, position bigint, value bigint", items)


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame where 90% of the rows are exact duplicates with key 0."""
    df = spark.range(200_000, numPartitions=32)
    return df.select(when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key"))


def test_only_hot_keys_are_salted(one_hot_key):
    (num_salt_buckets,) = HotKeys.of(one_hot_key, ["key"]).pieces.values()
    assert num_salt_buckets > 8


def test_lookup_join_distributes_hot_key_across_partitions(spark, one_hot_key):
    dim_df = spark.range(200_000).select(
        col("id").alias("key"), col("id").alias("same")
    )
    joined_df = joins.lookup_join(one_hot_key, dim_df, ["key"]).filter("same <=> key")
    assert joined_df.count() == 200_000
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_unsalted_join(spark, table, how, null_safe):
    dim_df = make_df(
        spark, "key int, name string", [(k, f"n{k}") for k in [None, *range(20)]]
    )
    table = table.withColumn("copy", explode(sequence(lit(1), lit(10))))
    renamed_dim_df = dim_df.withColumnRenamed("key", "other")
    condition = expr("key <=> other" if null_safe else "key = other")
    expected_df = table.join(renamed_dim_df, condition, how).drop("other")
    assert HotKeys.of(table, ["key"]).pieces
    assert rows(
        joins.lookup_join(table, dim_df, ["key"], how, null_safe=null_safe)
    ) == rows(expected_df)


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("tolerance", [0, 5])
def test_asof_join(spark, direction, tolerance):
    rng = random.Random(2)
    times_near_epoch = [
        parse_ts("1970-01-01") + timedelta(seconds=n) for n in range(-60, 60)
    ] + [None]
    left, right = (
        [(draw_skewed_key(rng), n, rng.choice(times_near_epoch)) for n in range(size)]
        for size in (600, 200)
    )
    sign = 1 if direction == "backward" else -1

    def find_nearest_match(key, ts):
        candidates = [
            (sign * (ts - right_ts).total_seconds(), n, right_ts)
            for right_key, n, right_ts in right
            if key is not None and key == right_key and ts and right_ts
        ]
        return min(
            (c for c in candidates if 0 <= c[0] <= tolerance), default=(None,) * 3
        )[1:]

    joined_df = joins.asof_join(
        make_df(spark, "key bigint, probe bigint, t timestamp_ntz", left),
        make_df(spark, "key bigint, match bigint, u timestamp_ntz", right),
        *("key", "t", "u", tolerance, direction),
    )
    assert_rows_equal(
        rows(joined_df), [(*row, *find_nearest_match(row[0], row[2])) for row in left]
    )


def test_running_sum_and_group_total(table, items):
    expected = [
        (*item, running_sum, sum(value for _, _, value in group))
        for group in group_by_key(items).values()
        for item, running_sum in zip(
            group, itertools.accumulate(value for _, _, value in group)
        )
    ]
    result_df = ordered.add_running_sum(
        table, ["key"], ["position"], col("value"), "running", "total"
    )
    assert_rows_equal(rows(result_df), expected)


def test_running_sum_preserves_decimal_scale(table):
    increment = lit(Decimal("0.00000001")).cast("decimal(38,8)")
    result_df = ordered.add_running_sum(table, [], ["position"], increment, "running")
    assert result_df.agg(F.max("running")).first()[0] == Decimal("0.000009")


def test_global_row_number_uses_multiple_partitions(spark):
    numbered_df = ordered.add_row_number(spark.range(50_000), [], ["id"], "number")
    assert numbered_df.filter("number <> id").isEmpty()
    assert largest_task_share(numbered_df.filter("number >= 0")) < 0.2


def test_previous_row(table, items):
    expected = [
        (item[1], previous and previous[1])
        for group in group_by_key(items).values()
        for previous, item in zip([None, *group], group)
    ]
    result_df = ordered.add_previous_row(table, ["key"], ["position"], "previous")
    assert_rows_equal(rows(result_df.select("position", "previous.position")), expected)


def test_exact_median(table, items):
    expected = {
        key: statistics.median(v for _, _, v in g)
        for key, g in group_by_key(items).items()
    }
    assert (
        dict(rows(ordered.exact_median(table, ["key"], "value", "median"))) == expected
    )


def test_median_averages_middle_values_for_even_count(spark):
    df = make_df(spark, "value int", [(1,), (2,), (3,), (10,), (None,)])
    assert rows(ordered.exact_median(df, [], "value", "median")) == [(2.5,)]


def test_flag_first_per_key_matches_deduplicate_by_key(table):
    order = [desc("value"), asc("position")]
    eligible = col("position") % 3 > 0
    flagged_df = keys.flag_first_per_key(table, ["key"], order, eligible, "best")
    assert flagged_df.count() == table.count()
    deduplicated_df = keys.deduplicate_by_key(table.filter(eligible), ["key"], order)
    assert rows(flagged_df.filter("best").drop("best")) == rows(deduplicated_df)


def test_flag_first_per_key_flags_one_duplicate_without_partition_skew(one_hot_key):
    flagged_df = keys.flag_first_per_key(
        one_hot_key, ["key"], [asc("key")], lit(True), "best"
    )
    assert flagged_df.filter("best AND key = 0").count() == 1
    assert largest_task_share(flagged_df.filter("NOT best")) < 0.3


def test_sessionization(spark):
    rng = random.Random(3)
    start = parse_ts("2026-01-01")
    events = [(rng.choice([0, 0, 1, 2]), rng.randrange(3000)) for _ in range(700)]
    expected = []
    for key, group in group_by_key(events).items():
        seconds = [second for _, second in group]
        boundaries = [
            n for n in range(1, len(seconds)) if seconds[n] - seconds[n - 1] > 10
        ]
        for start_idx, end_idx in itertools.pairwise([0, *boundaries, len(seconds)]):
            bounds = (
                start + timedelta(seconds=seconds[n]) for n in (start_idx, end_idx - 1)
            )
            expected.append((key, *bounds, end_idx - start_idx))
    records = [(key, start + timedelta(seconds=second)) for key, second in events]
    spans_df = sessions.activity_spans(
        make_df(spark, "key int, t timestamp_ntz", records), "key", "t", 10
    )
    assert_rows_equal(rows(sessions.merge_spans(spans_df, "key", 10)), expected)


@pytest.mark.parametrize(
    ("month", "days", "end"),
    [("2024-02", 29, "2024-03-01"), ("2026-12", 31, "2027-01-01")],
)
def test_month_window(spark, month, days, end):
    window = MonthWindow.parse(month)
    assert window.days(spark).distinct().count() == days
    bounds_df = spark.range(1).select(
        window.end, *map(window.contains, (window.start, window.end))
    )
    assert rows(bounds_df) == [(parse_ts(end), True, False)]


def test_all_hot_keys_are_salted_regardless_of_count(spark, configure, as_if_large):
    configure({"spark.sql.shuffle.partitions": "200"})
    df = spark.range(3_000_000).select((col("id") % 300).alias("key"))
    assert len(HotKeys.of(df, ["key"]).pieces) == 300
