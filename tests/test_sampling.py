"""Test random draws and samples for distribution, exact size and independence of partitioning."""

import itertools
import math
import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from paysieve.analytics.inputs import CleanData
from paysieve.cli import get_named_queries
from paysieve.functions.draws import Draws
from paysieve.operators import sampling
from paysieve.synthesis import queries, scenario, words
from tests import made_up
from tests.comparison import rows
from tests.made_up import parse_ts, make_df

START = parse_ts("2026-01-01")
END = parse_ts("2026-02-01")
SYNTHESIS_QUERIES = {
    n: q for n, q in get_named_queries().items() if q.__module__ == queries.__name__
}


def assert_matches_distribution(values, weights):
    """Assert all values are in `weights` and counts are within five standard deviations of expected."""
    counts = Counter(values)
    assert counts and counts.keys() <= weights.keys()
    for value, weight in weights.items():
        probability = weight / sum(weights.values())
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - probability)) + 2
        ), value


def assert_uniform(values, categories):
    assert_matches_distribution(values, dict.fromkeys(categories, 1))


@pytest.fixture(scope="module")
def country_of(spark, large_data_dir):
    return dict(
        rows(CleanData(spark, large_data_dir).users.select("user_id", "country"))
    )


@pytest.fixture(scope="module")
def reordered_dir(tmp_path_factory):
    reversed_extracts = {
        name: table[::-1] for name, table in made_up.make_edge_case_extracts().items()
    }
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("reordered"), reversed_extracts, parts=7
    )


@pytest.mark.parametrize(
    "query", SYNTHESIS_QUERIES.values(), ids=SYNTHESIS_QUERIES.keys()
)
def test_seeded_output_is_independent_of_input_order(
    spark, awkward_dir, reordered_dir, request, query
):
    expected = rows(query(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert expected and rows(query(spark, reordered_dir)) == expected


def test_different_seed_produces_different_sample(spark, awkward_dir):
    reseeded_df = queries.sample_exact(
        spark, awkward_dir, replace(queries.DEFAULT_SCENARIO, seed=43)
    )
    assert rows(reseeded_df) != rows(queries.sample_exact(spark, awkward_dir))


@pytest.mark.parametrize(
    ("table_rows", "rate", "size"),
    [(0, 0.5, 0), (9, 0, 1), (100, 0.29, 29), (199, 0.01, 1), (5, 1, 5)],
)
def test_sample_size(table_rows, rate, size):
    assert sampling.sample_size(table_rows, rate) == size


@pytest.mark.parametrize("size", [0, 1, 777, 49_999, 50_000, 60_000])
def test_exact_sample_has_requested_size(spark, size):
    df = spark.range(50_000)
    sample_filter = sampling.build_exact_sample_filter(df, size, Draws("id"), "t")
    assert df.filter(sample_filter).count() == min(size, 50_000)


def test_exact_sample_handles_tied_random_values(spark):
    class LowCardinalityRandom(Draws):
        def bits(self, tag):
            return super().bits(tag) % 3

    df = spark.range(20_000)
    assert (
        df.filter(
            sampling.build_exact_sample_filter(
                df, 9_001, LowCardinalityRandom("id"), "t"
            )
        ).count()
        == 9_001
    )


def test_exact_sample_is_uniform(spark):
    df = spark.range(200_000)
    sample = df.filter(
        sampling.build_fraction_sample_filter(df, 0.05, Draws("id"), "t")
    ).collect()
    assert len(sample) == 10_000
    assert_uniform((row.id // 10_000 for row in sample), range(20))
    assert_uniform((row.id % 16 for row in sample), range(16))


def test_category_distribution(spark, large_data_dir):
    sample = queries.draw_category(spark, large_data_dir).collect()
    pairs = itertools.product(scenario.COUNTRY_WEIGHTS, words.DEVICES)
    weights = {pair: scenario.COUNTRY_WEIGHTS[pair[0]] for pair in pairs}
    assert_matches_distribution(
        ((row.drawn_country, row.drawn_device) for row in sample), weights
    )
    assert all(
        (row.event_type == "button_click") == bool(row.drawn_button) for row in sample
    )
    buttons = [row.drawn_button for row in sample if row.drawn_button]
    assert_uniform(buttons, [f"b{n}" for n in range(1, 8)])


def test_zero_weight_category_is_never_sampled(spark):
    sample_df = spark.range(999).select(
        Draws("id").weighted("t", {"a": 0, "b": 2, "c": 0})
    )
    assert rows(sample_df.distinct()) == [("b",)]
    with pytest.raises(ValueError, match="weights"):
        Draws("id").weighted("t", {"a": 0})


def test_timestamp_distribution(spark, large_data_dir):
    _, uniform, trending = zip(*queries.draw_timestamp(spark, large_data_dir).collect())
    assert_uniform(((ts - START).days for ts in uniform), range(31))
    assert_matches_distribution(
        ((ts - START).days for ts in trending), {d: 1 + d / 12 for d in range(31)}
    )
    hours = (
        (uniform_ts.hour, trending_ts.hour)
        for uniform_ts, trending_ts in zip(uniform, trending)
    )
    assert_uniform(hours, itertools.product(range(24), repeat=2))


def test_amount_distribution(spark, large_data_dir):
    clean_df = CleanData(spark, large_data_dir).clean_transactions("country")
    amounts_df = queries.draw_amount(spark, large_data_dir)
    sample = amounts_df.join(clean_df, "transaction_id", "full").collect()
    for row in sample:
        day = min(30, max(0, (row.created_at - START).days))
        country_multiplier = {"FR": 1.1, "CH": 8.0}.get(row.sender_country, 1)
        assert math.isclose(row.multiplier, (1 + 0.8 * day / 30) * country_multiplier)
        assert row.drawn_amount == round(row.drawn_amount, 2)
    deciles = [
        (math.log10(row.drawn_amount / row.multiplier) - 0.3) / 0.19 for row in sample
    ]
    assert -0.01 < min(deciles) and max(deciles) < 10.01
    assert_uniform((min(9, int(decile)) for decile in deciles), range(10))


def test_synthetic_users(spark, large_data_dir, country_of):
    users = queries.synthesize_table(spark, large_data_dir).collect()
    assert sorted(row.user_id for row in users) == list(range(1, len(country_of) + 1))
    assert len({row.uuid for row in users}) == len(users)
    for row in users:
        assert re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row.uuid)
        name = f"{row.first_name}.{row.last_name}".lower()
        assert re.fullmatch(rf"{name}[1-9]\d{{1,3}}@example\.com", row.email)
    names = itertools.product(words.FIRST_NAMES, words.LAST_NAMES)
    assert_uniform(((row.first_name, row.last_name) for row in users), names)
    for position, octets in enumerate(
        zip(*(map(int, row.ip.split(".")) for row in users))
    ):
        assert_uniform(octets, range(0 if position else 1, 256))


def test_stratified_sampling_rates(spark, large_data_dir):
    flagged = queries.flag_by_stratum(spark, large_data_dir).collect()
    assert all(
        row.rate == {"FR": 0.75, "CH": 0.08}.get(row.country, 0.25) for row in flagged
    )
    for rate in (0.75, 0.08, 0.25):
        flags = [row.flagged for row in flagged if row.rate == rate]
        assert_matches_distribution(flags, {True: rate, False: 1 - rate})


def test_flags_all_rows_when_sample_is_below_minimum(spark):
    df = spark.range(12).withColumn("group", lit("g"))
    flagged_df = sampling.flag_by_stratum(df, Draws("id"), "group", {}, 0.2, minimum=10)
    assert flagged_df.filter("flagged").count() == 12


def test_weighted_sample(spark, large_data_dir, country_of):
    sample = queries.sample_weighted(spark, large_data_dir).collect()
    assert len({row.transaction_id for row in sample}) == len(sample)
    assert all(row.country == country_of[row.user_id] for row in sample)
    weights = Counter()
    for user, country in country_of.items():
        weights[country, user // 1000] += {"FR": 3.0, "CH": 0.4}.get(country, 1.0)
    assert_matches_distribution(
        ((row.country, row.user_id // 1000) for row in sample), weights
    )


def test_partner_country_distribution(spark, large_data_dir, country_of):
    pairs = queries.pair_within_group(spark, large_data_dir).collect()
    for _, sender, sender_country, partner, partner_country in pairs:
        assert sender != partner
        assert (sender_country, partner_country) == (
            country_of[sender],
            country_of[partner],
        )
    for country in ("FR", "CH", None):
        candidate_counts = Counter(country_of.values()) - Counter([country])
        weights = {
            c: 0.35 * n / candidate_counts.total() + 0.65 * (c == country)
            for c, n in candidate_counts.items()
        }
        partner_countries = [
            row.partner_country for row in pairs if row.sender_country == country
        ]
        assert_matches_distribution(partner_countries, weights)


def test_singleton_group_pairs_with_any_other_member(spark):
    members_df = make_df(
        spark, "member int, team string", [(1, "a"), (2, None), (3, "a"), (4, "z")]
    )
    df = spark.range(3000).withColumn("member", lit(2))
    pairs_df = sampling.pair_within_group(
        df, Draws("id"), members_df, "member", "team", 1.0
    )
    assert_uniform((row.partner_member for row in pairs_df.collect()), [1, 3, 4])
    with pytest.raises(ValueError, match="single member"):
        sampling.pair_within_group(
            df, Draws("id"), members_df.limit(1), "member", "team", 1.0
        )


def test_resamples_timestamps_before_lower_bound(spark, large_data_dir):
    data = CleanData(spark, large_data_dir)
    signup_by_user = dict(rows(data.users.select("user_id", "signup_at").dropna()))
    resampled = queries.redraw_before_bound(spark, large_data_dir).collect()
    assert len(resampled) == data.transactions.count()
    deciles = []
    for _, sender, receiver, old_ts, lower_bound, new_ts in resampled:
        assert lower_bound == max(
            START,
            signup_by_user.get(sender, START),
            signup_by_user.get(receiver, START),
        )
        if old_ts is None or old_ts >= lower_bound:
            assert new_ts == old_ts
        elif END - lower_bound <= timedelta(0):
            assert new_ts == lower_bound
        else:
            deciles.append(
                math.floor(10 * (new_ts - lower_bound) / (END - lower_bound))
            )
    assert_uniform(deciles, range(10))
