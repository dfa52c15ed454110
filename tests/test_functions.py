"""Tests for column expressions. All edge-case inputs are synthetic."""

import math

import pytest
from pyspark.sql.functions import col

from paysieve.functions import money, text, times
from paysieve.functions.categories import lookup_with_default, priority_rank
from paysieve.schemas import AMOUNT, STATUSES
from tests.made_up import parse_ts, make_df


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(input_df.select("value", expression(col("value"))).collect()) == cases
        )

    return assert_cases


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_blank_to_null(check):
    padded = f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    non_blank_cases = {
        padded: "a b",
        "null": "null",
        zero_width_space: zero_width_space,
    }
    check(
        text.blank_to_null,
        non_blank_cases | dict.fromkeys(["", text.WHITE_SPACE, None]),
    )


def test_parse_integer(check, any_ansi_mode):
    valid_cases = {" +12\t": 12, "0" * 30 + "7": 7, "-0": 0, str(-(2**63)): -(2**63)}
    invalid_inputs = [
        "12.0",
        "1e3",
        "1_000",
        "1 2",
        "+",
        str(2**63),
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    check(text.parse_integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_amount(check, any_ansi_mode):
    valid_cases = {
        "7.": 7.0,
        ".5": 0.5,
        "-1.5E+02": -150.0,
        "1e-999": 0.0,
        "\xa03 ": 3.0,
    }
    invalid_inputs = [
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "3,50",
        "5d",
        "0x1p3",
        ".",
        "e5",
        "",
        None,
    ]
    check(text.parse_amount, valid_cases | dict.fromkeys(invalid_inputs))


def test_is_unparseable_flags_invalid_values_but_treats_nan_as_missing(check):
    cases = {
        "NaN ": False,
        " ": False,
        None: False,
        "1": False,
        "-nan": True,
        "1e999": True,
    }
    check(lambda value: text.is_unparseable(value, AMOUNT), cases)


def test_parse_timestamp(check, any_ansi_mode):
    valid_cases = {
        "2024-02-29": parse_ts("2024-02-29"),
        "2026-01-05T06:07": parse_ts("2026-01-05 06:07"),
        " 2026-01-05 06:07:08.9999999999 ": parse_ts("2026-01-05 06:07:08"),
        "2026-03-29 02:30:00": parse_ts("2026-03-29 02:30"),
    }
    invalid_inputs = [
        "2026",
        "2026-02-29",
        "2026-1-5",
        "0000-01-01",
        "2026-01-05 06",
        "2026-01-05 24:00",
    ]
    invalid_inputs += [
        "2026-01-05 23:59:60",
        "2026-01-05 06:07:08Z",
        "2026-01-05 06:07:08+01:00",
        None,
    ]
    check(text.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_format_amount(check):
    cases = {
        1234567.0: "1234567.00",
        0.126: "0.13",
        -2.5: "-2.50",
        1e21: f"1{'0' * 21}.00",
    }
    check(text.format_amount, cases | {None: None}, "double")


def test_lower_ascii_preserves_non_ascii_letters(check):
    check(text.lower_ascii, {"AbÉ": "abÉ"})


def test_time_functions_ignore_session_timezone_dst_gap(check):
    dst_gap_ts = parse_ts("2026-03-29 02:30")
    midnight = times.time_literal(parse_ts("2026-03-29"))
    check(text.format_timestamp, {dst_gap_ts: "2026-03-29 02:30:00"}, "timestamp_ntz")
    check(
        times.hour_start,
        {dst_gap_ts: parse_ts("2026-03-29 02:00"), None: None},
        "timestamp_ntz",
    )
    check(
        lambda ts: times.seconds_between(midnight, ts),
        {dst_gap_ts: 9000},
        "timestamp_ntz",
    )
    check(
        lambda seconds: times.add_seconds(midnight, seconds),
        {9000: dst_gap_ts},
        "bigint",
    )


def test_category_matching_is_case_sensitive(check):
    ranks = {"completed": 3, "pending": 2, "failed": 1, "COMPLETED": 0, None: 0}
    check(lambda status: priority_rank(status, STATUSES), ranks)
    check(
        lambda code: lookup_with_default(code, {"FR": 3}, 1),
        {"FR": 3, "fr": 1, None: 1},
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_is_exact_for_typical_amounts(spark, partitions):
    amounts = make_df(
        spark, "amount double", [(0.1,), (0.2,), (-0.3,), (0.00000001,), (None,)] * 100
    )
    assert (
        amounts.repartition(partitions).agg(money.total(col("amount"))).first()[0]
        == 0.000001
    )


@pytest.mark.parametrize("values", [[1e300, 2.5], [1e-12, 3e-12], [9e15, 9e15, 1e17]])
def test_total_handles_extreme_finite_amounts(spark, values):
    amounts = make_df(spark, "amount double", [(value,) for value in values])
    assert math.isclose(
        amounts.agg(money.total(col("amount"))).first()[0], math.fsum(values)
    )
