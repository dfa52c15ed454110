"""Generate synthetic users, adopters, senders, timestamps and amounts from a `Scenario`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, concat, greatest, least, lit, lower, when

from paysieve.functions.categories import lookup_with_default
from paysieve.functions.draws import Draws
from paysieve.operators.calendar import MonthWindow
from paysieve.operators.sampling import flag_by_stratum, sample_weighted
from paysieve.quality.flags import with_signups
from paysieve.synthesis import words
from paysieve.synthesis.scenario import Scenario


def generate_users(
    spark: SparkSession, num_users: int, scenario: Scenario
) -> DataFrame:
    """Generate users with ids from 1, each with a UUID, name, name-based email and IP address."""
    rng = scenario.draws("user_id")
    first_name = rng.choice("first_name", words.FIRST_NAMES)
    last_name = rng.choice("last_name", words.LAST_NAMES)
    numeric_suffix = rng.integer("email", 10, 9999).cast("string")
    email = lower(
        concat(first_name, lit("."), last_name, numeric_suffix, lit("@example.com"))
    )
    user_ids = spark.range(1, num_users + 1).toDF("user_id")
    return user_ids.withColumns(
        {
            "uuid": rng.uuid("user"),
            "first_name": first_name,
            "last_name": last_name,
            "email": email,
            "ip": rng.ip_address("ip"),
        }
    )


def flag_adopters(users: DataFrame, scenario: Scenario) -> DataFrame:
    """Add each user's adoption `rate` and a `flagged` column marking the sampled adopters."""
    return flag_by_stratum(
        users,
        scenario.draws("user_id"),
        stratum="country",
        rates=scenario.adoption_rates,
        default_rate=scenario.default_adoption_rate,
        minimum=scenario.min_adopters,
    )


def sample_senders(
    df: DataFrame, rng: Draws, users: DataFrame, scenario: Scenario
) -> DataFrame:
    """Add the `user_id` and `country` of a randomly sampled user, weighted by country."""
    candidates = users.select("user_id", "country")
    weight = lookup_with_default(col("country"), scenario.sender_weights, 1.0)
    return sample_weighted(df, rng, "sender", candidates, "user_id", weight)


def redraw_before_signup(
    transactions: DataFrame, rng: Draws, users: DataFrame, window: MonthWindow
) -> DataFrame:
    """Add `earliest_allowed` and `new_created_at`, resampling timestamps that are too early.

    `earliest_allowed` is the latest of the month start and the parties' known signup times.
    """
    created_at = col("created_at")
    earliest_allowed = col("earliest_allowed")
    resampled_ts = when(
        created_at < earliest_allowed,
        rng.time_between("redraw", earliest_allowed, window.end),
    )
    lower_bound = greatest(window.start, "sender_signup_at", "receiver_signup_at")
    return (
        with_signups(transactions, users)
        .select(*transactions.columns, lower_bound.alias("earliest_allowed"))
        .withColumn("new_created_at", resampled_ts.otherwise(created_at))
    )


def amount_multiplier(timestamp: Column, country: Column, scenario: Scenario) -> Column:
    """Return the amount scaling factor for the day of the month and the sender's country."""
    last_day_index = scenario.window.day_count - 1
    day_index = least(
        greatest(scenario.window.day_index(timestamp), lit(0)), lit(last_day_index)
    )
    country_multiplier = lookup_with_default(country, scenario.amount_multipliers, 1.0)
    return (1 + scenario.amount_trend * day_index / last_day_index) * country_multiplier


def draw_amount(rng: Draws, multiplier: Column, scenario: Scenario) -> Column:
    """Sample a log-uniform base amount, scale it by `multiplier` and round to two decimals."""
    return bround(rng.log_uniform("amount", *scenario.amount_exponents) * multiplier, 2)
