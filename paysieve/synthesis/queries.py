"""Sampling, synthesis and anomaly injection queries on a `DataFolder`, driven by a `Scenario`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from paysieve.analytics.inputs import CleanData
from paysieve.operators import sampling
from paysieve.operators.ordered import add_row_number
from paysieve.operators.reshape import union_with_labels
from paysieve.schemas import ROLES, TRANSACTIONS
from paysieve.sources.folder import DataFolder
from paysieve.synthesis import drill, faults, tables, words
from paysieve.synthesis.scenario import Scenario
from paysieve.workspace import materialize, with_reliable_size_estimate, make_temp_path

DEFAULT_SCENARIO = Scenario()

_TRANSFER_COLUMNS = (
    "transaction_id",
    "sender_user_id",
    "receiver_user_id",
    "created_at",
)


def synthesize_table(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Generate synthetic users, matching the row count of the users table."""
    return tables.generate_users(
        spark, DataFolder(spark, data_dir).users.count(), scenario
    )


def draw_category(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Sample a country (weighted) and a device (uniform) per event, and a button per click."""
    rng = scenario.draws("event_id")
    button = rng.choice("button", [f"b{number}" for number in range(1, 8)])
    return DataFolder(spark, data_dir).app_events.select(
        "event_id",
        "event_type",
        rng.weighted("country", scenario.country_weights).alias("drawn_country"),
        rng.choice("device", words.DEVICES).alias("drawn_device"),
        when(col("event_type") == "button_click", button).alias("drawn_button"),
    )


def draw_timestamp(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Sample two timestamps in the month per event: one uniform, one skewed towards month end."""
    rng = scenario.draws("event_id")
    window = scenario.window
    trend_ts = rng.trending_time(
        "trend", window.start, window.day_count, scenario.count_trend
    )
    return DataFolder(spark, data_dir).app_events.select(
        "event_id",
        rng.time_between("uniform", window.start, window.end).alias("uniform_ts"),
        trend_ts.alias("trend_ts"),
    )


def draw_amount(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Sample a log-uniform amount per clean transaction, scaled by day and sender country."""
    multiplier = tables.amount_multiplier(
        col("created_at"), col("sender_country"), scenario
    )
    amount = tables.draw_amount(
        scenario.draws("transaction_id"), col("multiplier"), scenario
    )
    clean_df = CleanData(spark, data_dir).clean_transactions("country")
    multipliers_df = clean_df.select("transaction_id", multiplier.alias("multiplier"))
    return multipliers_df.withColumn("drawn_amount", amount)


def redraw_before_bound(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Resample the timestamp of each transaction that precedes the month or a party's signup."""
    data = DataFolder(spark, data_dir)
    rng = scenario.draws(*TRANSACTIONS.columns)
    resampled_df = tables.redraw_before_signup(
        data.transactions, rng, data.users, scenario.window
    )
    return resampled_df.select(*_TRANSFER_COLUMNS, "earliest_allowed", "new_created_at")


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    scenario: Scenario = DEFAULT_SCENARIO,
    rate: float = 0.01,
) -> DataFrame:
    """Return all events, with an exact fraction flagged as `sampled`."""
    events = DataFolder(spark, data_dir).app_events
    is_sampled = sampling.build_fraction_sample_filter(
        events, rate, scenario.draws("event_id"), "sample"
    )
    return events.select("event_id", "user_id", "event_ts", is_sampled.alias("sampled"))


def flag_by_stratum(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Return all users, with `flagged` sampled at the adoption rate of their country."""
    users = DataFolder(spark, data_dir).users.select("user_id", "country")
    return tables.flag_adopters(users, scenario)


def sample_weighted(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Sample one user per transaction id, with replacement and weighted by country."""
    data = DataFolder(spark, data_dir)
    transaction_ids = data.transactions.select("transaction_id").dropna().distinct()
    return tables.sample_senders(
        transaction_ids, scenario.draws("transaction_id"), data.users, scenario
    )


def pair_within_group(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Sample a counterparty for the sender of each transaction, usually from the same country."""
    data = DataFolder(spark, data_dir)
    senders = data.transactions.select(
        "transaction_id", col("sender_user_id").alias("user_id")
    )
    pairs = sampling.pair_within_group(
        with_reliable_size_estimate(senders.dropna().distinct()),
        scenario.draws("transaction_id", "user_id"),
        data.users,
        key="user_id",
        group="country",
        same_group=scenario.same_country_chance,
    )
    return pairs.withColumnsRenamed(
        {"user_id": "sender_user_id", "country": "sender_country"}
    )


def inject_nulls(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Inject nulls into a Bernoulli sample of emails and an exact-size sample of event types."""
    data = DataFolder(spark, data_dir)
    rates = scenario.faults

    def inject_column_nulls(
        df: DataFrame, key: str, column: str, rate: float, exact: bool
    ) -> DataFrame:
        return faults.inject_nulls(
            df, scenario.draws(key), column, rate, exact=exact
        ).select(
            col(key).cast("string").alias("row_key"),
            col(column).alias("old_value"),
            "hit",
            col(f"new_{column}").alias("new_value"),
        )

    users = inject_column_nulls(
        data.users, "user_id", "email", rates.missing_email, exact=False
    )
    events = inject_column_nulls(
        data.app_events, "event_id", "event_type", rates.missing_event_type, exact=True
    )
    return union_with_labels("table_name", {"users": users, "app_events": events})


def inject_orphans(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Return all events, with an exact-size sample assigned nonexistent user ids."""
    data = DataFolder(spark, data_dir)
    rng = scenario.draws("event_id")
    events = data.app_events.select("event_id", "user_id")
    return faults.inject_orphans(
        events, rng, data.users, "user_id", scenario.faults.orphan_user
    )


def inject_out_of_window(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Return all events, with an exact-size sample assigned timestamps just outside the month."""
    events = DataFolder(spark, data_dir).app_events.select("event_id", "event_ts")
    rng = scenario.draws("event_id")
    rate = scenario.faults.out_of_window
    return faults.inject_out_of_window(events, rng, "event_ts", scenario.window, rate)


def inject_backdated(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Return clean transactions, with an exact-size sample backdated to before a party's signup."""
    data = CleanData(spark, data_dir)
    rng = scenario.draws("transaction_id")
    clean_df = materialize(data.clean_transactions().select(*_TRANSFER_COLUMNS))
    start_ts = scenario.window.start
    rate = scenario.faults.before_signup
    swapped_user_ids = (
        when(col("swapped_role") == role, col(f"new_{role}_user_id")) for role in ROLES
    )
    return faults.inject_backdated(clean_df, rng, data.users, start_ts, rate).select(
        *_TRANSFER_COLUMNS,
        "swapped_role",
        coalesce(*swapped_user_ids).alias("new_user_id"),
        when(col("hit"), col("new_created_at")).alias("new_created_at"),
    )


def inject_duplicate_keys(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Index clean transactions by time and assign earlier rows' ids to an exact-size sample."""
    key = "transaction_id"
    order_by = ["created_at", "transaction_id"]
    clean_df = CleanData(spark, data_dir).clean_transactions().select(*order_by)
    indexed_df = materialize(
        add_row_number(clean_df, [], order_by, "row_index").select(key, "row_index")
    )
    rng = scenario.draws(key)
    rate = scenario.faults.duplicate_id
    return faults.inject_duplicate_keys(indexed_df, rng, "row_index", key, rate).drop(
        "hit"
    )


def inject_then_audit(
    spark: SparkSession,
    data_dir: str,
    scenario: Scenario = DEFAULT_SCENARIO,
    out_dir: str | None = None,
) -> DataFrame:
    """Inject six anomaly types into the clean tables, write them, and return the audit results."""
    raw_tables = DataFolder(spark, data_dir).tables
    out_dir = out_dir or make_temp_path(spark, "drill")
    return drill.inject_then_audit(raw_tables, out_dir, scenario.faults, scenario.seed)
