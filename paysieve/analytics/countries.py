"""Payment metrics by country.

Transactions must include sender and receiver countries, added by `party_columns=["country"]` in
`paysieve.quality.cleaning`. Countries and currencies match exactly, and null forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
)

from paysieve.functions import money
from paysieve.functions.times import seconds_between
from paysieve.operators.keys import get_top_n_per_key
from paysieve.operators.ordered import exact_median
from paysieve.operators.reshape import merge_measures, sum_columns
from paysieve.quality.cleaning import clean_users, is_completed
from paysieve.workspace import materialize


def get_adoption_by_country(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return clean users' adoption rate and median time from signup to first payment by country."""
    senders = payments.groupBy(col("sender_user_id").alias("user_id")).agg(
        count("*").alias("payment_count"), F.min("created_at").alias("first_sent_at")
    )
    seconds_to_first = seconds_between(col("signup_at"), col("first_sent_at")).alias(
        "wait"
    )
    accounts = materialize(
        clean_users(users)
        .join(senders, "user_id", "left")
        .select("country", "payment_count", seconds_to_first)
    )
    counts = accounts.groupBy("country").agg(
        count("*").alias("user_count"),
        count("wait").alias("adopters"),
        (count("wait") / count("*")).alias("adoption_rate"),
        *sum_columns(["payment_count"]),
    )
    medians = exact_median(accounts, ["country"], "wait", "median_seconds_to_first")
    return merge_measures([counts, medians], ["country"])


def get_amount_profile_by_country(payments: DataFrame) -> DataFrame:
    """Summarize amounts by sender country and currency to reveal rare, high-value payments."""
    keys = ["country", "currency"]
    amount = col("amount")
    amounts = materialize(
        payments.select(col("sender_country").alias("country"), "currency", amount)
    )
    totals = amounts.groupBy(*keys).agg(
        count("*").alias("payment_count"),
        money.total(amount).alias("volume"),
        money.mean(amount).alias("mean_amount"),
        F.max(amount).alias("max_amount"),
    )
    currency_window = Window.partitionBy("currency")
    currency_volume = money.combine_amount(
        *(
            F.sum(part).over(currency_window)
            for part in money.split_amount(col("volume"))
        )
    )
    profile = merge_measures(
        [totals, exact_median(amounts, keys, "amount", "median_amount")], keys
    )
    return profile.select(
        *keys,
        "payment_count",
        "volume",
        "mean_amount",
        "median_amount",
        "max_amount",
        try_divide("volume", currency_volume).alias("volume_share"),
    )


def get_country_corridors(clean_transactions: DataFrame) -> DataFrame:
    """Count attempts, failures and distinct user pairs by sender and receiver country."""
    failed_count = count_if(col("status") == "failed")
    corridors = clean_transactions.groupBy("sender_country", "receiver_country").agg(
        count("*").alias("attempts"),
        count_if(is_completed()).alias("completed_count"),
        failed_count.alias("failed_count"),
        (failed_count / count("*")).alias("failure_rate"),
        count_distinct("sender_user_id", "receiver_user_id").alias("user_pairs"),
    )
    country_total = F.sum("attempts").over(Window.partitionBy("sender_country"))
    return corridors.withColumn(
        "share_of_sender_country", col("attempts") / country_total
    )


def get_top_senders_by_country(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` senders by exact volume for each country and currency."""
    keys = ["country", "currency"]
    senders = (
        payments.withColumnsRenamed(
            {"sender_country": "country", "sender_user_id": "user_id"}
        )
        .groupBy(*keys, "user_id")
        .agg(
            F.sum(money.exact(col("amount"))).alias("volume"),
            count("*").alias("payment_count"),
        )
    )
    ranked = get_top_n_per_key(
        senders, keys, [desc("volume"), asc("user_id")], limit, "place"
    )
    return ranked.select(*keys, "place", "user_id", "volume", "payment_count")
