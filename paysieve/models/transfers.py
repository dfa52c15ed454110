"""Transfer-level models: amount trend and failure prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    hour,
    lit,
    ln,
    regr_sxx,
    regr_sxy,
    to_date,
    unix_date,
    when,
)

from paysieve.functions.times import DAY, seconds_between, time_literal
from paysieve.models.classifier import Classifier, log_bucket
from paysieve.operators.joins import attach_scalars
from paysieve.workspace import materialize

# Sender and receiver attributes required by `predict_transfer_failure`.
FAILURE_PARTY_COLUMNS = ("country", "signup_at")


def fit_amount_trend(payments: DataFrame) -> DataFrame:
    """Fit ln(amount) = a + b * day by least squares, with one a per `sender_country` and a shared b.

    Days count from the first positive payment. The fit is closed-form in each country's moments,
    so it takes one aggregation. Returns e^a as `base_amount` and e^b as `daily_factor`.
    """
    day = unix_date(to_date("created_at"))
    log_amount = ln("amount")
    has_multiple_days = F.min(day) < F.max(day)
    country_stats = materialize(
        payments.filter(col("amount") > 0)
        .groupBy(col("sender_country").alias("country"))
        .agg(
            count("*").alias("payment_count"),
            F.min(day).alias("first_day"),
            avg(day).alias("mean_day"),
            avg(log_amount).alias("mean_size"),
            when(has_multiple_days, regr_sxx(log_amount, day)).alias("sxx"),
            when(has_multiple_days, regr_sxy(log_amount, day)).alias("sxy"),
        )
    )
    shared_params = country_stats.agg(
        coalesce(F.sum("sxy") / F.sum("sxx"), lit(0.0)).alias("slope"),
        F.min("first_day").alias("origin"),
    )
    intercept = col("mean_size") - col("slope") * (col("mean_day") - col("origin"))
    return attach_scalars(country_stats, shared_params).select(
        "country",
        "payment_count",
        exp(intercept).alias("base_amount"),
        exp("slope").alias("daily_factor"),
    )


def predict_transfer_failure(clean_transactions: DataFrame, cutoff: date) -> DataFrame:
    """Train on settled transfers created before `cutoff` and predict `p_failed` for later ones.

    The transactions must include the `FAILURE_PARTY_COLUMNS` of both parties.
    """

    def bucket_account_age(role: str) -> Column:
        return log_bucket(
            seconds_between(col(f"{role}_signup_at"), col("created_at")) / DAY
        )

    features = {
        "size": log_bucket(col("amount")),
        "currency": col("currency"),
        "hour": hour("created_at"),
        "country": col("sender_country"),
        "domestic": col("sender_country") == col("receiver_country"),
        "sender_age": bucket_account_age("sender"),
        "receiver_age": bucket_account_age("receiver"),
    }
    settled = materialize(
        clean_transactions.filter(col("status").isin("completed", "failed")).select(
            "transaction_id",
            (col("status") == "failed").alias("failed"),
            (col("created_at") < time_literal(cutoff)).alias("is_history"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    classifier = Classifier.fit(
        settled.filter("is_history"), list(features), col("failed")
    )
    scored = classifier.score(settled.filter(~col("is_history")))
    return scored.select(
        "transaction_id", "failed", col("chances")[1].alias("p_failed")
    )
