"""Missing value imputation, as an alternative to dropping incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from paysieve.operators.joins import lookup_join
from paysieve.operators.ordered import exact_median
from paysieve.workspace import materialize, with_reliable_size_estimate


def impute_missing_amounts(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Impute each missing amount with a median of `payments`, recording which one in `basis`.

    Uses the sender's median in that currency, falling back to the currency-wide median.
    """
    keys = ["sender_user_id", "currency"]
    missing_df = transactions.filter(col("amount").isNull()).select(
        "transaction_id", *keys
    )

    # Compute both medians in one pass, using a null sender for the currency-wide group.
    # A payment is also added to its sender's group only if that group has an amount to impute.
    keys_to_impute = with_reliable_size_estimate(
        missing_df.select(*keys, lit(2).alias("scopes")).distinct()
    )
    amounts_df = payments.dropna(subset="currency").select(*keys, "amount")
    scopes = F.slice(array(lit(None), "sender_user_id"), 1, coalesce("scopes", lit(1)))
    scoped_df = lookup_join(amounts_df, keys_to_impute, keys, skew_like=transactions)
    scoped_df = scoped_df.withColumn("sender_user_id", explode(scopes))
    medians = materialize(exact_median(scoped_df, keys, "amount", "median"))
    is_currency_wide = col("sender_user_id").isNull()
    sender_medians = medians.filter(~is_currency_wide).withColumnRenamed(
        "median", "own"
    )
    currency_medians = medians.filter(is_currency_wide).select(
        "currency", col("median").alias("general")
    )

    joined_df = lookup_join(missing_df, sender_medians, keys)
    joined_df = lookup_join(
        joined_df,
        with_reliable_size_estimate(currency_medians),
        ["currency"],
        skew_like=missing_df,
    )
    basis = (
        when(col("own").isNotNull(), "sender")
        .when(col("general").isNotNull(), "currency")
        .otherwise("none")
    )
    return joined_df.select(
        *missing_df.columns,
        coalesce("own", "general").alias("imputed_amount"),
        basis.alias("basis"),
    )
