"""Hold transfers until both accounts are known, and re-evaluate them when either changes.

Accounts can arrive or be corrected at any time, so state never expires: signups and transfers are
persisted in tables. Each batch writes only new transfers and those whose state changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from paysieve.functions.categories import any_null, any_of
from paysieve.operators.joins import lookup_join_by_role
from paysieve.operators.keys import deduplicate_by_key
from paysieve.operators.reshape import union_all
from paysieve.quality import cleaning
from paysieve.schemas import INTEGER, ROLES, TEXT, TIME, TRANSACTIONS, build_schema
from paysieve.sources.versioned import CHANGE, INSERTED, UPDATED
from paysieve.streaming.job import Feed, StreamingJob
from paysieve.workspace import materialize

# The only terminal state: account updates cannot change it.
_MISSING_FIELD = "missing_field"

# Ids and entire rows can be duplicated, so use a surrogate key: batch id and per-batch row id.
_ROW_KEY = ["arrived_in", "place"]

_SIGNUP_COLUMNS = ("stated_signup", "corrected_signup")


class TransferHoldJob(StreamingJob):
    """Stores every transfer with its `state`, set by the first matching rule:

    - `missing_field`: the id, a party, the amount or the timestamp is null;
    - `awaiting_account`: a party has not appeared in either account feed;
    - `awaiting_signup`: a party's signup time is unknown;
    - `before_signup`: the transfer predates a party's signup;
    - `released`.

    Signup times from `corrections` take precedence over `accounts`, regardless of arrival order.
    For duplicates within a feed, the latest batch wins, then the latest signup time in that batch.
    """

    def __init__(
        self, transfers: Feed, accounts: Feed, corrections: Feed, out_dir: str
    ):
        super().__init__(transfers.spark, out_dir)
        self.transfer_feed = transfers
        self.account_feeds = (accounts, corrections)
        signup_schema = build_schema(
            user_id=INTEGER, **dict.fromkeys(_SIGNUP_COLUMNS, TIME)
        )
        transfer_schema = build_schema(
            **dict.fromkeys(_ROW_KEY, INTEGER), **TRANSACTIONS.types, state=TEXT
        )
        self.signups = self._table("signups", signup_schema, keys=["user_id"])
        self.transfers = self._table("transfers", transfer_schema, keys=_ROW_KEY)

    def rows(self) -> DataFrame:
        transfers = self.transfer_feed.stream().select(struct("*").alias("transfer"))
        accounts = (
            feed.stream().select("user_id", col("signup_at").alias(signup_col))
            for feed, signup_col in zip(self.account_feeds, _SIGNUP_COLUMNS)
        )
        return union_all([transfers, *accounts])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_accounts = self.signups.upsert(
            batch_id, self._changed_accounts(batch_df, batch_id)
        )
        candidates_df = batch_df.dropna(subset="transfer").select(
            lit(batch_id).cast(INTEGER).alias("arrived_in"),
            monotonically_increasing_id().alias("place"),
            "transfer.*",
            lit(None).cast(TEXT).alias("state"),
        )
        if not changed_accounts.isEmpty():
            candidates_df = candidates_df.unionByName(
                self._transfers_of(changed_accounts, batch_id)
            )
        self.transfers.upsert(
            batch_id, self._new_states(materialize(candidates_df), batch_id)
        )

    def result(self) -> DataFrame:
        return self.transfers.read().drop(*_ROW_KEY)

    def _changed_accounts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the accounts in the batch that are new or have a changed signup time."""
        by_user = batch_df.dropna(subset="user_id").groupBy("user_id")
        incoming_df = materialize(
            by_user.agg(*(F.max(name).alias(name) for name in _SIGNUP_COLUMNS))
        )
        existing_df = self.signups.read(before=batch_id, matching=incoming_df)
        existing_df = existing_df.select(
            "user_id", struct(*_SIGNUP_COLUMNS).alias("stored")
        )
        stored_signups = col("stored")
        return (
            incoming_df.join(existing_df, "user_id", "left")
            .withColumns(
                {name: coalesce(name, stored_signups[name]) for name in _SIGNUP_COLUMNS}
            )
            .filter(~struct(*_SIGNUP_COLUMNS).eqNullSafe(stored_signups))
            .withColumn(CHANGE, _get_change_type(stored_signups))
        )

    def _transfers_of(self, accounts: DataFrame, batch_id: int) -> DataFrame:
        """Read transfers involving `accounts`. Others are not shuffled if `accounts` is broadcast."""
        unmerged_df = self.transfers.read_unmerged(batch_id).filter(
            col("state") != _MISSING_FIELD
        )
        account_lookup = accounts.select("user_id", lit(True).alias("wanted"))
        matched_df = lookup_join_by_role(
            unmerged_df, account_lookup, "user_id", ROLES
        ).filter(any_of(col(f"{role}_wanted") for role in ROLES))
        return deduplicate_by_key(matched_df, _ROW_KEY, [desc("version")]).select(
            *self.transfers.schema.names
        )

    def _new_states(self, candidates_df: DataFrame, batch_id: int) -> DataFrame:
        """Classify transfers against current account data and return those whose state changed."""
        party_ids = materialize(
            candidates_df.select(cleaning.explode_parties())
            .select("user_id")
            .distinct()
        )
        accounts = self.signups.read(before=batch_id + 1, matching=party_ids).select(
            "user_id",
            coalesce("corrected_signup", "stated_signup").alias("signup_at"),
            lit(True).alias("listed"),
        )
        previous_state = col("earlier_state")
        return (
            lookup_join_by_role(candidates_df, materialize(accounts), "user_id", ROLES)
            .withColumns(
                {"earlier_state": col("state"), "state": _classify_transfer_state()}
            )
            .filter(~col("state").eqNullSafe(previous_state))
            .withColumn(CHANGE, _get_change_type(previous_state))
        )


def _classify_transfer_state() -> Column:
    return (
        when(any_null(cleaning.REQUIRED_TRANSACTION_FIELDS), _MISSING_FIELD)
        .when(any_null([f"{role}_listed" for role in ROLES]), "awaiting_account")
        .when(any_null([f"{role}_signup_at" for role in ROLES]), "awaiting_signup")
        .when(cleaning.is_after_both_signups(), "released")
        .otherwise("before_signup")
    )


def _get_change_type(previous_value: Column) -> Column:
    return when(previous_value.isNull(), INSERTED).otherwise(UPDATED)
