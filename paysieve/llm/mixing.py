"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain,
language, source.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings, and moves up a level only if they cannot cover it. Each leaf then samples its
documents epoch by epoch, in a new seeded order each time, until its token quota is met.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.llm.rows import pack_rows, unpack_rows
from paysieve.operators.ordered import add_running_sum
from paysieve.workspace import materialize, temporary_tables

# The level values from the root down to a node, as strings.
Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    `weights` is keyed by the columns that form the tree's levels, top first. Each entry gives
    relative weights among siblings, by value or by full path; unlisted values, including null, get
    `default_weight`. The budget is `tokens` if set, otherwise the fraction `share` of all tokens.
    No leaf is read more than `max_epochs` times.
    """

    weights: Mapping[str, Mapping[str | Path | None, float]]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    default_weight: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(
                *weights,
                self.tokens or 0,
                self.share,
                self.max_epochs,
                self.default_weight,
            )
            < 0
        ):
            raise ValueError("weights, budgets and epochs cannot be negative")

    def weight(self, node: Path) -> Fraction:
        level = list(self.weights.values())[len(node) - 1]
        return Fraction(str(level.get(node, level.get(node[-1], self.default_weight))))

    def quotas(self, leaf_tokens: Mapping[Path, int]) -> dict[Path, int]:
        """Allocate an integer token quota per leaf, summing to the budget if capacity allows."""
        capacity: dict[Path, int] = defaultdict(int)
        children: dict[Path, set[Path]] = defaultdict(set)
        for leaf, tokens in leaf_tokens.items():
            path_nodes = [leaf[: depth + 1] for depth in range(len(leaf))]
            if all(map(self.weight, path_nodes)):
                for node in path_nodes:
                    capacity[node] += int(tokens * self.max_epochs)
                    children[node[:-1]].add(node)

        quota = {
            (): (
                int(self.share * sum(leaf_tokens.values()))
                if self.tokens is None
                else self.tokens
            )
        }
        for parent in sorted(children, key=len):
            weight = {child: self.weight(child) for child in children[parent]}
            budget_left = quota[parent]
            weight_left = sum(weight.values())
            # Allocate capacity-limited children first so their shortfall goes to their siblings.
            for child in sorted(
                weight, key=lambda c: (capacity[c] / weight[c], str(c))
            ):
                quota[child] = min(
                    capacity[child], budget_left * weight[child] // weight_left
                )
                budget_left = budget_left - quota[child]
                weight_left = weight_left - weight[child]
        return {leaf: quota.get(leaf, 0) for leaf in leaf_tokens}


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    tokens: Column,
    *,
    key: tuple[str, ...] = ("doc_id", "text"),
    max_leaves: int = 200_000,
) -> DataFrame:
    """Return each row once per `epoch` it is sampled in, with `n_tokens` and `tokens_taken`.

    `tokens_taken` sums to the leaf's quota and is less than `n_tokens` only in the row at the quota
    cutoff. Rows with the same `key` are sampled together in every epoch; at the cutoff, they split
    the remaining quota, rounded up. Null and negative token counts are treated as 0, and a leaf
    without tokens produces no rows. Raises ValueError if there are more than `max_leaves` leaves.

    Full rows are never shuffled: each leaf's partial epoch is selected by a threshold on the seeded
    hash, computed from a narrow projection. `tokens` is evaluated for that projection, and again
    only if the output token columns are used.
    """
    packed = pack_rows(
        docs,
        leaf=array(*(col(level).cast("string") for level in config.weights)),
        identity=xxhash64(*key),
        tokens=greatest(tokens.cast("long"), lit(0)),
    )
    full_epochs = col("whole_epochs")
    n_tokens = col("tokens")
    sample_hash = xxhash64(lit(config.seed), full_epochs, "identity")
    with temporary_tables(docs.sparkSession):
        token_counts = materialize(packed.select("leaf", "identity", "tokens"))
        plan = _plan_leaf_quotas(token_counts, config, sample_hash, max_leaves)

    with_plan = packed.join(broadcast(plan), "leaf")
    n_copies = full_epochs + (sample_hash <= col("last_draw")).eqNullSafe(True).cast(
        "long"
    )
    sampled = with_plan.withColumn("epoch", explode(sequence(lit(0), n_copies))).filter(
        col("epoch") < n_copies
    )
    is_cutoff = (col("epoch") == full_epochs) & (sample_hash == col("last_draw"))
    tokens_taken = when(is_cutoff, least(n_tokens, "last_tokens")).otherwise(n_tokens)
    return unpack_rows(
        sampled,
        {"epoch": col("epoch"), "n_tokens": n_tokens, "tokens_taken": tokens_taken},
    )


def _plan_leaf_quotas(
    token_counts: DataFrame, config: MixConfig, sample_hash: Column, max_leaves: int
) -> DataFrame:
    """Compute `whole_epochs` and the partial-epoch cutoff (`last_draw`, `last_tokens`) per leaf."""
    spark = token_counts.sparkSession
    totals = token_counts.groupBy("leaf").sum("tokens").take(max_leaves + 1)
    if len(totals) > max_leaves:
        raise ValueError(f"the tree has more than {max_leaves} leaves")
    leaf_tokens = {tuple(leaf): tokens for leaf, tokens in totals if tokens}
    splits = [
        divmod(quota, leaf_tokens[leaf])
        for leaf, quota in config.quotas(leaf_tokens).items()
    ]
    quotas = spark.createDataFrame(
        pa.table(
            {
                "leaf": pa.array(list(leaf_tokens), pa.list_(pa.string())),
                "whole_epochs": pa.array(
                    [full_epochs for full_epochs, _ in splits], pa.int64()
                ),
                "rest": pa.array([remainder for _, remainder in splits], pa.int64()),
            }
        )
    )

    hash_totals = (
        token_counts.join(broadcast(quotas.filter("rest > 0")), "leaf")
        .groupBy("leaf", "rest", sample_hash.alias("last_draw"))
        .agg(F.sum("tokens").alias("tokens"), count("*").alias("rows"))
    )
    cumulative = add_running_sum(
        hash_totals, ["leaf"], ["last_draw"], col("tokens"), "through"
    )
    remaining_quota = col("rest") - (col("through") - col("tokens"))
    cutoffs = cumulative.filter(remaining_quota.between(1, col("tokens"))).select(
        "leaf", "last_draw", ceil(remaining_quota / col("rows")).alias("last_tokens")
    )
    return spark.createDataFrame(
        quotas.join(broadcast(cutoffs), "leaf", "left").toArrow()
    )
