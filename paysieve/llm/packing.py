"""Build training batches under a token budget, using length buckets that minimize padding."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from paysieve.functions.draws import DEFAULT_SEED
from paysieve.llm.arrays import sizes_to_bounds
from paysieve.llm.rows import pack_rows, unpack_rows
from paysieve.llm.tokens import Tokenizer
from paysieve.operators.ordered import add_row_number
from paysieve.workspace import leaves_only_its_result, materialize


def split_lengths(
    docs: DataFrame, tokens: Column, max_length: int, id_column: str = "doc_id"
) -> DataFrame:
    """Split documents into sequences of at most `max_length` tokens, without truncation.

    Returns the id, `first_token` and `n_tokens` of each sequence. Documents with a null or
    non-positive token count produce no sequences.
    """
    token_counts = docs.select(col(id_column).alias("id"), tokens.alias("total"))
    return _split_into_sequences(token_counts, col("total"), max_length, id_column)


def split_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into the same sequences as `split_lengths`, adding `token_ids`.

    Token ids are binary, encoded as the tokenizer's `id_type`. A null or empty text produces one
    end token.
    """
    encoded = docs.select(
        col(id_column).alias("id"), tokenizer.ids(text_column).alias("ids")
    )
    width = tokenizer.id_type.itemsize
    n_tokens = (octet_length("ids") / width).cast("long")
    token_ids = substring(
        "ids", col("first_token").cast("int") * width + 1, max_length * width
    )
    return _split_into_sequences(
        encoded, n_tokens, max_length, id_column, token_ids.alias("token_ids")
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` padded lengths, in ascending order, that minimize total padding.

    Uses dynamic programming over the distinct lengths: the cheapest way to cover the first j with
    k buckets ends with some bucket from i to j. Ties are broken in favour of lower boundaries.
    """
    if n_buckets < 1:
        raise ValueError("at least one bucket is needed")
    lengths = sorted(histogram)
    prefix_counts = sizes_to_bounds([histogram[length] for length in lengths])
    n_buckets = min(n_buckets, len(lengths))

    min_cost = np.full((n_buckets + 1, len(prefix_counts)), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for buckets_left in range(n_buckets, 0, -1):
        boundaries.insert(0, lengths[end - 1])
        end = backpointers[buckets_left, end]
    return boundaries


def assign_batches(
    sequences: DataFrame,
    batch_tokens: int,
    n_buckets: int,
    *,
    key: tuple[str, ...] = ("doc_id", "first_token"),
    length_column: str = "n_tokens",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each sequence's `bucket`, `padded_length`, `batch_id` and `slot` within its batch.

    Bucket boundaries are optimal for the length histogram of all rows. Within a bucket, sequences
    are ordered by a seeded hash of `key`, and every batch but the last holds as many padded
    sequences as fit in `batch_tokens`. Batch ids are consecutive from 0. Duplicate rows, such as
    those from a second epoch, are ordered independently. Lengths that are null or below 1 are
    treated as 1, and a length above `batch_tokens` raises ValueError.

    The histogram has at most `batch_tokens` rows, and large buckets are numbered in parallel.
    Positions come from a narrow projection, so tokens and other columns are shuffled at most once.
    """
    length = greatest(col(length_column), lit(1))
    # Materialize so that the generated row ids stay stable.
    key_hash = xxhash64(lit(seed), *key)
    row_id = monotonically_increasing_id()
    packed = materialize(
        pack_rows(sequences, length=length, draw=key_hash, serial=row_id)
    )
    capped_length = least("length", lit(batch_tokens + 1))
    histogram = dict(packed.groupBy(capped_length).count().collect())
    if batch_tokens + 1 in histogram:
        raise ValueError(f"a sequence is longer than a batch of {batch_tokens} tokens")

    boundaries = find_optimal_boundaries(histogram, n_buckets)
    bucket_sizes = [0] * len(boundaries)
    for sequence_length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, sequence_length)] += count
    batch_sizes = [batch_tokens // boundary for boundary in boundaries]
    batch_counts = (-(-count // size) for count, size in zip(bucket_sizes, batch_sizes))
    batch_offsets = list(itertools.accumulate(batch_counts, initial=0))

    def get_bucket_value(values: list[int]) -> Column:
        return get(lit(values).cast("array<long>"), col("bucket"))

    bucket = sum(((col("length") > limit).cast("int") for limit in boundaries), lit(0))
    row_keys = packed.select("serial", "draw", "length", bucket.alias("bucket"))
    numbered = packed.join(_assign_bucket_positions(row_keys), "serial")
    position = col("place")
    batch_size = get_bucket_value(batch_sizes)
    output_columns = {
        "bucket": col("bucket"),
        "padded_length": get_bucket_value(boundaries).cast("int"),
        "batch_id": get_bucket_value(batch_offsets) + floor(position / batch_size),
        "slot": (position % batch_size).cast("int"),
    }
    return unpack_rows(numbered, output_columns)


def collate(batched: DataFrame, tokenizer: Tokenizer, pad_id: int) -> DataFrame:
    """Collate sequence `token_ids` into one row per batch with `lengths` and padded `input_ids`."""
    padded_bytes = col("padded_length") * tokenizer.id_type.itemsize
    padded_ids = rpad("token_ids", padded_bytes, lit(tokenizer.to_bytes([pad_id])))
    entry = struct("slot", "n_tokens", padded_ids.alias("ids"))
    grouped = batched.groupBy("batch_id", "padded_length")
    return grouped.agg(sort_array(collect_list(entry)).alias("rows")).select(
        "batch_id",
        "padded_length",
        col("rows.n_tokens").alias("lengths"),
        col("rows.ids").alias("input_ids"),
    )


def _split_into_sequences(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int,
    id_column: str,
    *extra_columns: Column,
) -> DataFrame:
    offsets = when(
        n_tokens > 0, sequence(lit(0), n_tokens.cast("long") - 1, lit(max_length))
    )
    length = least(n_tokens - col("first_token"), lit(max_length)).cast("int")
    return docs.withColumn("first_token", explode(offsets)).select(
        col("id").alias(id_column),
        "first_token",
        length.alias("n_tokens"),
        *extra_columns,
    )


@leaves_only_its_result
def _assign_bucket_positions(row_keys: DataFrame) -> DataFrame:
    """Return each row's id (`serial`), `bucket` and position within the bucket (`place`).

    Rows with the same `draw` hash are salted with a row number so they are ordered independently.
    """
    numbered = add_row_number(row_keys, ["draw"], ["length", "serial"], "copy")
    salted = numbered.select("serial", "bucket", xxhash64("draw", "copy").alias("turn"))
    return add_row_number(
        materialize(salted), ["bucket"], ["turn", "serial"], "place"
    ).drop("turn")
