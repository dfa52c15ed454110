"""Helpers for passing wide rows through operators, avoiding column name collisions and shuffles."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

ROW_COLUMN = "row"

_BITS_PER_BLOCK = 32_768  # The size of one of Spark's bitmaps.
_BITS_PER_KEY = 64
_MAX_BLOCKS = 32_768  # 128 MiB in total.


def pack_rows(df: DataFrame, **helpers: Column) -> DataFrame:
    """Pack the input columns into a `row` struct so that they cannot collide with `helpers`."""
    return df.select(
        struct("*").alias(ROW_COLUMN), *(c.alias(name) for name, c in helpers.items())
    )


def unpack_rows(
    packed: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the packed columns and add `results`, replacing any columns of the same name."""
    row = col(ROW_COLUMN)
    for name, result in (results or {}).items():
        row = row.withField(name, result)
    return packed.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def select_rows_preserving_columns(
    df: DataFrame,
    required_columns: Sequence[str],
    select_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `select_rows`, which reads `required_columns`, and return exactly the input columns.

    The other columns are temporarily aliased so that intermediate columns cannot overwrite them.
    """
    aliases = [
        name if name in required_columns else f"aside_{i}"
        for i, name in enumerate(df.columns)
    ]
    return select_rows(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def split_by_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and the rest.

    `keys_df` should be materialized. Its keys are hashed into a broadcast bitmap of at most
    128 MiB. The false positive rate is about 1 in 64 and rises gradually beyond 16 million keys.
    """
    num_blocks = min(
        _MAX_BLOCKS, keys_df.count() * _BITS_PER_KEY // _BITS_PER_BLOCK + 1
    )
    position = pmod(xxhash64(key), lit(num_blocks * _BITS_PER_BLOCK))
    block = floor(position / _BITS_PER_BLOCK)
    bit = (position % _BITS_PER_BLOCK).cast("int")
    bitmaps = keys_df.groupBy(block.alias("_block")).agg(
        bitmap_construct_agg(bit).alias("_bits")
    )

    probed = df.join(broadcast(bitmaps), block == col("_block"), "left")
    byte = conv(F.hex(substring("_bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_set = bit_get(byte, bit % 8).eqNullSafe(1)
    return probed.filter(is_set).select(*df.columns), probed.filter(~is_set).select(
        *df.columns
    )
