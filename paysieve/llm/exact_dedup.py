"""Exact deduplication: find candidates by 128-bit hash, then verify them byte for byte."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from paysieve.llm.rows import ROW_COLUMN, pack_rows, split_by_bloom_filter, unpack_rows
from paysieve.llm.texts import to_utf8
from paysieve.operators.joins import lookup_join
from paysieve.operators.keys import find_duplicate_keys
from paysieve.workspace import materialize


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions can be forged but only cost an extra comparison."""
    return unhex(md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` columns for groups of byte-identical texts.

    Exactly one row per group is marked `kept`: the one with the smallest or largest ID, even if
    that row is itself duplicated. Non-null IDs take precedence over null IDs. Null and empty texts
    belong to the same group.

    Only hashes are shuffled to find duplicate candidates. Candidates are then grouped by hash and
    content, and partial aggregation reduces a skewed group to one row per task before the shuffle.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    doc_id = col(ROW_COLUMN)[id_column]
    content = to_utf8(col(ROW_COLUMN)[text_column])

    hashed = pack_rows(docs, hash=content_hash(to_utf8(text_column)))
    candidates, unique = split_by_bloom_filter(
        hashed, "hash", materialize(find_duplicate_keys(hashed, "hash"))
    )

    # Materialize so that the generated row IDs, which distinguish identical rows, stay stable.
    candidates = materialize(
        candidates.withColumn("serial", monotonically_increasing_id())
    )
    candidates = candidates.withColumn("content", content)
    null_sort_key = doc_id.isNull() if keep == "smallest" else doc_id.isNotNull()
    groups = candidates.groupBy("hash", "content").agg(
        agg_func(struct(null_sort_key, doc_id.alias("id"), "serial")).alias("keeper"),
        count("*").alias("size"),
    )
    joined = lookup_join(candidates, groups, ["hash", "content"], spread_by=["serial"])

    group_columns = {
        "keep_id": col("keeper.id"),
        "group_size": col("size"),
        "kept": col("serial") == col("keeper.serial"),
    }
    unique_columns = {
        "keep_id": doc_id,
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    return unpack_rows(joined, group_columns).union(unpack_rows(unique, unique_columns))
