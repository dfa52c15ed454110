"""Boilerplate removal: drop lines that appear on many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from paysieve.llm.rows import ROW_COLUMN, pack_rows, split_by_bloom_filter, unpack_rows
from paysieve.operators.joins import lookup_join
from paysieve.operators.skew import HotKeys
from paysieve.workspace import materialize, materialize_and_release

# Characters trimmed from both ends of a line before hashing: space, tab and carriage return.
_PADDING = " \t\r"

# Estimates within this many standard errors of the threshold are recounted exactly.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int,
    *,
    site_column: str = "source",
    text_column: str = "text",
    sketch_bits: int = 12,
) -> DataFrame:
    """Drop every line found on `min_sites` or more sites; add `n_lines` and `n_removed`.

    Texts are split on line feeds, and trimmed lines are compared by 64-bit hash. Blank lines are
    never boilerplate. Duplicates within a site, including duplicate rows, count once. Null sites
    are not counted, but their documents are still cleaned. Every row is returned: a null text stays
    null, with zero lines, and a text containing only boilerplate becomes empty. This includes texts
    mirrored on `min_sites` or more sites; deduplicate documents first to keep one copy.

    Lines are shuffled as hashes; full texts are shuffled only if they have lines to remove.
    """
    text = col(ROW_COLUMN)[text_column]
    packed = pack_rows(docs, text_key=unhex(md5(text_column)))
    lines = split(text, "\n")
    hashed = materialize(
        packed.select(
            "text_key",
            col(ROW_COLUMN)[site_column].cast("string").alias("site"),
            transform(lines, _hash_line).alias("lines"),
        )
    )
    occurrences = hashed.select(
        "text_key", "site", posexplode("lines").alias("place", "line")
    )
    occurrences = occurrences.filter(col("line").isNotNull())

    hot_keys = HotKeys.of(occurrences, ["line"])
    boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits, hot_keys)
    matches = lookup_join(
        occurrences,
        boilerplate,
        ["line"],
        "left_semi",
        skew_like=hot_keys,
        spread_by=["text_key"],
    )
    removals = matches.groupBy("text_key").agg(
        sort_array(collect_set("place")).alias("cuts")
    )
    removals = materialize_and_release(removals, boilerplate)

    candidates, unaffected = split_by_bloom_filter(packed, "text_key", removals)
    joined = lookup_join(candidates, removals, ["text_key"], skew_like=hashed)
    all_docs = joined.unionByName(unaffected, allowMissingColumns=True)
    cleaned = when(col("cuts").isNull(), text).otherwise(
        _remove_lines_at(lines, col("cuts"))
    )
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    output_columns = {
        text_column: cleaned,
        "n_lines": coalesce(newline_count + 1, lit(0)),
        "n_removed": coalesce(array_size("cuts"), lit(0)),
    }
    return unpack_rows(all_docs, output_columns)


def find_boilerplate_lines(
    occurrences: DataFrame,
    min_sites: int,
    sketch_bits: int = 12,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each `line` that appears with at least `min_sites` distinct values of `site`.

    `sites` holds the distinct count, and `exact` says whether it is exact or estimated.

    HyperLogLog sketches of 2 ** `sketch_bits` registers are built in each task and merged by the
    aggregation, so a line on a million sites costs a few kilobytes. Lines whose estimate is within
    the error margin of the threshold are recounted exactly.
    """
    if min_sites < 2:
        raise ValueError("boilerplate takes at least two sites")
    line_sites = occurrences.filter(col("site").isNotNull()).select("line", "site")
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    estimates = line_sites.groupBy("line").agg(
        hll_sketch_estimate(sketch).alias("sites")
    )

    site_count = col("sites")
    margin = min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    candidates = materialize(estimates.filter(site_count >= round(min_sites - margin)))
    above_margin = site_count > math.ceil(min_sites + margin)
    borderline = lookup_join(
        line_sites,
        candidates.filter(~above_margin),
        ["line"],
        "left_semi",
        skew_like=hot_keys,
        spread_by=["site"],
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    confirmed = exact_counts.filter(site_count >= min_sites).withColumn(
        "exact", lit(True)
    )
    estimated = candidates.filter(above_margin).withColumn("exact", lit(False))
    return materialize_and_release(confirmed.union(estimated), candidates)


def _hash_line(line: Column) -> Column:
    trimmed = btrim(line, lit(_PADDING))
    return when(trimmed != "", xxhash64(trimmed))


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    """Drop the lines at the sorted `positions` and rejoin the rest, in time linear in the text."""

    def build_mask_segment(position: Column, previous: Column) -> Column:
        return array_append(array_repeat(lit(False), position - previous - 1), True)

    previous_positions = F.slice(array_prepend(positions, -1), 1, size(positions))
    drop_mask = flatten(zip_with(positions, previous_positions, build_mask_segment))
    retained = zip_with(
        lines, drop_mask, lambda line, drop: when(~drop.eqNullSafe(True), line)
    )
    return array_join(retained, "\n")
