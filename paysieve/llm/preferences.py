"""Format preference pairs as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from paysieve.operators.joins import lookup_join
from paysieve.operators.keys import count_by_key
from paysieve.operators.ordered import add_row_number
from paysieve.workspace import materialize

_SIDES = ("chosen", "rejected")
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as opener, role, separator, text, closer, joiner. Defaults to ChatML."""

    opener: str = "<|im_start|>"
    separator: str = "\n"
    closer: str = "<|im_end|>"
    joiner: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return concat(self._header(turn), turn.text, lit(self.closer + self.joiner))

        return array_join(transform(turns, render_turn), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the span of each `trained_role` turn's text and closer in the rendered string."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._header(turn))
            end = start + length(turn.text) + len(self.closer)
            appended = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, appended).otherwise(acc.spans)
            return struct(
                (end + len(self.joiner)).alias("length"), spans.alias("spans")
            )

        initial = struct(
            lit(0).alias("length"), array().cast(_SPANS_SCHEMA).alias("spans")
        )
        return aggregate(turns, initial, accumulate_spans).spans

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opener), turn.role, lit(self.separator))


def format_preferences(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render preference pairs from a table of (id, `side`, `turn`, `role`, `text`).

    `prompt` is the longest common prefix of the two sides, compared by role and text, and is
    `prompt_turns` turns long. `chosen` and `rejected` are the remaining turns. `chosen_mask` and
    `rejected_mask` list their half-open character spans that contribute to the loss; everything
    else is masked. `trainable` is true if both masks are non-empty, so it is false for identical
    or one-sided conversations.

    Turns are ordered by number (nulls last), then by role and text; exact duplicates are dropped.
    A null role becomes 'unknown', and all rows with a null id form one pair. Turns whose side is
    null or anything other than 'chosen' or 'rejected' are ignored.

    Each pair normally yields one row, with `part` 0. Conversations longer than `turns_per_row`
    turns are split into parts so that no task has to hold one in full; concatenating the parts in
    order gives the full texts.
    """
    turns = conversations.filter(col("side").isin(*_SIDES)).select(
        col(id_column).alias("id"),
        "side",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    long_ids = materialize(
        count_by_key(turns, "id").filter(col("row_count") > turns_per_row)
    )
    short_pair_turns = lookup_join(
        turns, long_ids, ["id"], "left_anti", null_safe=True, spread_by=["turn"]
    )
    parts = _aggregate_turns(short_pair_turns.withColumn("part", lit(0).cast("long")))
    if not long_ids.isEmpty():
        long_pair_turns = lookup_join(
            turns, long_ids, ["id"], "left_semi", null_safe=True, spread_by=["turn"]
        )
        parts = parts.unionByName(
            _aggregate_turns_in_chunks(long_pair_turns, turns_per_row)
        )

    prefix_length = col("shared")
    completions = {
        side: F.slice(side, prefix_length + 1, size(side)) for side in _SIDES
    }
    return parts.select(
        col("id").alias(id_column),
        "part",
        prefix_length.alias("prompt_turns"),
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in _SIDES),
        *(
            template.loss_spans(completions[side]).alias(f"{side}_mask")
            for side in _SIDES
        ),
    ).withColumn("trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))


def _aggregate_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per id and part; `shared` is their common prefix length."""

    def collect_turns(side: str) -> Column:
        side_turn = when(col("side") == side, struct(*_TURN_ORDER))
        return sort_array(collect_set(side_turn)).alias(side)

    def turns_match(left: Column, right: Column) -> Column:
        return left.role.eqNullSafe(right.role) & left.text.eqNullSafe(right.text)

    first_mismatch = array_position(
        array_append(zip_with(*_SIDES, turns_match), False), False
    )
    aggregated = turns.groupBy("id", "part").agg(*map(collect_turns, _SIDES))
    return aggregated.withColumn("shared", (first_mismatch - 1).cast("int"))


def _aggregate_turns_in_chunks(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Run `_aggregate_turns` on fixed-size chunks; those past the first mismatch get `shared` 0."""
    numbered = add_row_number(turns.distinct(), ["id", "side"], _TURN_ORDER, "place")
    parts = _aggregate_turns(
        numbered.withColumn("part", floor(col("place") / turns_per_row))
    )
    parts = materialize(parts)
    divergent_parts = parts.filter(col("shared") < turns_per_row).groupBy("id")
    parts = lookup_join(
        parts, divergent_parts.agg(F.min("part").alias("fork")), ["id"], null_safe=True
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("shared"))
    return parts.withColumn("shared", prefix_length).drop("fork")
