"""Parallel parsing of multiline CSV files, where quoted fields may contain line breaks.

A task cannot tell whether its input split starts inside quotes. A first pass computes each split's
ending quote state for both cases, and the driver chains these summaries to resolve the actual start
states. Each task then parses its records locally. Only records that span splits are shuffled.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_join, array_sort, bool_or, collect_list, struct

from paysieve.workspace import pin_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches text with no unclosed quote. Quotes are literal in unquoted fields or after a closing quote.
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?'
CLOSED_QUOTES_PATTERN = rf"{_FIELD_PATTERN}(?:[,\r\n]{_FIELD_PATTERN})*"

# A longer field is assumed to come from an unintended opening quote, and fails the read.
_MAX_FIELD_CHARACTERS = 1 << 26

_SPLIT_SUMMARY_SCHEMA = "file string, start long, ends_inside array<boolean>, closes boolean, filled boolean"
_CHUNK_SCHEMA = (
    "file string, start long, opened_in long, text string, has_header boolean"
)
_RECORD_SCHEMA = "fields array<string>"

# An input split, identified by file path and starting byte offset.
_Split = tuple[str, int]


class MalformedCsv(ValueError):
    """Raised when a CSV file cannot be parsed into records."""


class _SplitStartState(NamedTuple):
    """Parser state at the start of an input split."""

    opened_in: int | None = (
        None  # Offset of the split where the continued record began, if any.
    )
    has_header: bool = False


class _Chunk(NamedTuple):
    """Complete records, or a fragment of a cross-split record that began in split `opened_in`."""

    file: str
    start: int
    opened_in: int | None
    text: str
    has_header: bool


def read_records(
    spark: SparkSession, paths: str | list[str], line_end: str
) -> DataFrame:
    """Read each record as a `fields` array, skipping headers. Files are split on `line_end`."""
    lines = spark.read.text(paths, lineSep=line_end)
    lines = lines.select("_metadata.file_path", "_metadata.file_block_start", "value")
    lines = pin_partitions(lines.toDF("file", "start", "line"))
    start_states = _resolve_start_states(
        lines.mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA).collect()
    )

    local_df = lines.mapInArrow(
        partial(_parse_local_records, start_states, line_end), _RECORD_SCHEMA
    )
    if all(state.opened_in is None for state in start_states.values()):
        return local_df
    sorted_chunks = array_sort(collect_list(struct("start", "text")))
    cross_split_df = (
        lines.mapInArrow(
            partial(_extract_boundary_chunks, start_states, line_end), _CHUNK_SCHEMA
        )
        .groupBy("file", "opened_in")
        .agg(
            array_join(sorted_chunks["text"], line_end).alias("text"),
            bool_or("has_header").alias("has_header"),
        )
    )
    return local_df.union(
        cross_split_df.mapInArrow(_parse_cross_split_records, _RECORD_SCHEMA)
    )


def _resolve_start_states(summaries: Iterable[Row]) -> dict[_Split, _SplitStartState]:
    """Return the start state of each split that begins with a header or inside a record."""
    start_states = {}
    for file, splits in itertools.groupby(sorted(summaries), itemgetter(0)):
        opened_in, header_seen = None, False
        for split in splits:
            start_states[file, split.start] = _SplitStartState(
                opened_in, split.filled and not header_seen
            )
            header_seen |= split.filled
            if not split.ends_inside[opened_in is not None]:
                opened_in = None
            elif opened_in is None or split.closes:
                opened_in = split.start
        if opened_in is not None:
            raise MalformedCsv(
                f"{file} ends inside a quote that opens after byte {opened_in}"
            )
    return {
        split: state
        for split, state in start_states.items()
        if state != _SplitStartState()
    }


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a quote state summary for each split.

    `ends_inside` holds the ending quote state for a start outside and inside quotes, respectively.
    `closes` is true if a continued record would end in the split, and `filled` if the split has a
    non-empty line.
    """
    for (file, start), line_groups in itertools.groupby(
        _group_lines_by_split(batches), itemgetter(0)
    ):
        in_quotes, closes_record, has_content = [False, True], False, False
        for _, lines in line_groups:
            states = [_compute_quote_states(lines, state) for state in in_quotes]
            in_quotes = [bool(state[-1]) for state in states]
            closes_record |= not states[1].all()
            has_content = (
                has_content
                or pc.any(pc.match_substring_regex(lines, r"[^\r\n]")).as_py()
            )
        summary = {
            "ends_inside": in_quotes,
            "closes": closes_record,
            "filled": has_content,
        }
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start, **summary}])


def _parse_local_records(
    start_states: Mapping[_Split, _SplitStartState],
    line_end: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(start_states, line_end, batches):
        if chunk.opened_in is None:
            yield _parse_records(chunk.text, chunk.has_header)


def _extract_boundary_chunks(
    start_states: Mapping[_Split, _SplitStartState],
    line_end: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(start_states, line_end, batches):
        if chunk.opened_in is not None:
            yield pa.RecordBatch.from_pylist([chunk._asdict()])


def _parse_cross_split_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            _parse_records(row["text"], row["has_header"]) for row in batch.to_pylist()
        )


def _iter_chunks(
    start_states: Mapping[_Split, _SplitStartState],
    line_end: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_Chunk]:
    """Yield each split's text in chunks, breaking at line endings outside quotes."""
    for split, line_groups in itertools.groupby(
        _group_lines_by_split(batches), itemgetter(0)
    ):
        state = start_states.get(split, _SplitStartState())
        header_pending = state.has_header
        for opened_in, lines in _split_at_record_boundaries(
            (lines for _, lines in line_groups), state.opened_in, split[1]
        ):
            text = line_end.join(lines)
            yield _Chunk(*split, opened_in, text, header_pending)
            header_pending = header_pending and not text.strip("\r\n")


def _split_at_record_boundaries(
    line_groups: Iterable[pa.Array], opened_in: int | None, split_start: int
) -> Iterator[tuple[int | None, list[str]]]:
    buffer = []
    for lines in line_groups:
        in_quotes = _compute_quote_states(lines, bool(buffer) or opened_in is not None)
        record_ends = np.flatnonzero(~in_quotes) + len(buffer) + 1
        buffer += lines.to_pylist()
        if len(record_ends):
            first_end, last_end = record_ends[[0, -1]]
            yield opened_in, buffer[:first_end]
            yield None, buffer[first_end:last_end]
            buffer, opened_in = buffer[last_end:], None
    if buffer:
        yield split_start if opened_in is None else opened_in, buffer


def _group_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_Split, pa.Array]]:
    """Yield groups of consecutive lines from the same split, preserving input order."""
    for batch in batches:
        files, offsets = batch["file"], batch["start"]
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(is_boundary) + 1, len(batch)]
        ):
            yield (files[start].as_py(), offsets[start].as_py()), batch["line"][
                start:end
            ]


def _compute_quote_states(lines: pa.Array, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. Only lines with a quote can change the state."""
    has_quote = np.asarray(pc.match_substring(lines, '"'))
    quoted_lines = lines.filter(has_quote)
    prefixed_lines = pc.binary_join_element_wise('"', quoted_lines, "")
    closed_masks = (
        pc.match_substring_regex(text, f"^{CLOSED_QUOTES_PATTERN}$")
        for text in (quoted_lines, prefixed_lines)
    )
    transitions = zip(*(np.asarray(mask).tolist() for mask in closed_masks))
    states = itertools.accumulate(
        transitions, lambda state, is_closed: not is_closed[state], initial=in_quotes
    )
    return np.fromiter(states, bool)[has_quote.cumsum()]


def _parse_records(text: str, has_header: bool) -> pa.RecordBatch:
    csv.field_size_limit(_MAX_FIELD_CHARACTERS)
    records = list(filter(None, csv.reader(io.StringIO(text, newline=""))))
    return pa.record_batch(
        {"fields": pa.array(records[has_header:], pa.list_(pa.string()))}
    )
