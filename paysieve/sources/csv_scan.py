"""Read CSV files of any size in parallel, resolving columns from each file's header.

Parsing always follows Python's `csv` module: a record ends at LF, CRLF or CR outside quotes, an
opening quote is recognized only at the start of a field, and only empty lines are skipped.

A first pass finds each file's header and checks whether every line is one well-formed record.
Such files use Spark's native reader, which parses them identically. All others use `csv_records`.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
)

from paysieve.operators.reshape import empty_table, union_all
from paysieve.schemas import TEXT, TEXT_ARRAY, build_string_schema
from paysieve.sources.csv_records import (
    CLOSED_QUOTES_PATTERN,
    MalformedCsv,
    read_records,
)
from paysieve.workspace import read_first_bytes

# UTF-8 with a header and quotes escaped by doubling. Empty fields are null; whitespace is preserved.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ABSENT_COLUMNS = "absent_columns"

_FIELD_PATTERN = r'(?:(?:"[^"\x00]*+")++|[^",]*+)'
_WELL_FORMED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Matches lines of only spaces and control characters, which Spark's reader would skip.
_BLANK_LINE_PATTERN = r"\A[\x00-\x20]*+\z"


class _FileLayout(NamedTuple):
    """Grouping key for files that can be read in a single scan."""

    header: str
    split_at: (
        str | None
    )  # Line separator for `csv_records`, or None to use Spark's reader.


def scan_csv(
    spark: SparkSession, path: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files or directories as strings, resolving columns from each file's header.

    Unknown columns are ignored; missing columns and empty fields are null. Values are not trimmed.
    Raises `MalformedCsv` if a file or its header line ends inside quotes.
    """
    return scan_csv_with_schema_drift(spark, path, columns).drop(ABSENT_COLUMNS)


def scan_csv_with_schema_drift(
    spark: SparkSession, path: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read like `scan_csv`, listing the `columns` missing from each file in `ABSENT_COLUMNS`."""
    layouts = _group_files_by_layout(spark, path)
    if not layouts:
        return empty_table(
            spark, build_string_schema(columns).add(ABSENT_COLUMNS, TEXT_ARRAY)
        )
    if len(layouts) == 1:
        layouts = dict.fromkeys(layouts, path)
    return union_all(
        _scan(spark, layout, paths, columns) for layout, paths in layouts.items()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _group_files_by_layout(
    spark: SparkSession, path: str | list[str]
) -> dict[_FileLayout, list[str]]:
    """Group non-empty files by layout. Collects one header per file to the driver."""
    line = col("value")
    is_irregular = (line.contains('"') & ~line.rlike(_WELL_FORMED_LINE_PATTERN)) | (
        (line < "!") & line.rlike(_BLANK_LINE_PATTERN)
    )
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines = spark.read.text(path).select(
        line, "_metadata.file_path", position.alias("position")
    )

    # Use `collect_set` instead of `bool_or` to get a hash aggregate and avoid sorting the lines.
    files = lines.filter(line != "").groupBy("file_path")
    files = files.agg(min_by(line, "position"), collect_set(is_irregular))
    layouts = defaultdict(list)
    for url, header, irregular_flags in files.collect():
        file = unquote(url)
        if not re.fullmatch(CLOSED_QUOTES_PATTERN, header):
            raise MalformedCsv(f"the header of {file} ends inside quotes")
        line_end = (
            _detect_line_ending(spark, file, header) if any(irregular_flags) else None
        )
        layouts[_FileLayout(header, line_end)].append(escape_glob(file))
    return layouts


def _detect_line_ending(spark: SparkSession, file: str, header: str) -> str:
    """Return CR if the header ends with a bare CR, otherwise LF.

    This only affects how the file is split across tasks, not where records end.
    """
    header_with_cr = header.encode() + b"\r"
    prefix = read_first_bytes(spark, file, len(header_with_cr) + 16)
    return (
        "\r"
        if header_with_cr in prefix and header_with_cr + b"\n" not in prefix
        else "\n"
    )


def _scan(
    spark: SparkSession,
    layout: _FileLayout,
    paths: str | list[str],
    columns: Sequence[str],
) -> DataFrame:
    header = [name.strip() for name in next(csv.reader([layout.header]))]
    if layout.split_at:
        records = read_records(spark, paths, layout.split_at)
        fields = [nullif(get("fields", index), lit("")) for index in range(len(header))]
    else:
        schema = build_string_schema(f"field_{index}" for index in range(len(header)))
        records = spark.read.schema(schema).options(**DIALECT).csv(paths)
        fields = [col(name) for name in schema.names]
    fields_by_name = dict(zip(header, fields))
    projection = (
        fields_by_name.get(name, lit(None).cast(TEXT)).alias(name) for name in columns
    )
    missing_columns = lit(
        [name for name in columns if name not in fields_by_name]
    ).cast(TEXT_ARRAY)
    return records.select(*projection, missing_columns.alias(ABSENT_COLUMNS))
