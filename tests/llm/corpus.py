"""Small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm.queries import read_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ["th", "the", "ing", "wh", "ou", "ly", "sh", "ea"],
    "de": ["sch", "ung", "keit", "ü", "pf", "ein", "tz", "ä"],
    "ru": ["ст", "ов", "на", "ий", "при", "ль"],
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row hash content serial size keeper id label first count found rating leaf identity tokens"
    " draw length place line lines cuts site text_key total fork part shared vector cell shard"
    " domain aside_0 _salt _block _bits _slice a.b"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def read_column_by_doc_id(
    spark: SparkSession, data_dir: str, table_name: str, column: str
) -> dict:
    """Read one column of a sample table into a dict keyed by `doc_id`."""
    return dict(
        read_table(spark, data_dir, table_name).select("doc_id", column).collect()
    )


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate text of random words built from the syllables of `lang`."""
    rng = random.Random(f"{seed}{lang}")
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, empty, blank and very long texts, and duplicate ids and rows."""
    rows = [
        (i, generate_text(i, 40, lang), lang, f"src{i % 3}")
        for i, lang in enumerate(["en", "de"] * 6)
    ]
    rows += [
        rows[0],
        (1, generate_text(50, 30), "en", "src1"),
        (None, generate_text(51, 30), "en", "src0"),
        (None, generate_text(52, 30), "en", "src0"),
        (20, None, "en", "src0"),
        (21, "", None, "src1"),
        (22, " \t\n", "de", None),
        (23, generate_text(53, 70_000), "en", "src2"),
        (24, "ab" * 20_000, None, None),
        (25, rows[2][1], "en", "src7"),
        (26, "Ünï 😀 \x00 THE\x0bthe end", "en", "src7"),
        (None, None, None, None),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, using its name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
