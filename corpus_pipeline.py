"""Build training batches from raw documents: filter by language, deduplicate, mix and pack.

Each stage consumes the output of the previous stage. All but the last return input rows
unchanged, with all their columns. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysieve.llm import packing, settings
from paysieve.llm.exact_dedup import mark_exact_duplicates
from paysieve.llm.language_id import identify_languages, fit_language_profiles
from paysieve.llm.mixing import mix_sources
from paysieve.llm.queries import read_table
from paysieve.llm.rows import select_rows_preserving_columns
from paysieve.workspace import materialize_and_release, temporary_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that confidently match a language profile fitted on non-null `lang` labels.

    Drops texts that are null, have no letters or use an unseen script. With no labels, drops all.
    """

    def filter_by_score(df: DataFrame) -> DataFrame:
        identified = identify_languages(df, fit_language_profiles(df))
        return identified.filter(col("score") >= settings.MIN_LANGUAGE_SCORE)

    return select_rows_preserving_columns(docs, ["text", "lang"], filter_by_score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return select_rows_preserving_columns(
        docs, ["doc_id", "text"], lambda df: mark_exact_duplicates(df).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return settings.NEAR_DUPLICATES.deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by weight, one row per epoch. Null is a valid language or source."""

    def apply_mix(df: DataFrame) -> DataFrame:
        with_domain = df.withColumn("domain", settings.get_source_domain("source"))
        return mix_sources(
            with_domain, settings.MIX_CONFIG, settings.load_tokenizer().count("text")
        )

    return select_rows_preserving_columns(
        docs, ["doc_id", "text", "lang", "source"], apply_mix
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split rows into token id sequences with a batch and slot. Null text yields one end token."""
    sequences = packing.split_tokens(
        docs, settings.load_tokenizer(), settings.SEQUENCE_TOKENS
    )
    return packing.assign_batches(
        sequences, settings.BATCH_TOKENS, settings.LENGTH_BUCKETS
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables(spark) as retain:
            docs = retain(materialize_and_release(stage(spark, docs, sf_dir), docs))
    return docs
